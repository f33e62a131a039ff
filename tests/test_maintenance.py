"""Rollup, upsert, retention and incremental extraction: SQL statements,
idempotent jobs, restart of the extraction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from authlens.plans import maintenance as plans
from authlens.sources import read_table
from authlens.sources.store import TableStore
from tests.compare import assert_same, sorted_rows

PLANS = {"hourly_rollup": (plans.hourly_rollup, False),
         "upsert_rollup": (plans.upsert_rollup, False),
         "apply_retention": (plans.apply_retention, False),
         "incremental_sync": (plans.incremental_sync, True)}


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, name, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    plan, ordered = PLANS[name]
    assert_same(plan(spark, base), con, plans.oracle_statements()[name], ordered=ordered)


def test_rollup_sums_are_consistent(spark, sf_dir):
    rows = plans.hourly_rollup(spark, sf_dir)
    totals = (rows.where(F.col("metric_name") == "total")
              .groupBy("dimension").agg(F.sum("metric_value").alias("s")).collect())
    n = read_table(spark, sf_dir, "auth_events").where(F.col("timestamp").isNotNull()).count()
    assert {r.dimension: r.s for r in totals} == {None: n, "application": n, "realm": n}


def test_rollup_and_retention_jobs(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    for name in ("auth_events", "auth_sessions", "api_access_logs", "alerts", "metrics_hourly"):
        store.replace(name, read_table(spark, sf_dir, name))
    events = read_table(spark, sf_dir, "auth_events")
    plans.run_rollup(spark, events, store, plans.TABLES_AS_OF)
    once = sorted_rows(store.read("metrics_hourly").drop("id"))
    assert once == sorted_rows(plans.upsert_rollup(spark, sf_dir))
    plans.run_rollup(spark, events, store, plans.TABLES_AS_OF)
    assert sorted_rows(store.read("metrics_hourly").drop("id")) == once
    report = {r.table_name: (r.kept_rows, r.removed_rows)
              for r in plans.run_retention(spark, store, plans.TABLES_AS_OF).collect()}
    assert report["metrics_hourly"][1] > 0 or report["auth_events"][1] > 0
    again = {r.table_name: r.removed_rows
             for r in plans.run_retention(spark, store, plans.TABLES_AS_OF).collect()}
    assert set(again.values()) == {0}
    for name, (kept, _) in report.items():
        assert store.read(name).count() == kept


def test_incremental_sync_resumes_without_loss(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    events = read_table(spark, sf_dir, "auth_events")
    since = plans.SYNC_SINCE
    expected = [r.id for r in events.where(F.col("created_at") > F.lit(since))
                .orderBy("created_at", "id").select("id").collect()]
    got, runs = [], 0
    while True:
        out = plans.run_incremental_sync(spark, events, store, since, max_events=97)
        runs += 1
        ids = [r.id for r in spark.read.parquet(out["slice"]).orderBy("created_at", "id")
               .select("id").collect()]
        if not ids:
            break
        got.extend(ids)
    assert got == expected and runs == len(expected) // 97 + 2
    # A run repeated after a stop between its two writes starts from the same mark.
    marks = store.read("sync_mark").count()
    assert marks == runs - 1


def test_incremental_sync_delivers_rows_appended_with_an_old_time(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    events = read_table(spark, sf_dir, "auth_events")
    top = events.agg(F.max("id")).first()[0]

    def sync(rows):
        return sorted(r.id for r in spark.read.parquet(
            plans.run_incremental_sync(spark, rows, store, plans.SYNC_SINCE, 10**6)["slice"]).select("id").collect())
    first = sync(events)
    assert first and not sync(events)
    oldest = events.orderBy("created_at", "id").limit(25)
    late = oldest.withColumn("id", (F.col("id") + top).cast("bigint")).cache()
    assert sync(events.unionByName(late)) == sorted(r.id for r in late.select("id").collect())
    assert sync(events.unionByName(late)) == []


def test_jobs_start_from_an_empty_store(spark, sf_dir, scratch_dir):
    store = TableStore(spark, scratch_dir + "/fresh")
    events = read_table(spark, sf_dir, "auth_events")
    assert plans.run_rollup(spark, events, store, plans.TABLES_AS_OF) == {"version": 1}
    assert store.read("metrics_hourly").count() == plans.hourly_rollup(spark, sf_dir).count()
    report = {r.table_name for r in plans.run_retention(spark, store, plans.TABLES_AS_OF)
              .collect()}
    assert report == {"metrics_hourly"}
