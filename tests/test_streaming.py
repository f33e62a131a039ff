"""Streaming jobs: the final tables equal the batch results, also when the
input arrives in two parts with a restart from the checkpoint in between and
with redelivered rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from authlens.operators import ingest as ingest_ops
from authlens.operators import lifecycle
from authlens.plans import streams
from authlens.plans.maintenance import run_rollup
from authlens.sources import read_stream, read_table
from authlens.sources.store import TableStore
from authlens.streaming import alerts, ingest, rollup, trends
from tests.compare import assert_same, sorted_rows

SPLIT = datetime(2025, 3, 20, tzinfo=timezone.utc)

STREAM_TRENDS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS total,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure
FROM auth_events WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

# Every 5-minute-aligned one-hour window containing each failure.
SLIDING_SQL = """
WITH f AS (SELECT * FROM auth_events
           WHERE status = 'failure' AND client_ip IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT f.*, time_bucket(INTERVAL 5 MINUTE, "timestamp") - k * INTERVAL 5 MINUTE AS ws
      FROM f, range(12) t(k))
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, client_ip,
       count(*) AS failure_count, count(DISTINCT user_id) AS targeted_users
FROM w GROUP BY ws, client_ip HAVING count(*) >= 5
"""


def _deliver(df, folder, tag):
    """Write ``df`` as parquet files that appear in ``folder`` all at once."""
    staging = folder + f".{tag}"
    df.write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staging, name), os.path.join(folder, f"{tag}-{name}"))


def _split_table(spark, src_dir, name, dst_root, column):
    """Lay table ``name`` out as a folder with the rows before SPLIT, and
    return a function that adds the rest (and redelivers a few early rows)."""
    df = read_table(spark, src_dir, name)
    folder = os.path.join(dst_root, f"{name}.parquet")
    early = df.where(F.col(column) < F.lit(SPLIT))
    late = df.where((F.col(column) >= F.lit(SPLIT)) | F.col(column).isNull())
    _deliver(early, folder, "first")

    def add_rest():
        _deliver(late.unionByName(early.limit(25)), folder, "second")
    return add_rest


def test_trends_and_brute_force_survive_restart(spark, sf_dir, duck, scratch_dir):
    add_rest = _split_table(spark, sf_dir, "auth_events", scratch_dir, "created_at")
    store = TableStore(spark, scratch_dir + "/store")
    for _ in range(2):
        events = read_stream(spark, scratch_dir, "auth_events")
        trends.stream_auth_trends(events, store, scratch_dir + "/ck1",
                                  available_now=True).awaitTermination()
        trends.stream_suspicious_ips(events, store, scratch_dir + "/ck2",
                                     available_now=True).awaitTermination()
        if _ == 0:
            add_rest()
    # The redelivered early rows come in new files, so the stream counts them
    # again, as a batch over the delivered files does.
    got = trends.current_trends(store)
    with_copies = spark.read.parquet(scratch_dir + "/auth_events.parquet")
    want = (with_copies.where(F.col("timestamp").isNotNull())
            .groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.when(F.col("status") == "success", 1).otherwise(0)).alias("success"),
                 F.sum(F.when(F.col("status") == "failure", 1).otherwise(0)).alias("failure"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "success", "failure"))
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_auth_trends_plan_equals_grouping_whole_table(spark, sf_dir, odd_dir, duck,
                                                             duck_odd, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    assert_same(streams.stream_auth_trends(spark, base), con, STREAM_TRENDS_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_suspicious_ips_plan(spark, sf_dir, odd_dir, duck, duck_odd, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    got = {(r[0], r[2]): r for r in streams.stream_suspicious_ips(spark, base).collect()}
    want = {(r[0].replace(tzinfo=None), r[2]): r for r in con.execute(SLIDING_SQL).fetchall()}
    assert set(got) == set(want) and got
    for key, w in want.items():
        g = got[key]
        assert g.failure_count == w[3]
        exact = w[4]
        assert abs(g.targeted_users - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_hourly_rollup_plan(spark, sf_dir, odd_dir, which):
    from authlens.operators.rollup import hourly_rollup
    base = sf_dir if which == "sf" else odd_dir
    got = streams.stream_hourly_rollup(spark, base)
    new = hourly_rollup(read_table(spark, base, "auth_events"))
    old = rollup.latest_per_key(read_table(spark, base, "metrics_hourly")).drop("created_at")
    keys = ["metric_type", "metric_name", "dimension", "dimension_value", "hour_timestamp"]
    untouched = old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "left_anti")
    assert sorted_rows(got) == sorted_rows(untouched.unionByName(new))


def test_stream_alert_actions_equals_batch_with_restart(spark, sf_dir, scratch_dir):
    add_rest = _split_table(spark, sf_dir, "alert_actions", scratch_dir, "cmd_ts")
    base = read_table(spark, sf_dir, "alerts")
    store = TableStore(spark, scratch_dir + "/store")
    for step in range(2):
        q = alerts.stream_alert_actions(read_stream(spark, scratch_dir, "alert_actions"), base,
                                        store, scratch_dir + "/ck", available_now=True)
        q.awaitTermination()
        if step == 0:
            add_rest()
    table, refused = lifecycle.apply_alert_actions(base, read_table(spark, sf_dir,
                                                                    "alert_actions"))
    assert sorted_rows(alerts.current_alerts(store)) == sorted_rows(table)
    got_refused = alerts.refused_commands(store)
    assert sorted_rows(got_refused) == sorted_rows(refused.select(*got_refused.columns))
    assert sorted_rows(streams.stream_alert_actions(spark, sf_dir)) == sorted_rows(table)


def test_stream_ingest_equals_batch_with_restart_and_redelivery(spark, sf_dir, scratch_dir):
    add_rest = _split_table(spark, sf_dir, "event_posts", scratch_dir, "received_at")
    store = TableStore(spark, scratch_dir + "/store")
    for step in range(2):
        q = ingest.stream_ingest_events(read_stream(spark, scratch_dir, "event_posts"), store,
                                        scratch_dir + "/ck", available_now=True)
        q.awaitTermination()
        if step == 0:
            add_rest()
    ingest.flush(store)
    posts = read_table(spark, sf_dir, "event_posts")
    want = ingest_ops.ingest_single_events(posts)[0].unionByName(
        ingest_ops.ingest_bulk_events(posts)[0])
    got = streams.stored_events_by_post(store)
    assert sorted_rows(got) == sorted_rows(want)
    ids = store.read("auth_events").select("id")
    assert ids.distinct().count() == ids.count()
    assert sorted_rows(streams.stream_ingest_events(spark, sf_dir)) == sorted_rows(want)


def test_bulk_call_waits_for_grace(spark, scratch_dir):
    from datetime import timedelta
    from authlens.schemas import EVENT_POSTS
    t0 = datetime(2025, 3, 30, tzinfo=timezone.utc)

    # Bulk calls made up for the test.
    def rows(batch, items, at):
        return [(batch, i, "bulk", at, "x", None, "LOGIN", "success") + (None,) * 12
                for i in items]
    store = TableStore(spark, scratch_dir + "/store")
    first = spark.createDataFrame(rows("c1", range(0, 600), t0)
                                  + rows("c0", range(3), t0 - timedelta(hours=1)), EVENT_POSTS)
    _deliver(first, scratch_dir + "/event_posts.parquet", "first")
    q = ingest.stream_ingest_events(read_stream(spark, scratch_dir, "event_posts"), store,
                                    scratch_dir + "/ck", available_now=True)
    q.awaitTermination()
    decided = {r.batch_id for r in store.read(ingest.DECISIONS_TABLE).collect()}
    assert decided == {"c0"}
    # The rest of call c1 arrives later and takes it over the 1000-event limit.
    _deliver(spark.createDataFrame(rows("c1", range(600, 1001), t0), EVENT_POSTS),
             scratch_dir + "/event_posts.parquet", "second")
    ingest.stream_ingest_events(read_stream(spark, scratch_dir, "event_posts"), store,
                                scratch_dir + "/ck", available_now=True).awaitTermination()
    ingest.flush(store)
    verdicts = {r.batch_id: r.reason for r in store.read(ingest.DECISIONS_TABLE).collect()}
    assert verdicts == {"c0": None, "c1": "too_many_events"}
    assert store.read("auth_events").count() == 3


def test_late_rows_of_a_decided_call_are_stored_or_withdraw_it(spark, scratch_dir):
    from datetime import timedelta
    from authlens.schemas import EVENT_POSTS
    t0 = datetime(2025, 3, 30, tzinfo=timezone.utc)

    # Bulk calls made up for the test: "good" stays valid, "bad" gets an event without a
    # type, "long" grows past the limit.
    def rows(batch, items, at=t0, kind="LOGIN"):
        return [(batch, i, "bulk", at, "x", None, kind, "success") + (None,) * 12 for i in items]
    later = rows("clock", [0], t0 + timedelta(hours=1))
    deliveries = [rows("good", [0, 1]) + rows("bad", [0, 1]) + rows("long", range(600)) + later,
                  rows("good", [1, 2]) + rows("bad", [2], kind=None) + rows("long", range(600, 1001)),
                  rows("good", [3]) + rows("bad", [3]) + rows("long", [0])]
    store, counts = TableStore(spark, scratch_dir + "/store"), []
    for i, part in enumerate(deliveries):
        _deliver(spark.createDataFrame(part, EVENT_POSTS), scratch_dir + "/event_posts.parquet", str(i))
        ingest.stream_ingest_events(read_stream(spark, scratch_dir, "event_posts"), store,
                                    scratch_dir + "/ck", available_now=True).awaitTermination()
        counts.append({r.batch_id: r["count"] for r in store.read("auth_events").groupBy("batch_id").count().collect()})
    assert counts == [{"good": 2, "bad": 2, "long": 600}, {"good": 3}, {"good": 4}]
    refused = {r.batch_id: r.reason for r in store.read("bulk_call_quarantine").collect()}
    assert refused == {"bad": "invalid_event", "long": "too_many_events"}


def test_rollup_and_brute_force_survive_restart(spark, sf_dir, scratch_dir):
    from authlens.operators.rollup import hourly_rollup
    add_rest = _split_table(spark, sf_dir, "auth_events", scratch_dir, "created_at")
    store = TableStore(spark, scratch_dir + "/store", tables=sf_dir)
    initial = read_table(spark, sf_dir, "metrics_hourly")
    for step in range(2):
        events = read_stream(spark, scratch_dir, "auth_events")
        rollup.stream_hourly_rollup(events, store, scratch_dir + "/ck1",
                                    available_now=True).awaitTermination()
        trends.stream_suspicious_ips(events, store, scratch_dir + "/ck2",
                                     available_now=True).awaitTermination()
        if step == 0:
            add_rest()
    delivered = spark.read.parquet(scratch_dir + "/auth_events.parquet")
    new = hourly_rollup(delivered)
    old = rollup.latest_per_key(initial).drop("created_at")
    keys = ["metric_type", "metric_name", "dimension", "dimension_value", "hour_timestamp"]
    untouched = old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "left_anti")
    got = rollup.current_metrics(store).drop("created_at")
    assert sorted_rows(got) == sorted_rows(untouched.unionByName(new))
    # the rollup job can replace the metrics table while the stream adds to it
    run_rollup(spark, delivered, store, SPLIT)
    assert sorted_rows(rollup.current_metrics(store).drop("created_at")) == sorted_rows(untouched.unionByName(new))
    flagged = (delivered.where("status = 'failure' AND client_ip IS NOT NULL AND timestamp IS NOT NULL")
               .groupBy(F.window("timestamp", "1 hour", "5 minutes").alias("w"), "client_ip")
               .agg(F.count(F.lit(1)).alias("failure_count")).where("failure_count >= 5")
               .select(F.col("w.start").alias("window_start"), "client_ip", "failure_count"))
    windows = trends.current_flagged(store).select("window_start", "client_ip",
                                                   "failure_count")
    assert sorted_rows(windows) == sorted_rows(flagged)


def test_stream_plans_on_odd_tables(spark, odd_dir):
    posts = read_table(spark, odd_dir, "event_posts")
    want = ingest_ops.ingest_single_events(posts)[0].unionByName(
        ingest_ops.ingest_bulk_events(posts)[0])
    assert sorted_rows(streams.stream_ingest_events(spark, odd_dir)) == sorted_rows(want)
    table, _ = lifecycle.apply_alert_actions(read_table(spark, odd_dir, "alerts"),
                                             read_table(spark, odd_dir, "alert_actions"))
    assert sorted_rows(streams.stream_alert_actions(spark, odd_dir)) == sorted_rows(table)


def test_stream_minute_trends_equal_grouping_by_minute(spark, sf_dir):
    got = streams.stream_auth_trends_minute(spark, sf_dir)
    events = read_table(spark, sf_dir, "auth_events").where(F.col("timestamp").isNotNull())
    want = (events.groupBy(F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.when(F.col("status") == "success", 1).otherwise(0)).alias("success"),
                 F.sum(F.when(F.col("status") == "failure", 1).otherwise(0)).alias("failure"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "success", "failure"))
    assert sorted_rows(got) == sorted_rows(want)


def test_new_event_extraction_is_exactly_once(spark, sf_dir, scratch_dir):
    from authlens.streaming.sync import stream_new_events
    add_rest = _split_table(spark, sf_dir, "auth_events", scratch_dir, "created_at")
    out = scratch_dir + "/extracted"
    for step in range(3):
        stream_new_events(read_stream(spark, scratch_dir, "auth_events"), out,
                          scratch_dir + "/ck").awaitTermination()
        if step == 0:
            add_rest()
    got = spark.read.parquet(out)
    delivered = spark.read.parquet(scratch_dir + "/auth_events.parquet")
    assert got.count() == delivered.count()
    assert sorted_rows(got.select("id")) == sorted_rows(delivered.select("id"))
