"""The versioned table store: versions, appends, id reservation, span lookups."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from authlens.sources.store import TableStore, in_span, reserve_ids
from authlens.streaming.runner import add_parts, parts_of

T0 = datetime(2025, 3, 30, tzinfo=timezone.utc)


def test_versions_appends_and_replacements(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    assert not store.exists("t") and store.versions("t") == []
    empty = store.read("t", "id bigint, v string")
    assert empty.count() == 0 and empty.columns == ["id", "v"]
    store.append("t", spark.createDataFrame([(1, "a")], "id bigint, v string"))
    store.append("t", spark.createDataFrame([(2, "b")], "id bigint, v string"))
    assert store.versions("t") == [1] and store.read("t").count() == 2
    old = store.read("t")
    assert store.replace("t", old.where("id = 2")) == 2
    assert store.versions("t") == [1, 2]
    assert [r.id for r in store.read("t").collect()] == [2]
    assert old.count() == 2


def test_id_reservation_never_repeats(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    store.replace("events", spark.createDataFrame([(5,), (9,)], "id bigint"))
    first = reserve_ids(store, "events", 3)
    second = reserve_ids(store, "events", 2)
    assert (first, second) == (10, 13)
    assert reserve_ids(store, "fresh", 4) == 1 and reserve_ids(store, "fresh", 1) == 5


def test_span_lookup_reaches_the_scan(spark, scratch_dir):
    store = TableStore(spark, scratch_dir + "/store")
    rows = [(i, T0 + timedelta(hours=i)) for i in range(48)]
    store.replace("t", spark.createDataFrame(rows, "id bigint, ts timestamp"))
    new = spark.createDataFrame([(T0 + timedelta(hours=10),), (T0 + timedelta(hours=12),)],
                                "ts timestamp")
    hit = in_span(store.read("t"), new, "ts")
    assert sorted(r.id for r in hit.collect()) == list(range(10, 48))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        hit._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(ts,ScalarSubquery" in plan
    assert hit.where(F.col("id") > 100).count() == 0


def test_replacement_skips_an_unfinished_version(spark, scratch_dir):
    import os
    store = TableStore(spark, scratch_dir + "/store")
    store.replace("t", spark.createDataFrame([(1,)], "id bigint"))
    # A write that stopped half-way: its folder exists without a commit marker.
    os.makedirs(scratch_dir + "/store/t/v=2/_temporary")
    assert store.versions("t") == [1]
    assert store.replace("t", spark.createDataFrame([(2,)], "id bigint")) == 3
    assert store.versions("t") == [1, 3]
    assert [r.id for r in store.read("t").collect()] == [2]


def test_parts_of_replayed_batches_count_once(spark, scratch_dir):
    """Made-up sums of seven batches, the last of which is written again each time."""
    store, want = TableStore(spark, scratch_dir + "/store"), {}
    add_up = lambda parts: parts.groupBy("k", "d").agg(F.sum("n").alias("n"))
    for batch_id in range(7):
        rows = [("a", None, batch_id), (f"n{batch_id % 3}", "x", 1)]
        for _ in range(2):
            add_parts(store, "t", spark.createDataFrame(rows, "k string, d string, n long"), batch_id, ("k", "d"), add_up, compact_every=3)
        for k, d, n in rows:
            want[k, d] = want.get((k, d), 0) + n
        assert {(r.k, r.d): r.n for r in add_up(parts_of(store, "t", ("k", "d"))).collect()} == want
    assert len(store.versions("t")) == 5
