"""Ingest: accepted rows against SQL statements of the rules, identifiers,
rule-by-rule checks on small posts built here, and idempotent append jobs."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from authlens.operators import ingest
from authlens.plans import ingest as plans
from authlens.schemas import EVENT_POSTS
from tests.compare import assert_same

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
IDS = {"ingest_single_events": "event_id", "ingest_bulk_events": "event_id",
       "open_sessions": "session_id", "open_alerts": "alert_id"}
PLANS = {"ingest_single_events": plans.ingest_single_events,
         "ingest_bulk_events": plans.ingest_bulk_events,
         "open_sessions": plans.open_sessions, "open_alerts": plans.open_alerts}


@pytest.mark.parametrize("name", sorted(PLANS))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_accepted_rows_match_sql(spark, sf_dir, odd_dir, duck, duck_odd, name, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    df = PLANS[name](spark, base)
    ids = [r[0] for r in df.select(IDS[name]).collect()]
    assert len(ids) == len(set(ids)) and all(UUID.match(i) for i in ids)
    assert_same(df.drop(IDS[name]), con, plans.oracle_statements()[name])


def _posts(spark, rows):
    names = EVENT_POSTS.fieldNames()
    base = {"route": "single", "received_at": datetime(2025, 3, 30, tzinfo=timezone.utc),
            "request_ip": "192.0.2.10", "request_agent": "agent/1", "event_type": "LOGIN",
            "status": "success"}
    return spark.createDataFrame(
        [tuple((base | {"batch_id": f"b{i}", "item_no": 0} | r).get(c) for c in names)
         for i, r in enumerate(rows)], EVENT_POSTS)


def test_single_event_rules(spark):
    # Posts made up for the test, several with deliberately malformed values.
    rows = [
        {},                                              # valid, all defaults
        {"event_type": ""},                              # empty type
        {"event_type": "   "},                           # blank passes
        {"event_type": None},
        {"status": "SUCCESS"}, {"status": None},
        {"client_ip": ""}, {"client_ip": "10.0.0.1 "}, {"client_ip": "999.1.1.1"},
        {"client_ip": "01.2.3.4"}, {"client_ip": "fe80::1%eth0"}, {"client_ip": "::1"},
        {"client_ip": "2001:db8::zz"}, {"client_ip": "::ffff:192.0.2.1"},
        {"duration_ms": "-5"}, {"duration_ms": "12.5"}, {"duration_ms": "0"},
        {"duration_ms": "1e3"}, {"duration_ms": "42"},
        {"metadata": "null"}, {"metadata": "{}"}, {"metadata": "[1]"}, {"metadata": "\"x\""},
        {"metadata": ""}, {"metadata": "{\"a\":{\"b\":1}}"},
        {"user_id": "", "user_agent": "", "client_ip": None},
    ]
    accepted, rejected = ingest.ingest_single_events(_posts(spark, rows))
    ok = {r.batch_id: r for r in accepted.collect()}
    bad = {r.batch_id: set(r.errors) for r in rejected.collect()}
    expect_ok = {0, 2, 10, 11, 13, 16, 18, 19, 20, 24, 25}
    assert set(ok) == {f"b{i}" for i in expect_ok}
    assert bad["b1"] == {"event_type_required"} and bad["b4"] == {"status_invalid"}
    assert bad["b6"] == {"client_ip_invalid"} and bad["b14"] == {"duration_ms_invalid"}
    assert bad["b21"] == {"metadata_not_object"} and bad["b23"] == {"metadata_not_object"}
    assert ok["b16"].duration_ms is None and ok["b18"].duration_ms == 42
    assert ok["b19"].metadata is None and ok["b20"].metadata == "{}"
    last = ok["b25"]
    assert last.user_id is None and last.user_agent == "agent/1" and last.client_ip == "192.0.2.10"
    assert ok["b0"].timestamp == ok["b0"].created_at


def test_bulk_calls_are_atomic(spark):
    def call(batch, n, **override):
        return [{"batch_id": batch, "item_no": i, "route": "bulk", **(override if i == n - 1 else {})}
                for i in range(n)]
    ok = call("ok", 3, timestamp="2025-03-01 10:00:00", duration_ms="-7")
    rows = (ok + ok                                          # redelivered copy
            + call("bad", 4, status="ok")
            + call("big", 1001)
            + call("max", 1000, timestamp="garbage", client_ip="", metadata="42"))
    names = EVENT_POSTS.fieldNames()
    base = {"received_at": datetime(2025, 3, 30, tzinfo=timezone.utc), "request_ip": "x",
            "event_type": "LOGIN", "status": "failure"}
    df = spark.createDataFrame([tuple((base | r).get(c) for c in names) for r in rows],
                               EVENT_POSTS)
    accepted, rejected = ingest.ingest_bulk_events(df)
    counts = {r.batch_id: r["count"] for r in accepted.groupBy("batch_id").count().collect()}
    assert counts == {"ok": 3, "max": 1000}
    reasons = {r.batch_id: r.reason for r in rejected.collect()}
    assert reasons == {"bad": "invalid_event", "big": "too_many_events"}
    last = accepted.where((F.col("batch_id") == "ok") & (F.col("item_no") == 2)).collect()[0]
    assert last.timestamp == datetime(2025, 3, 1, 10, 0) and last.duration_ms == -7
    odd = accepted.where((F.col("batch_id") == "max") & (F.col("item_no") == 999)).collect()[0]
    assert odd.timestamp is None and odd.client_ip is None and odd.metadata == "42"
    assert odd.user_agent is None


def test_ingest_job_is_idempotent(spark, sf_dir, scratch_dir):
    from authlens.sources import read_table
    from authlens.sources.store import TableStore
    store = TableStore(spark, scratch_dir + "/store")
    store.replace("auth_events", read_table(spark, sf_dir, "auth_events"))
    posts = read_table(spark, sf_dir, "event_posts")
    before = store.read("auth_events").count()
    first = plans.run_event_ingest(spark, posts, store)["appended"]
    expected = plans.ingest_single_events(spark, sf_dir).count() + \
        plans.ingest_bulk_events(spark, sf_dir).count()
    assert first == expected > 0
    stored = store.read("auth_events")
    assert stored.count() == before + first
    assert stored.select("id").distinct().count() == before + first
    assert stored.agg(F.max("id")).collect()[0][0] == before + first
    again = plans.run_event_ingest(spark, posts, store)["appended"]
    assert again == 0 and store.read("auth_events").count() == before + first
    q = store.read("event_post_quarantine")
    assert q.count() == q.select("batch_id", "item_no").distinct().count() > 0


def test_session_and_alert_jobs(spark, sf_dir, scratch_dir):
    from authlens.sources import read_table
    from authlens.sources.store import TableStore
    store = TableStore(spark, scratch_dir + "/store")
    store.replace("auth_sessions", read_table(spark, sf_dir, "auth_sessions"))
    store.replace("alerts", read_table(spark, sf_dir, "alerts"))
    n_s = plans.run_open_sessions(spark, read_table(spark, sf_dir, "session_posts"), store)
    n_a = plans.run_open_alerts(spark, read_table(spark, sf_dir, "alert_posts"), store)
    assert n_s["appended"] == plans.open_sessions(spark, sf_dir).count()
    assert n_a["appended"] == plans.open_alerts(spark, sf_dir).count()
    assert plans.run_open_alerts(spark, read_table(spark, sf_dir, "alert_posts"),
                                 store)["appended"] == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rule_counts_add_up(spark, sf_dir, odd_dir, duck, duck_odd, which):
    base, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    counts = {r.outcome: r.posts for r in plans.ingest_rule_counts(spark, base).collect()}
    accepted = con.execute(
        "SELECT count(*) FROM (" + plans.oracle_statements()["ingest_single_events"] + ")"
    ).fetchall()[0][0]
    assert counts["accepted"] == accepted
    posts = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM event_posts WHERE route = 'single')"
    ).fetchall()[0][0]
    rejected = ingest.ingest_single_events(
        spark.read.parquet(base + "/event_posts.parquet"))[1]
    assert rejected.count() == posts - accepted
    exploded = {r.outcome: r["count"] for r in rejected.select(
        F.explode("errors").alias("outcome")).groupBy("outcome").count().collect()}
    assert {k: v for k, v in counts.items() if k != "accepted"} == exploded
    assert set(exploded) <= set(ingest.single_event_rules())
