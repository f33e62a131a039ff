"""Upkeep jobs and policy replays: against SQL or plain Python, and run again."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from authlens.functions.timewin import look_back
from authlens.operators import access, lockouts, security
from authlens.operators import upkeep as repairs
from authlens.plans import TABLES_AS_OF, dashboard, exports, upkeep
from authlens.plans.sqltext import render, timestamp_columns, utc_naive
from authlens.schemas import API_ACCESS_LOGS, AUTH_EVENTS
from authlens.sources import read_table
from authlens.sources.days import DayTable
from authlens.sources.store import TableStore
from tests.compare import assert_same, sorted_rows

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", sorted(upkeep.oracle_statements()))
def test_matches_sql(spark, odd_dir, duck_odd, name):
    assert_same(getattr(upkeep, name)(spark, odd_dir), duck_odd, upkeep.oracle_statements()[name])


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_exported_range_reads_back(spark, odd_dir, duck_odd, fmt):
    sql = render(exports.EXPORT_EVENTS_RANGE_SQL, start=exports.RANGE_START, end=TABLES_AS_OF)
    assert_same(exports.export_events_range(spark, odd_dir, fmt=fmt), duck_odd, utc_naive(sql, timestamp_columns(AUTH_EVENTS)))


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_repeats_are_removed_once(spark, odd_dir, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store", tables=odd_dir)
    before = store.read("auth_events").count()
    # the same made-up event under three ids, stored in another order than numbered
    event = {"event_type": "BADGE", "status": "success", "timestamp": NOON, "realm": None, "user_id": "ida"}
    late = [event | {"id": 10**9 + n, "event_id": f"x{n}", "created_at": NOON + timedelta(minutes=m)} for n, m in enumerate((5, 2, 2))]
    store.append("auth_events", frame(spark, AUTH_EVENTS, late))
    assert store.read("auth_events").count() == before + 3
    upkeep.run_remove_repeated_events(store)
    once, gone = sorted_rows(store.read("auth_events")), store.read("auth_events_repeated")
    assert {r.id - 10**9: r.kept_id - 10**9 for r in gone.where("user_id = 'ida'").collect()} == {0: 1, 2: 1}
    assert len(once) + gone.count() == before + 3
    upkeep.run_remove_repeated_events(store)
    assert sorted_rows(store.read("auth_events")) == once and store.read("auth_events_repeated").count() == gone.count()


class Recorded(TableStore):
    """Keeps the plan of each write."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.plans = []

    def write(self, name, df, *args, **kwargs):
        self.plans.append(df._jdf.queryExecution().executedPlan().toString())
        super().write(name, df, *args, **kwargs)


def test_removing_repeats_shuffles_no_whole_events(spark, odd_dir, scratch_dir):
    store = Recorded(spark, f"{scratch_dir}/store", tables=odd_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the tables were large
    try:
        upkeep.run_remove_repeated_events(store)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(store.plans) == 2 and not [p for p in store.plans if "Exchange hashpartitioning" in p]


def test_removed_rows_are_read_from_their_ids_on(spark, scratch_dir):
    """Made-up events; what was stored before the first repeat needn't be read for the removed rows."""
    store = Recorded(spark, f"{scratch_dir}/store")
    event = {"timestamp": NOON, "created_at": NOON, "status": "success"}
    store.replace("auth_events", frame(spark, AUTH_EVENTS, [event | {"id": n, "user_id": f"u{n % 7}"} for n in range(10)]))
    upkeep.run_remove_repeated_events(store)
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in store.plans[-1]
    assert sorted((r.id, r.kept_id) for r in store.read("auth_events_repeated").collect()) == [(7, 0), (8, 1), (9, 2)]
    upkeep.run_remove_repeated_events(store)
    assert store.read("auth_events").count() == 7 and store.read("auth_events_repeated").count() == 3


def test_repeats_are_found_in_one_read(spark, odd_dir):
    plan = repairs.repeated_events(read_table(spark, odd_dir, "auth_events"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_odd_rows_among_repeats(spark):
    """Made-up events: ids stored twice, rows without an id, a time or a user, and no rows at all."""
    def found(*rows):
        events = frame(spark, AUTH_EVENTS, [dict(zip(("id", "created_at", "timestamp", "user_id"), row)) for row in rows])
        return sorted((r.id, r.kept_id) for r in repairs.repeated_events(events).collect())

    soon, late = NOON + timedelta(minutes=1), NOON + timedelta(minutes=2)
    assert found() == []
    assert found((1, NOON, NOON, "ann"), (1, NOON, NOON, "ann")) == []
    assert found((1, NOON, NOON, "ann"), (1, late, NOON, "ann"), (2, soon, NOON, "ann"), (2, soon, NOON, "ann")) == [(2, 1), (2, 1)]
    assert found((3, NOON, NOON, None), (4, None, NOON, None), (5, None, NOON, None), (6, NOON, NOON, "")) == [(3, 4), (5, 4)]
    assert found((7, NOON, None, "bo"), (8, soon, None, "bo")) == []
    assert found((None, NOON, NOON, "cy"), (9, soon, NOON, "cy")) == []
    assert found((9, NOON, NOON, "cy"), (None, soon, NOON, "cy"), (10, soon, NOON, "cy")) == [(10, 9)]


def test_idle_sessions_expire_once(spark, odd_dir, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store", tables=odd_dir)
    found = []
    for _ in range(2):
        upkeep.run_expire_idle_sessions(store, TABLES_AS_OF)
        found.append(sorted_rows(store.read("auth_sessions")))
    assert found[0] == found[1] and store.versions("auth_sessions") == [1, 2]


def test_alerts_are_raised_once(spark, odd_dir, duck_odd, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store", tables=odd_dir)
    alerts = store.read("alerts").count()
    first = upkeep.run_raise_security_alerts(store, TABLES_AS_OF)
    assert_same(first.select("subject_type", "subject", "failure_count"), duck_odd,
                render(upkeep.FAILING_SUBJECTS_SQL, start=TABLES_AS_OF - timedelta(days=1)))
    stored = store.read("alerts").where(F.col("source") == security.SOURCE)
    assert stored.select("id", "alert_id").distinct().count() == first.count() > 0
    assert upkeep.run_raise_security_alerts(store, TABLES_AS_OF + timedelta(hours=1)).isEmpty()
    assert store.read("alerts").count() == alerts + first.count()
    # once they are resolved, the same subjects are reported again
    store.replace("alerts", store.read("alerts").withColumn("status", F.lit("resolved")))
    assert upkeep.run_raise_security_alerts(store, TABLES_AS_OF + timedelta(minutes=1)).count() > 0


def plain_lockouts(events, attempts, pause):
    """Event after event in order of time and id."""
    found, counts, until = [], {}, {}
    for at, _, user, failed in sorted(events):
        if at >= until.get(user, at):
            counts[user] = counts.get(user, 0) + 1 if failed else 0
            if counts[user] == attempts:
                counts[user], until[user] = 0, at + pause
                found.append((user, at, until[user]))
    return sorted(found)


@pytest.mark.parametrize("attempts,pause,span", [(5, 15, 60), (3, 40, 7), (2, 3, 600)])
def test_lockouts(spark, attempts, pause, span):
    """Made-up users who fail often; one has a third of the events."""
    draw = random.Random(attempts)
    minute = timedelta(minutes=1)
    events = [(NOON + draw.randrange(900) * minute, n, draw.choice(["ann", "bo", "cy", "cy", "Cy "]), draw.random() < 0.8)
              for n in range(1500)]
    rows = [{"id": n, "timestamp": at, "user_id": user, "status": "failure" if failed else "success"} for at, n, user, failed in events]
    odd = [{"id": -1, "timestamp": None, "user_id": "ann", "status": "failure"}, {"id": -2, "timestamp": NOON, "status": "failure"},
           {"id": -3, "timestamp": NOON, "user_id": "bo", "status": "pending"}]
    df = lockouts.account_lockouts(frame(spark, AUTH_EVENTS, rows + odd).repartition(5), attempts, pause * minute, span * minute)
    want = plain_lockouts(events, attempts, pause * minute)
    assert sorted_rows(df) == [tuple(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in w) for w in want]
    assert len(want) > 20


def test_lockouts_across_batches(spark):
    """Made-up users; Python gets so few rows at a time that most rows of failures are cut."""
    draw = random.Random(1)
    minute = timedelta(minutes=1)
    events = [(NOON + draw.randrange(300) * minute, n, draw.choice(["ann", "bo"]), draw.random() < 0.8) for n in range(400)]
    rows = [{"id": n, "timestamp": at, "user_id": user, "status": "failure" if failed else "success"} for at, n, user, failed in events]
    most = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = [(r.user_id, r.locked_at) for r in lockouts.account_lockouts(frame(spark, AUTH_EVENTS, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)
    want = [(user, at.replace(tzinfo=None)) for user, at, _ in plain_lockouts(events, 5, 15 * minute)]
    assert sorted(found) == want and len(want) > 10


def test_odd_rows_among_lockouts(spark):
    """Made-up events: ids stored twice or missing, sign-ins at one time, an empty user name, and no rows at all."""
    def found(*rows):
        events = [{"id": n, "timestamp": NOON + timedelta(seconds=s), "user_id": user, "status": status} for n, s, user, status in rows]
        return [(r.user_id, (r.locked_at - NOON.replace(tzinfo=None)).seconds)
                for r in lockouts.account_lockouts(frame(spark, AUTH_EVENTS, events)).collect()]

    fail = lambda *at, user="", ids=7: [(ids, s, user, "failure") for s in at]
    assert found() == []
    assert found(*fail(0, 0, 1, 1, 2)) == [("", 2)]  # stored twice counts twice
    assert found(*fail(0, 1, 2, 3, user=None), *fail(4)) == []
    assert found(*fail(0, 1, 2, 3, 4, ids=None)) == [("", 4)]
    assert found(*fail(0, 1, 2, 3, 4), (7, 4, "", "success")) == []  # at one time and id, the success comes first
    assert found(*fail(0, 1, 2, 3, 4), (8, 4, "", "success")) == [("", 4)]
    assert found(*fail(0, 1, 2, 3), (None, 4, "", "success"), *fail(4)) == []


def test_lockouts_gather_no_lists(spark, odd_dir):
    """However many sign-ins an account has in a span, no row holds them all."""
    plan = upkeep.account_lockouts(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_endpoint_patterns(spark):
    paths = {"/api/alerts/17/resolve?x=1": "/api/alerts/:id/resolve", "/a/1/2/": "/a/:id/:id/", "/v2/x9/9": "/v2/x9/:id",
             "/9\n": "/9\n", "12/3": "12/:id", "?a=/1": ""}
    rows = frame(spark, API_ACCESS_LOGS, [{"endpoint": p} for p in paths])
    found = rows.select("endpoint", access.endpoint_pattern("endpoint").alias("to")).collect()
    assert {r.endpoint: r.to for r in found} == paths


def test_days_are_replaced_one_by_one(spark, scratch_dir):
    def table(values):
        return frame(spark, AUTH_EVENTS, [{"id": n, "timestamp": t, "realm": r} for n, (t, r) in enumerate(values)])

    days = DayTable(spark, f"{scratch_dir}/events", AUTH_EVENTS, "timestamp")
    assert days.read().isEmpty() and days.drop_before(NOON) == []
    hour = timedelta(hours=1)
    values = [(NOON + 12 * k * hour, "r") for k in range(6)] + [(None, "r"), (None, "r"), (datetime(1970, 1, 1, tzinfo=timezone.utc), "")]
    assert len(days.save(table(values))) == 6
    assert sorted_rows(days.read().drop("timestamp_day")) == sorted_rows(table(values))
    files = set(days.read().inputFiles())
    assert days.save(table(values).repartition(4)) == [] and set(days.read().inputFiles()) == files
    values[1] = (values[1][0], "changed")  # midnight of the 11th
    assert days.save(table(values)) == [date(2025, 3, 11)]
    assert sorted_rows(days.read().drop("timestamp_day")) == sorted_rows(table(values))
    assert len(files - set(days.read().inputFiles())) == len(days.read(NOON + 12 * hour, NOON + 24 * hour).inputFiles())
    assert [r.id for r in days.read(NOON, NOON + 12 * hour).orderBy("id").collect()] == [0, 1]
    # whole days go unread; of the 11th, the rows from noon on stay
    assert days.drop_before(NOON + 24 * hour) == [date(1970, 1, 1), date(2025, 3, 10), date(2025, 3, 11)]
    assert sorted(r.id for r in days.read().collect()) == [2, 3, 4, 5, 6, 7]
    assert days.drop_before(NOON + 24 * hour) == []


def test_reports_see_what_jobs_stored(spark, odd_dir, scratch_dir):
    upkeep.store_by_day(spark, odd_dir, f"{scratch_dir}/days")
    store = TableStore(spark, f"{scratch_dir}/store")
    for name in ("auth_events", "auth_sessions", "alerts", "api_access_logs"):
        store.replace(name, read_table(spark, odd_dir, name))
    for report in (dashboard.dashboard_overview, dashboard.top_users):
        want = sorted_rows(report(spark, odd_dir))
        assert sorted_rows(report(spark, store.root)) == sorted_rows(report(spark, f"{scratch_dir}/days")) == want
    with pytest.raises(AnalysisException):
        read_table(spark, f"{scratch_dir}/days", "event_posts")
    # a report on the last day reads that day's files only
    recent = look_back(read_table(spark, f"{scratch_dir}/days", "auth_events"), "timestamp", TABLES_AS_OF, timedelta(days=1))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timestamp_day" in plan
