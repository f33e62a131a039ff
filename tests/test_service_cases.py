"""Scenarios as small frames built here: a morning of sign-ins, listing and
lookup, single and bulk posts, session and alert requests and commands.  Identifiers and names are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from authlens.operators import ingest, lifecycle, listing, metrics
from authlens.schemas import ALERT_ACTIONS, ALERT_POSTS, ALERTS, AUTH_EVENTS, AUTH_SESSIONS
from authlens.schemas import EVENT_POSTS, SESSION_ENDS, SESSION_POSTS

NOW = datetime(2025, 3, 31, tzinfo=timezone.utc)


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


@pytest.fixture()
def morning(spark):
    """Sign-ins of one morning at two made-up sites: a shared kiosk that keeps
    failing, one clean user, an expired badge and an old event."""
    minutes = {"kiosk": (3, 9, 21, 48, 95), "vera": (30, 400), "badge": (700,), "old": (60 * 30,)}
    failed = {3, 9, 48, 700}
    rows = [{"id": 100 + m, "event_id": f"{who}@{m}", "event_type": "BADGE" if who == "badge" else "LOGIN",
             "status": "pending" if m == 95 else "failure" if m in failed else "success",
             "user_id": who, "username": who.title(), "application": "payroll" if who == "vera" else "door",
             "realm": None if who == "badge" else "north", "timestamp": NOW - timedelta(minutes=m), "created_at": NOW}
            for who, times in minutes.items() for m in times]
    return frame(spark, AUTH_EVENTS, rows)


def test_overview_of_a_morning(morning):
    row = metrics.overview_auth(morning, NOW).collect()[0]
    assert (row.auth_total, row.auth_success, row.auth_failure, row.success_rate) == (8, 3, 4, 37.5)


def test_breakdowns_of_a_morning(morning):
    apps = {r.application: r.total_events for r in metrics.metrics_by_application(morning, NOW).collect()}
    realms = {r.realm: r.total_events for r in metrics.metrics_by_realm(morning, NOW).collect()}
    users = [(r.user_id, r.total_events) for r in metrics.top_users(morning, NOW, limit=2).collect()]
    assert apps == {"door": 6, "payroll": 2}
    assert realms == {"north": 7, None: 1}
    assert users == [("kiosk", 5), ("vera", 2)]
    with pytest.raises(ValueError):
        metrics.top_users(morning, NOW, limit=51)


@pytest.mark.parametrize("period,total", [("hour", 5), ("day", 8), ("week", 9), ("month", 9)])
def test_every_trend_period(morning, period, total):
    rows = metrics.auth_trends(morning, NOW, period).collect()
    assert sum(r.total for r in rows) == total
    assert all(r.total >= r.success + r.failure for r in rows)


def test_trend_period_rule(morning):
    with pytest.raises(ValueError):
        metrics.auth_trends(morning, NOW, "year")


def test_listing_a_morning(morning):
    ids = lambda **how: [r.id - 100 for r in listing.list_events(morning, **how).collect()]
    assert ids(limit=3) == [3, 9, 21] and ids(limit=3, page=3) == [400, 700, 1800]
    assert ids(event_type="BADGE") == [700]
    assert ids(user_id="kiosk", status="failure") == [3, 9, 48]
    assert ids(start=NOW - timedelta(minutes=48), end=NOW - timedelta(minutes=21)) == [21, 30, 48]
    assert listing.lookup(morning, 130).collect()[0].event_id == "vera@30"
    assert listing.lookup(morning, 130_000).isEmpty()


def test_single_and_bulk_posts(spark):
    single = {"route": "single", "received_at": NOW, "request_ip": "198.51.100.7", "request_agent": "gate/2", "item_no": 0}
    posts = frame(spark, EVENT_POSTS, [
        single | {"batch_id": "good", "event_type": "BADGE", "status": "pending", "realm": "north"},
        single | {"batch_id": "no status", "event_type": "BADGE"},
        # line breaks behind an address, a number and an object are made up for the test
        single | {"batch_id": "address", "event_type": "BADGE", "status": "pending", "client_ip": "1.2.3.4\n"},
        single | {"batch_id": "metadata", "event_type": "BADGE", "status": "pending", "metadata": '{"a":1}]}'},
    ] + [single | {"route": "bulk", "batch_id": "call", "item_no": i, "event_type": "BADGE", "status": "success",
                   "duration_ms": d} for i, d in enumerate(["12", "12\n"])])
    accepted, rejected = ingest.ingest_single_events(posts)
    one, = accepted.collect()
    assert (one.batch_id, one.client_ip, one.user_agent, one.realm) == ("good", "198.51.100.7", "gate/2", "north")
    assert {r.batch_id for r in rejected.collect()} == {"no status", "address", "metadata"}
    bulk, refused = ingest.ingest_bulk_events(posts)
    assert {r.item_no: r.duration_ms for r in bulk.collect()} == {0: 12, 1: None}
    assert refused.count() == 0 and bulk.where(F.col("client_ip").isNotNull()).count() == 0


def test_non_atomic_bulk_keeps_valid_rows(spark):
    base = {"route": "bulk", "received_at": NOW, "request_ip": "x", "batch_id": "b"}
    posts = frame(spark, EVENT_POSTS, [
        base | {"item_no": 0, "event_type": "LOGIN", "status": "success"},
        base | {"item_no": 1, "event_type": "", "status": "success"},
        base | {"item_no": 2, "event_type": "LOGIN", "status": "SUCCESS"}])
    atomic_ok, atomic_bad = ingest.ingest_bulk_events(posts)
    assert atomic_ok.count() == 0 and atomic_bad.collect()[0].reason == "invalid_event"
    ok, bad = ingest.ingest_bulk_events(posts, atomic=False)
    assert [r.item_no for r in ok.collect()] == [0]
    assert {r.item_no: r.errors for r in bad.collect()} == {
        1: ["event_type_required"], 2: ["status_invalid"]}


def test_a_locker_room_opens_and_closes_sessions(spark):
    """Sessions of made-up lockers: one request lacks its user; one locker is open."""
    asked = [{"request_id": f"locker {n}", "received_at": NOW - timedelta(seconds=n), "request_ip": f"203.0.113.{n}",
              "user_id": who, "metadata": "null"} for n, who in enumerate(["ines", None, "otto"])]
    opened, refused = ingest.open_sessions(frame(spark, SESSION_POSTS, asked))
    assert {r.user_id: (r.client_ip, r.status, r.metadata, r.ended_at) for r in opened.collect()} == {
        "ines": ("203.0.113.0", "active", None, None), "otto": ("203.0.113.2", "active", None, None)}
    assert [(r.request_id, r.errors) for r in refused.collect()] == [("locker 1", ["user_id_required"])]
    lockers = frame(spark, AUTH_SESSIONS, [
        {"id": n, "session_id": f"locker {n}", "status": state, "started_at": NOW - timedelta(days=n)}
        for n, state in ((4, "active"), (5, "ended"))])
    keys = frame(spark, SESSION_ENDS, [{"cmd_id": f"key {n}", "cmd_ts": NOW, "session_row_id": n} for n in (4, 5, 6)])
    after, refused = lifecycle.end_sessions(lockers, keys)
    assert {r.id: (r.status, r.ended_at is None) for r in after.collect()} == {4: ("ended", False), 5: ("ended", True)}
    assert {r.cmd_id: r.reason for r in refused.collect()} == {"key 5": "not_active", "key 6": "unknown_id"}


def test_alarms_of_a_greenhouse(spark):
    """Alerts of a made-up greenhouse, raised by request and then worked off."""
    asked = {"too dry": ("info", "Bed 7"), "too loud": ("deafening", "Pump"), "nameless": ("info", ""),
             "wordy": ("critical", "drip " * 52)}
    posts = [{"request_id": kind, "alert_type": kind, "severity": how, "title": title, "received_at": NOW}
             for kind, (how, title) in asked.items()]
    opened, refused = ingest.open_alerts(frame(spark, ALERT_POSTS, posts))
    assert [(r.alert_type, r.status) for r in opened.collect()] == [("too dry", "active")]
    assert {r.request_id: r.errors for r in refused.collect()} == {
        "too loud": ["severity_invalid"], "nameless": ["title_required"], "wordy": ["title_too_long"]}
    beds = frame(spark, ALERTS, [
        {"id": bed, "alert_id": f"bed {bed}", "severity": how, "status": "active", "triggered_at": NOW - timedelta(hours=bed)}
        for bed, how in ((11, "info"), (12, "critical"), (13, "info"))])
    assert [r.id for r in listing.active_alerts(beds).collect()] == [12, 11, 13]
    assert {r.severity: r["count"] for r in metrics.alert_severity_summary(beds).collect()} == {"info": 2, "critical": 1}
    done = [("gate", 11, "resolve", "mo"), ("hose", 12, "acknowledge", "li"), ("rain", 13, "resolve", None)]
    after, refused = lifecycle.apply_alert_actions(beds, frame(spark, ALERT_ACTIONS, [
        {"cmd_id": c, "cmd_ts": NOW, "alert_row_id": bed, "action": what, "actor": who} for c, bed, what, who in done]))
    assert {r.id: (r.status, r.acknowledged_by, r.resolved_by) for r in after.collect()} == {
        11: ("resolved", None, "mo"), 12: ("acknowledged", "li", None), 13: ("active", None, None)}
    assert [(r.cmd_id, r.reason) for r in refused.collect()] == [("rain", "actor_required")]


def test_page_counts_for_sessions_and_alerts(spark):
    sessions = frame(spark, AUTH_SESSIONS, [
        {"id": i, "session_id": f"s{i}", "user_id": "u", "status": "active" if i % 2 else "ended",
         "started_at": NOW, "last_activity": NOW} for i in range(7)])
    info = listing.session_page_info(sessions, status="active", limit=2).collect()[0]
    assert (info.total, info.pages) == (3, 2)
    alerts = frame(spark, ALERTS, [])
    info = listing.alert_page_info(alerts, limit=5).collect()[0]
    assert (info.total, info.pages) == (0, 0)


def test_null_and_unknown_groups(spark):
    # Events made up for the test: NULL versus the literal 'Unknown' / 'UNKNOWN'.
    apps = [None, None, "Unknown", "portal", "Portal", "portal ", None]
    rows = [{"id": i + 1, "event_id": f"e{i}", "event_type": "LOGIN", "status": "failure",
             "application": a, "realm": a, "error_code": None if a is None else "UNKNOWN",
             "timestamp": NOW - timedelta(minutes=i), "created_at": NOW}
            for i, a in enumerate(apps)]
    ev = frame(spark, AUTH_EVENTS, rows)
    by_app = [(r.application, r.application_label, r.total_events)
              for r in metrics.metrics_by_application(ev, NOW).collect()]
    assert by_app == [(None, "Unknown", 3), ("Portal", "Portal", 1), ("Unknown", "Unknown", 1),
                      ("portal", "portal", 1), ("portal ", "portal ", 1)]
    from authlens.operators import reports
    merged = {r.application: r.total for r in
              reports.auth_report(ev, NOW - timedelta(days=1), NOW, "application").collect()}
    assert merged == {"Unknown": 4, "Portal": 1, "portal": 1, "portal ": 1}
    codes = [(r.error_code, r.error_code_label, r["count"])
             for r in metrics.failures_by_error_code(ev, NOW).collect()]
    assert codes == [("UNKNOWN", "UNKNOWN", 4), (None, "UNKNOWN", 3)]


def test_latest_username_ties_go_to_larger_id(spark):
    # Events made up for the test: two events of one user at the same instant.
    rows = [{"id": 7, "event_id": "a", "event_type": "LOGIN", "status": "failure",
             "user_id": "u1", "username": "older.name", "timestamp": NOW, "created_at": NOW},
            {"id": 9, "event_id": "b", "event_type": "LOGIN", "status": "failure",
             "user_id": "u1", "username": "NEW.NAME", "timestamp": NOW, "created_at": NOW},
            {"id": 3, "event_id": "c", "event_type": "LOGIN", "status": "failure",
             "user_id": "u1", "username": "first", "timestamp": NOW - timedelta(minutes=5),
             "created_at": NOW}]
    ev = frame(spark, AUTH_EVENTS, rows)
    assert metrics.top_users(ev, NOW).collect()[0].username == "NEW.NAME"
    from authlens.operators import reports
    user = reports.security_users(ev, NOW, "day").collect()[0]
    assert (user.username, user.failure_count, user.unique_ips) == ("NEW.NAME", 3, 0)


def test_empty_windows(spark):
    ev = frame(spark, AUTH_EVENTS, [])
    row = metrics.overview_auth(ev, NOW).collect()[0]
    assert (row.auth_total, row.auth_success, row.auth_failure, row.success_rate) == (
        0, None, None, 100.0)
    from authlens.operators import reports
    s = reports.summary_auth(ev, NOW, "day").collect()[0]
    assert (s.total_events, s.successful, s.unique_users, s.avg_duration_ms, s.success_rate) == (
        0, None, 0, None, 100.0)
    assert metrics.auth_trends(ev, NOW, "day").count() == 0
    sessions = frame(spark, AUTH_SESSIONS, [])
    st = metrics.session_stats(sessions, NOW).collect()[0]
    assert (st.active_sessions, st.average_duration_seconds, st.sessions_last_24h) == (0, 0, 0)


@pytest.mark.parametrize("success,total,rate", [(1, 160, 0.63), (1, 32, 3.13), (2, 3, 66.67),
                                                (0, 5, 0.0), (7, 7, 100.0)])
def test_success_rate_rounds_half_up(spark, success, total, rate):
    rows = [{"id": i, "event_id": f"e{i}", "event_type": "LOGIN",
             "status": "success" if i < success else "pending",
             "timestamp": NOW, "created_at": NOW} for i in range(total)]
    row = metrics.overview_auth(frame(spark, AUTH_EVENTS, rows), NOW).collect()[0]
    assert row.success_rate == rate


def test_ties_at_the_limit_break_by_key(spark):
    # Twelve made-up users with the same number of events.
    rows = [{"id": n * 10 + k, "event_id": f"e{n}-{k}", "event_type": "LOGIN",
             "status": "failure", "user_id": f"user-{n:02d}", "client_ip": f"192.0.2.{n}",
             "timestamp": NOW, "created_at": NOW} for n in range(12) for k in range(5)]
    ev = frame(spark, AUTH_EVENTS, rows)
    users = [r.user_id for r in metrics.top_users(ev, NOW).collect()]
    assert users == [f"user-{n:02d}" for n in range(10)]
    ips = [r.client_ip for r in metrics.suspicious_ips(ev, NOW).collect()]
    assert ips == sorted(f"192.0.2.{n}" for n in range(12))[:10]


def test_title_length_counts_code_points(spark):
    # Titles made up for the test: 255 and 256 characters outside the BMP.
    emoji = "\U0001F510"
    req = frame(spark, ALERT_POSTS, [
        {"request_id": "ok", "received_at": NOW, "alert_type": "X", "severity": "info",
         "title": emoji * 255},
        {"request_id": "long", "received_at": NOW, "alert_type": "X", "severity": "info",
         "title": emoji * 256}])
    opened, rejected = ingest.open_alerts(req)
    assert [r.request_id for r in opened.collect()] == ["ok"]
    assert [r.errors for r in rejected.collect()] == [["title_too_long"]]
