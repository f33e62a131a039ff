"""Listing, lookup and export-row plans against their SQL statements, plus the
paging rules on small frames built here."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from authlens.operators import listing
from authlens.plans import listings
from tests.compare import assert_same

PLANS = {
    "list_events_page": (listings.list_events_page, True),
    "page_info_events": (listings.page_info_events, False),
    "page_info_sessions": (listings.page_info_sessions, False),
    "page_info_alerts": (listings.page_info_alerts, False),
    "list_events_after": (listings.list_events_after, True),
    "list_sessions_page": (listings.list_sessions_page, True),
    "list_alerts_page": (listings.list_alerts_page, True),
    "lookup_event": (listings.lookup_event, False),
    "lookup_session": (listings.lookup_session, False),
    "lookup_alert": (listings.lookup_alert, False),
    "active_sessions": (listings.active_sessions, True),
    "active_alerts": (listings.active_alerts, True),
    "dashboard_top_alerts": (listings.dashboard_top_alerts, True),
    "session_durations": (listings.session_durations, False),
    "event_display_users": (listings.event_display_users, False),
    "export_events_json": (listings.export_events_rows, True),
    "export_sessions_json": (listings.export_sessions_rows, True),
    "export_alerts_json": (listings.export_alerts_rows, True),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql(spark, sf_dir, duck, name):
    plan, ordered = PLANS[name]
    assert_same(plan(spark, sf_dir), duck, listings.oracle_statements()[name], ordered=ordered)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    plan, ordered = PLANS[name]
    assert_same(plan(spark, odd_dir), duck_odd, listings.oracle_statements()[name],
                ordered=ordered)


def _events(spark, rows):
    from authlens.schemas import AUTH_EVENTS
    full = [dict.fromkeys(AUTH_EVENTS.fieldNames()) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in AUTH_EVENTS.fieldNames()) for r in full],
                                 AUTH_EVENTS)


def T(h, m=0):
    return datetime(2025, 3, 30, h, m, tzinfo=timezone.utc)


def test_paging_orders_nulls_last_and_breaks_ties_by_id(spark):
    # Events made up for the test.
    rows = [{"id": i, "event_id": f"e{i}", "event_type": "LOGIN", "status": "failure",
             "timestamp": None if i == 3 else T(10 if i < 5 else 11), "created_at": T(12)}
            for i in range(1, 8)]
    ev = _events(spark, rows)
    first = [r.id for r in listing.list_events(ev, status="failure", page=1, limit=3).collect()]
    second = [r.id for r in listing.list_events(ev, status="failure", page=2, limit=3).collect()]
    third = [r.id for r in listing.list_events(ev, status="failure", page=3, limit=3).collect()]
    assert first == [7, 6, 5] and second == [4, 2, 1] and third == [3]
    assert listing.list_events(ev, page=9, limit=3).count() == 0
    info = listing.page_info(ev, status="failure", limit=3).collect()[0]
    assert (info.total, info.pages, info.page, info.limit) == (7, 3, 1, 3)
    empty = listing.page_info(ev, status="success", limit=3).collect()[0]
    assert (empty.total, empty.pages) == (0, 0)
    after = [r.id for r in listing.list_events_after(ev, T(11), 6, limit=3).collect()]
    assert after == [5, 4, 2]


@pytest.mark.parametrize("page,limit", [(0, 20), (1, 0), (1, 101), (-1, 5)])
def test_out_of_range_paging_is_an_error(spark, page, limit):
    ev = _events(spark, [])
    with pytest.raises(ValueError):
        listing.list_events(ev, page=page, limit=limit)


def test_export_limit_rule(spark):
    ev = _events(spark, [])
    with pytest.raises(ValueError):
        listing.export_rows(ev, "timestamp", T(0), T(1), limit=10_001)


def test_duration_labels(spark):
    from pyspark.sql import functions as F
    from authlens.functions.display import duration_label
    cases = {-5: "-5s", 0: "0s", 59: "59s", 60: "1m", 3599: "59m", 3600: "1h 0m",
             3661: "1h 1m", 86399: "23h 59m", 86400: "1d 0h", 90061: "1d 1h", 10 ** 7: "115d 17h"}
    df = spark.createDataFrame([(k,) for k in cases], "d bigint")
    got = {r.d: r.l for r in df.select("d", duration_label(F.col("d")).alias("l")).collect()}
    assert got == cases
