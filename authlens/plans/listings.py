"""Listing, lookup and export-row plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.functions.timewin import default_range, instant
from authlens.operators import listing
from authlens.plans import TABLES_AS_OF
from authlens.plans.sqltext import render, timestamp_columns, utc_naive
from authlens.schemas import TABLES, TIME_COLUMN
from authlens.sources import read_table


def _stored(df: DataFrame, table: str) -> DataFrame:
    """The table's own columns (tables laid out by day carry a date column too)."""
    return df.select(*TABLES[table].fieldNames())


def list_events_page(spark: SparkSession, base_dir: str, status="failure", event_type=None,
                     user_id=None, start=None, end=None, page: int = 2,
                     limit: int = 20) -> DataFrame:
    """A page of events (here: the second page of failures)."""
    return _stored(listing.list_events(read_table(spark, base_dir, "auth_events"), status,
                                       event_type, user_id, start, end, page, limit),
                   "auth_events")


LIST_EVENTS_PAGE_SQL = """
SELECT * FROM auth_events WHERE status = {status}
ORDER BY "timestamp" DESC NULLS LAST, id DESC LIMIT {limit} OFFSET {offset}
"""


def page_info_events(spark: SparkSession, base_dir: str, status="failure", event_type=None,
                     user_id=None, start=None, end=None, page: int = 1,
                     limit: int = 20) -> DataFrame:
    """Total and page count of an event filter (here: failures, 20 per page)."""
    return listing.page_info(read_table(spark, base_dir, "auth_events"), status, event_type,
                             user_id, start, end, page, limit)


PAGE_INFO_EVENTS_SQL = """
SELECT count(*) AS total, CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages,
       CAST({page} AS INTEGER) AS page, CAST({limit} AS INTEGER) AS "limit"
FROM auth_events WHERE status = {status}
"""

# Cursor of the deep-paging plan: mid-month, after every id of that instant.
CURSOR_TS = datetime(2025, 3, 15, 12, 0, 0, tzinfo=TABLES_AS_OF.tzinfo)
CURSOR_ID = 9223372036854775807


def list_events_after(spark: SparkSession, base_dir: str, cursor_ts=CURSOR_TS,
                      cursor_id: int = CURSOR_ID, limit: int = 100) -> DataFrame:
    """The page of events after a (timestamp, id) cursor."""
    return _stored(listing.list_events_after(read_table(spark, base_dir, "auth_events"),
                                             cursor_ts, cursor_id, limit), "auth_events")


LIST_EVENTS_AFTER_SQL = """
SELECT * FROM auth_events
WHERE "timestamp" < {cursor_ts} OR ("timestamp" = {cursor_ts} AND id < {cursor_id})
ORDER BY "timestamp" DESC, id DESC LIMIT {limit}
"""


def list_sessions_page(spark: SparkSession, base_dir: str, status="ended", user_id=None,
                       start=None, end=None, page: int = 1, limit: int = 50) -> DataFrame:
    """A page of sessions (here: the first 50 ended ones)."""
    return _stored(listing.list_sessions(read_table(spark, base_dir, "auth_sessions"), status,
                                         user_id, start, end, page, limit), "auth_sessions")


LIST_SESSIONS_PAGE_SQL = """
SELECT * FROM auth_sessions WHERE status = {status}
ORDER BY started_at DESC, id DESC LIMIT {limit} OFFSET {offset}
"""


def list_alerts_page(spark: SparkSession, base_dir: str, status="active", severity=None,
                     alert_type=None, page: int = 1, limit: int = 100) -> DataFrame:
    """A page of alerts (here: the first 100 active ones)."""
    return _stored(listing.list_alerts(read_table(spark, base_dir, "alerts"), status, severity,
                                       alert_type, page, limit), "alerts")


SEVERITY_RANK_SQL = ("CASE severity WHEN 'critical' THEN 1 WHEN 'warning' THEN 2 "
                     "ELSE 3 END")
LIST_ALERTS_PAGE_SQL = """
SELECT * FROM alerts WHERE status = {status}
ORDER BY """ + SEVERITY_RANK_SQL + """, triggered_at DESC, id DESC LIMIT {limit} OFFSET {offset}
"""


def page_info_sessions(spark: SparkSession, base_dir: str, status="ended", user_id=None,
                       start=None, end=None, page: int = 1, limit: int = 50) -> DataFrame:
    """Total and page count of a session filter (here: ended sessions, 50 per page)."""
    return listing.session_page_info(read_table(spark, base_dir, "auth_sessions"), status,
                                     user_id, start, end, page, limit)


PAGE_INFO_SESSIONS_SQL = """
SELECT count(*) AS total, CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages,
       CAST({page} AS INTEGER) AS page, CAST({limit} AS INTEGER) AS "limit"
FROM auth_sessions WHERE status = {status}
"""


def page_info_alerts(spark: SparkSession, base_dir: str, status="active", severity=None,
                     alert_type=None, page: int = 1, limit: int = 100) -> DataFrame:
    """Total and page count of an alert filter (here: active alerts, 100 per page)."""
    return listing.alert_page_info(read_table(spark, base_dir, "alerts"), status, severity,
                                   alert_type, page, limit)


PAGE_INFO_ALERTS_SQL = """
SELECT count(*) AS total, CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages,
       CAST({page} AS INTEGER) AS page, CAST({limit} AS INTEGER) AS "limit"
FROM alerts WHERE status = {status}
"""


def list_sessions_after(spark: SparkSession, base_dir: str, cursor_ts=CURSOR_TS, cursor_id: int = CURSOR_ID,
                        limit: int = 100, status=None, user_id=None, start=None, end=None) -> DataFrame:
    """The page of sessions after a (started_at, id) cursor."""
    return _stored(listing.list_sessions_after(read_table(spark, base_dir, "auth_sessions"), cursor_ts, cursor_id, limit,
                                               status, user_id, start, end), "auth_sessions")


LIST_SESSIONS_AFTER_SQL = """
SELECT * FROM auth_sessions
WHERE started_at < {cursor_ts} OR (started_at = {cursor_ts} AND id < {cursor_id})
ORDER BY started_at DESC, id DESC LIMIT {limit}
"""


def list_alerts_after(spark: SparkSession, base_dir: str, cursor_severity: str = "warning", cursor_ts=CURSOR_TS,
                      cursor_id: int = CURSOR_ID, limit: int = 100, status=None, severity=None,
                      alert_type=None) -> DataFrame:
    """The page of alerts after a (severity, triggered_at, id) cursor."""
    return _stored(listing.list_alerts_after(read_table(spark, base_dir, "alerts"), cursor_severity, cursor_ts, cursor_id,
                                             limit, status, severity, alert_type), "alerts")


LIST_ALERTS_AFTER_SQL = """
SELECT * FROM alerts WHERE """ + SEVERITY_RANK_SQL + """ > 2 OR (severity = 'warning'
  AND (triggered_at < {cursor_ts} OR (triggered_at = {cursor_ts} AND id < {cursor_id})))
ORDER BY """ + SEVERITY_RANK_SQL + """, triggered_at DESC, id DESC LIMIT {limit}
"""


def _lookup_smallest(spark, base_dir, name):
    table = read_table(spark, base_dir, name)
    return _stored(listing.lookup(table, listing.smallest_id(table)), name)


def lookup_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event with the smallest row id."""
    return _lookup_smallest(spark, base_dir, "auth_events")


def lookup_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session with the smallest row id."""
    return _lookup_smallest(spark, base_dir, "auth_sessions")


def lookup_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert with the smallest row id."""
    return _lookup_smallest(spark, base_dir, "alerts")


LOOKUP_SMALLEST_SQL = "SELECT * FROM {table} WHERE id = (SELECT min(id) FROM {table})"


def active_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All active sessions, latest activity first."""
    return _stored(listing.active_sessions(read_table(spark, base_dir, "auth_sessions")),
                   "auth_sessions")


ACTIVE_SESSIONS_SQL = """
SELECT * FROM auth_sessions WHERE status = 'active' ORDER BY last_activity DESC, id DESC
"""


def active_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All active alerts, most severe and newest first."""
    return _stored(listing.active_alerts(read_table(spark, base_dir, "alerts")), "alerts")


ACTIVE_ALERTS_SQL = ("SELECT * FROM alerts WHERE status = 'active' ORDER BY "
                     + SEVERITY_RANK_SQL + ", triggered_at DESC, id DESC")


def dashboard_top_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five alerts on the dashboard."""
    return _stored(listing.dashboard_top_alerts(read_table(spark, base_dir, "alerts")), "alerts")


def session_durations(spark: SparkSession, base_dir: str,
                      as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Every session's length and label."""
    return listing.session_durations(read_table(spark, base_dir, "auth_sessions"),
                                     instant(as_of))


SESSION_DURATIONS_SQL = """
WITH d AS (
  SELECT id, session_id,
         CAST(floor((epoch_us(coalesce(ended_at, {as_of})) - epoch_us(started_at)) / 1e6)
              AS BIGINT) AS s
  FROM auth_sessions)
SELECT id, session_id, s AS duration_seconds,
       CASE WHEN s < 60 THEN s || 's'
            WHEN s < 3600 THEN (s // 60) || 'm'
            WHEN s < 86400 THEN (s // 3600) || 'h ' || ((s % 3600) // 60) || 'm'
            ELSE (s // 86400) || 'd ' || ((s % 86400) // 3600) || 'h' END AS duration_label
FROM d
"""


def event_display_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name shown for every event."""
    return listing.event_display_users(read_table(spark, base_dir, "auth_events"))


EVENT_DISPLAY_USERS_SQL = """
SELECT id, coalesce(nullif(username, ''), nullif(user_id, ''), '-') AS display_user
FROM auth_events
"""


def export_rows(spark: SparkSession, base_dir: str, table: str, start=None, end=None,
                limit: int = 1000, as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Rows of ``table`` an export writes: [start, end] by the table's time
    column (default the 24 hours up to as_of), newest first, ``limit`` rows."""
    lo, hi = default_range(as_of, start, end)
    return _stored(listing.export_rows(read_table(spark, base_dir, table), TIME_COLUMN[table],
                                       lo, hi, limit), table)


def export_events_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the last 24 hours as exported."""
    return export_rows(spark, base_dir, "auth_events")


def export_sessions_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions started in the last 24 hours as exported."""
    return export_rows(spark, base_dir, "auth_sessions")


def export_alerts_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts raised in the last 24 hours as exported."""
    return export_rows(spark, base_dir, "alerts")


EXPORT_ROWS_SQL = """
SELECT * FROM {table} WHERE {time_col} BETWEEN {start} AND {end}
ORDER BY {time_col} DESC, id DESC LIMIT {limit}
"""


def oracle_statements(as_of: datetime = TABLES_AS_OF) -> dict[str, str]:
    """The SQL statements above rendered for the plans' default parameters."""
    as_of = instant(as_of)
    lo, hi = default_range(as_of)
    out = {
        "list_events_page": render(LIST_EVENTS_PAGE_SQL, status="failure", limit=20, offset=20),
        "page_info_events": render(PAGE_INFO_EVENTS_SQL, status="failure", limit=20, page=1),
        "page_info_sessions": render(PAGE_INFO_SESSIONS_SQL, status="ended", limit=50, page=1),
        "page_info_alerts": render(PAGE_INFO_ALERTS_SQL, status="active", limit=100, page=1),
        "list_events_after": render(LIST_EVENTS_AFTER_SQL, cursor_ts=CURSOR_TS,
                                    cursor_id=CURSOR_ID, limit=100),
        "list_sessions_after": render(LIST_SESSIONS_AFTER_SQL, cursor_ts=CURSOR_TS,
                                      cursor_id=CURSOR_ID, limit=100),
        "list_alerts_after": render(LIST_ALERTS_AFTER_SQL, cursor_ts=CURSOR_TS,
                                    cursor_id=CURSOR_ID, limit=100),
        "list_sessions_page": render(LIST_SESSIONS_PAGE_SQL, status="ended", limit=50, offset=0),
        "list_alerts_page": render(LIST_ALERTS_PAGE_SQL, status="active", limit=100, offset=0),
        "active_sessions": ACTIVE_SESSIONS_SQL,
        "active_alerts": ACTIVE_ALERTS_SQL,
        "dashboard_top_alerts": ACTIVE_ALERTS_SQL + " LIMIT 5",
        "session_durations": render(SESSION_DURATIONS_SQL, as_of=as_of),
        "event_display_users": EVENT_DISPLAY_USERS_SQL,
    }
    for name, table in (("event", "auth_events"), ("session", "auth_sessions"),
                        ("alert", "alerts")):
        out[f"lookup_{name}"] = LOOKUP_SMALLEST_SQL.format(table=table)
    for name, table in (("events", "auth_events"), ("sessions", "auth_sessions"),
                        ("alerts", "alerts")):
        sql = EXPORT_ROWS_SQL.format(table=table, time_col=TIME_COLUMN[table],
                                     start="{start}", end="{end}", limit=1000)
        out[f"export_{name}_json"] = out[f"export_{name}_csv"] = render(sql, start=lo, end=hi)
    source = {"list_sessions_after": "auth_sessions", "list_alerts_after": "alerts",
              "list_events_page": "auth_events", "list_events_after": "auth_events",
              "list_sessions_page": "auth_sessions", "list_alerts_page": "alerts",
              "active_sessions": "auth_sessions", "active_alerts": "alerts",
              "dashboard_top_alerts": "alerts", "lookup_event": "auth_events",
              "lookup_session": "auth_sessions", "lookup_alert": "alerts",
              "export_events_json": "auth_events", "export_events_csv": "auth_events",
              "export_sessions_json": "auth_sessions", "export_sessions_csv": "auth_sessions",
              "export_alerts_json": "alerts", "export_alerts_csv": "alerts"}
    for name, table in source.items():
        out[name] = utc_naive(out[name], timestamp_columns(TABLES[table]))
    return out
