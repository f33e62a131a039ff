"""Filtered, ordered and paged listings, lookups and export row selection.

Pages are ``orderBy(...).offset(o).limit(n)``: Spark plans that as one
TakeOrderedAndProject keeping ``o + n`` rows per task, so a page never sorts
the whole table.  Deep pages should use :func:`list_after`, a keyset cursor
that turns into a pushed-down range filter plus a top-``n``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.display import (
    display_user, duration_label, severity_rank, whole_seconds_between,
)
from authlens.functions.timewin import in_range, instant, ts
from authlens.operators.metrics import check_limit

MAX_PAGE_SIZE = 100
MAX_EXPORT_ROWS = 10_000


def check_page(page: int, limit: int) -> None:
    if not isinstance(page, int) or isinstance(page, bool) or page < 1:
        raise ValueError(f"page must be an integer >= 1; got {page!r}")
    check_limit(limit, 1, MAX_PAGE_SIZE)


def _equal_filters(df: DataFrame, **values) -> DataFrame:
    for column, value in values.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def _range(df: DataFrame, column: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= ts(start))
    if end is not None:
        df = df.where(F.col(column) <= ts(end))
    return df


def _page(df: DataFrame, order: list[Column], page: int, limit: int) -> DataFrame:
    check_page(page, limit)
    ordered = df.orderBy(*order)
    offset = (page - 1) * limit
    return (ordered.offset(offset) if offset else ordered).limit(limit)


def event_order() -> list[Column]:
    return [F.desc_nulls_last("timestamp"), F.desc("id")]


def session_order() -> list[Column]:
    return [F.desc("started_at"), F.desc("id")]


def alert_order() -> list[Column]:
    return [severity_rank().asc(), F.desc("triggered_at"), F.desc("id")]


def filter_events(events: DataFrame, status=None, event_type=None, user_id=None,
                  start=None, end=None) -> DataFrame:
    """Conjunction of the optional event filters (exact equality, inclusive range)."""
    return _range(_equal_filters(events, status=status, event_type=event_type,
                                 user_id=user_id), "timestamp", start, end)


def list_events(events: DataFrame, status=None, event_type=None, user_id=None, start=None,
                end=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of matching events, newest first (NULL times last, then id)."""
    return _page(filter_events(events, status, event_type, user_id, start, end),
                 event_order(), page, limit)


def page_count(matching: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One row for any filtered listing: total rows, number of pages of
    ``limit`` rows (0 when empty), and the page parameters."""
    check_page(page, limit)
    return (matching.agg(F.count(F.lit(1)).alias("total"))
            .select("total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"),
                    F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit")))


def page_info(events: DataFrame, status=None, event_type=None, user_id=None, start=None,
              end=None, page: int = 1, limit: int = 20) -> DataFrame:
    """Page count of an event listing filter."""
    return page_count(filter_events(events, status, event_type, user_id, start, end),
                      page, limit)


def session_page_info(sessions: DataFrame, status=None, user_id=None, start=None, end=None,
                      page: int = 1, limit: int = 20) -> DataFrame:
    """Page count of a session listing filter."""
    matching = _range(_equal_filters(sessions, status=status, user_id=user_id), "started_at",
                      start, end)
    return page_count(matching, page, limit)


def alert_page_info(alerts: DataFrame, status=None, severity=None, alert_type=None,
                    page: int = 1, limit: int = 20) -> DataFrame:
    """Page count of an alert listing filter."""
    matching = _equal_filters(alerts, status=status, severity=severity, alert_type=alert_type)
    return page_count(matching, page, limit)


def list_events_after(events: DataFrame, cursor_ts: datetime, cursor_id: int,
                      limit: int = 20, status=None, event_type=None, user_id=None,
                      start=None, end=None) -> DataFrame:
    """The page after cursor (timestamp, id) in newest-first order.

    The redundant ``timestamp <= cursor_ts`` conjunct lets the parquet reader
    skip row groups; the rest is a top-``limit``.
    """
    check_limit(limit, 1, MAX_PAGE_SIZE)
    c_ts = ts(cursor_ts)
    after = (F.col("timestamp") < c_ts) | ((F.col("timestamp") == c_ts) & (F.col("id") < cursor_id))
    return (filter_events(events, status, event_type, user_id, start, end)
            .where(F.col("timestamp") <= c_ts).where(after)
            .orderBy(F.desc("timestamp"), F.desc("id")).limit(limit))


def list_sessions(sessions: DataFrame, status=None, user_id=None, start=None, end=None,
                  page: int = 1, limit: int = 20) -> DataFrame:
    """One page of matching sessions, most recently started first."""
    df = _range(_equal_filters(sessions, status=status, user_id=user_id), "started_at",
                start, end)
    return _page(df, session_order(), page, limit)


def list_alerts(alerts: DataFrame, status=None, severity=None, alert_type=None,
                page: int = 1, limit: int = 20) -> DataFrame:
    """One page of matching alerts: critical, then warning, then the rest; newest first."""
    df = _equal_filters(alerts, status=status, severity=severity, alert_type=alert_type)
    return _page(df, alert_order(), page, limit)


def list_sessions_after(sessions: DataFrame, cursor_ts: datetime, cursor_id: int, limit: int = 20,
                        status=None, user_id=None, start=None, end=None) -> DataFrame:
    """The page after cursor (started_at, id), most recently started first."""
    check_limit(limit, 1, MAX_PAGE_SIZE)
    c_ts = ts(cursor_ts)
    after = (F.col("started_at") < c_ts) | ((F.col("started_at") == c_ts) & (F.col("id") < cursor_id))
    matching = _range(_equal_filters(sessions, status=status, user_id=user_id), "started_at", start, end)
    return matching.where(F.col("started_at") <= c_ts).where(after).orderBy(*session_order()).limit(limit)


def list_alerts_after(alerts: DataFrame, cursor_severity: str, cursor_ts: datetime, cursor_id: int,
                      limit: int = 20, status=None, severity=None, alert_type=None) -> DataFrame:
    """The page after cursor (severity, triggered_at, id), most severe first; alerts of
    a later rank follow whatever their time."""
    check_limit(limit, 1, MAX_PAGE_SIZE)
    rank, c_ts = severity_rank(), ts(cursor_ts)
    c_rank = F.lit({"critical": 1, "warning": 2}.get(cursor_severity, 3))
    earlier = (F.col("triggered_at") < c_ts) | ((F.col("triggered_at") == c_ts) & (F.col("id") < cursor_id))
    return (_equal_filters(alerts, status=status, severity=severity, alert_type=alert_type)
            .where((rank > c_rank) | ((rank == c_rank) & earlier)).orderBy(*alert_order()).limit(limit))


def lookup(df: DataFrame, row_id) -> DataFrame:
    """The row with ``id = row_id`` (none when absent).

    ``row_id`` is a number or a one-value Column such as a scalar subquery.
    """
    return df.where(F.col("id") == (row_id if isinstance(row_id, Column) else F.lit(row_id)))


def smallest_id(df: DataFrame) -> Column:
    """Scalar subquery: the smallest row id of ``df`` (only the id column is read)."""
    return df.select(F.min("id")).scalar()


def active_sessions(sessions: DataFrame, limit: int | None = None) -> DataFrame:
    """Sessions whose status is exactly 'active', latest activity first."""
    out = sessions.where(F.col("status") == "active").orderBy(
        F.desc("last_activity"), F.desc("id"))
    return out.limit(limit) if limit is not None else out


def active_alerts(alerts: DataFrame, limit: int | None = None) -> DataFrame:
    """Alerts whose status is exactly 'active', by severity rank then newest."""
    out = alerts.where(F.col("status") == "active").orderBy(*alert_order())
    return out.limit(limit) if limit is not None else out


def dashboard_top_alerts(alerts: DataFrame, limit: int = 5) -> DataFrame:
    """The dashboard's most severe, newest active alerts."""
    return active_alerts(alerts, limit)


def session_durations(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Every session's length in whole seconds (open ones up to as_of) and its label."""
    end = F.coalesce(F.col("ended_at"), ts(instant(as_of)))
    seconds = whole_seconds_between(F.col("started_at"), end)
    return (sessions.select("id", "session_id", seconds.alias("duration_seconds"))
            .withColumn("duration_label", duration_label(F.col("duration_seconds"))))


def event_display_users(events: DataFrame) -> DataFrame:
    """The name each event shows in listings."""
    return events.select("id", display_user().alias("display_user"))


def export_rows(df: DataFrame, time_column: str, start: datetime, end: datetime,
                limit: int = 1000) -> DataFrame:
    """Rows whose ``time_column`` lies in [start, end], newest first, at most ``limit``."""
    check_limit(limit, 1, MAX_EXPORT_ROWS)
    return (in_range(df, time_column, start, end)
            .orderBy(F.desc(time_column), F.desc("id")).limit(limit))
