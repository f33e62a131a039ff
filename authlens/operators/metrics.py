"""Rolling dashboard metrics over the last hour, day, week or month.

All operators are scan -> filter -> aggregate -> (top-k | sort).  The time
filter is a literal comparison, so it reaches the parquet reader; aggregation
is two-phase (partial per task, final after the shuffle), so a hot key such as
one service account only ever ships one partial row per task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.outcomes import count_where, failures, labelled, rate, successes
from authlens.functions.timewin import (
    HOUR_LABEL, PERIODS, TREND_BUCKETS, TREND_LABELS, TREND_PERIODS, event_rank, floor_to, hour_start,
    instant, label, look_back, period_length, ts,
)

DAY = PERIODS["day"]
HOUR = PERIODS["hour"]


def check_limit(limit: int, low: int, high: int, name: str = "limit") -> int:
    """Range check of a row limit; out of range is an error, never clamped."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"{name} must be an integer in {low}..{high}; got {limit!r}")
    return limit


def overview_auth(events: DataFrame, as_of: datetime) -> DataFrame:
    """One row: sign-ins in the last 24 hours, successes, failures, success rate."""
    return (look_back(events, "timestamp", as_of, DAY)
            .agg(F.count(F.lit(1)).alias("auth_total"),
                 successes().alias("auth_success"),
                 failures().alias("auth_failure"))
            .withColumn("success_rate", rate("auth_success", "auth_total", 2, 100.0)))


def overview_sessions(sessions: DataFrame) -> DataFrame:
    """One row: sessions whose status is exactly 'active'."""
    return sessions.where(F.col("status") == "active").agg(
        F.count(F.lit(1)).alias("active_sessions"))


def overview_alerts(alerts: DataFrame) -> DataFrame:
    """One row: active alerts, and how many of them are critical or warnings."""
    return alerts.where(F.col("status") == "active").agg(
        F.count(F.lit(1)).alias("active_alerts"),
        count_where(F.col("severity") == "critical").alias("critical_alerts"),
        count_where(F.col("severity") == "warning").alias("warning_alerts"))


def avg_response_ms(logs: DataFrame, as_of: datetime, window: timedelta = HOUR) -> DataFrame:
    """One row: mean API response time in the window, rounded half up, 0 when none."""
    return look_back(logs, "timestamp", as_of, window).agg(
        F.coalesce(F.round(F.avg("response_time_ms")), F.lit(0.0))
        .cast("bigint").alias("avg_response_ms"))


def one_row(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row whose columns are taken from one-row aggregates.

    Each aggregate becomes one scalar subquery returning a struct of its
    columns, so it runs once, and no join is planned.
    """
    first = parts[0][0]
    fields = []
    for df, columns in parts:
        packed = df.select(F.struct(*columns).alias("packed")).scalar()
        fields.extend(packed.getField(c).alias(c) for c in columns)
    return first.sparkSession.range(1).select(*fields)


def dashboard_overview(events: DataFrame, sessions: DataFrame, alerts: DataFrame,
                       logs: DataFrame, as_of: datetime) -> DataFrame:
    """The dashboard's headline row: four global aggregates side by side."""
    return one_row([
        (overview_auth(events, as_of),
         ["auth_total", "auth_success", "auth_failure", "success_rate"]),
        (overview_sessions(sessions), ["active_sessions"]),
        (overview_alerts(alerts), ["active_alerts", "critical_alerts", "warning_alerts"]),
        (avg_response_ms(logs, as_of), ["avg_response_ms"]),
    ])


def auth_trends(events: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """Sign-in counts per time bucket over the period, oldest bucket first.

    hour: per minute of the last hour; day: per hour of the last 24 hours;
    week / month: per date of the last 7 / 30 days.  Empty buckets are not
    emitted.  Rows are grouped on the numeric bucket start and only the
    resulting buckets (a few thousand at most) are sorted and labelled.
    """
    window = period_length(period, TREND_PERIODS)
    return (look_back(events, "timestamp", as_of, window)
            .groupBy(floor_to("timestamp", TREND_BUCKETS[period]).alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("total"), successes().alias("success"),
                 failures().alias("failure"))
            .orderBy("_bucket")
            .select(label("_bucket", TREND_LABELS[period]).alias("time_bucket"),
                    "total", "success", "failure"))


def top_users(events: DataFrame, as_of: datetime, limit: int = 10,
              window: timedelta = DAY) -> DataFrame:
    """The most active users of the window with their outcomes and last activity.

    The shown username is the one of the user's latest event (ties: larger id).
    Events are first counted per user and name, with numbers only in the buffers, so
    they are aggregated by hashing; only these few rows per user are ranked by name.
    """
    check_limit(limit, 1, 50)
    per_name = (look_back(events, "timestamp", as_of, window)
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "username")
                .agg(F.max(event_rank()).alias("_rank"), F.count(F.lit(1)).alias("total_events"),
                     successes().alias("success_count"), failures().alias("failure_count"),
                     F.max("timestamp").alias("last_activity")))
    sums = [F.sum(c).alias(c) for c in ("total_events", "success_count", "failure_count")]
    return (per_name.groupBy("user_id")
            .agg(F.max_by("username", "_rank").alias("username"), *sums, F.max("last_activity").alias("last_activity"))
            .orderBy(F.desc("total_events"), F.asc("user_id"))
            .limit(limit))


def _by_dimension(events: DataFrame, as_of: datetime, column: str,
                  with_duration: bool, window: timedelta) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_events"), successes().alias("success_count"),
            failures().alias("failure_count")]
    if with_duration:
        aggs.append(F.avg("duration_ms").alias("avg_duration_ms"))
    grouped = look_back(events, "timestamp", as_of, window).groupBy(column).agg(*aggs)
    cols = [column, labelled(column, "Unknown").alias(f"{column}_label"), "total_events",
            "success_count", "failure_count"] + (["avg_duration_ms"] if with_duration else [])
    return grouped.select(*cols).orderBy(F.desc("total_events"), F.asc_nulls_first(column))


def metrics_by_application(events: DataFrame, as_of: datetime,
                           window: timedelta = DAY) -> DataFrame:
    """Counts and mean duration per raw application value.

    Grouping is on the raw value and the label is applied afterwards, so the
    NULL group and a literal 'Unknown' stay two rows with the same label.
    """
    return _by_dimension(events, as_of, "application", True, window)


def metrics_by_realm(events: DataFrame, as_of: datetime, window: timedelta = DAY) -> DataFrame:
    """Counts per raw realm value (NULL group labelled 'Unknown')."""
    return _by_dimension(events, as_of, "realm", False, window)


def failures_by_error_code(events: DataFrame, as_of: datetime, limit: int = 10,
                           window: timedelta = DAY) -> DataFrame:
    """The most frequent raw error codes among failures (NULL labelled 'UNKNOWN')."""
    failed = look_back(events, "timestamp", as_of, window).where(F.col("status") == "failure")
    grouped = failed.groupBy("error_code").agg(F.count(F.lit(1)).alias("count"))
    ordered = (grouped.select("error_code", labelled("error_code", "UNKNOWN").alias("error_code_label"),
                              "count")
               .orderBy(F.desc("count"), F.asc_nulls_first("error_code")))
    return ordered.limit(limit) if limit is not None else ordered


def suspicious_ips(events: DataFrame, as_of: datetime, window: timedelta = HOUR,
                   min_failures: int = 5, limit: int = 10) -> DataFrame:
    """Addresses with at least ``min_failures`` failures in the window, busiest first."""
    return (look_back(events, "timestamp", as_of, window)
            .where((F.col("status") == "failure") & F.col("client_ip").isNotNull())
            .groupBy("client_ip").agg(F.count(F.lit(1)).alias("failure_count"))
            .where(F.col("failure_count") >= min_failures)
            .orderBy(F.desc("failure_count"), F.asc("client_ip"))
            .limit(limit))


def failures_over_time(events: DataFrame, as_of: datetime, window: timedelta = DAY) -> DataFrame:
    """Failures per UTC hour over the window, oldest first."""
    return (look_back(events, "timestamp", as_of, window)
            .where(F.col("status") == "failure")
            .groupBy(hour_start("timestamp").alias("_hour"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("_hour")
            .select(label("_hour", HOUR_LABEL).alias("hour"), "count"))


def failure_analysis(events: DataFrame, as_of: datetime,
                     ip_window: timedelta = HOUR) -> dict[str, DataFrame]:
    """Error codes, suspicious addresses and failures per hour from one scan.

    The failures of the last 24 hours are selected once; the three outputs are
    derived from that one DataFrame, i.e. from one file listing (snapshot).
    """
    failed = look_back(events, "timestamp", as_of, max(DAY, ip_window)).where(
        F.col("status") == "failure")
    return {
        "error_codes": failures_by_error_code(failed, as_of),
        "suspicious_ips": suspicious_ips(failed, as_of, ip_window),
        "failures_over_time": failures_over_time(failed, as_of),
    }


def session_stats(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """One row: active sessions, mean length of ended sessions, sessions started in 24 h.

    The mean is over exact microsecond differences (negative ones included),
    summed as decimals so it stays exact over any number of sessions, rounded
    half up to whole seconds, 0 when there is no ended session.
    """
    length_us = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("decimal(38,0)")
    ended = (F.col("status") == "ended") & F.col("ended_at").isNotNull()
    recent = F.col("started_at") >= ts(instant(as_of) - DAY)
    mean_seconds = F.avg(F.when(ended, length_us)) / F.lit(1_000_000)
    return sessions.agg(
        count_where(F.col("status") == "active").alias("active_sessions"),
        F.coalesce(F.round(mean_seconds, 0), F.lit(0)).cast("bigint")
        .alias("average_duration_seconds"),
        count_where(recent).alias("sessions_last_24h"),
    ).select(F.coalesce("active_sessions", F.lit(0)).cast("bigint").alias("active_sessions"),
             "average_duration_seconds",
             F.coalesce("sessions_last_24h", F.lit(0)).cast("bigint").alias("sessions_last_24h"))


def sessions_by_realm(sessions: DataFrame) -> DataFrame:
    """Active sessions per raw realm (NULL kept as its own unlabelled group)."""
    return (sessions.where(F.col("status") == "active")
            .groupBy("realm").agg(F.count(F.lit(1)).alias("count")))


def alert_severity_summary(alerts: DataFrame) -> DataFrame:
    """Active alerts per severity, one row per severity present."""
    return (alerts.where(F.col("status") == "active")
            .groupBy("severity").agg(F.count(F.lit(1)).alias("count")))


def alert_severity_map(alerts: DataFrame) -> DataFrame:
    """The same counts as one row holding a severity -> count map."""
    return alert_severity_summary(alerts).agg(
        F.map_from_entries(F.collect_list(F.struct("severity", "count"))).alias("by_severity"))
