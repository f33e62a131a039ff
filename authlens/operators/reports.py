"""Summary, detailed and security reports over a period or an absolute range.

Period reports look back from ``as_of`` (day / week / month for summaries,
hour / day / week for security).  Detailed reports take an inclusive absolute
range.  Distinct counts are exact by default (Spark plans them as a two-level
aggregation: first by (group, value), then by group, so a hot group's values
are spread over many tasks); :func:`summary_auth_approx` swaps them for
mergeable HLL sketches for very long windows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.outcomes import count_where, failures, labelled, rate, successes
from authlens.functions.timewin import (
    DATE_LABEL, DAY_US, HOUR_LABEL, HOUR_US, SECURITY_PERIODS, SUMMARY_PERIODS, event_rank,
    floor_to, in_range, label, look_back, period_length,
)
from authlens.operators.metrics import check_limit, one_row

# lgConfigK of the HLL sketches: 2^14 buckets, about 0.8% relative standard
# error; small sets are held exactly as coupon lists.
SKETCH_LG_K = 14


def _summary_auth(events: DataFrame, as_of: datetime, period: str, exact: bool) -> DataFrame:
    window = period_length(period, SUMMARY_PERIODS)
    if exact:
        users = F.count_distinct("user_id")
        ips = F.count_distinct("client_ip")
    else:
        users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K))
        ips = F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", SKETCH_LG_K))
    return (look_back(events, "timestamp", as_of, window)
            .agg(F.count(F.lit(1)).alias("total_events"),
                 successes().alias("successful"),
                 failures().alias("failed"),
                 users.cast("bigint").alias("unique_users"),
                 ips.cast("bigint").alias("unique_ips"),
                 F.avg("duration_ms").alias("avg_duration_ms"))
            .withColumn("success_rate", rate("successful", "total_events", 2, 100.0)))


def summary_auth(events: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """One row: totals, outcomes, exact distinct users and addresses, mean
    duration and success rate over the period."""
    return _summary_auth(events, as_of, period, exact=True)


def summary_auth_approx(events: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """As :func:`summary_auth` with sketch-based distinct users and addresses.

    The sketches merge per task without shuffling the distinct values, so the
    cost stays one partial row per task however many users there are.
    """
    return _summary_auth(events, as_of, period, exact=False)


def summary_sessions(sessions: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """One row: sessions started in the period, active, ended, distinct users."""
    window = period_length(period, SUMMARY_PERIODS)
    return look_back(sessions, "started_at", as_of, window).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        count_where(F.col("status") == "active").alias("active"),
        count_where(F.col("status") == "ended").alias("ended"),
        F.count_distinct("user_id").alias("unique_users"))


def summary_alerts(alerts: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """One row: alerts raised in the period, active, resolved, critical, warning."""
    window = period_length(period, SUMMARY_PERIODS)
    return look_back(alerts, "triggered_at", as_of, window).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        count_where(F.col("status") == "active").alias("active"),
        count_where(F.col("status") == "resolved").alias("resolved"),
        count_where(F.col("severity") == "critical").alias("critical"),
        count_where(F.col("severity") == "warning").alias("warning"))


def top_event_types(events: DataFrame, as_of: datetime, period: str = "day",
                    limit: int = 10) -> DataFrame:
    """The most frequent event types as stored (case and blanks matter)."""
    window = period_length(period, SUMMARY_PERIODS)
    return (look_back(events, "timestamp", as_of, window)
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("event_type"))
            .limit(limit))


def top_applications(events: DataFrame, as_of: datetime, period: str = "day",
                     limit: int = 10) -> DataFrame:
    """The busiest raw applications with outcomes and a one-decimal success rate."""
    window = period_length(period, SUMMARY_PERIODS)
    return (look_back(events, "timestamp", as_of, window)
            .groupBy("application")
            .agg(F.count(F.lit(1)).alias("total"), successes().alias("success"),
                 failures().alias("failure"))
            .select("application", labelled("application", "Unknown").alias("application_label"),
                    "total", "success", "failure",
                    rate("success", "total", 1, None).alias("success_rate"))
            .orderBy(F.desc("total"), F.asc_nulls_first("application"))
            .limit(limit))


def summary_report(events: DataFrame, sessions: DataFrame, alerts: DataFrame,
                   as_of: datetime, period: str = "day") -> dict[str, DataFrame]:
    """Summary bundle: the five sections over one read of each table."""
    period_length(period, SUMMARY_PERIODS)
    return {
        "authentication": summary_auth(events, as_of, period),
        "sessions": summary_sessions(sessions, as_of, period),
        "alerts": summary_alerts(alerts, as_of, period),
        "top_event_types": top_event_types(events, as_of, period),
        "top_applications": top_applications(events, as_of, period),
    }


# Group key per detailed-report grouping: (output column, expression builder).
REPORT_GROUPS = {
    "hour": ("hour", lambda: floor_to("timestamp", HOUR_US)),
    "day": ("date", lambda: floor_to("timestamp", DAY_US)),
    "application": ("application", lambda: labelled("application", "Unknown")),
    "realm": ("realm", lambda: labelled("realm", "Unknown")),
    "user": ("user_id", lambda: F.col("user_id")),
}


def auth_report(events: DataFrame, start: datetime, end: datetime,
                group_by: str = "hour") -> DataFrame:
    """Detailed report over ``[start, end]`` grouped by hour, day, application,
    realm or user.

    Application and realm group on the label (NULL merges with a literal
    'Unknown'); user keeps NULL as one group.  Time groups come oldest first,
    the others busiest first.
    """
    if group_by not in REPORT_GROUPS:
        raise ValueError(f"group_by must be one of {', '.join(REPORT_GROUPS)}; got {group_by!r}")
    key, expr = REPORT_GROUPS[group_by]
    grouped = (in_range(events, "timestamp", start, end)
               .groupBy(expr().alias(key))
               .agg(F.count(F.lit(1)).alias("total"), successes().alias("success"),
                    failures().alias("failure"), F.avg("duration_ms").alias("avg_duration_ms")))
    if group_by in ("hour", "day"):
        pattern = HOUR_LABEL if group_by == "hour" else DATE_LABEL
        return grouped.orderBy(key).withColumn(key, label(key, pattern))
    return grouped.orderBy(F.desc("total"), F.asc_nulls_first(key))


def _failures(events: DataFrame, as_of: datetime, period: str) -> DataFrame:
    window = period_length(period, SECURITY_PERIODS)
    return look_back(events, "timestamp", as_of, window).where(F.col("status") == "failure")


def security_ips(events: DataFrame, as_of: datetime, period: str = "day",
                 min_failures: int = 5, limit: int = 20) -> DataFrame:
    """Addresses with at least ``min_failures`` failures, distinct targeted
    users and first / last attempt; the busiest ``limit``."""
    return (_failures(events, as_of, period)
            .where(F.col("client_ip").isNotNull())
            .groupBy("client_ip")
            .agg(F.count(F.lit(1)).alias("failure_count"),
                 F.count_distinct("user_id").alias("targeted_users"),
                 F.min("timestamp").alias("first_attempt"),
                 F.max("timestamp").alias("last_attempt"))
            .where(F.col("failure_count") >= min_failures)
            .orderBy(F.desc("failure_count"), F.asc("client_ip"))
            .limit(limit))


def security_users(events: DataFrame, as_of: datetime, period: str = "day",
                   min_failures: int = 3, limit: int = 20) -> DataFrame:
    """Lockout candidates: users with at least ``min_failures`` failures,
    distinct source addresses and first / last attempt; the busiest ``limit``.

    Failures are first counted per user, name and address, by hashing; the few rows
    that are left of a user give the latest name and the distinct addresses."""
    grouped = (_failures(events, as_of, period)
               .where(F.col("user_id").isNotNull())
               .groupBy("user_id", "username", "client_ip")
               .agg(F.max(event_rank()).alias("_rank"), F.count(F.lit(1)).alias("failure_count"),
                    F.min("timestamp").alias("first_attempt"), F.max("timestamp").alias("last_attempt")))
    return (grouped.groupBy("user_id")
            .agg(F.max_by("username", "_rank").alias("username"), F.sum("failure_count").alias("failure_count"),
                 F.count_distinct("client_ip").alias("unique_ips"), F.min("first_attempt").alias("first_attempt"),
                 F.max("last_attempt").alias("last_attempt"))
            .where(F.col("failure_count") >= min_failures)
            .orderBy(F.desc("failure_count"), F.asc("user_id"))
            .limit(limit))


def error_distribution(events: DataFrame, as_of: datetime, period: str = "day") -> DataFrame:
    """Failures per raw error code over the period, every code."""
    return (_failures(events, as_of, period)
            .groupBy("error_code").agg(F.count(F.lit(1)).alias("count"))
            .select("error_code", labelled("error_code", "UNKNOWN").alias("error_code_label"),
                    "count")
            .orderBy(F.desc("count"), F.asc_nulls_first("error_code")))


def critical_open_alerts(alerts: DataFrame, as_of: datetime, period: str = "day",
                         limit: int | None = None) -> DataFrame:
    """Critical alerts still active or acknowledged, raised in the period, newest first."""
    window = period_length(period, SECURITY_PERIODS)
    out = (look_back(alerts, "triggered_at", as_of, window)
           .where((F.col("severity") == "critical")
                  & F.col("status").isin("active", "acknowledged"))
           .orderBy(F.desc("triggered_at"), F.desc("id")))
    return out.limit(check_limit(limit, 1, 10_000)) if limit is not None else out


def security_counts(events: DataFrame, alerts: DataFrame, as_of: datetime,
                    period: str = "day") -> DataFrame:
    """One row: lengths of the suspicious-address, suspicious-user and
    critical-alert lists (the limited lists, so at most 20 / 20 / all)."""
    return one_row([
        (security_ips(events, as_of, period).agg(F.count(F.lit(1)).alias("suspicious_ip_count")),
         ["suspicious_ip_count"]),
        (security_users(events, as_of, period)
         .agg(F.count(F.lit(1)).alias("suspicious_user_count")), ["suspicious_user_count"]),
        (critical_open_alerts(alerts, as_of, period)
         .agg(F.count(F.lit(1)).alias("critical_alert_count")), ["critical_alert_count"]),
    ])


def security_report(events: DataFrame, alerts: DataFrame, as_of: datetime,
                    period: str = "day") -> dict[str, DataFrame]:
    """Security bundle: all sections from the one failure slice of the period."""
    failed = _failures(events, as_of, period)
    return {
        "suspicious_ips": security_ips(failed, as_of, period),
        "suspicious_users": security_users(failed, as_of, period),
        "error_distribution": error_distribution(failed, as_of, period),
        "critical_alerts": critical_open_alerts(alerts, as_of, period),
        "counts": security_counts(failed, alerts, as_of, period),
    }
