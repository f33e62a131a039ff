"""Report plans: summary, detailed (absolute range) and security reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.functions.timewin import PERIODS, default_range, instant
from authlens.operators import reports
from authlens.plans import TABLES_AS_OF
from authlens.plans.bundles import stack_sections
from authlens.plans.sqltext import render, timestamp_columns, utc_naive
from authlens.schemas import ALERTS
from authlens.sources import read_table

# Start of the detailed reports' range in the stored tables' last week.
REPORT_START = datetime(2025, 3, 24, tzinfo=TABLES_AS_OF.tzinfo)


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def summary_auth(spark: SparkSession, base_dir: str, period: str = "week",
                 as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Authentication summary of the period (a week here)."""
    return reports.summary_auth(_t(spark, base_dir, "auth_events"), instant(as_of), period)


SUMMARY_AUTH_SQL = """
SELECT count(*) AS total_events,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS successful,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT client_ip) AS unique_ips,
       avg(duration_ms) AS avg_duration_ms,
       CASE WHEN count(*) = 0 THEN 100.0 ELSE round(100.0::DOUBLE *
            sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) / count(*), 2) END AS success_rate
FROM auth_events WHERE "timestamp" >= {start}
"""


def summary_auth_approx(spark: SparkSession, base_dir: str, period: str = "week",
                        as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Authentication summary with sketch-based distinct counts."""
    return reports.summary_auth_approx(_t(spark, base_dir, "auth_events"), instant(as_of), period)


def summary_sessions(spark: SparkSession, base_dir: str, period: str = "week",
                     as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Session summary of the period."""
    return reports.summary_sessions(_t(spark, base_dir, "auth_sessions"), instant(as_of), period)


SUMMARY_SESSIONS_SQL = """
SELECT count(*) AS total_sessions,
       CAST(sum(CASE WHEN status = 'active' THEN 1 ELSE 0 END) AS BIGINT) AS active,
       CAST(sum(CASE WHEN status = 'ended' THEN 1 ELSE 0 END) AS BIGINT) AS ended,
       count(DISTINCT user_id) AS unique_users
FROM auth_sessions WHERE started_at >= {start}
"""


def summary_alerts(spark: SparkSession, base_dir: str, period: str = "week",
                   as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Alert summary of the period."""
    return reports.summary_alerts(_t(spark, base_dir, "alerts"), instant(as_of), period)


SUMMARY_ALERTS_SQL = """
SELECT count(*) AS total_alerts,
       CAST(sum(CASE WHEN status = 'active' THEN 1 ELSE 0 END) AS BIGINT) AS active,
       CAST(sum(CASE WHEN status = 'resolved' THEN 1 ELSE 0 END) AS BIGINT) AS resolved,
       CAST(sum(CASE WHEN severity = 'critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical,
       CAST(sum(CASE WHEN severity = 'warning' THEN 1 ELSE 0 END) AS BIGINT) AS warning
FROM alerts WHERE triggered_at >= {start}
"""


def top_event_types(spark: SparkSession, base_dir: str, period: str = "week",
                    as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The ten most frequent event types of the period."""
    return reports.top_event_types(_t(spark, base_dir, "auth_events"), instant(as_of), period)


TOP_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS count FROM auth_events WHERE "timestamp" >= {start}
GROUP BY event_type ORDER BY count DESC, event_type ASC LIMIT 10
"""


def top_applications(spark: SparkSession, base_dir: str, period: str = "week",
                     as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The ten busiest applications of the period."""
    return reports.top_applications(_t(spark, base_dir, "auth_events"), instant(as_of), period)


TOP_APPLICATIONS_SQL = """
SELECT application, coalesce(application, 'Unknown') AS application_label,
       count(*) AS total,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure,
       round(100.0::DOUBLE * sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) / count(*), 1)
         AS success_rate
FROM auth_events WHERE "timestamp" >= {start}
GROUP BY application ORDER BY total DESC, application ASC NULLS FIRST LIMIT 10
"""


def summary_report(spark: SparkSession, base_dir: str, period: str = "week",
                   as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The summary bundle as one long table (section, position, row as JSON)."""
    return stack_sections(reports.summary_report(
        _t(spark, base_dir, "auth_events"), _t(spark, base_dir, "auth_sessions"),
        _t(spark, base_dir, "alerts"), instant(as_of), period))


def auth_report(spark: SparkSession, base_dir: str, group_by: str, start=REPORT_START,
                end=None, as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Detailed report over [start, end] (end defaults to as_of)."""
    lo, hi = default_range(as_of, start, end)
    return reports.auth_report(_t(spark, base_dir, "auth_events"), lo, hi, group_by)


def auth_report_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed report of the last week, per hour."""
    return auth_report(spark, base_dir, "hour")


def auth_report_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed report of the last week, per day."""
    return auth_report(spark, base_dir, "day")


def auth_report_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed report of the last week, per application."""
    return auth_report(spark, base_dir, "application")


def auth_report_realm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed report of the last week, per realm."""
    return auth_report(spark, base_dir, "realm")


def auth_report_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detailed report of the last week, per user."""
    return auth_report(spark, base_dir, "user")


# Detailed report; {key} is the grouping expression, {name} its column name,
# {order} the ORDER BY clause.
AUTH_REPORT_SQL = """
SELECT {key} AS {name}, count(*) AS total,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure,
       avg(duration_ms) AS avg_duration_ms
FROM auth_events WHERE "timestamp" BETWEEN {start} AND {end}
GROUP BY 1 ORDER BY {order}
"""
AUTH_REPORT_KEYS = {
    "hour": ("strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%d %H:00')", "hour", "1"),
    "day": ("strftime(timezone('UTC', \"timestamp\"), '%Y-%m-%d')", "date", "1"),
    "application": ("coalesce(application, 'Unknown')", "application", "total DESC, 1 ASC"),
    "realm": ("coalesce(realm, 'Unknown')", "realm", "total DESC, 1 ASC"),
    "user": ("user_id", "user_id", "total DESC, 1 ASC NULLS FIRST"),
}


def security_ips(spark: SparkSession, base_dir: str, period: str = "week",
                 as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Addresses with five or more failures in the period, top 20."""
    return reports.security_ips(_t(spark, base_dir, "auth_events"), instant(as_of), period)


SECURITY_IPS_SQL = """
SELECT client_ip, count(*) AS failure_count, count(DISTINCT user_id) AS targeted_users,
       min("timestamp") AS first_attempt, max("timestamp") AS last_attempt
FROM auth_events
WHERE "timestamp" >= {start} AND status = 'failure' AND client_ip IS NOT NULL
GROUP BY client_ip HAVING count(*) >= 5
ORDER BY failure_count DESC, client_ip ASC LIMIT 20
"""


def security_users(spark: SparkSession, base_dir: str, period: str = "week",
                   as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Users with three or more failures in the period, top 20."""
    return reports.security_users(_t(spark, base_dir, "auth_events"), instant(as_of), period)


SECURITY_USERS_SQL = """
SELECT user_id, arg_max_null(username, struct_pack(t := "timestamp", i := id)) AS username,
       count(*) AS failure_count, count(DISTINCT client_ip) AS unique_ips,
       min("timestamp") AS first_attempt, max("timestamp") AS last_attempt
FROM auth_events
WHERE "timestamp" >= {start} AND status = 'failure' AND user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 3
ORDER BY failure_count DESC, user_id ASC LIMIT 20
"""


def error_distribution(spark: SparkSession, base_dir: str, period: str = "week",
                       as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Failures per error code in the period."""
    return reports.error_distribution(_t(spark, base_dir, "auth_events"), instant(as_of), period)


ERROR_DISTRIBUTION_SQL = """
SELECT error_code, coalesce(error_code, 'UNKNOWN') AS error_code_label, count(*) AS count
FROM auth_events WHERE "timestamp" >= {start} AND status = 'failure'
GROUP BY error_code ORDER BY count DESC, error_code ASC NULLS FIRST
"""


def critical_open_alerts(spark: SparkSession, base_dir: str, period: str = "week",
                         as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Open critical alerts raised in the period, newest first."""
    return reports.critical_open_alerts(_t(spark, base_dir, "alerts"), instant(as_of),
                                        period).select(*ALERTS.fieldNames())


CRITICAL_OPEN_ALERTS_SQL = """
SELECT * FROM alerts
WHERE triggered_at >= {start} AND severity = 'critical' AND status IN ('active', 'acknowledged')
ORDER BY triggered_at DESC, id DESC
"""


def security_counts(spark: SparkSession, base_dir: str, period: str = "week",
                    as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Headline counts of the security report."""
    return reports.security_counts(_t(spark, base_dir, "auth_events"),
                                   _t(spark, base_dir, "alerts"), instant(as_of), period)


SECURITY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM ({ips}) i) AS suspicious_ip_count,
       (SELECT count(*) FROM ({users}) u) AS suspicious_user_count,
       (SELECT count(*) FROM ({alerts}) a) AS critical_alert_count
"""


def security_report(spark: SparkSession, base_dir: str, period: str = "week",
                    as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The security bundle as one long table (section, position, row as JSON)."""
    return stack_sections(reports.security_report(
        _t(spark, base_dir, "auth_events"), _t(spark, base_dir, "alerts"), instant(as_of), period))


def oracle_statements(as_of: datetime = TABLES_AS_OF) -> dict[str, str]:
    """The SQL statements above rendered for the plans' default parameters."""
    as_of = instant(as_of)
    week = as_of - PERIODS["week"]
    out = {
        "summary_auth": render(SUMMARY_AUTH_SQL, start=week),
        "summary_sessions": render(SUMMARY_SESSIONS_SQL, start=week),
        "summary_alerts": render(SUMMARY_ALERTS_SQL, start=week),
        "top_event_types": render(TOP_EVENT_TYPES_SQL, start=week),
        "top_applications": render(TOP_APPLICATIONS_SQL, start=week),
        "security_ips": render(SECURITY_IPS_SQL, start=week),
        "security_users": render(SECURITY_USERS_SQL, start=week),
        "error_distribution": render(ERROR_DISTRIBUTION_SQL, start=week),
        "critical_open_alerts": render(CRITICAL_OPEN_ALERTS_SQL, start=week),
    }
    attempts = ["first_attempt", "last_attempt"]
    out["security_ips"] = utc_naive(out["security_ips"], attempts)
    out["security_users"] = utc_naive(out["security_users"], attempts)
    out["critical_open_alerts"] = utc_naive(out["critical_open_alerts"],
                                            timestamp_columns(ALERTS))
    out["security_counts"] = SECURITY_COUNTS_SQL.format(
        ips=out["security_ips"], users=out["security_users"],
        alerts=render(CRITICAL_OPEN_ALERTS_SQL, start=week))
    for group_by, (key, name, order) in AUTH_REPORT_KEYS.items():
        out[f"auth_report_{group_by}"] = AUTH_REPORT_SQL.format(
            key=key, name=name, order=order, start=render("{v}", v=REPORT_START),
            end=render("{v}", v=as_of))
    return out
