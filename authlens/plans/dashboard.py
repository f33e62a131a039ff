"""Dashboard plans: headline overview, trend chart, top users, breakdowns,
failure analysis and session / alert widgets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from authlens.functions.timewin import PERIODS, instant
from authlens.operators import metrics
from authlens.plans import TABLES_AS_OF
from authlens.plans.bundles import stack_sections
from authlens.sources import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "auth_events")


def dashboard_overview(spark: SparkSession, base_dir: str,
                       as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """One-row overview: 24-hour sign-ins and rate, active sessions and alerts,
    last-hour mean API response time."""
    return metrics.dashboard_overview(
        _events(spark, base_dir), read_table(spark, base_dir, "auth_sessions"),
        read_table(spark, base_dir, "alerts"), read_table(spark, base_dir, "api_access_logs"),
        instant(as_of))


DASHBOARD_OVERVIEW_SQL = """
SELECT a.auth_total, a.auth_success, a.auth_failure,
       CASE WHEN a.auth_total = 0 THEN 100.0
            ELSE round(100.0::DOUBLE * a.auth_success / a.auth_total, 2) END AS success_rate,
       s.active_sessions, al.active_alerts, al.critical_alerts, al.warning_alerts,
       r.avg_response_ms
FROM (SELECT count(*) AS auth_total,
             CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS auth_success,
             CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS auth_failure
      FROM auth_events WHERE "timestamp" >= {day_start}) a,
     (SELECT count(*) AS active_sessions FROM auth_sessions WHERE status = 'active') s,
     (SELECT count(*) AS active_alerts,
             CAST(sum(CASE WHEN severity = 'critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_alerts,
             CAST(sum(CASE WHEN severity = 'warning' THEN 1 ELSE 0 END) AS BIGINT) AS warning_alerts
      FROM alerts WHERE status = 'active') al,
     (SELECT CAST(coalesce(round(avg(response_time_ms)), 0) AS BIGINT) AS avg_response_ms
      FROM api_access_logs WHERE "timestamp" >= {hour_start}) r
"""


def auth_trends(spark: SparkSession, base_dir: str, period: str = "day",
                as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Sign-in counts per time bucket for the trend chart's period."""
    return metrics.auth_trends(_events(spark, base_dir), instant(as_of), period)


def auth_trends_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute sign-in counts over the last hour."""
    return auth_trends(spark, base_dir, "hour")


def auth_trends_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-hour sign-in counts over the last 24 hours."""
    return auth_trends(spark, base_dir, "day")


def auth_trends_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-date sign-in counts over the last 7 days."""
    return auth_trends(spark, base_dir, "week")


def auth_trends_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-date sign-in counts over the last 30 days."""
    return auth_trends(spark, base_dir, "month")


# Trend counts per bucket; {fmt} is the strftime pattern of the bucket label.
AUTH_TRENDS_SQL = """
SELECT strftime(timezone('UTC', "timestamp"), {fmt}) AS time_bucket,
       count(*) AS total,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure
FROM auth_events WHERE "timestamp" >= {start}
GROUP BY 1 ORDER BY 1
"""
TREND_STRFTIME = {"hour": "%Y-%m-%d %H:%M", "day": "%Y-%m-%d %H:00",
                  "week": "%Y-%m-%d", "month": "%Y-%m-%d"}


def top_users(spark: SparkSession, base_dir: str, limit: int = 10,
              as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The users with the most events in the last 24 hours."""
    return metrics.top_users(_events(spark, base_dir), instant(as_of), limit)


TOP_USERS_SQL = """
SELECT user_id,
       arg_max_null(username, struct_pack(t := "timestamp", i := id)) AS username,
       count(*) AS total_events,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success_count,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure_count,
       max("timestamp") AS last_activity
FROM auth_events WHERE "timestamp" >= {start} AND user_id IS NOT NULL
GROUP BY user_id ORDER BY total_events DESC, user_id ASC LIMIT {limit}
"""


def metrics_by_application(spark: SparkSession, base_dir: str,
                           as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Counts, outcomes and mean duration per application over 24 hours."""
    return metrics.metrics_by_application(_events(spark, base_dir), instant(as_of))


METRICS_BY_APPLICATION_SQL = """
SELECT application, coalesce(application, 'Unknown') AS application_label,
       count(*) AS total_events,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success_count,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure_count,
       avg(duration_ms) AS avg_duration_ms
FROM auth_events WHERE "timestamp" >= {start}
GROUP BY application ORDER BY total_events DESC, application ASC NULLS FIRST
"""


def metrics_by_realm(spark: SparkSession, base_dir: str,
                     as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Counts and outcomes per realm over 24 hours."""
    return metrics.metrics_by_realm(_events(spark, base_dir), instant(as_of))


METRICS_BY_REALM_SQL = """
SELECT realm, coalesce(realm, 'Unknown') AS realm_label,
       count(*) AS total_events,
       CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success_count,
       CAST(sum(CASE WHEN status = 'failure' THEN 1 ELSE 0 END) AS BIGINT) AS failure_count
FROM auth_events WHERE "timestamp" >= {start}
GROUP BY realm ORDER BY total_events DESC, realm ASC NULLS FIRST
"""


def failures_by_error_code(spark: SparkSession, base_dir: str,
                           as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The ten most frequent error codes among failures in 24 hours."""
    return metrics.failures_by_error_code(_events(spark, base_dir), instant(as_of))


FAILURES_BY_ERROR_CODE_SQL = """
SELECT error_code, coalesce(error_code, 'UNKNOWN') AS error_code_label, count(*) AS count
FROM auth_events WHERE "timestamp" >= {start} AND status = 'failure'
GROUP BY error_code ORDER BY count DESC, error_code ASC NULLS FIRST LIMIT {limit}
"""


def suspicious_ips(spark: SparkSession, base_dir: str, window: timedelta = PERIODS["day"],
                   min_failures: int = 5, limit: int = 10,
                   as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Addresses with at least five failures in the window (24 hours here;
    the operator's own default is the dashboard's one hour)."""
    return metrics.suspicious_ips(_events(spark, base_dir), instant(as_of), window,
                                  min_failures, limit)


SUSPICIOUS_IPS_SQL = """
SELECT client_ip, count(*) AS failure_count
FROM auth_events
WHERE "timestamp" >= {start} AND status = 'failure' AND client_ip IS NOT NULL
GROUP BY client_ip HAVING count(*) >= {min_failures}
ORDER BY failure_count DESC, client_ip ASC LIMIT {limit}
"""


def failures_over_time(spark: SparkSession, base_dir: str,
                       as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Failures per hour over the last 24 hours."""
    return metrics.failures_over_time(_events(spark, base_dir), instant(as_of))


FAILURES_OVER_TIME_SQL = """
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00') AS hour, count(*) AS count
FROM auth_events WHERE "timestamp" >= {start} AND status = 'failure'
GROUP BY 1 ORDER BY 1
"""


def failure_analysis(spark: SparkSession, base_dir: str,
                     as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The failure-analysis bundle as one long table (section, position, row as JSON)."""
    return stack_sections(metrics.failure_analysis(_events(spark, base_dir), instant(as_of)))


def session_stats(spark: SparkSession, base_dir: str,
                  as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Active sessions, mean ended-session length and sessions started in 24 hours."""
    return metrics.session_stats(read_table(spark, base_dir, "auth_sessions"), instant(as_of))


SESSION_STATS_SQL = """
SELECT count(*) FILTER (WHERE status = 'active') AS active_sessions,
       CAST(coalesce(round(avg(epoch_us(ended_at) - epoch_us(started_at))
                           FILTER (WHERE status = 'ended' AND ended_at IS NOT NULL) / 1e6), 0)
            AS BIGINT) AS average_duration_seconds,
       count(*) FILTER (WHERE started_at >= {start}) AS sessions_last_24h
FROM auth_sessions
"""


def sessions_by_realm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active sessions per realm."""
    return metrics.sessions_by_realm(read_table(spark, base_dir, "auth_sessions"))


SESSIONS_BY_REALM_SQL = """
SELECT realm, count(*) AS count FROM auth_sessions WHERE status = 'active' GROUP BY realm
"""


def alert_severity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active alerts per severity."""
    return metrics.alert_severity_summary(read_table(spark, base_dir, "alerts"))


def alert_severity_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active alerts per severity as one row holding a severity -> count map."""
    return metrics.alert_severity_map(read_table(spark, base_dir, "alerts"))


ALERT_SEVERITY_SUMMARY_SQL = """
SELECT severity, count(*) AS count FROM alerts WHERE status = 'active' GROUP BY severity
"""


def oracle_statements(as_of: datetime = TABLES_AS_OF) -> dict[str, str]:
    """The SQL statements above rendered for one as_of, keyed by plan name."""
    from authlens.plans.sqltext import render, utc_naive
    as_of = instant(as_of)
    day, hour = as_of - PERIODS["day"], as_of - PERIODS["hour"]
    out = {
        "dashboard_overview": render(DASHBOARD_OVERVIEW_SQL, day_start=day, hour_start=hour),
        "top_users": utc_naive(render(TOP_USERS_SQL, start=day, limit=10), ["last_activity"]),
        "metrics_by_application": render(METRICS_BY_APPLICATION_SQL, start=day),
        "metrics_by_realm": render(METRICS_BY_REALM_SQL, start=day),
        "failures_by_error_code": render(FAILURES_BY_ERROR_CODE_SQL, start=day, limit=10),
        "suspicious_ips": render(SUSPICIOUS_IPS_SQL, start=day, min_failures=5, limit=10),
        "failures_over_time": render(FAILURES_OVER_TIME_SQL, start=day),
        "session_stats": render(SESSION_STATS_SQL, start=day),
        "sessions_by_realm": SESSIONS_BY_REALM_SQL,
        "alert_severity_summary": ALERT_SEVERITY_SUMMARY_SQL,
    }
    for period, fmt in TREND_STRFTIME.items():
        out[f"auth_trends_{period}"] = render(AUTH_TRENDS_SQL, fmt=fmt,
                                              start=as_of - PERIODS[period])
    return out
