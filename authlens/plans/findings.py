"""Plans that look for misuse, check the stored tables and summarise their history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import findings
from authlens.plans import TABLES_AS_OF
from authlens.plans.maintenance import upsert_rollup
from authlens.sources import read_table


def check_stored_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows with a repeated key or a value that isn't allowed."""
    return findings.broken_rules({name: read_table(spark, base_dir, name) for name in findings.RULES})


CHECK_STORED_TABLES_SQL = """
SELECT 'auth_events' AS table_name, id AS row_id, 'unique' AS rule FROM auth_events
QUALIFY count(*) OVER (PARTITION BY event_id) > 1
UNION ALL SELECT 'auth_sessions', id, 'unique' FROM auth_sessions QUALIFY count(*) OVER (PARTITION BY session_id) > 1
UNION ALL SELECT 'api_access_logs', id, 'unique' FROM api_access_logs QUALIFY count(*) OVER (PARTITION BY request_id) > 1
UNION ALL SELECT 'alerts', id, 'unique' FROM alerts QUALIFY count(*) OVER (PARTITION BY alert_id) > 1
UNION ALL SELECT 'metrics_hourly', id, 'unique' FROM metrics_hourly
QUALIFY count(*) OVER (PARTITION BY metric_type, metric_name, dimension, dimension_value, hour_timestamp) > 1
UNION ALL SELECT 'auth_events', id, 'status' FROM auth_events
WHERE status IS NULL OR status NOT IN ('success', 'failure', 'pending')
UNION ALL SELECT 'auth_sessions', id, 'status' FROM auth_sessions WHERE status IS NULL OR status NOT IN ('active', 'ended', 'expired')
UNION ALL SELECT 'alerts', id, 'status' FROM alerts WHERE status IS NULL OR status NOT IN ('active', 'acknowledged', 'resolved')
UNION ALL SELECT 'alerts', id, 'severity' FROM alerts WHERE severity IS NULL OR severity NOT IN ('info', 'warning', 'critical')
"""


def breached_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts signed in to from an address that had just failed many times."""
    return findings.breached_accounts(read_table(spark, base_dir, "auth_events"))


BREACHED_ACCOUNTS_SQL = """
WITH b AS (SELECT s.client_ip, s.user_id, s.id, s."timestamp" AS t, count(*) AS n
           FROM auth_events s JOIN auth_events f ON f.client_ip = s.client_ip AND f.status = 'failure'
             AND f."timestamp" >= s."timestamp" - INTERVAL 1 HOUR AND f."timestamp" < s."timestamp"
           WHERE s.status = 'success' AND s.user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 5)
SELECT client_ip, user_id, count(*) AS breaches, timezone('UTC', min(t)) AS first_breach,
       timezone('UTC', max(t)) AS last_breach, max(n) AS max_failures
FROM b GROUP BY client_ip, user_id
"""


def misused_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions used by others than the user who opened them."""
    return findings.misused_sessions(read_table(spark, base_dir, "auth_sessions"), read_table(spark, base_dir, "auth_events"))


MISUSED_SESSIONS_SQL = """
SELECT s.id, s.session_id, s.user_id, count(DISTINCT e.user_id) AS other_users, count(DISTINCT e.client_ip) AS other_ips,
       timezone('UTC', min(e."timestamp")) AS first_seen, timezone('UTC', max(e."timestamp")) AS last_seen
FROM auth_sessions s JOIN auth_events e ON e.session_id = s.session_id AND e.user_id != s.user_id
GROUP BY s.id, s.session_id, s.user_id
"""


def alert_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fast alerts are picked up and resolved."""
    return findings.alert_response_times(read_table(spark, base_dir, "alerts"))


ALERT_RESPONSE_TIMES_SQL = """
WITH t AS (SELECT *, (epoch_us(least(acknowledged_at, resolved_at)) - epoch_us(triggered_at)) / 1e6 AS response,
                  (epoch_us(resolved_at) - epoch_us(triggered_at)) / 1e6 AS resolution FROM alerts)
SELECT alert_type, severity, count(*) AS alerts, count(*) FILTER (WHERE status IN ('active', 'acknowledged')) AS open_alerts,
       median(response) AS median_response_s, median(resolution) AS median_resolution_s
FROM t GROUP BY alert_type, severity
"""


def usage_history(spark: SparkSession, base_dir: str, as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Daily sign-ins from the hourly metrics, brought up to date first."""
    return findings.usage_history(upsert_rollup(spark, base_dir, as_of))


USAGE_HISTORY_SQL = """
WITH d AS (SELECT CAST(hour_timestamp AS DATE) AS day, dimension, dimension_value,
                  sum(metric_value) FILTER (WHERE metric_name = 'total') AS total,
                  sum(metric_value) FILTER (WHERE metric_name = 'success') AS success,
                  sum(metric_value) FILTER (WHERE metric_name = 'failure') AS failure
           FROM ({metrics}) WHERE metric_type = 'auth' GROUP BY 1, 2, 3)
SELECT *, CASE WHEN total = 0 THEN 100.0 ELSE round(success / total * 100, 2) END AS success_rate FROM d
"""


def oracle_statements() -> dict[str, str]:
    from authlens.plans.maintenance import oracle_statements as maintenance
    return {
        "check_stored_tables": CHECK_STORED_TABLES_SQL, "breached_accounts": BREACHED_ACCOUNTS_SQL,
        "misused_sessions": MISUSED_SESSIONS_SQL, "alert_response_times": ALERT_RESPONSE_TIMES_SQL,
        "usage_history": USAGE_HISTORY_SQL.format(metrics=maintenance()["upsert_rollup"]),
    }
