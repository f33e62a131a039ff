"""Lifecycle plans and jobs: end sessions, acknowledge / resolve alerts.

The plans return the whole table after the commands.  The jobs also write the
refused commands with their reasons and make the new table version current;
running a job again with the same commands changes nothing, because every
command that took effect left its target in a state it cannot act on again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import lifecycle
from authlens.sources import read_table
from authlens.sources.store import Job, TableStore, not_yet_in


def end_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions after the end-session commands."""
    return lifecycle.end_sessions(read_table(spark, base_dir, "auth_sessions"),
                                  read_table(spark, base_dir, "session_ends"))[0]


def acknowledge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after the acknowledge commands."""
    return lifecycle.acknowledge_alerts(read_table(spark, base_dir, "alerts"),
                                        read_table(spark, base_dir, "alert_actions"))[0]


def resolve_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after the resolve commands."""
    return lifecycle.resolve_alerts(read_table(spark, base_dir, "alerts"),
                                    read_table(spark, base_dir, "alert_actions"))[0]


def apply_alert_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after the whole mixed command log."""
    return lifecycle.apply_alert_actions(read_table(spark, base_dir, "alerts"),
                                         read_table(spark, base_dir, "alert_actions"))[0]


_OPERATORS = {
    "end_sessions": ("auth_sessions", lifecycle.end_sessions),
    "acknowledge_alerts": ("alerts", lifecycle.acknowledge_alerts),
    "resolve_alerts": ("alerts", lifecycle.resolve_alerts),
    "apply_alert_actions": ("alerts", lifecycle.apply_alert_actions),
}


def run_commands(spark: SparkSession, store: TableStore, operation: str,
                 commands: DataFrame) -> dict:
    """Apply ``commands`` to the current version of the table in ``store``.

    The table's next version and the records of the commands become visible
    together, so a job that stops at any point has done nothing, whatever other
    jobs do before it runs again.  Commands already recorded are skipped.
    """
    with store.job() as job:
        return {"version": job.replace(_OPERATORS[operation][0], after_commands(store, job, operation, commands))}


def after_commands(store: TableStore, job: Job, operation: str, commands: DataFrame) -> DataFrame:
    """The table after the commands that have no record yet; ``job`` records them:
    refused ones with their reason in ``<operation>_refused``, the others in
    ``<operation>_applied``."""
    table_name, operator = _OPERATORS[operation]
    for outcome in ("refused", "applied"):
        commands = not_yet_in(store, f"{operation}_{outcome}", commands, ["cmd_id"], "cmd_ts")
    commands = commands.checkpoint()
    table, refused = operator(store.read(table_name), commands)
    refused = refused.checkpoint()
    job.add(f"{operation}_refused", refused)
    job.add(f"{operation}_applied", commands.join(refused.select("cmd_id"), "cmd_id", "left_anti"))
    return table


_ALERT_COLS = """a.id, a.alert_id, a.alert_type, a.severity, a.title, a.description, a.source"""

END_SESSIONS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY session_row_id ORDER BY cmd_ts, cmd_id) AS rn
           FROM session_ends)
SELECT s.id, s.session_id, s.user_id, s.username, s.client_ip, s.user_agent, s.realm,
       s.application, s.started_at, s.last_activity,
       CASE WHEN s.status = 'active' AND c.cmd_id IS NOT NULL THEN c.cmd_ts ELSE s.ended_at END
         AS ended_at,
       CASE WHEN s.status = 'active' AND c.cmd_id IS NOT NULL THEN 'ended' ELSE s.status END
         AS status,
       s.metadata
FROM auth_sessions s LEFT JOIN c ON c.session_row_id = s.id AND c.rn = 1
"""

# {actions} lists the actions the operation takes; acknowledge applies only when
# it precedes the first resolve.
ALERT_ACTIONS_SQL = """
WITH v AS (SELECT * FROM alert_actions
           WHERE actor IS NOT NULL AND length(actor) > 0 AND action IN ({actions})),
f AS (SELECT *, row_number() OVER (PARTITION BY alert_row_id, action ORDER BY cmd_ts, cmd_id) AS rn
      FROM v),
s AS (SELECT a.*, k.cmd_ts AS ack_ts, k.cmd_id AS ack_id, k.actor AS ack_by,
             r.cmd_ts AS res_ts, r.cmd_id AS res_id, r.actor AS res_by
      FROM alerts a
      LEFT JOIN f k ON k.alert_row_id = a.id AND k.action = 'acknowledge' AND k.rn = 1
      LEFT JOIN f r ON r.alert_row_id = a.id AND r.action = 'resolve' AND r.rn = 1),
d AS (SELECT *,
        status = 'active' AND ack_id IS NOT NULL
          AND (res_id IS NULL OR ack_ts < res_ts OR (ack_ts = res_ts AND ack_id < res_id)) AS ack_ok,
        status IN ('active', 'acknowledged') AND res_id IS NOT NULL AS res_ok
      FROM s)
SELECT id, alert_id, alert_type, severity, title, description, source,
       CASE WHEN res_ok THEN 'resolved' WHEN ack_ok THEN 'acknowledged' ELSE status END AS status,
       triggered_at,
       CASE WHEN ack_ok THEN ack_ts ELSE acknowledged_at END AS acknowledged_at,
       CASE WHEN ack_ok THEN ack_by ELSE acknowledged_by END AS acknowledged_by,
       CASE WHEN res_ok THEN res_ts ELSE resolved_at END AS resolved_at,
       CASE WHEN res_ok THEN res_by ELSE resolved_by END AS resolved_by,
       metadata
FROM d
"""


def oracle_statements() -> dict[str, str]:
    from authlens.plans.sqltext import timestamp_columns, utc_naive
    from authlens.schemas import ALERTS, AUTH_SESSIONS
    alerts = timestamp_columns(ALERTS)
    return {
        "end_sessions": utc_naive(END_SESSIONS_SQL, timestamp_columns(AUTH_SESSIONS)),
        "acknowledge_alerts": utc_naive(ALERT_ACTIONS_SQL.format(actions="'acknowledge'"),
                                        alerts),
        "resolve_alerts": utc_naive(ALERT_ACTIONS_SQL.format(actions="'resolve'"), alerts),
        "apply_alert_actions": utc_naive(
            ALERT_ACTIONS_SQL.format(actions="'acknowledge', 'resolve'"), alerts),
    }
