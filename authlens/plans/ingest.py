"""Ingest plans and jobs.

The plan functions return the accepted rows of the posted requests.  The jobs
also write: rejected requests go to a quarantine table with their reasons,
accepted ones are appended to the stored table with new row ids.  Jobs are
idempotent: new rows carry identifiers derived from their post key, and rows
whose identifier is already stored (or already quarantined) are skipped, so
rerunning a job on the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import ingest
from authlens.schemas import ALERTS, AUTH_SESSIONS, STORED_EVENT
from authlens.sources import read_table
from authlens.sources.store import TableStore, append_new, quarantine


def ingest_single_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted single event posts, shaped as stored events."""
    return ingest.ingest_single_events(read_table(spark, base_dir, "event_posts"))[0]


def ingest_bulk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the accepted bulk calls, shaped as stored events."""
    return ingest.ingest_bulk_events(read_table(spark, base_dir, "event_posts"))[0]


def ingest_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single event posts accepted, and rejected per failed rule."""
    return ingest.rule_counts(read_table(spark, base_dir, "event_posts"))


def open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """New active sessions from the accepted session-open requests."""
    return ingest.open_sessions(read_table(spark, base_dir, "session_posts"))[0]


def open_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New active alerts from the accepted alert-create requests."""
    return ingest.open_alerts(read_table(spark, base_dir, "alert_posts"))[0]


def run_event_ingest(spark: SparkSession, posts: DataFrame, store: TableStore) -> dict:
    """Ingest single posts and bulk calls into ``auth_events`` of ``store``.

    Rejected single posts go to ``event_post_quarantine`` (with ``errors``),
    rejected bulk calls to ``bulk_call_quarantine`` (with ``reason``).  All
    accepted events of the run are appended in one write.
    """
    single, single_rejected = ingest.ingest_single_events(posts)
    bulk, bulk_rejected = ingest.ingest_bulk_events(posts)
    quarantine(store, "event_post_quarantine", single_rejected, ["batch_id", "item_no"])
    quarantine(store, "bulk_call_quarantine", bulk_rejected, ["batch_id"])
    accepted = single.unionByName(bulk)
    appended = append_new(store, "auth_events", STORED_EVENT, accepted, "event_id",
                          "created_at")
    return {"appended": appended}


def run_open_sessions(spark: SparkSession, requests: DataFrame, store: TableStore) -> dict:
    """Append new sessions to ``auth_sessions``; quarantine rejected requests."""
    accepted, rejected = ingest.open_sessions(requests)
    quarantine(store, "session_request_quarantine", rejected, ["request_id"])
    appended = append_new(store, "auth_sessions", AUTH_SESSIONS, accepted, "session_id",
                           "started_at")
    return {"appended": appended}


def run_open_alerts(spark: SparkSession, requests: DataFrame, store: TableStore) -> dict:
    """Append new alerts to ``alerts``; quarantine rejected requests."""
    accepted, rejected = ingest.open_alerts(requests)
    quarantine(store, "alert_request_quarantine", rejected, ["request_id"])
    appended = append_new(store, "alerts", ALERTS, accepted, "alert_id", "triggered_at")
    return {"appended": appended}


# SQL statements of the accepted rows (identifier columns left out: they are
# derived by hashing and checked separately).  {ipv4}, {ipv6}, {iso} are the
# validation patterns of authlens.functions.validation.
_EVENT_RULES_SQL = """
  event_type IS NOT NULL AND length(event_type) > 0
  AND coalesce(status IN ('success', 'failure', 'pending'), false)
"""
_META_SQL = """CASE WHEN regexp_matches(metadata, '^\\s*null\\s*$') THEN NULL
       ELSE nullif(metadata, '') END"""
_OBJECT_SQL = """(metadata IS NULL OR regexp_matches(metadata, '^\\s*null\\s*$')
   OR coalesce(json_valid(metadata) AND json_type(metadata) = 'OBJECT', false))"""
_IP_SQL = """(client_ip IS NULL OR regexp_matches(client_ip, {ipv4})
   OR regexp_matches(client_ip, {ipv6}))"""

INGEST_SINGLE_EVENTS_SQL = """
SELECT batch_id, item_no, event_type, received_at AS "timestamp",
       nullif(user_id, '') AS user_id, nullif(username, '') AS username,
       coalesce(client_ip, request_ip) AS client_ip,
       coalesce(nullif(user_agent, ''), request_agent) AS user_agent,
       nullif(realm, '') AS realm, nullif(application, '') AS application, status,
       nullif(error_code, '') AS error_code, nullif(error_message, '') AS error_message,
       nullif(session_id, '') AS session_id,
       nullif(TRY_CAST(duration_ms AS INTEGER), 0) AS duration_ms,
       """ + _META_SQL + """ AS metadata, received_at AS created_at
FROM (SELECT DISTINCT * FROM event_posts WHERE route = 'single') p
WHERE """ + _EVENT_RULES_SQL + """ AND """ + _IP_SQL + """
  AND (duration_ms IS NULL OR regexp_matches(duration_ms, '^[0-9]+$'))
  AND """ + _OBJECT_SQL

INGEST_BULK_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM event_posts WHERE route = 'bulk'),
calls AS (SELECT batch_id FROM p GROUP BY batch_id
          HAVING count(*) <= 1000 AND bool_and(""" + _EVENT_RULES_SQL + """))
SELECT batch_id, item_no, event_type,
       CASE WHEN coalesce("timestamp", '') = '' THEN received_at
            WHEN regexp_matches("timestamp", {iso}) THEN TRY_CAST(
              CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
                   THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END
         AS "timestamp",
       nullif(user_id, '') AS user_id, nullif(username, '') AS username,
       nullif(client_ip, '') AS client_ip, nullif(user_agent, '') AS user_agent,
       nullif(realm, '') AS realm, nullif(application, '') AS application, status,
       nullif(error_code, '') AS error_code, nullif(error_message, '') AS error_message,
       nullif(session_id, '') AS session_id,
       nullif(CASE WHEN regexp_matches(duration_ms, '^-?[0-9]+$')
                   THEN TRY_CAST(duration_ms AS INTEGER) END, 0) AS duration_ms,
       """ + _META_SQL + """ AS metadata, received_at AS created_at
FROM p JOIN calls USING (batch_id)
"""

OPEN_SESSIONS_SQL = """
SELECT request_id, user_id, nullif(username, '') AS username,
       coalesce(client_ip, request_ip) AS client_ip,
       coalesce(nullif(user_agent, ''), request_agent) AS user_agent,
       nullif(realm, '') AS realm, nullif(application, '') AS application,
       received_at AS started_at, received_at AS last_activity,
       CAST(NULL AS TIMESTAMPTZ) AS ended_at, 'active' AS status,
       """ + _META_SQL + """ AS metadata
FROM (SELECT DISTINCT * FROM session_posts) p
WHERE user_id IS NOT NULL AND length(user_id) > 0 AND """ + _IP_SQL + " AND " + _OBJECT_SQL

OPEN_ALERTS_SQL = """
SELECT request_id, alert_type, severity, title, nullif(description, '') AS description,
       nullif(source, '') AS source, 'active' AS status, received_at AS triggered_at,
       CAST(NULL AS TIMESTAMPTZ) AS acknowledged_at, CAST(NULL AS VARCHAR) AS acknowledged_by,
       CAST(NULL AS TIMESTAMPTZ) AS resolved_at, CAST(NULL AS VARCHAR) AS resolved_by,
       """ + _META_SQL + """ AS metadata
FROM (SELECT DISTINCT * FROM alert_posts) p
WHERE alert_type IS NOT NULL AND length(alert_type) > 0
  AND coalesce(severity IN ('info', 'warning', 'critical'), false)
  AND title IS NOT NULL AND length(title) > 0 AND length(title) <= 255
  AND """ + _OBJECT_SQL


def oracle_statements() -> dict[str, str]:
    """The statements above with the validation patterns filled in."""
    from authlens.functions.validation import ISO_DATETIME, IPV4_PATTERN, IPV6_PATTERN
    from authlens.plans.sqltext import sql_value
    params = {"ipv4": sql_value(IPV4_PATTERN), "ipv6": sql_value(IPV6_PATTERN),
              "iso": sql_value(ISO_DATETIME)}
    from authlens.plans.sqltext import utc_naive
    event_times = ["timestamp", "created_at"]
    return {
        "ingest_single_events": utc_naive(INGEST_SINGLE_EVENTS_SQL.format(**params),
                                          event_times),
        "ingest_bulk_events": utc_naive(INGEST_BULK_EVENTS_SQL.format(**params), event_times),
        "open_sessions": utc_naive(OPEN_SESSIONS_SQL.format(**params),
                                   ["started_at", "last_activity", "ended_at"]),
        "open_alerts": utc_naive(OPEN_ALERTS_SQL.format(**params),
                                 ["triggered_at", "acknowledged_at", "resolved_at"]),
    }
