"""Explicit schemas of the stored tables and of the raw request logs.

Reads never infer a schema: every table is read with the StructType below, so a
file with a missing column yields NULLs and a wrong type fails fast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()

AUTH_EVENTS = _schema(
    ("id", L), ("event_id", S), ("event_type", S), ("timestamp", T), ("user_id", S),
    ("username", S), ("client_ip", S), ("user_agent", S), ("realm", S), ("application", S),
    ("status", S), ("error_code", S), ("error_message", S), ("session_id", S),
    ("duration_ms", I), ("metadata", S), ("created_at", T),
)

AUTH_SESSIONS = _schema(
    ("id", L), ("session_id", S), ("user_id", S), ("username", S), ("client_ip", S),
    ("user_agent", S), ("realm", S), ("application", S), ("started_at", T),
    ("last_activity", T), ("ended_at", T), ("status", S), ("metadata", S),
)

ALERTS = _schema(
    ("id", L), ("alert_id", S), ("alert_type", S), ("severity", S), ("title", S),
    ("description", S), ("source", S), ("status", S), ("triggered_at", T),
    ("acknowledged_at", T), ("acknowledged_by", S), ("resolved_at", T), ("resolved_by", S),
    ("metadata", S),
)

API_ACCESS_LOGS = _schema(
    ("id", L), ("request_id", S), ("timestamp", T), ("method", S), ("endpoint", S),
    ("client_ip", S), ("user_agent", S), ("user_id", S), ("status_code", I),
    ("response_time_ms", I), ("request_size", I), ("response_size", I), ("error_message", S),
)

METRICS_HOURLY = _schema(
    ("id", L), ("metric_type", S), ("metric_name", S), ("metric_value", D), ("dimension", S),
    ("dimension_value", S), ("hour_timestamp", T), ("created_at", T),
)

EVENT_POSTS = _schema(
    ("batch_id", S), ("item_no", I), ("route", S), ("received_at", T), ("request_ip", S),
    ("request_agent", S), ("event_type", S), ("status", S), ("timestamp", S), ("user_id", S),
    ("username", S), ("client_ip", S), ("user_agent", S), ("realm", S), ("application", S),
    ("error_code", S), ("error_message", S), ("session_id", S), ("duration_ms", S),
    ("metadata", S),
)

SESSION_POSTS = _schema(
    ("request_id", S), ("received_at", T), ("request_ip", S), ("request_agent", S),
    ("user_id", S), ("username", S), ("client_ip", S), ("user_agent", S), ("realm", S),
    ("application", S), ("metadata", S),
)

SESSION_ENDS = _schema(("cmd_id", S), ("cmd_ts", T), ("session_row_id", L))

ALERT_POSTS = _schema(
    ("request_id", S), ("received_at", T), ("alert_type", S), ("severity", S), ("title", S),
    ("description", S), ("source", S), ("metadata", S),
)

ALERT_ACTIONS = _schema(
    ("cmd_id", S), ("cmd_ts", T), ("alert_row_id", L), ("action", S), ("actor", S),
)

# Stored events as ingest appends them: the event columns plus the key of the
# post they came from (NULL for events stored by other means).
STORED_EVENT = StructType(AUTH_EVENTS.fields + [StructField("batch_id", S, True),
                                                StructField("item_no", I, True)])

TABLES: dict[str, StructType] = {
    "auth_events": AUTH_EVENTS,
    "auth_sessions": AUTH_SESSIONS,
    "alerts": ALERTS,
    "api_access_logs": API_ACCESS_LOGS,
    "metrics_hourly": METRICS_HOURLY,
    "event_posts": EVENT_POSTS,
    "session_posts": SESSION_POSTS,
    "session_ends": SESSION_ENDS,
    "alert_posts": ALERT_POSTS,
    "alert_actions": ALERT_ACTIONS,
}

# The time column that windows, ranges and retention apply to, per table.
TIME_COLUMN = {
    "auth_events": "timestamp",
    "auth_sessions": "started_at",
    "alerts": "triggered_at",
    "api_access_logs": "timestamp",
    "metrics_hourly": "hour_timestamp",
}

# Allowed values of the status and severity fields.
EVENT_STATUSES = ("success", "failure", "pending")
SESSION_STATUSES = ("active", "ended", "expired")
ALERT_STATUSES = ("active", "acknowledged", "resolved")
ALERT_SEVERITIES = ("info", "warning", "critical")

# Columns of a stored event as ingest produces it, keyed by the post it came from.
INGESTED_EVENT_COLUMNS = (
    "batch_id", "item_no", "event_id", "event_type", "timestamp", "user_id", "username",
    "client_ip", "user_agent", "realm", "application", "status", "error_code",
    "error_message", "session_id", "duration_ms", "metadata", "created_at",
)
