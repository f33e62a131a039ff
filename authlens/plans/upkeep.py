"""Upkeep of the stored tables: idle sessions, repeated events, security alerts,
storage by day; and the reports that replay a policy or read the access log.

Each ``run_*`` job changes a table store.  The plans of the same name run the job on
top of a folder of tables, which stays as it is, and return the result.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions.timewin import instant
from authlens.operators import access, lockouts, rollup, security, upkeep
from authlens.plans import TABLES_AS_OF
from authlens.plans.sqltext import render, timestamp_columns, utc_naive
from authlens.schemas import ALERTS, AUTH_EVENTS, AUTH_SESSIONS, TABLES, TIME_COLUMN
from authlens.session import run_folder
from authlens.sources import read_table
from authlens.sources.days import DayTable
from authlens.sources.store import TableStore, new_rows

IDLE_TIMEOUT = timedelta(minutes=60)
HELD_REPEATS = 3_000_000  # ids of removed events that are sent to every executor at most


def run_expire_idle_sessions(store: TableStore, as_of: datetime, timeout: timedelta = IDLE_TIMEOUT) -> int:
    """Brings ``auth_sessions`` up to date with the event log; returns its version.
    Again with the same ``as_of``, the job changes nothing."""
    sessions = store.read("auth_sessions", AUTH_SESSIONS)
    return store.replace("auth_sessions", upkeep.expire_idle_sessions(
        sessions, store.read("auth_events", AUTH_EVENTS), as_of, timeout))


def expire_idle_sessions(spark: SparkSession, base_dir: str, as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """All sessions after those idle for over an hour have expired."""
    store = TableStore(spark, run_folder(spark, "expire_idle_sessions"), tables=base_dir)
    run_expire_idle_sessions(store, as_of)
    return store.read("auth_sessions")


EXPIRE_IDLE_SESSIONS_SQL = """
WITH l AS (SELECT session_id, max("timestamp") AS latest FROM auth_events GROUP BY session_id),
s AS (SELECT auth_sessions.*, greatest(last_activity, latest) AS seen FROM auth_sessions LEFT JOIN l USING (session_id))
SELECT id, session_id, user_id, username, client_ip, user_agent, realm, application, started_at,
       CASE WHEN status = 'active' THEN seen ELSE last_activity END AS last_activity, ended_at,
       CASE WHEN status = 'active' AND seen < {limit} THEN 'expired' ELSE status END AS status, metadata
FROM s
"""


def run_remove_repeated_events(store: TableStore) -> None:
    """Replaces ``auth_events`` by its cleaned version and adds the removed rows, with
    the id of the row that stayed, to ``auth_events_repeated``, both at once.  A second
    run finds nothing to remove.

    Repeats are few beside the events, so their ids go to where the events are read,
    and whole events are not shuffled; only more than ``HELD_REPEATS`` are joined by a shuffle.
    Ids grow as events are stored, so what was cleaned before isn't read again for the
    removed rows: its files hold none of their ids."""
    events = store.read("auth_events")
    repeated = upkeep.repeated_events(events).checkpoint()
    count, lowest, highest = repeated.agg(F.count("*"), F.min("id"), F.max("id")).first()
    if count <= HELD_REPEATS:
        repeated = F.broadcast(repeated)
    with store.job() as job:
        job.replace("auth_events", events.join(repeated.select("id"), "id", "left_anti").select(events.columns))
        job.add("auth_events_repeated", events.where(F.col("id").between(lowest, highest)).join(repeated, "id"))


def remove_repeated_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events without those stored again under new ids."""
    store = TableStore(spark, run_folder(spark, "remove_repeated_events"), tables=base_dir)
    run_remove_repeated_events(store)
    return store.read("auth_events", AUTH_EVENTS)


REMOVE_REPEATED_EVENTS_SQL = """
SELECT * FROM auth_events QUALIFY "timestamp" IS NULL OR row_number() OVER (
  PARTITION BY event_type, "timestamp", user_id, username, client_ip, user_agent, realm, application, status,
               error_code, error_message, session_id, duration_ms, metadata
  ORDER BY created_at, id) = 1
"""


def run_raise_security_alerts(store: TableStore, as_of: datetime, period: str = "day") -> DataFrame:
    """Adds an alert to ``alerts`` for each suspicious address and user that has no
    unresolved one from this job; returns the new alerts."""
    alerts = store.read("alerts", ALERTS)
    found = security.failing_subjects(store.read("auth_events", AUTH_EVENTS), as_of, period)
    raised = security.without_open_alerts(found, alerts).checkpoint()
    with store.job() as job:
        job.add("alerts", new_rows(store, "alerts", ALERTS, security.stored_alerts(raised), "alert_id", "triggered_at"))
    return raised


def raise_security_alerts(spark: SparkSession, base_dir: str, period: str = "day", as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """The alerts raised for failed sign-ins of the period."""
    store = TableStore(spark, run_folder(spark, "raise_security_alerts"), tables=base_dir)
    return run_raise_security_alerts(store, as_of, period)


# Number of failures of each suspicious address and user.
FAILING_SUBJECTS_SQL = """
WITH f AS (SELECT client_ip, user_id FROM auth_events WHERE status = 'failure' AND "timestamp" >= {start})
SELECT 'client_ip' AS subject_type, client_ip AS subject, count(*) AS failure_count
FROM f WHERE client_ip IS NOT NULL GROUP BY client_ip HAVING count(*) >= 5
UNION ALL
SELECT 'user_id', user_id, count(*) FROM f WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 3
"""


def day_table(spark: SparkSession, root: str, name: str) -> DayTable:
    """Table ``name`` as stored by day under ``root``."""
    return DayTable(spark, f"{root}/{name}", TABLES[name], TIME_COLUMN[name])


def store_by_day(spark: SparkSession, base_dir: str, root: str) -> dict[str, list]:
    """Brings the tables under ``root`` in line with those of ``base_dir``; returns the
    days written or removed per table."""
    return {name: day_table(spark, root, name).save(read_table(spark, base_dir, name)) for name in TIME_COLUMN}


def retain_by_day(spark: SparkSession, root: str, as_of: datetime) -> dict[str, list]:
    """Applies each table's retention period to the tables stored by day; returns the
    days removed, and the one rewritten."""
    return {name: day_table(spark, root, name).drop_before(instant(as_of) - timedelta(days=days))
            for name, (days, _) in rollup.RETENTION.items()}


def store_tables_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the five tables with a time by day and counts what is stored."""
    root = run_folder(spark, "store_tables_by_day")
    store_by_day(spark, base_dir, root)
    counts = []
    for name in TIME_COLUMN:
        table = day_table(spark, root, name)
        counts.append(table.read().groupBy(F.col(table.day).alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "day", "row_count"))
    return reduce(DataFrame.unionByName, counts)


STORE_TABLES_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, CAST(timezone('UTC', "{time}") AS DATE) AS day, count(*) AS row_count
FROM {name} GROUP BY 2""" for name, time in TIME_COLUMN.items())


def account_lockouts(spark: SparkSession, base_dir: str, max_attempts: int = 5, minutes: int = 15) -> DataFrame:
    """When each account would have been locked under the lockout policy."""
    return lockouts.account_lockouts(read_table(spark, base_dir, "auth_events"), max_attempts, timedelta(minutes=minutes))


def api_endpoint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily load, errors and response times of each endpoint."""
    return access.api_endpoint_report(read_table(spark, base_dir, "api_access_logs"))


API_ENDPOINT_REPORT_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, method,
       array_to_string(list_transform(string_split(split_part(endpoint, '?', 1), '/'), lambda s, i:
         CASE WHEN i > 1 AND regexp_full_match(s, '[0-9]+') THEN ':id' ELSE s END), '/') AS endpoint,
       count(*) AS requests, count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_errors,
       avg(response_time_ms) AS avg_response_ms, quantile_disc(response_time_ms, 0.95) AS p95_response_ms
FROM api_access_logs GROUP BY ALL
"""


def oracle_statements(as_of: datetime = TABLES_AS_OF) -> dict[str, str]:
    return {
        "expire_idle_sessions": utc_naive(render(EXPIRE_IDLE_SESSIONS_SQL, limit=instant(as_of) - IDLE_TIMEOUT),
                                          timestamp_columns(AUTH_SESSIONS)),
        "remove_repeated_events": utc_naive(REMOVE_REPEATED_EVENTS_SQL, timestamp_columns(AUTH_EVENTS)),
        "store_tables_by_day": STORE_TABLES_BY_DAY_SQL,
        "api_endpoint_report": API_ENDPOINT_REPORT_SQL,
    }
