"""Everything posted since the last run, stored in one job, and the dashboard after it.

New events, sessions and alerts, the sessions and alerts after their commands, the
refused commands and the quarantined requests become visible together.  A job that
stops at any write has changed nothing, and one that runs again on the same input
stores nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from authlens.functions.timewin import instant
from authlens.operators import ingest, metrics
from authlens.plans import TABLES_AS_OF
from authlens.plans.lifecycle import after_commands
from authlens.schemas import ALERTS, API_ACCESS_LOGS, AUTH_EVENTS, AUTH_SESSIONS, STORED_EVENT
from authlens.session import run_folder
from authlens.sources import read_table
from authlens.sources.store import TableStore, new_rows, not_yet_in


@dataclass
class Incoming:
    """What clients posted: raw requests and commands."""

    event_posts: DataFrame
    session_posts: DataFrame
    session_ends: DataFrame
    alert_posts: DataFrame
    alert_actions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Incoming:
        return cls(*[read_table(spark, folder, f.name) for f in fields(cls)])


def run_refresh(store: TableStore, posted: Incoming) -> None:
    """Takes ``posted`` into ``auth_events``, ``auth_sessions`` and ``alerts`` of ``store``.

    Commands act on the rows stored before the run, not on those it creates.
    """
    single, bad_posts = ingest.ingest_single_events(posted.event_posts)
    bulk, bad_calls = ingest.ingest_bulk_events(posted.event_posts)
    opened, bad_sessions = ingest.open_sessions(posted.session_posts)
    raised, bad_alerts = ingest.open_alerts(posted.alert_posts)
    with store.job() as job:
        job.add("auth_events", new_rows(store, "auth_events", STORED_EVENT, single.unionByName(bulk), "event_id", "created_at"))
        for table, schema, operation, commands, new, key, time in (
                ("auth_sessions", AUTH_SESSIONS, "end_sessions", posted.session_ends, opened, "session_id", "started_at"),
                ("alerts", ALERTS, "apply_alert_actions", posted.alert_actions, raised, "alert_id", "triggered_at")):
            after = after_commands(store, job, operation, commands)
            job.replace(table, after.unionByName(new_rows(store, table, schema, new, key, time)))
        for name, rejected, keys in (("event_post_quarantine", bad_posts, ["batch_id", "item_no"]),
                                     ("bulk_call_quarantine", bad_calls, ["batch_id"]),
                                     ("session_request_quarantine", bad_sessions, ["request_id"]),
                                     ("alert_request_quarantine", bad_alerts, ["request_id"])):
            job.add(name, not_yet_in(store, name, rejected, keys, "received_at"))


def stored_overview(store: TableStore, as_of: datetime) -> DataFrame:
    """The dashboard's headline row over the tables of ``store``."""
    return metrics.dashboard_overview(
        store.read("auth_events", AUTH_EVENTS), store.read("auth_sessions", AUTH_SESSIONS),
        store.read("alerts", ALERTS), store.read("api_access_logs", API_ACCESS_LOGS), instant(as_of))


def refresh_dashboard(spark: SparkSession, base_dir: str, as_of: datetime = TABLES_AS_OF) -> DataFrame:
    """Takes in all posts and commands of ``base_dir`` on top of its tables, which stay
    as they are, and returns the dashboard overview of the result."""
    store = TableStore(spark, run_folder(spark, "refresh_dashboard"), tables=base_dir)
    run_refresh(store, Incoming.read(spark, base_dir))
    return stored_overview(store, as_of)
