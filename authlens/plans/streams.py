"""Streaming plans: each reads its tables as streams, runs the streaming job
until the available input is consumed, and returns the resulting table.

Every run works in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``): its streaming checkpoint and its result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.schemas import INGESTED_EVENT_COLUMNS, STORED_EVENT
from authlens.session import run_folder
from authlens.sources import read_stream, read_table
from authlens.sources.store import TableStore
from authlens.streaming import alerts, ingest, rollup, trends


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_auth_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sign-in counts maintained from the event stream."""
    root = run_folder(spark, "stream_auth_trends")
    store = TableStore(spark, root + "/tables")
    _run(trends.stream_auth_trends(read_stream(spark, base_dir, "auth_events"), store,
                                   root + "/checkpoint", available_now=True))
    return trends.current_trends(store)


def stream_auth_trends_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute sign-in counts maintained from the event stream (the live
    one-hour view of the trend chart)."""
    root = run_folder(spark, "stream_auth_trends_minute")
    store = TableStore(spark, root + "/tables")
    _run(trends.stream_auth_trends(read_stream(spark, base_dir, "auth_events"), store,
                                   root + "/checkpoint", available_now=True,
                                   bucket="1 minute", table="auth_trends_minute"))
    return trends.current_trends(store, "auth_trends_minute")


def stream_suspicious_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brute-force windows flagged from the event stream."""
    root = run_folder(spark, "stream_suspicious_ips")
    store = TableStore(spark, root + "/tables")
    _run(trends.stream_suspicious_ips(read_stream(spark, base_dir, "auth_events"), store,
                                      root + "/checkpoint", available_now=True))
    return trends.current_flagged(store)


def stream_hourly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics table after merging the rollup of the event stream."""
    root = run_folder(spark, "stream_hourly_rollup")
    store = TableStore(spark, root + "/tables", tables=base_dir)
    _run(rollup.stream_hourly_rollup(read_stream(spark, base_dir, "auth_events"), store,
                                     root + "/checkpoint", available_now=True))
    return rollup.current_metrics(store).drop("created_at")


def stream_alert_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after the command stream."""
    root = run_folder(spark, "stream_alert_actions")
    store = TableStore(spark, root + "/tables")
    _run(alerts.stream_alert_actions(read_stream(spark, base_dir, "alert_actions"),
                                     read_table(spark, base_dir, "alerts"), store,
                                     root + "/checkpoint", available_now=True))
    return alerts.current_alerts(store)


def stream_ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events stored from the stream of posts, keyed by their post."""
    root = run_folder(spark, "stream_ingest_events")
    store = TableStore(spark, root + "/tables")
    _run(ingest.stream_ingest_events(read_stream(spark, base_dir, "event_posts"), store,
                                     root + "/checkpoint", grace=None, available_now=True))
    ingest.flush(store)
    return stored_events_by_post(store)


def stored_events_by_post(store: TableStore) -> DataFrame:
    """The events the stream stored, with the post key they came from."""
    return (store.read(ingest.EVENTS_TABLE, STORED_EVENT)
            .where(F.col("batch_id").isNotNull()).select(*INGESTED_EVENT_COLUMNS))
