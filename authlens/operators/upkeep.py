"""Corrections of the stored tables: idle sessions expire, repeated events go."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.timewin import instant, ts

# What may differ between two rows of one event: how and when it was stored.
STORAGE_COLUMNS = ("id", "event_id", "created_at", "batch_id", "item_no")


def expire_idle_sessions(sessions: DataFrame, events: DataFrame, as_of: datetime,
                         timeout: timedelta = timedelta(minutes=60)) -> DataFrame:
    """The whole sessions table; active sessions take the time of their latest event as
    last activity, and those idle for longer than ``timeout`` become 'expired'.

    Only events later than the least recently active session can change anything;
    that bound reaches the scan.  They are reduced to one row per session before
    the shuffle, however many a session has.
    """
    active = F.col("status") == "active"
    oldest = sessions.where(active).select(F.min("last_activity")).scalar()
    latest = (events.where(F.col("timestamp") > oldest).where(F.col("session_id").isNotNull())
              .groupBy("session_id").agg(F.max("timestamp").alias("_latest")))
    seen = F.greatest("last_activity", "_latest")  # skips nulls
    idle = seen < ts(instant(as_of) - timeout)
    changed = {"last_activity": F.when(active, seen).otherwise(F.col("last_activity")),
               "status": F.when(active & idle, F.lit("expired")).otherwise(F.col("status"))}
    return sessions.join(latest, "session_id", "left").select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in sessions.columns])


def repeated_events(events: DataFrame) -> DataFrame:
    """Events stored again under a new id: ``id``, and ``kept_id``, the row stored first.

    Two rows are one event when they agree in all columns but those of storage, null
    with null.  Rows without a time are never repeats.  Rows are compared by two 64-bit
    hashes, so no text is shuffled, and ``events`` is read once.
    """
    cells = [c for name in events.columns if name not in STORAGE_COLUMNS for c in (F.col(name), F.col(name).isNull())]
    rows = events.where(F.col("timestamp").isNotNull()).select(
        "id", "created_at", F.xxhash64(*cells).alias("h"), F.xxhash64(F.lit(1), *cells[::-1]).alias("g"))
    kept = F.first_value("id").over(Window.partitionBy("h", "g").orderBy("created_at", "id"))
    return rows.select("id", kept.alias("kept_id")).where(F.col("id") != F.col("kept_id"))


def remove_repeated_events(events: DataFrame) -> DataFrame:
    """Events without those that :func:`repeated_events` finds."""
    return events.join(repeated_events(events).select("id"), "id", "left_anti").select(events.columns)
