"""Hourly metrics rollup, rollup upsert, retention and incremental extraction.

The rollup is one aggregation with three grouping sets — (hour), (hour,
application), (hour, realm) — so Spark expands each event into its three
groups inside the scan's code-generated stage and combines them map-side before
the single shuffle; the metric rows are then produced by ``unpivot``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.outcomes import failures, successes
from authlens.functions.timewin import hour_start, instant, ts

METRIC_KEY = ("metric_type", "metric_name", "dimension", "dimension_value", "hour_timestamp")
ROLLUP_COLUMNS = ("metric_type", "metric_name", "metric_value", "dimension", "dimension_value",
                  "hour_timestamp")
DIMENSIONS = ("application", "realm")

# Retention period in days and time column per table.
RETENTION = {
    "auth_events": (90, "timestamp"),
    "auth_sessions": (30, "started_at"),
    "api_access_logs": (14, "timestamp"),
    "alerts": (180, "triggered_at"),
    "metrics_hourly": (365, "hour_timestamp"),
}


SUM_KEY = ("hour_timestamp", "dimension", "dimension_value")
SUMS = ("total", "success", "failure", "duration_ms", "durations")


def hourly_sums(events: DataFrame) -> DataFrame:
    """What the metrics are made of, per UTC hour: overall, per raw application, per raw
    realm.  Sums of the same hour from several batches of events can be added."""
    grouped = (events.where(F.col("timestamp").isNotNull())
               .withColumn("hour_timestamp", hour_start("timestamp"))
               .groupingSets([["hour_timestamp"], ["hour_timestamp", "application"],
                              ["hour_timestamp", "realm"]],
                             "hour_timestamp", "application", "realm")
               .agg(F.count(F.lit(1)).alias("total"), successes().alias("success"), failures().alias("failure"),
                    F.coalesce(F.sum("duration_ms"), F.lit(0)).alias("duration_ms"),
                    F.count("duration_ms").alias("durations"),
                    F.grouping("application").alias("_g_app"),
                    F.grouping("realm").alias("_g_realm")))
    dimension = (F.when(F.col("_g_app") == 0, F.lit("application"))
                 .when(F.col("_g_realm") == 0, F.lit("realm")))
    value = F.when(F.col("_g_app") == 0, F.col("application")).when(
        F.col("_g_realm") == 0, F.col("realm"))
    return grouped.select("hour_timestamp", dimension.alias("dimension"), value.alias("dimension_value"), *SUMS)


def metric_rows(sums: DataFrame, metric_type: str = "auth") -> DataFrame:
    """One row per metric of :func:`hourly_sums`: total, success, failure (0 allowed)
    and avg_duration_ms (only where some duration is known)."""
    mean = F.col("duration_ms") / F.nullif(F.col("durations"), F.lit(0))
    wide = sums.select(*SUM_KEY, *[F.col(c).cast("double").alias(c) for c in SUMS[:3]], mean.alias("avg_duration_ms"))
    long = wide.unpivot([*SUM_KEY], [*SUMS[:3], "avg_duration_ms"], "metric_name", "metric_value")
    return (long.where(F.col("metric_value").isNotNull())
            .select(F.lit(metric_type).alias("metric_type"), "metric_name", "metric_value",
                    "dimension", "dimension_value", "hour_timestamp"))


def hourly_rollup(events: DataFrame, metric_type: str = "auth") -> DataFrame:
    """Metric rows per UTC hour.  The NULL value of a dimension is its own group with
    NULL dimension_value."""
    return metric_rows(hourly_sums(events), metric_type)


def upsert_rollup(old: DataFrame, new: DataFrame, created_at: datetime) -> DataFrame:
    """Merge ``new`` rollup rows (stamped ``created_at``) into the ``old`` table.

    One row per metric key (NULL equal to NULL, which grouping gives for free);
    values from the row with the latest created_at, ties to the new row, then
    to the larger old id.  A single aggregation over the union, so repeated
    old keys collapse map-side.
    """
    old_rows = old.select(*ROLLUP_COLUMNS, "created_at", F.lit(0).alias("_new"),
                          F.col("id").alias("_id"))
    new_rows = new.select(*ROLLUP_COLUMNS, ts(created_at).alias("created_at"),
                          F.lit(1).alias("_new"), F.lit(None).cast("bigint").alias("_id"))
    rank = F.struct("created_at", "_new", "_id")
    return (old_rows.unionByName(new_rows)
            .groupBy(*METRIC_KEY)
            .agg(F.max_by(F.struct("metric_value", "created_at"), rank).alias("_win"))
            .select("metric_type", "metric_name", F.col("_win.metric_value").alias("metric_value"),
                    "dimension", "dimension_value", "hour_timestamp",
                    F.col("_win.created_at").alias("created_at")))


def retained(time_column: str, as_of: datetime, days: int) -> Column:
    """Keep rule: time at or after as_of - days, or NULL time."""
    cutoff = ts(instant(as_of) - timedelta(days=days))
    return F.col(time_column).isNull() | (F.col(time_column) >= cutoff)


def apply_retention(tables: dict[str, DataFrame], as_of: datetime) -> tuple[DataFrame, dict]:
    """Rows kept per table and a report of kept and removed counts.

    Returns ``(report, kept)``: the report has one row per table given
    (table_name, kept_rows, removed_rows); ``kept`` maps each table name to its
    kept rows.  Each count is one global aggregate per table.
    """
    kept, reports = {}, []
    for name, (days, column) in RETENTION.items():
        if name not in tables:
            continue
        df = tables[name]
        keep = retained(column, as_of, days)
        kept[name] = df.where(keep)
        reports.append(df.agg(
            F.count(F.when(keep, F.lit(1))).alias("kept_rows"),
            F.count(F.when(~keep, F.lit(1))).alias("removed_rows"))
            .select(F.lit(name).alias("table_name"), "kept_rows", "removed_rows"))
    return reduce(DataFrame.unionByName, reports), kept


def incremental_slice(events: DataFrame, since: datetime | Column,
                      after_id: int | None = None, max_events: int = 10_000) -> DataFrame:
    """Events inserted after the mark (created_at, id), oldest first, at most
    ``max_events``.  Without an id the mark is exclusive on created_at alone.
    ``since`` is an instant or a timestamp Column (such as a stored mark)."""
    mark = since if isinstance(since, Column) else ts(since)
    if after_id is None:
        newer = F.col("created_at") > mark
    else:
        newer = (F.col("created_at") > mark) | (
            (F.col("created_at") == mark) & (F.col("id") > F.lit(after_id)))
    return (events.where(F.col("created_at") >= mark).where(newer)
            .orderBy("created_at", "id").limit(max_events))


def sync_position(loaded_id: int) -> Column:
    """Where an event comes in the order of extraction.  Rows up to ``loaded_id``
    were there when extraction began and go by insertion time.  Row ids grow with
    every append, so later rows follow by id, however old their ``created_at`` is."""
    late = F.col("id") > loaded_id
    return F.struct(late.alias("late"), F.when(late, F.lit(0)).otherwise(F.unix_micros("created_at"))
                    .cast("bigint").alias("created_us"), F.col("id").cast("bigint").alias("id"))


def slice_after(events: DataFrame, loaded_id: int, late: bool, created_us: int, last_id: int,
                max_events: int = 10_000) -> DataFrame:
    """The next ``max_events`` events behind a position, in the order of :func:`sync_position`."""
    position = sync_position(loaded_id)
    mark = F.struct(F.lit(late), F.lit(created_us).cast("bigint"), F.lit(last_id).cast("bigint"))
    # stated on plain columns too, so that the scan can skip what was extracted
    ahead = F.col("id") > (last_id if late else loaded_id)
    if not late:
        ahead = ahead | (F.col("created_at") >= F.timestamp_micros(F.lit(created_us)))
    return events.where(ahead).where(position > mark).orderBy(position).limit(max_events)
