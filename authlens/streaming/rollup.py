"""The hourly metrics kept current from the event stream.

Each trigger appends the sums of its own events per hour, application and realm;
readers add them up and put the metrics made of them over those of the metrics
table, the later value of a key first.  The table itself stays what the rollup job
writes, so both can work on one store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.rollup import METRIC_KEY, SUM_KEY, SUMS, hourly_sums, metric_rows
from authlens.schemas import METRICS_HOURLY
from authlens.sources.store import TableStore
from authlens.streaming.runner import add_parts, parts_of, start

METRICS_TABLE = "metrics_hourly"
SUMS_TABLE = "metrics_hourly_sums"


def latest_per_key(metrics: DataFrame) -> DataFrame:
    """One row per metric key: the one with the latest created_at (then larger id)."""
    return (metrics.groupBy(*METRIC_KEY)
            .agg(F.max_by(F.struct("metric_value", "created_at"),
                          F.struct("created_at", "id")).alias("_w"))
            .select("metric_type", "metric_name", F.col("_w.metric_value").alias("metric_value"),
                    "dimension", "dimension_value", "hour_timestamp",
                    F.col("_w.created_at").alias("created_at")))


def _add_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SUM_KEY).agg(*[F.sum(c).alias(c) for c in SUMS], F.max("written_at").alias("written_at"))


def stream_hourly_rollup(events: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the metrics of ``store`` current; read them with :func:`current_metrics`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = hourly_sums(batch).withColumn("written_at", F.current_timestamp())
        add_parts(store, SUMS_TABLE, sums, batch_id, SUM_KEY, _add_up)
    return start(events, checkpoint, handle, output_mode="append", available_now=available_now)


def current_metrics(store: TableStore) -> DataFrame:
    """The metrics table with what the stream has added, one row per key."""
    table = store.read(METRICS_TABLE, METRICS_HOURLY)
    if not store.exists(SUMS_TABLE):
        return latest_per_key(table)
    sums = _add_up(parts_of(store, SUMS_TABLE, SUM_KEY))
    written = sums.select(F.max("written_at")).scalar()
    streamed = metric_rows(sums).select("*", written.alias("created_at"), F.lit(None).cast("long").alias("id"))
    return latest_per_key(table.unionByName(streamed))
