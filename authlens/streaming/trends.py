"""Sign-in counts and brute-force windows maintained from the event stream.

Each trigger counts its own events and appends these partial counts; readers add
them up.  So no state grows with the stream, and events count however late they
arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.functions.outcomes import failures, successes
from authlens.functions.timewin import MINUTE_US, floor_to
from authlens.sources.store import TableStore
from authlens.streaming.runner import add_parts, parts_of, start

TREND_TABLE = "auth_trends_hourly"
FAILURE_TABLE = "failure_slices"
WINDOW = ("window_start", "window_end")
SLICE = ("slice", "client_ip")
# lgConfigK of the users' sketches: about 1.6% relative error, and exact (coupon
# list) for small sets.
USER_SKETCH_LG_K = 12


def window_counts(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per tumbling window of length ``bucket`` (an hour by default; '1 minute' or
    '1 day' for the other chart views): total, success and failure."""
    return (events.where(F.col("timestamp").isNotNull()).groupBy(F.window("timestamp", bucket).alias("w"))
            .agg(F.count(F.lit(1)).alias("total"), successes().alias("success"), failures().alias("failure"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "success", "failure"))


def add_up_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*WINDOW).agg(*[F.sum(c).alias(c) for c in ("total", "success", "failure")])


def stream_auth_trends(events: DataFrame, store: TableStore, checkpoint: str, available_now: bool = False,
                       bucket: str = "1 hour", table: str = TREND_TABLE) -> StreamingQuery:
    """Keep the window counts in ``table`` of ``store`` current from the event stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_parts(store, table, window_counts(batch, bucket), batch_id, WINDOW, add_up_windows)
    return start(events, checkpoint, handle, output_mode="append", available_now=available_now)


def current_trends(store: TableStore, table: str = TREND_TABLE) -> DataFrame:
    """The window counts as the stream has left them."""
    return add_up_windows(parts_of(store, table, WINDOW))


def failure_slices(events: DataFrame) -> DataFrame:
    """Failures per address and slice of five minutes, with a sketch of the targeted
    users.  Twelve slices make up a window of an hour."""
    failed = events.where((F.col("status") == "failure") & F.col("client_ip").isNotNull() & F.col("timestamp").isNotNull())
    return failed.groupBy(floor_to("timestamp", 5 * MINUTE_US).alias("slice"), "client_ip").agg(
        F.count(F.lit(1)).alias("failure_count"), F.hll_sketch_agg("user_id", USER_SKETCH_LG_K).alias("users"))


def _sums() -> list:
    return [F.sum("failure_count").alias("failure_count"), F.hll_union_agg("users").alias("users")]


def stream_suspicious_ips(events: DataFrame, store: TableStore, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Keep the failures per address current; read them with :func:`current_flagged`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_parts(store, FAILURE_TABLE, failure_slices(batch), batch_id, SLICE, lambda parts: parts.groupBy(*SLICE).agg(*_sums()))
    return start(events, checkpoint, handle, output_mode="append", available_now=available_now)


def current_flagged(store: TableStore, min_failures: int = 5) -> DataFrame:
    """Windows of an hour, one every five minutes, in which one address failed at
    least ``min_failures`` times."""
    minutes = lambda n: F.expr(f"INTERVAL {n} MINUTES")
    starts = F.sequence(F.col("slice") - minutes(55), F.col("slice"), minutes(5))
    slices = parts_of(store, FAILURE_TABLE, SLICE).select(F.explode(starts).alias("window_start"), "client_ip", "failure_count", "users")
    return (slices.groupBy("window_start", "client_ip").agg(*_sums()).where(F.col("failure_count") >= min_failures)
            .select("window_start", (F.col("window_start") + minutes(60)).alias("window_end"), "client_ip", "failure_count",
                    F.hll_sketch_estimate("users").cast("bigint").alias("targeted_users")))
