"""Starting streaming queries and merging micro-batch results into tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.sources.store import TableStore


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          output_mode: str = "update", available_now: bool = False,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with ``handler`` as its foreachBatch sink."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


BATCH_COLUMN = "_batch"
COMPACT_EVERY = 50


def add_parts(store: TableStore, table: str, parts: DataFrame, batch_id: int, keys: tuple[str, ...],
              add_up: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY) -> None:
    """Append what one trigger adds to each key's values, tagged with its batch id.

    Nothing is kept between triggers; readers add the parts up (:func:`parts_of`), so
    an event counts however late it comes.  A replayed batch appends equal parts under
    the same id, which readers take once.  Every ``compact_every`` batches, the parts of
    all earlier batches, which are never replayed, are replaced by their sums.
    """
    tag = lambda n: F.lit(n).cast("bigint").alias(BATCH_COLUMN)
    if batch_id and batch_id % compact_every == 0 and store.exists(table):
        stored = store.read(table)
        sums = add_up(_once(stored.where(F.col(BATCH_COLUMN) < batch_id), keys))
        store.replace(table, sums.select("*", tag(batch_id - 1)).unionByName(stored.where(F.col(BATCH_COLUMN) >= batch_id)))
    store.append(table, parts.select("*", tag(batch_id)))


def _once(stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return stored.dropDuplicates([*keys, BATCH_COLUMN]).drop(BATCH_COLUMN)


def parts_of(store: TableStore, table: str, keys: tuple[str, ...]) -> DataFrame:
    """All parts of a table that :func:`add_parts` writes, each once."""
    return _once(store.read(table), keys)
