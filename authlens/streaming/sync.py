"""Continuous extraction of newly stored events to a downstream folder.

The streaming form of the incremental extraction: the file source remembers in
its checkpoint which event files it has read, and the parquet file sink commits
each trigger's output exactly once through its own log, so a run that stops
and starts again neither skips nor repeats an event.  Run it with
``available_now`` on a schedule to hand each run's new events to a consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from authlens.schemas import AUTH_EVENTS


def stream_new_events(events: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Copy every newly arrived stored event to ``out_path`` (parquet)."""
    writer = (events.select(*AUTH_EVENTS.fieldNames()).writeStream.format("parquet")
              .outputMode("append").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
