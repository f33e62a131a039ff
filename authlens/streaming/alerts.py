"""Alert acknowledge / resolve commands applied continuously.

Each trigger appends its new commands to a log table (skipping cmd_ids already
logged — a redelivered command repeats its cmd_ts, so only the log from the
batch's earliest cmd_ts on is consulted — and a replayed micro-batch adds
nothing), then re-derives
only the alerts the batch's commands target: their rows as they were before any
command, with their whole logged command history applied in (cmd_ts, cmd_id)
order.  A command that arrives after a later-timed one for the same alert
therefore still lands in its place, and the final state equals applying the
whole log at once.

Nothing is rewritten per trigger: the re-derived alert rows and refusal lists
are appended, tagged with the trigger's batch id, and readers take the latest
entry per alert (:func:`current_alerts`, :func:`refused_commands`), so a
trigger costs in proportion to the alerts it touches, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from authlens.operators import lifecycle
from authlens.schemas import ALERT_ACTIONS, ALERTS
from authlens.sources.store import TableStore, in_span
from authlens.streaming.runner import start

LOG_TABLE = "alert_action_log"
# The command log is partitioned by a hash bucket of the target alert, so the
# history of a trigger's alerts is read from the folders of their buckets only.
LOG_BUCKETS = 64
BASE_TABLE = "alerts_before_commands"
CHANGES_TABLE = "alert_changes"
REFUSED_LOG_TABLE = "alert_refusal_log"
TOUCH_TABLE = "alert_touches"
REFUSED_SCHEMA = StructType(ALERT_ACTIONS.fields + [StructField("reason", StringType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("alert_row_id"), F.lit(LOG_BUCKETS)).cast("int")


def _latest_batch(store: TableStore) -> DataFrame:
    """Per alert, the last trigger that re-derived it."""
    return store.read(TOUCH_TABLE).groupBy("alert_row_id").agg(F.max("_batch").alias("_batch"))


def current_alerts(store: TableStore) -> DataFrame:
    """The alerts table as the command stream has left it."""
    base = store.read(BASE_TABLE, ALERTS)
    if not store.exists(TOUCH_TABLE):
        return base
    latest = _latest_batch(store).withColumnRenamed("alert_row_id", "id")
    changed = store.read(CHANGES_TABLE).join(latest, ["id", "_batch"]).select(
        *ALERTS.fieldNames()).dropDuplicates(["id"])
    return base.join(latest.select("id"), "id", "left_anti").unionByName(changed)


def refused_commands(store: TableStore) -> DataFrame:
    """Every command refused so far, with its reason."""
    if not store.exists(TOUCH_TABLE):
        return store.spark.createDataFrame([], REFUSED_SCHEMA)
    return (store.read(REFUSED_LOG_TABLE).join(_latest_batch(store), ["alert_row_id", "_batch"])
            .select(*REFUSED_SCHEMA.fieldNames()).dropDuplicates(["cmd_id"]))


def stream_alert_actions(commands: DataFrame, alerts: DataFrame, store: TableStore,
                         checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Apply the command stream to ``alerts``; read the result with :func:`current_alerts`."""
    if not store.exists(BASE_TABLE):
        store.replace(BASE_TABLE, alerts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ALERT_ACTIONS.fieldNames()).distinct().checkpoint()
        if batch.isEmpty():
            return
        fresh = batch
        if store.exists(LOG_TABLE):
            logged = in_span(store.read(LOG_TABLE), batch, "cmd_ts")
            fresh = batch.join(logged.select("cmd_id"), "cmd_id", "left_anti")
        store.append(LOG_TABLE, fresh.withColumn("bucket", _bucket()), ["bucket"])
        # Re-derive every alert the batch names, also for commands logged before:
        # a batch replayed after a stop between the writes below completes them.
        touched = batch.select("alert_row_id").distinct()
        base = store.read(BASE_TABLE, ALERTS).join(
            touched.withColumnRenamed("alert_row_id", "id"), "id", "left_semi")
        # At most LOG_BUCKETS small numbers: the log folders holding these alerts.
        buckets = [r[0] for r in touched.select(_bucket()).distinct().collect()]
        history = (store.read(LOG_TABLE).where(F.col("bucket").isin(buckets))
                   .join(touched, "alert_row_id", "left_semi")
                   .select(*ALERT_ACTIONS.fieldNames()))
        table, refused = lifecycle.apply_alert_actions(base, history)
        tag = F.lit(batch_id).cast("bigint").alias("_batch")
        store.append(CHANGES_TABLE, table.select(*ALERTS.fieldNames(), tag))
        store.append(REFUSED_LOG_TABLE, refused.select(*REFUSED_SCHEMA.fieldNames(), tag))
        # Written last: a trigger counts for readers only once its rows are in.
        store.append(TOUCH_TABLE, touched.select("alert_row_id", tag))
    return start(commands, checkpoint, handle, output_mode="append",
                 available_now=available_now)
