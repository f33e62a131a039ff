"""Posted events validated and stored continuously.

Single posts are decided in the trigger that brings them.  Bulk calls must be
stored whole or not at all, yet a call's rows may arrive over several
triggers; so bulk rows are first staged (deduplicated on their post key), and
a call is decided once the stream has moved ``grace`` past its receive time
(every row of a call shares the call's receive time).  Rows that arrive later
still count: they are stored with their call if it stays valid, and otherwise
the whole call is withdrawn.  :func:`flush` decides the calls still open when a
finite input has been read completely; without ``grace`` nothing else does.

Every write is keyed and idempotent — stored events by their derived
event_id, quarantines and decisions by their keys — so a micro-batch replayed
after a failure, or a restarted query, stores nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from authlens.operators import ingest
from authlens.schemas import EVENT_POSTS, STORED_EVENT
from authlens.sources.store import TableStore, append_new, in_span, quarantine
from authlens.streaming.runner import start

EVENTS_TABLE = "auth_events"
STAGING_TABLE = "bulk_call_staging"
DECISIONS_TABLE = "bulk_call_decisions"
KEY = ["batch_id", "item_no"]


def _settle_late_rows(store: TableStore, bulk: DataFrame) -> None:
    """Judges accepted calls again that ``bulk`` brings new rows of.

    More rows can turn an accepted call into a rejected one, never the reverse.
    The decision is written last; a repeated trigger comes to the same one, as
    a call's size is the larger of what was decided and what is stored."""
    decided = (in_span(store.read(DECISIONS_TABLE), bulk, "received_at").groupBy("batch_id")
               .agg(F.max("events").alias("before"), F.max("reason").alias("refused")).where("refused IS NULL"))
    late = bulk.join(decided, "batch_id", "left_semi")
    stored = in_span(store.read(EVENTS_TABLE, STORED_EVENT),
                     late.withColumnRenamed("received_at", "created_at"), "created_at").select(*KEY)
    late = late.join(stored, KEY, "left_anti").checkpoint()
    if late.isEmpty():
        return
    size = F.col("events") + F.greatest("before", F.coalesce("now", F.lit(0)))
    verdicts = (ingest.bulk_verdicts(late).join(decided, "batch_id")
                .join(stored.groupBy("batch_id").agg(F.count("*").alias("now")), "batch_id", "left")
                .withColumn("events", size)
                .withColumn("reason", F.when(size > ingest.MAX_BULK_EVENTS, "too_many_events").otherwise(F.col("reason")))
                .select("batch_id", "received_at", "events", "reason", F.col("reason").isNull().alias("accepted"))
                .checkpoint())
    refused = verdicts.where("NOT accepted")
    if not refused.isEmpty():
        store.replace(EVENTS_TABLE, store.read(EVENTS_TABLE, STORED_EVENT).join(
            refused.select("batch_id"), "batch_id", "left_anti").select(*STORED_EVENT.fieldNames()))
        quarantine(store, "bulk_call_quarantine", refused.drop("accepted"), ["batch_id"])
    rest, _ = ingest.ingest_bulk_events(late.join(refused, "batch_id", "left_anti"))
    append_new(store, EVENTS_TABLE, STORED_EVENT, rest, "event_id", "created_at")
    store.append(DECISIONS_TABLE, verdicts)


def _pending_calls(store: TableStore, grace: timedelta | None,
                   clock: DataFrame | None = None) -> DataFrame | None:
    """Staged rows of the undecided calls received more than ``grace`` before
    the stream's newest receive time (that of the staged rows and of ``clock``,
    the current micro-batch); all undecided calls when ``grace`` is None."""
    if not store.exists(STAGING_TABLE):
        return None
    staged = store.read(STAGING_TABLE, EVENT_POSTS)
    if store.exists(DECISIONS_TABLE):
        decided = in_span(store.read(DECISIONS_TABLE), staged, "received_at")
        staged = staged.join(decided.select("batch_id"), "batch_id", "left_anti")
    if grace is not None:
        times = store.read(STAGING_TABLE, EVENT_POSTS).select("received_at")
        if clock is not None:
            times = times.unionByName(clock.select("received_at"))
        horizon = times.select(F.max("received_at")).scalar()
        staged = staged.where(F.col("received_at") < horizon - F.lit(grace))
    return staged.checkpoint()


def _prune_staging(store: TableStore) -> None:
    """Drop decided calls from the staging table, keeping it to the open calls.

    Decisions are written first, so a stop before this step only leaves
    decided rows staged, which the next trigger skips and prunes."""
    staged = store.read(STAGING_TABLE, EVENT_POSTS)
    decided = in_span(store.read(DECISIONS_TABLE), staged, "received_at").select("batch_id")
    store.replace(STAGING_TABLE, staged.join(decided, "batch_id", "left_anti"))


def _store(store: TableStore, single: DataFrame | None, single_rejected: DataFrame | None,
           pending: DataFrame | None) -> None:
    """One trigger's writes: quarantines, then every accepted event in one
    append, then the call decisions (each write skips keys already written)."""
    accepted = single
    if single_rejected is not None:
        quarantine(store, "event_post_quarantine", single_rejected, KEY)
    if pending is not None:
        bulk, rejected_calls = ingest.ingest_bulk_events(pending)
        quarantine(store, "bulk_call_quarantine", rejected_calls, ["batch_id"])
        accepted = bulk if accepted is None else accepted.unionByName(bulk)
    if accepted is not None:
        append_new(store, EVENTS_TABLE, STORED_EVENT, accepted, "event_id", "created_at")
    if pending is not None:
        store.append(DECISIONS_TABLE, ingest.bulk_verdicts(pending))
        _prune_staging(store)


def stream_ingest_events(posts: DataFrame, store: TableStore, checkpoint: str,
                         grace: timedelta | None = timedelta(minutes=10),
                         available_now: bool = False) -> StreamingQuery:
    """Validate and store the stream of event posts into ``store``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        single, rejected = ingest.ingest_single_events(batch)
        bulk = batch.where(F.col("route") == "bulk").distinct()
        if store.exists(DECISIONS_TABLE):
            _settle_late_rows(store, bulk)
        for seen in (STAGING_TABLE, DECISIONS_TABLE):
            if store.exists(seen):
                known = in_span(store.read(seen), bulk, "received_at")
                cols = KEY if seen == STAGING_TABLE else ["batch_id"]
                bulk = bulk.join(known.select(*cols).distinct(), cols, "left_anti")
        store.append(STAGING_TABLE, bulk.select(*EVENT_POSTS.fieldNames()))
        _store(store, single, rejected, None if grace is None else _pending_calls(store, grace, batch))
    return start(posts, checkpoint, handle, output_mode="append", available_now=available_now)


def flush(store: TableStore) -> None:
    """Decide every call still staged; for when the input is known complete."""
    _store(store, None, None, _pending_calls(store, None))
