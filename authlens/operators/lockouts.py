"""Replay of the lockout policy: so many failed sign-ins in a row lock an account for
a while, during which its sign-ins are ignored.

A lockout depends on all earlier ones of the same user, but a busy user's events must
not go through one task in order.  So each user's events are cut into spans of time.
Of a span, only the failures that can be part of a long enough row are passed on, and
a success where one ends such a row; that is little where failures are rare.  What is
left of a user's events is then replayed in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def needed(begins: np.ndarray, failed: np.ndarray, attempts: int) -> np.ndarray:
    """Which events a replay needs.  ``begins`` marks the first event of each span.

    Failures in a row are needed if they are ``attempts`` or more, or if the row may go
    on in the span before or after.  One success is needed behind them, and one where a
    span begins with successes."""
    edge = np.flatnonzero(begins | np.append(True, failed[1:] != failed[:-1])[:len(failed)])
    size = np.diff(np.append(edge, len(failed)))
    first = begins[edge]
    last = np.append(first[1:], True)[:len(first)]
    kept = failed[edge] & (first | last | (size >= attempts))
    behind = np.append(False, kept[:-1])[:len(kept)]
    count = np.where(failed[edge], kept * size, first | behind)
    return np.arange(len(failed)) - np.repeat(edge, size) < np.repeat(count, size)


def account_lockouts(events: DataFrame, max_attempts: int = 5, lockout: timedelta = timedelta(minutes=15),
                     span: timedelta = timedelta(hours=1)) -> DataFrame:
    """One row per lockout: ``user_id``, ``locked_at``, ``locked_until``.

    A user's events with status 'success' or 'failure' count in order of time and id.
    A success ends a row of failures; the ``max_attempts``-th failure in a row locks the
    account, and the count starts anew after the lockout.  Events without a user or a
    time are left out.  Tasks hold one user's events of one ``span`` at a time.
    """
    if max_attempts < 2:
        raise ValueError("max_attempts must be 2 or more")
    length, pause = (t // timedelta(microseconds=1) for t in (span, lockout))
    order = ["user_id", "at", "id", "failed"]
    signins = (events.where(F.col("status").isin("success", "failure") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
               .select("user_id", F.unix_micros("timestamp").alias("at"), "id", (F.col("status") == "failure").alias("failed")))

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a span that goes on in the next batch counts as two
            user, spans = batch.column("user_id"), batch.column("at").to_numpy() // length
            other = pc.not_equal(user[1:], user[:-1]).to_numpy(zero_copy_only=False) | (spans[1:] != spans[:-1])
            failed = batch.column("failed").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(needed(np.append(True, other)[:len(batch)], failed, max_attempts)))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, user, until = [], None, 0
        for batch in batches:
            rows = pa.Table.from_batches([*before, batch]).combine_chunks()
            before = rows.slice(max(0, len(rows) - max_attempts + 1)).to_batches()
            failures = np.cumsum(np.append(0, rows["failed"].to_numpy()))
            enough = pa.array(failures[max_attempts:] - failures[:-max_attempts] == max_attempts)
            begin, end = (rows.slice(at, len(enough)).filter(enough) for at in (0, len(rows) - len(enough)))
            found = []
            for one, start, last, at in zip(*(x.to_pylist() for x in (begin["user_id"], begin["at"], end["user_id"], end["at"]))):
                if one == last and (one != user or start >= until):
                    user, until = one, at + pause
                    found.append((user, at))
            users, locked = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"user_id": pa.array(users, pa.string()), "at": pa.array(locked, pa.int64())})

    return (signins.repartition("user_id", F.floor(F.col("at") / length)).sortWithinPartitions(*order)
            .mapInArrow(thin_out, signins.schema).repartition("user_id").sortWithinPartitions(*order)
            .mapInArrow(replay, "user_id string, at long")
            .select("user_id", F.timestamp_micros("at").alias("locked_at"), F.timestamp_micros(F.col("at") + pause).alias("locked_until")))
