"""Removes every byte string of a given width that occurs more than once.

First, text that can't repeat drops out.  Each ``width``-byte window has an anchor,
the place in it whose next ``ANCHOR`` bytes hash lowest; equal windows have equal
anchors.  Neighbouring windows with one anchor form a region, and a region whose
anchor occurs once in the corpus has no repeat.  Regions equal as a whole repeat as
a whole.

What is left are regions that share an anchor but differ, mostly where a repeat
begins or ends.  The task that owns the anchor puts them into shards, builds each
shard's Burrows-Wheeler transform, and merges the transforms: starting from the
shards one after the other, each round reorders the rows by the transform's next
column, which extends the sorted prefix by ``STEP`` bytes.  A row alone in its
interval is settled and leaves; rows that share one until the prefix has ``width``
bytes are a repeat.

An anchor with more regions than one task should hold has them dealt to several.
Each of these tasks also returns hashes of the windows: one for each repeat it found,
and one for each window it saw once.  A window whose hash comes from two tasks is a
repeat as well.  No hash comes from a task twice, so these groups stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written
from authlens.llm.text_arrays import END, U64, Piece, byte_prefix, pieces, span_hash

WIDTH = 200
ANCHOR = 32
STEP = 8
SHARD_BYTES = 1_000_000
BYTES_A_TASK = 4_000_000


def _least_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    rows = -(-len(x) // width)
    blocks = np.full(rows * width, ~U64(0))
    blocks[:len(x)] = x
    blocks = blocks.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[:len(x) - width + 1], behind[width - 1:len(x)])


def regions(piece: Piece, width: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text, first window, number of windows, and
    the hashes of the anchor and of the whole region."""
    prefix, size = byte_prefix(piece.data), len(piece.data)
    names = ("text", "start", "count", "anchor", "region")
    if size <= width:
        return {n: np.zeros(0, U64 if n in ("anchor", "region") else np.int64) for n in names}
    at = np.arange(size - ANCHOR + 1)
    hashes, bits = span_hash(prefix, at, at + ANCHOR), U64(size.bit_length())
    place = _least_ahead((hashes >> bits << bits) | at.astype(U64), width - ANCHOR + 1)
    place = (place & ((U64(1) << bits) - U64(1))).astype(np.int64)
    start = np.arange(len(place))
    text = np.searchsorted(piece.ends, start)
    whole = np.flatnonzero(start + width <= piece.ends[text])
    place, text = place[whole], text[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count, start = np.diff(np.append(first, len(whole))), whole[first]
    place, text = place[first], text[first]
    region = span_hash(prefix, start, start + count + width - 1) + (place - start).astype(U64)
    return dict(zip(names, (text, start - piece.starts[text], count, hashes[place], region)))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of ``data``, less than 2**21 bytes, in the order of their first
    ``depth`` bytes or more, by doubling the sorted prefix.  Sorted values carry
    their place in the low bits, which is faster than sorting places by value."""
    place, low = np.arange(len(data), dtype=U64), U64(2**21 - 1)
    key, step = np.zeros(len(data), U64), 5
    for i in range(step):
        key = (key << U64(8)) | np.roll(data, -i)
    while True:
        rows = np.sort((key << U64(21)) | place)
        order = (rows & low).astype(np.int64)
        rows >>= U64(21)
        new = np.ones(len(data), bool)
        new[1:] = rows[1:] != rows[:-1]
        if new.all() or step >= min(depth, len(data)):
            return order
        rank = np.empty(len(data), U64)
        rank[order] = np.cumsum(new) - 1
        key = (rank << U64(21)) | np.roll(rank, -step)
        step *= 2


def _column(data: np.ndarray, order: np.ndarray, step: int) -> np.ndarray:
    """The transform's column: the ``step`` bytes before each rotation."""
    out = np.zeros(len(data), U64)
    for i in range(step, 0, -1):
        out = (out << U64(8)) | data[order - i]
    return out


def _sorted_by(letters: np.ndarray) -> np.ndarray:
    """Stable order; 16 bits at a time, which NumPy sorts in linear time."""
    order = np.argsort((letters & np.uint32(0xFFFF)).astype(np.uint16), kind="stable")
    high = (letters >> np.uint32(16)).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def _ahead_of(data: np.ndarray, width: int) -> np.ndarray:
    """Places with ``width`` bytes before them, none of them ``END``."""
    place = np.arange(len(data))
    last = np.maximum.accumulate(np.where(data == END, place, -1))
    return place - np.concatenate([[-1], last[:-1]]) > width


def merged_repeats(shards: list[np.ndarray], width: int) -> np.ndarray:
    """Marks the places of all shards, one after the other, where ``width`` bytes
    start that start elsewhere too.  Strings in a shard end with ``END``, and none of
    the marked places has an ``END`` in its ``width`` bytes."""
    orders = [suffix_order(data, width).astype(np.int32) for data in shards]
    offsets = np.cumsum([0, *map(len, shards)]).tolist()
    places = np.concatenate([order + offset for order, offset in zip(orders, offsets)])
    # only rows with a whole string before them can get to its start
    whole = np.concatenate([_ahead_of(data, width)[order] for data, order in zip(shards, orders)])
    rows = np.flatnonzero(whole).astype(np.int32)
    interval = np.zeros(len(rows), np.int32)
    for step, rounds in ((STEP, width // STEP), (1, width % STEP)):
        if not rounds:
            continue
        column, back = [], []
        for data, order, offset in zip(shards, orders, offsets):
            row = np.empty(len(data), np.int32)
            row[order] = np.arange(len(data), dtype=np.int32)
            column.append(_column(data, order, step))
            back.append(row[order - step] + offset)  # the row of the rotation that begins with them
        column, back = np.concatenate(column), np.concatenate(back)
        used, column = np.unique(column, return_inverse=True)
        column = column.astype(np.uint32)
        for _ in range(rounds):
            letters = column[rows]
            order = _sorted_by(letters)
            letters, interval, rows = letters[order], interval[order], rows[order]
            new = np.ones(len(rows) + 1, bool)
            new[1:-1] = (letters[1:] != letters[:-1]) | (interval[1:] != interval[:-1])
            # a string around a single one is single too, so those rows are settled
            open_rows = ~(new[1:] & new[:-1])
            interval = np.cumsum(new[:-1], dtype=np.int32)[open_rows]
            rows = back[rows[open_rows]]
    out = np.zeros(len(places), bool)
    out[places[rows]] = True
    return out


def deal_regions(sent: DataFrame, size: int, width: int = WIDTH, task_bytes: int = BYTES_A_TASK) -> DataFrame:
    """``sent`` with ``owner``, the task that gets a region, and ``split``, whether
    others get regions of its anchor too.  ``kinds`` is the number of regions of the
    anchor, and ``size`` the bytes of all regions."""
    tasks = max(1, -(-size // task_bytes))
    # a region has less than twice ``width`` bytes
    shares = F.least(F.lit(tasks), F.ceil(F.col("kinds") * (2 * width) / task_bytes)).cast("long")
    share = F.pmod(F.xxhash64("row", "start"), shares)
    owner = F.pmod(F.pmod(F.xxhash64("anchor"), F.lit(tasks)) + share, F.lit(tasks)).cast("int")
    return sent.withColumns({"owner": owner, "split": shares > 1})


def repeated_spans(docs: DataFrame, width: int = WIDTH, task_bytes: int = BYTES_A_TASK) -> DataFrame:
    """``row``,
    ``starts`` and ``counts``: runs of places where repeated windows start."""
    columns = "row long, start int, count int, anchor long, region long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for piece in pieces(batch.column("text")):
                x = regions(piece, width)
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(rows[piece.first:piece.last][x["text"]]),
                    "start": pa.array(x["start"].astype(np.int32)), "count": pa.array(x["count"].astype(np.int32)),
                    "anchor": pa.array(x["anchor"].view(np.int64)), "region": pa.array(x["region"].view(np.int64))})

    spread = docs.select("row", "text").mapInArrow(cut, columns)
    # per anchor and region: how many, and one of them to stand for all
    kinds = written(spread.groupBy("anchor", "region").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("one")))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1")
    kinds = written(kinds.join(shared, "anchor").select("anchor", "region", "n", "kinds", "one"))
    known = written(spread.join(kinds, ["anchor", "region"]).select(
        "anchor", "row", "start", "count", "kinds", (F.col("n") > 1).alias("whole"),
        ((F.col("kinds") > 1) & (F.struct("row", "start") == F.col("one"))).alias("sent")))
    size = known.where("sent").agg(F.sum(F.col("count") + width)).first()[0] or 0
    sent = (deal_regions(known.where("sent"), size, width, task_bytes).groupBy("row")
            .agg(F.collect_list(F.struct("owner", "split", "start", "count")).alias("parts")))
    data = F.encode("text", "utf-8")
    texts = (docs.dropDuplicates(["row"]).join(sent, "row").select("row", data.alias("data"), F.explode("parts").alias("p"))
             .select("p.owner", "p.split", "row", "p.start", "p.count", F.substring("data", F.col("p.start") + 1, F.col("p.count") + width - 1).alias("data")))

    def merge(table: pa.Table) -> pa.Table:
        parts = table["data"].to_pylist()
        sizes = np.array([len(x) + 1 for x in parts])
        ends = np.cumsum(sizes)
        every = np.frombuffer(bytes([END]).join([*parts, b""]), np.uint8)
        cuts = np.unique(np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1] + SHARD_BYTES, SHARD_BYTES)))
        bounds = np.unique([0, *ends[np.minimum(cuts, len(ends) - 1)], ends[-1]])
        hit = merged_repeats([every[a:b] for a, b in zip(bounds, bounds[1:])], width)
        counts = table["count"].to_numpy()
        place = np.arange(len(every)) - np.repeat(ends - sizes, sizes)
        hit &= place < np.repeat(counts, sizes)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        begin, end = edge[::2], edge[1::2]
        # windows of split anchors: the single ones by place, the repeated ones once each
        shared = np.repeat(np.where(table["split"].to_numpy(), counts, 0), sizes) > place
        at = np.flatnonzero(shared)
        hashes = span_hash(byte_prefix(every), at, at + width) if len(at) else np.zeros(0, U64)
        again, first = np.unique(hashes[hit[at]], return_index=True)
        once = ~hit[at]
        count = np.concatenate([end - begin, np.ones(int(once.sum()), int), np.zeros(len(again), int)])
        begin = np.concatenate([begin, at[once], at[~once][first]])
        window = np.concatenate([hashes[once], again]).view(np.int64)
        of = np.searchsorted(ends, begin, "right")
        return pa.table({"row": table["row"].to_numpy()[of], "start": (table["start"].to_numpy()[of] + place[begin]).astype(np.int32),
                         "count": count.astype(np.int32),
                         "window": pa.concat_arrays([pa.nulls(len(edge) // 2, pa.int64()), pa.array(window)])})

    found = written(texts.groupBy("owner").applyInArrow(merge, "row long, start int, count int, window long"))
    between = (found.where("window IS NOT NULL").groupBy("window")
               .agg(F.count("*").alias("tasks"), F.collect_list(F.expr("IF(count = 1, struct(row, start, count), NULL)")).alias("places"))
               .where("tasks > 1").select(F.explode("places").alias("p")).select("p.*"))
    found = found.where("window IS NULL").drop("window").unionByName(between)
    runs = known.where("whole").select("row", "start", "count").unionByName(found)
    return written(runs.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                   task_bytes: int = BYTES_A_TASK) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept`` (the bytes left) and ``kept_sha256``.

    A byte goes if it lies in a string of ``width`` bytes that also starts anywhere
    else, in the same text or another; matches don't cross texts, and strings are
    judged on the input.  Null counts as empty.  Rows equal in key and text are
    texts of their own and repeat each other.
    """
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[key], docs[text]).alias("row"), docs[text].alias("text"))
    found = repeated_spans(rows.select("row", "text"), width, task_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"key": batch.column("key"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": [], "kept_sha256": []}
            starts, counts = (batch.column(c).fill_null([]) for c in ("starts", "counts"))
            for piece in pieces(batch.column("text")):
                part = slice(piece.first, piece.last)
                own = starts[part].value_lengths().to_numpy()
                begin = piece.starts.repeat(own) + starts[part].flatten().to_numpy()
                edge = np.zeros(len(piece.data) + width + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + counts[part].flatten().to_numpy() + width - 1, -1)
                gone = np.cumsum(edge)[:len(piece.data)] > 0
                spans = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])
                for a, b in zip(piece.starts.tolist(), piece.ends.tolist()):
                    kept = piece.data[a:b][~gone[a:b]].tobytes()
                    out["n_bytes"].append(b - a)
                    out["n_removed"].append(b - a - len(kept))
                    out["n_spans"].append(int(spans[b] - spans[a]))
                    out["kept"].append(kept)
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_pydict(out)

    kind = rows.schema["key"].dataType.simpleString()
    return (rows.join(found, "row", "left").select("key", "text", "starts", "counts")
            .mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumnRenamed("key", key))
