"""Removes word passages that also stand in an earlier document.

A passage of ``width`` words that two documents share holds one whole block of
the earlier one, if documents are cut into blocks of (``width`` + 1) / 2 words.
So the blocks are indexed, and each document probes the index with its window at
every word.  Most text has no hit and drops out here.  Each hit is then extended:
the ``width``-word windows around it are compared, and the windows that an earlier
document holds too join into maximal repeats, which are removed.

Index, probes and windows travel as arrays to the task that owns their hash, and
only the places of hits return.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written
from authlens.llm.text_arrays import NOT_SPACE, U64, Piece, byte_prefix, mixed, pieces, span_hash

WIDTH = 13
BYTES_A_TASK = 24_000_000  # text whose windows one task owns
SENT = "owner int, rows array<long>, keys array<long>, counts array<int>, hashes array<long>, places array<int>"
PROBES = SENT.replace("hashes array<long>", "hashes array<int>")


def _words(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    begin, end, before = piece.words(NOT_SPACE)
    return span_hash(byte_prefix(piece.data), begin, end), before


def _windows(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of each window that lies in one text."""
    wide = np.concatenate([words, np.zeros(width, U64)])
    out = np.zeros(len(words), U64)
    for i in range(width):
        out = out * U64(0x100000001B3) + wide[i:i + len(words)]
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    at = np.flatnonzero(np.arange(len(words)) + width <= before[1:][text])
    return mixed(out[at]), text[at], at - before[text[at]]


def _sent(hashes, text, place, rows, keys, owners: int, brief: bool = False) -> Iterator[pa.RecordBatch]:
    """The entries of a piece, one row for each owner.  Probes are ``brief``: half of
    the hash, as the other half picks the owner and a false hit only costs a comparison."""
    owner = ((hashes >> U64(32)) * U64(owners) >> U64(32)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cut = np.searchsorted(owner[order], np.arange(owners + 1))
    out: dict[str, list] = {name: [] for name in ("owner", "rows", "keys", "counts", "hashes", "places")}
    for i in np.flatnonzero(np.diff(cut)):
        own = order[cut[i]:cut[i + 1]]
        texts, counts = np.unique(text[own], return_counts=True)
        for name, value in (("owner", int(i)), ("rows", rows[texts]), ("keys", keys[texts]),
                            ("counts", counts.astype(np.int32)), ("hashes", hashes[own].astype(np.uint32).view(np.int32) if brief else hashes[own].view(np.int64)),
                            ("places", place[own].astype(np.int32))):
            out[name].append(value)
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    yield pa.RecordBatch.from_arrays([pa.array(out["owner"], pa.int32()), pa.array(out["rows"], longs),
                                      pa.array(out["keys"], longs), pa.array(out["counts"], ints),
                                      pa.array(out["hashes"], ints if brief else longs), pa.array(out["places"], ints)], list(out))


def _received(table: pa.Table) -> tuple[np.ndarray, ...]:
    """All entries of an owner, sorted by hash: row, key, place; where hashes begin."""
    flat = {name: table[name].combine_chunks().flatten().to_numpy() for name in table.column_names[1:]}
    order = np.argsort(flat["hashes"], kind="stable")
    hashes = flat["hashes"][order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return (np.repeat(flat["rows"], flat["counts"])[order], np.repeat(flat["keys"], flat["counts"])[order],
            flat["places"][order], starts, np.diff(np.append(starts, len(hashes))))


def _returned(row: np.ndarray, place: np.ndarray) -> pa.Table:
    order = np.argsort(row, kind="stable")
    row, place = row[order], place[order]
    at = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, int)
    places = pa.ListArray.from_arrays(pa.array(np.append(at, len(row)), pa.int32()), pa.array(place, pa.int32()))
    return pa.table({"row": pa.array(row[at], pa.int64()), "places": places})


def _bundled(row: np.ndarray, place: np.ndarray, bundles: int) -> pa.Table:
    """Places on their way back: one row for each bundle of texts."""
    bundle = row % bundles
    order = np.lexsort((row, bundle))
    cut = pa.array(np.searchsorted(bundle[order], np.arange(bundles + 1)).astype(np.int32))
    return pa.table({"bundle": pa.array(np.arange(bundles), pa.int32()),
                     "rows": pa.ListArray.from_arrays(cut, pa.array(row[order], pa.int64())),
                     "places": pa.ListArray.from_arrays(cut, pa.array(place[order], pa.int32()))})


def _unbundled(table: pa.Table) -> pa.Table:
    return _returned(*(table[c].combine_chunks().flatten().to_numpy() for c in ("rows", "places")))


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row`` and ``places``: where windows start that a smaller key holds too.
    ``docs`` has the columns ``row``, ``key`` (long) and ``text``."""
    block = (width + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = int(max(1, -(-size // BYTES_A_TASK)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = batch.column("row").to_numpy(), batch.column("key").to_numpy()
            for piece in pieces(batch.column("text")):
                yield from _sent(*_windows(*_words(piece), block), rows[piece.first:piece.last],
                                 keys[piece.first:piece.last], owners, brief=True)

    def hits(table: pa.Table) -> pa.Table:
        """Windows equal to a block, where more than one document holds them."""
        row, _, place, starts, counts = _received(table)
        several = np.minimum.reduceat(row, starts) != np.maximum.reduceat(row, starts)
        indexed = np.maximum.reduceat((place % block == 0).astype(np.int8), starts) > 0
        keep = np.repeat(several & indexed, counts)
        return _bundled(row[keep], place[keep], owners)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = batch.column("row").to_numpy(), batch.column("key").to_numpy()
            for piece in pieces(batch.column("text")):
                words, before = _words(piece)
                hashes, text, place = _windows(words, before, width)
                found = batch.column("places").slice(piece.first, piece.last - piece.first)
                hit = np.zeros(len(words) + 1, np.int64)
                hit[before[:-1].repeat(found.value_lengths().to_numpy()) + found.flatten().to_numpy()] = 1
                total = np.concatenate([[0], np.cumsum(hit)])
                at = before[text] + place
                keep = total[at + width - block + 1] > total[at]
                yield from _sent(hashes[keep], text[keep], place[keep], rows[piece.first:piece.last],
                                 keys[piece.first:piece.last], owners)

    def earlier(table: pa.Table) -> pa.Table:
        row, key, place, starts, counts = _received(table)
        keep = key > np.repeat(np.minimum.reduceat(key, starts), counts)
        return _bundled(row[keep], place[keep], owners)

    def gathered(sent: DataFrame, judge) -> DataFrame:
        return written(sent.groupBy("owner").applyInArrow(judge, "bundle int, rows array<long>, places array<int>")
                       .groupBy("bundle").applyInArrow(_unbundled, "row long, places array<int>"))

    found = gathered(docs.mapInArrow(probe, PROBES), hits)
    return gathered(docs.join(found, "row").select("row", "key", "text", "places").mapInArrow(extend, SENT), earlier)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``n_removed``,
    ``kept_text`` (what is left, words joined by one space) and ``kept_sha256``.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller key; windows are judged on the input.  Keys are whole
    numbers; a null key is larger than all others.  Null texts have no words.
    Rows with the same key are the same document and lose nothing to each other.
    """
    rows = docs.select(docs[key].alias("own"), F.xxhash64(docs[key], docs[text]).alias("row"),
                       F.coalesce(docs[key].cast("long"), F.lit(2**63 - 1)).alias("key"), docs[text].alias("text"))
    found = repeated_windows(rows.select("row", "key", "text"), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"own": batch.column("own"), "n_words": [], "n_removed": [], "kept_text": [], "kept_sha256": []}
            for piece in pieces(batch.column("text")):
                begin, end, before = piece.words(NOT_SPACE)
                places = batch.column("places").slice(piece.first, piece.last - piece.first).fill_null([])
                edge = np.zeros(len(begin) + width + 1, np.int64)
                at = before[:-1].repeat(places.value_lengths().to_numpy()) + places.flatten().to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + width, -1)
                gone = np.cumsum(edge)[:len(begin)] > 0
                data = piece.data.tobytes()
                for a, b in zip(before.tolist(), before[1:].tolist()):
                    left = np.flatnonzero(~gone[a:b]) + a
                    kept = b" ".join([data[x:y] for x, y in zip(begin[left].tolist(), end[left].tolist())])
                    out["n_words"].append(b - a)
                    out["n_removed"].append(b - a - len(left))
                    out["kept_text"].append(kept.decode())
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_pydict(out)

    kind = rows.schema["own"].dataType.simpleString()
    return (rows.select("own", "row", "text").join(found, "row", "left").select("own", "text", "places")
            .mapInArrow(cut, f"own {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .withColumnRenamed("own", key))
