"""Token ids of a corpus in one long array, with compressed document boundaries.

Texts are encoded in the order of their keys.  Each task writes its documents as
segments: the ids of some documents one after the other, two bytes each where the
vocabulary allows it, and where each document ends as an Elias-Fano sequence.  That
takes about 2 + log2(mean length) bits per document instead of 64, and any boundary
can still be read by itself.

The segments are the rows of a Parquet table, so that they appear all at once, on
any file system, however often a task had to be repeated:

``part``, ``number``
    the task's place in the order of keys, and the segment's place in the task
``before``, ``n_ids``
    ids that the task wrote before this segment, and in it
``keys``
    the documents' keys
``width``, ``ids``
    bytes per id, and the ids (little-endian, unsigned)
``low_bits``, ``low``, ``high``, ``samples``
    the boundaries, see :class:`EliasFano`
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authlens.llm.word_encoding import byte_level_encoder, cut_words, slices

SEGMENT_IDS = 2_000_000
SAMPLE_EVERY = 256


class EliasFano(NamedTuple):
    """An ascending sequence of non-negative integers.

    The ``low_bits`` lowest bits of each value stand in ``low``.  ``high`` has one
    bit set per value, at the value's remaining bits plus its place in the sequence.
    ``samples`` holds the place of every 256th set bit, from which :meth:`select`
    finds a value without reading what comes before."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        bits = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        places = (values >> bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _join(self, first: int, places: np.ndarray) -> np.ndarray:
        """Values from ``first`` on, whose set bits in ``high`` are at ``places``."""
        n, bits = len(places), self.low_bits
        start = first * bits
        data = np.frombuffer(self.low, np.uint8)[start // 8:(start + n * bits + 7) // 8]
        low = np.unpackbits(data, bitorder="little")[start % 8:start % 8 + n * bits].reshape(n, bits)
        return (places - np.arange(first, first + n) << bits) + low @ (1 << np.arange(bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """Value ``i``, from 0; reads at most 256 values' worth of bits."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        samples = np.frombuffer(self.samples, "<u4")
        block = i // SAMPLE_EVERY
        start = int(samples[block])
        end = int(samples[block + 1]) if block + 1 < len(samples) else 8 * len(self.high)
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[start // 8:end // 8 + 1], bitorder="little")
        place = start // 8 * 8 + np.flatnonzero(bits[start % 8:])[i % SAMPLE_EVERY] + start % 8
        return int(self._join(i, np.array([place]))[0])

    def values(self) -> np.ndarray:
        high = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        return self._join(0, np.flatnonzero(high)) if self.size else np.zeros(0, np.int64)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text",
                 end_id: int | None = None, segment_ids: int = SEGMENT_IDS) -> None:
    """Encodes all texts in ascending order of ``key`` and writes them to the new
    folder ``path``.  ``vocabulary`` is the content of a byte-level BPE file;
    ``end_id`` follows each document.

    Null keys come first; rows with equal keys follow in the order of their texts.
    A null text is empty.  A longer document than ``segment_ids`` is a segment of its own.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(shared.value)
        part = TaskContext.get().partitionId()
        number = before = waiting = 0
        keys: list[pa.Array] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def segment(keys_of: pa.Array) -> pa.RecordBatch:
            flat, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
            width = 4 if len(flat) and flat.max() > 0xFFFF else 2
            bounds = EliasFano.of(ends)
            row = {"part": [part], "number": [number], "before": [before], "n_ids": [len(flat)],
                   "keys": pa.ListArray.from_arrays(pa.array([0, len(keys_of)], pa.int32()), keys_of),
                   "width": [width], "ids": [flat.astype(f"<u{width}").tobytes()],
                   "low_bits": [bounds.low_bits], "low": [bounds.low], "high": [bounds.high], "samples": [bounds.samples]}
            types = {"part": pa.int32(), "number": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(),
                     "width": pa.int32(), "low_bits": pa.int32()}
            return pa.RecordBatch.from_pydict({n: pa.array(v, types.get(n)) if isinstance(v, list) else v
                                               for n, v in row.items()})

        for batch in batches:
            for first, texts in slices(batch.column("text")):
                found, bounds, _ = encoder.texts(*cut_words(texts))
                if end_id is not None:
                    found = np.insert(found, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                # documents go to the segment in which they begin
                number_of = (waiting + bounds[:-1]) // segment_ids
                for n in np.unique(number_of):
                    one = np.flatnonzero(number_of == n)
                    low, high = int(one[0]), int(one[-1]) + 1
                    if n and keys:
                        yield segment(pa.concat_arrays(keys))
                        before, number, waiting = before + sum(map(len, ids)), number + 1, 0
                        keys, ids, sizes = [], [], []
                    keys.append(batch.column("key").slice(first + low, high - low))
                    ids.append(found[bounds[low]:bounds[high]])
                    sizes.append(np.diff(bounds[low:high + 1]))
                waiting = sum(map(len, ids))
        if keys:
            yield segment(pa.concat_arrays(keys))

    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(run, f"part int, number int, before long, n_ids long, keys array<{kind}>, width int, ids binary, "
                      "low_bits int, low binary, high binary, samples binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id", ids: bool = True, crc32: bool = False) -> DataFrame:
    """The documents of a folder that :func:`write_tokens` wrote: ``key``, ``start``
    (ids of all documents before it), ``n_tokens`` and, as asked, ``ids`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).

    Where each task's ids begin is summed over one row per task of the writing job;
    this table is broadcast.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("part_start"))
    kind = segments.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["keys"]).to_pylist()):
                keys = batch.column("keys")[i].values
                flat = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                bounds = EliasFano(len(keys), row["low_bits"], row["low"], row["high"], row["samples"]).values()
                bounds = np.concatenate([[0], bounds])
                out = {"key": keys, "start": pa.array(row["part_start"] + row["before"] + bounds[:-1], pa.int64()),
                       "n_tokens": pa.array(np.diff(bounds), pa.int64())}
                if ids:
                    out["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat.astype(np.int32)))
                if crc32:
                    out["ids_crc32"] = pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])], pa.int64())
                yield pa.RecordBatch.from_pydict(out)

    wanted = [f"key {kind}", "start long", "n_tokens long"] + ["ids array<int>"] * ids + ["ids_crc32 long"] * crc32
    return (segments.join(F.broadcast(starts), "part").mapInArrow(run, ", ".join(wanted)).withColumnRenamed("key", key))
