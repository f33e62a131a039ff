"""Aligns the tokens of a byte-level BPE vocabulary (A) with those of a SentencePiece
model (B), text by text.

Both spell the same bytes.  Where a token of A and one of B end at the same byte, the
tokens since the last such place form a group, and the two tokens are linked.

A stretch of a text is described by a :class:`Fragment`: its tokens up to the first
common end (open to the left), the groups closed after it, and the tokens after the
last one (open to the right).  Joining two neighbours closes groups between them and
is associative, so the stretches of a very long text are encoded by many tasks and
joined as a tree.  A stretch may begin at another byte for A than for B, as each is
cut where its own tokens surely end.

How often two ids are linked in the whole corpus is counted by Spark.  The links of
frequent pairs are weighed with a broadcast table of bounded size, all others by a join.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written
from authlens.llm.word_encoding import byte_level_encoder, cut_words, piece_encoder, slices

STRETCH_BYTES = 1_000_000
WHOLE_BYTES = 1_000_000
#: Pairs that make up at least this share of all links count as frequent.
FREQUENT = 2**-20
FAN_IN = 8


@dataclass
class Tokens:
    """Tokens in order with the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))

    def split(self, low: int, high: int) -> tuple[Tokens, Tokens, Tokens]:
        """Tokens that end up to ``low``, from there up to ``high``, and later."""
        a, b = np.searchsorted(self.ends, [low, high], "right")
        return (Tokens(self.ids[:a], self.ends[:a]), Tokens(self.ids[a:b], self.ends[a:b]),
                Tokens(self.ids[b:], self.ends[b:]))


class Names:
    """Writes groups as ``a1,a2|b1;a3|b2,b3;``: each id with the sign behind it."""

    def __init__(self, n_a: int, n_b: int):
        self.n_a, self.n_b = n_a, n_b
        self.pair = "<u4" if n_a * n_b <= 2**32 else "<u8"  # holds a pair of ids
        self.table = pa.array([f"{i}{sign}".encode() for n, signs in ((n_a, ",|"), (n_b, ",;"))
                               for sign in signs for i in range(n)], pa.binary())

    def write(self, a: Tokens, b: Tokens, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of all groups as bytes, and the place behind each; ``common``
        holds the ends that close the groups."""
        last_a, last_b = np.searchsorted(a.ends, common), np.searchsorted(b.ends, common)
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        code_a, code_b = a.ids.copy(), b.ids + 2 * self.n_a
        code_a[last_a] += self.n_a
        code_b[last_b] += self.n_b
        group_a = np.searchsorted(common, a.ends)
        group_b = np.searchsorted(common, b.ends)
        order[np.arange(len(a.ids)) + np.concatenate([[0], last_b + 1])[group_a]] = code_a
        order[np.arange(len(b.ids)) + (last_a + 1)[group_b]] = code_b
        text = self.table.take(pa.array(order))
        places = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)
        data = np.frombuffer(text.buffers()[2], np.uint8) if len(text) else np.zeros(0, np.uint8)
        return data, places[last_a + last_b + 2]

    def group(self, a: Tokens, b: Tokens) -> bytes:
        return self.write(a, b, a.ends[-1:])[0].tobytes()

    def links(self, a: Tokens, b: Tokens, common: np.ndarray) -> np.ndarray:
        """For each common end, the two ids as one number."""
        return a.ids[np.searchsorted(a.ends, common)] * self.n_b + b.ids[np.searchsorted(b.ends, common)]


@dataclass
class Fragment:
    """A stretch of a text: tokens up to the first common end, groups closed after it,
    tokens after the last one.  Without a common end, all tokens are in ``left`` and
    ``right`` is None.  ``links`` has one entry for each common end."""

    left: tuple[Tokens, Tokens]
    closed: bytes
    links: np.ndarray
    right: tuple[Tokens, Tokens] | None
    n_a: int
    n_b: int
    valid: bool = True

    @classmethod
    def of(cls, a: Tokens, b: Tokens, names: Names, valid: bool = True) -> Fragment:
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        sizes = len(a.ids), len(b.ids)
        if not len(common):
            return cls((a, b), b"", np.zeros(0, np.int64), None, *sizes, valid)
        left_a, mid_a, right_a = a.split(common[0], common[-1])
        left_b, mid_b, right_b = b.split(common[0], common[-1])
        return cls((left_a, left_b), names.write(mid_a, mid_b, common[1:])[0].tobytes(), names.links(a, b, common),
                   (right_a, right_b), *sizes, valid)

    def join(self, after: Fragment, names: Names) -> Fragment:
        """This stretch and the one after it as one."""
        open_a, open_b = self.right or self.left
        seam = Fragment.of(open_a + after.left[0], open_b + after.left[1], names)
        left, right, closed = self.left, after.right, self.closed
        if self.right is None:
            left = seam.left
        elif seam.right is not None:  # what was open here is a group now
            closed += names.group(*seam.left)
        if right is None:
            right = seam.left if seam.right is None and self.right is not None else seam.right
        # the first common end of ``after`` is the last one of the seam
        return Fragment(left, closed + seam.closed + after.closed, np.concatenate([self.links, seam.links, after.links[1:]]),
                        right, self.n_a + after.n_a, self.n_b + after.n_b, self.valid and after.valid)


class Aligner:
    """Both tokenizers, as their files' contents describe them."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = byte_level_encoder(vocabulary, special=False), piece_encoder(model)
        self.names = Names(len(self.a.labels), len(self.b.labels))

    def align_whole(self, texts: pa.Array) -> Iterator[dict]:
        """The results of texts that are encoded at once, a column at a time."""
        words = cut_words(texts)
        (a, first_a, right_a), (b, first_b, right_b) = self.a.texts(*words), self.b.texts(*words)
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        valid = right_a & right_b & (lengths > 1)  # the added space alone is an empty text
        if not valid.all():  # ends are comparable only where both spell the texts
            texts = texts.filter(pa.array(valid))
            found = iter(self.align_whole(texts) if len(texts) else ())
            for ok in valid:
                yield next(found) if ok else NOTHING
            return
        a, b = Tokens(a, np.cumsum(self.a.sizes[a])), Tokens(b, np.cumsum(self.b.sizes[b]))
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        data, places = self.names.write(a, b, common)
        links = self.names.links(a, b, common)
        text_ends = np.concatenate([[0], a.ends])[first_a]
        groups = np.searchsorted(common, text_ends, "right")
        places = np.concatenate([[0], places])[groups]
        for i in range(len(texts)):
            yield result(first_a[i + 1] - first_a[i], first_b[i + 1] - first_b[i], links[groups[i]:groups[i + 1]],
                         data[places[i]:places[i + 1]].tobytes())

    def stretch(self, text_a: bytes, start_a: int, text_b: bytes, start_b: int) -> Fragment:
        """The fragment of a stretch that begins at byte ``start_a`` for A, ``start_b`` for B."""
        both, valid = [], True
        for encoder, text, start in ((self.a, text_a, start_a), (self.b, text_b, start_b)):
            ids, _, right = encoder.texts(*cut_words(pa.array([text], pa.large_binary())))
            both.append(Tokens(ids, np.cumsum(encoder.sizes[ids]) + start))
            valid &= bool(right[0])
        return Fragment.of(*both, self.names, valid)


def result(n_a: int, n_b: int, links: np.ndarray, groups: bytes) -> dict:
    groups = groups[:-1]  # the last group's separator
    return {"n_a": int(n_a), "n_b": int(n_b), "links": links, "groups": groups.decode(),
            "groups_sha256": hashlib.sha256(groups).hexdigest() if groups else ""}


NOTHING = result(0, 0, np.zeros(0, np.int64), b"")


def joined(fragments: Iterable[Fragment], names: Names) -> Fragment:
    return reduce(lambda one, after: one.join(after, names), fragments)


@lru_cache(4)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """Made once per worker."""
    return Aligner(vocabulary, model)


CUT_A = re.compile(rb" (?=[!-~])")
CUT_B = re.compile(rb"(?<=[^ ]) (?=[!-~])")


def stretches(text: bytes, size: int) -> Iterator[dict]:
    """Cuts a text near multiples of ``size`` bytes, for each tokenizer at the next
    place where its tokens surely end."""
    at_a = at_b = number = 0
    while at_a < len(text) or at_b < len(text):
        number += 1
        ends = [m.start() if (m := cut.search(text, max(number * size, 1))) else len(text) for cut in (CUT_A, CUT_B)]
        end_a, end_b = max(ends[0], at_a), max(ends[1], at_b)
        if (end_a, end_b) != (at_a, at_b):
            yield {"number": number - 1, "text_a": text[at_a:end_a], "start_a": at_a, "text_b": text[at_b:end_b], "start_b": at_b}
        at_a, at_b = end_a, end_b


def _results(keys: list[pa.Array], found: list[dict], pair: str, groups: bool) -> pa.RecordBatch:
    out = dict(zip(("text_no", "key"), keys)) | {
        "n_a": pa.array([r["n_a"] for r in found], pa.int64()), "n_b": pa.array([r["n_b"] for r in found], pa.int64()),
        "links": pa.array([r["links"].astype(pair).tobytes() for r in found], pa.binary()),
        "groups_sha256": pa.array([r["groups_sha256"] for r in found], pa.string())}
    if groups:
        out["groups"] = pa.array([r["groups"] for r in found], pa.string())
    return pa.RecordBatch.from_pydict(out)


def _align(docs: DataFrame, shared: Broadcast, groups: bool, stretch: int) -> DataFrame:
    """``text_no``, ``key`` and what can be said of a text by itself."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    number = F.monotonically_increasing_id()
    kind = docs.schema["key"].dataType.simpleString()
    columns = f"text_no long, key {kind}, n_a long, n_b long, links binary, groups_sha256 string" + (
        ", groups string" if groups else "")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        for batch in batches:
            for first, texts in slices(batch.column("text"), WHOLE_BYTES):
                keys = [batch.column(c).slice(first, len(texts)) for c in ("text_no", "key")]
                yield _results(keys, list(tool.align_whole(texts)), tool.names.pair, groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column("text")):
                for part in stretches(content.as_py().encode(), stretch):
                    yield pa.RecordBatch.from_pydict({c: batch.column(c).slice(i, 1) for c in ("text_no", "key")} | {
                        c: pa.array([v], pa.int64() if isinstance(v, int) else pa.binary()) for c, v in part.items()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        for batch in batches:
            for i in range(len(batch)):
                part = [batch.column(c)[i].as_py() for c in ("text_a", "start_a", "text_b", "start_b")]
                yield pa.RecordBatch.from_pydict({c: batch.column(c).slice(i, 1) for c in ("text_no", "key", "number")} | {
                    "fragment": pa.array([pickle.dumps(tool.stretch(*part))], pa.binary())})

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        one = joined(map(pickle.loads, rows["fragment"].to_pylist()), aligner(*shared.value).names)
        return rows.slice(0, 1).select(["text_no", "key"]).append_column(
            "number", pa.array([rows["number"][0].as_py() // FAN_IN], pa.int64())).append_column(
            "fragment", pa.array([pickle.dumps(one)], pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = aligner(*shared.value).names
        for batch in batches:
            for i, data in enumerate(batch.column("fragment")):
                f = pickle.loads(data.as_py())
                found = result(f.n_a, f.n_b, f.links, names.group(*f.left) + f.closed) if f.valid else NOTHING
                yield _results([batch.column(c).slice(i, 1) for c in ("text_no", "key")], [found], names.pair, groups)

    # even numbers for short texts, odd ones for long texts
    spaced = docs.select((2 * number).alias("text_no"), "key", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"), size.alias("size"))
    short = spaced.where(F.col("size") <= stretch).select("text_no", "key", "text").mapInArrow(whole, columns)
    long = spaced.where(F.col("size") > stretch).select((F.col("text_no") + 1).alias("text_no"), "key", "text")
    parts = written(long.mapInArrow(cut, f"text_no long, key {kind}, number long, text_a binary, start_a long, "
                                         "text_b binary, start_b long"))
    state = f"text_no long, key {kind}, number long, fragment binary"
    most = parts.agg(F.max("number")).first()[0] or 0
    parts = parts.repartition("text_no", "number").mapInArrow(encode, state)
    while most:
        parts = parts.groupBy("text_no", F.floor(F.col("number") / FAN_IN)).applyInArrow(join, state)
        most //= FAN_IN
    return short.unionByName(parts.mapInArrow(finish, columns))


def linked(batches: Iterator[pa.RecordBatch], pair: str, rows: int = 1000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Few rows at a time, all their links, and where each row's links begin."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            part = batch.slice(first, rows)
            links = part.column("links").to_pylist()
            ends = np.cumsum([0, *map(len, links)]) // np.dtype(pair).itemsize
            yield part, np.frombuffer(b"".join(links), pair).astype(np.int64), ends


def _count_pairs(aligned: DataFrame, n_b: int, pair: str) -> DataFrame:
    """How often each ``pair`` is linked, and whether no other pair of its B id is more frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, links, _ in linked(batches, pair):
            pairs, times = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int64()), "times": pa.array(times, pa.int64())})

    counts = written(aligned.select("links").mapInArrow(count, "pair long, times long")
                     .groupBy("pair").agg(F.sum("times").alias("times")))
    best = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("times").alias("most"))
    # ``best`` has one row per piece of the model
    return counts.join(F.broadcast(best), F.col("pair") % n_b == F.col("b")).select(
        "pair", "times", (F.col("times") == F.col("most")).alias("best"))


def align_texts(docs: DataFrame, vocabulary: str, model: bytes, key: str = "doc_id", text: str = "text",
                groups: bool = False, stretch: int = STRETCH_BYTES, frequent: float = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: ``key``; ``n_a`` and ``n_b``, tokens; ``n_groups``
    and ``n_links``; ``n_best``, links whose pair is the most frequent one of its B id
    in the whole corpus; ``count_sum``, how often the links' pairs are linked in the
    corpus, summed; ``groups_sha256`` and, if asked for, ``groups``, the groups as text.

    ``vocabulary`` and ``model`` are the contents of a byte-level BPE file and of a
    SentencePiece model that leaves its input as it is and puts a space before it; A
    gets that space too.  Null and empty texts, and texts that one of them doesn't
    spell, have no tokens.  Texts longer than ``stretch`` bytes are encoded in parts
    of about that size by several tasks.  A text without single spaces can't be cut.

    Pairs that make up the share ``frequent`` of all links are broadcast, so at most
    ``1 / frequent`` of them; links of other pairs are joined with their counts.
    """
    spark, names = docs.sparkSession, aligner(vocabulary, model).names
    pair = names.pair
    shared = spark.sparkContext.broadcast((vocabulary, model))
    aligned = written(_align(docs.select(docs[key].alias("key"), docs[text].alias("text")), shared, groups, stretch))
    counts = written(_count_pairs(aligned, names.n_b, pair))
    total = counts.agg(F.sum("times")).first()[0] or 0
    top = counts.where(F.col("times") >= total * frequent).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "times", "best")])

    def look_up(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each link's place in the table, and whether it is there."""
        pairs = table.value[0]
        at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
        return at, pairs[at] == links if len(pairs) else np.zeros(len(links), bool)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, links, ends in linked(batches, pair):
            at, known = look_up(links)
            out = {c: batch.column(c) for c in batch.schema.names if c != "links"}
            out["n_links"] = pa.array(np.diff(ends), pa.int64())
            for name, column in (("count_sum", 1), ("n_best", 2)):
                weight = np.where(known, table.value[column][at], 0) if len(table.value[0]) else np.zeros(len(links))
                sums = np.concatenate([[0], np.cumsum(weight, dtype=np.int64)])
                out[name] = pa.array(np.diff(sums[ends]), pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, links, ends in linked(batches, pair):
            rare = ~look_up(links)[1]
            texts = np.repeat(batch.column("text_no").to_numpy(), np.diff(ends))
            yield pa.RecordBatch.from_pydict({"text_no": pa.array(texts[rare]), "pair": pa.array(links[rare], pa.int64())})

    kind = aligned.schema["key"].dataType.simpleString()
    tail = ["groups string"] if groups else []
    columns = ", ".join(["text_no long", f"key {kind}", "n_a long", "n_b long", "groups_sha256 string", *tail,
                         "n_links long", "count_sum long", "n_best long"])
    rare = (aligned.select("text_no", "links").mapInArrow(others, "text_no long, pair long").join(counts, "pair")
            .groupBy("text_no").agg(F.sum("times").alias("more"), F.count_if("best").alias("more_best")))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return aligned.mapInArrow(weigh, columns).join(rare, "text_no", "left").select(
        F.col("key").alias(key), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        (F.col("n_best") + more("more_best")).alias("n_best"), (F.col("count_sum") + more("more")).alias("count_sum"),
        "groups_sha256", *(["groups"] if groups else []))
