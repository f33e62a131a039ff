"""Groups texts whose sets of word shingles overlap, by a grouped prefix join.

In one order of all shingles, two sets with a Jaccard similarity of at least t
share an element among the first n - ceil(t n) + 1 of each.  Shingles that many
texts hold come last in that order, so that most prefixes are rare.  Texts with
equal sets are one set, and sets with the same prefix and size form one group.

Links are sought in three steps, so that a set of many near copies costs its size,
not its square.  First each list of groups that share a prefix element, and each
group, links its members to two of them.  Then small cells of each list are
compared.  Last, all members of different components that share an element are
compared; within a component a further link would change nothing.

Each set also has a bitmap, in which every element flips one bit.  Two bitmaps differ in
no more bits than their sets do in elements, so most pairs that share an element but
are too far apart to link are told from 64 bytes each and never become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.components import components
from authlens.llm.shared import written
from authlens.llm.text_arrays import LOWER, NOT_SPACE, U64, Piece, byte_prefix, mixed, pieces, span_hash

HELD = 6_000_000
BITMAP = 8  # 64-bit numbers in a set's bitmap
CELL = 16  # sets compared with each other at once in a long list, before the exact pass over what is left
COMMON = 500_000  # shingles ranked by frequency; this orders prefixes and leaves the result as it is


def shingle_sets(piece: Piece, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin."""
    begin, end, before = piece.words(NOT_SPACE)
    words = span_hash(byte_prefix(LOWER[piece.data]), begin, end)
    count = np.diff(before)
    wide = np.concatenate([words, np.zeros(width, U64)])
    grams = np.zeros(len(words), U64)
    for i in range(width):
        grams = grams * U64(0x100000001B3) + wide[i:i + len(words)]
    text = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(words)) + width <= before[1:][text]
    for i in np.flatnonzero((count > 0) & (count < width)):
        at, gram = before[i], U64(int(count[i]))
        for word in words[at:before[i + 1]]:
            gram = U64((int(gram) * 0x100000001B3 + int(word)) % 2**64)
        grams[at], whole[at] = gram, True
    grams, text = mixed(grams[whole]), text[whole]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _common(width: int):
    """Shingles that several texts of a task hold, with their number."""
    def out(parts):
        x = np.concatenate(parts)
        parts.clear()
        x.sort()
        same = np.zeros(len(x) + 1, bool)
        same[1:-1] = x[1:] == x[:-1]
        edge = np.flatnonzero(same[1:] != same[:-1])  # first and last of each run of equal ones
        at = edge[0::2]
        yield pa.RecordBatch.from_pydict({"e": pa.array(x[at].view(np.int64)), "n": pa.array(edge[1::2] - at + 1)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for piece in pieces(batch.column("text")):
                parts.append(shingle_sets(piece, width)[0])
                size += len(parts[-1])
                if size > HELD:
                    yield from out(parts)
                    parts, size = [], 0
        if parts:
            yield from out(parts)
    return run


def bitmaps(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``BITMAP`` numbers per set; each element flips the bit that its hash names."""
    bit, at = U64(1) << (grams >> U64(58)), grams % U64(BITMAP)
    out = np.empty((len(bounds) - 1, BITMAP), U64)
    for i in range(BITMAP):
        flipped = np.bitwise_xor.accumulate(np.concatenate([np.zeros(1, U64), np.where(at == i, bit, U64(0))]))
        out[:, i] = flipped[bounds[1:]] ^ flipped[bounds[:-1]]
    return out


def _prefixes(width: int, percent: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = common.value
        for batch in batches:
            for piece in pieces(batch.column("text")):
                grams, bounds = shingle_sets(piece, width)
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                level = np.where(known[at] == grams, rank[at], 0)
                prefixes, digests = [], []
                for a, b in zip(bounds, bounds[1:]):
                    n = b - a
                    digests.append(hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest())
                    first = n + (-percent * n // 100) + 1 if n else 0
                    prefixes.append(grams[a:b][np.argsort(level[a:b], kind="stable")[:first]].view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(piece.first, len(digests)), "n": pa.array(np.diff(bounds)),
                    "digest": pa.array(digests, pa.binary()),
                    "bits": pa.array(list(bitmaps(grams, bounds).view(np.int64)), pa.list_(pa.int64())),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64()))})
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                grams, bounds = shingle_sets(piece, width)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(piece.first, len(bounds) - 1),
                    "grams": pa.array([grams[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})
    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` (size of the set) and ``component`` (the smallest key
    reachable by links) for each row of ``docs``.

    A set holds the distinct ``width``-word shingles of the lower-cased text; a
    shorter text is one shingle.  Two texts link if 100 x intersection is at least
    ``percent`` x union.  Texts without words, null ones too, link with nothing.
    Rows of one key count as that document; a null key is its own component.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    common = (rows.select("text").mapInArrow(_common(width), "e long, n long").groupBy("e").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "e").limit(COMMON).toArrow())
    known, n = common["e"].to_numpy().view(U64), common["n"].to_numpy()
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((known[order], np.log2(n[order]).astype(np.int8) + 1) if len(n)
                                          else (np.zeros(1, U64), np.zeros(1, np.int8)))
    kind = rows.schema["key"].dataType.simpleString()
    found = written(rows.mapInArrow(_prefixes(width, percent, shared),
                                    f"key {kind}, n long, digest binary, bits array<long>, prefix array<long>"))
    some = found.where("n > 0 AND key IS NOT NULL")
    sets = written(some.groupBy("digest", "n").agg(F.min("key").alias("id"), F.first("bits").alias("bits"), F.first("prefix").alias("prefix"))
                   .withColumn("group", F.xxhash64("n", "prefix")))
    bits = sets.select("id", "n", "bits")
    near = lambda n, m: (100 * F.least(n, m) >= percent * F.greatest(n, m))

    def alike(x: str, y: str) -> Column:
        """Whether sizes and bitmaps leave room for a link."""
        differing = sum(F.bit_count(F.get(f"{x}.bits", F.lit(i)).bitwiseXOR(F.get(f"{y}.bits", F.lit(i)))) for i in range(BITMAP))
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return near(n, m) & ((100 + percent) * differing <= (100 - percent) * (n + m))

    # most elements of prefixes are in one set only and link nothing
    spread = sets.select("id", "n", F.posexplode("prefix").alias("at", "e")).select("id", "n", "e", (F.col("n") - F.col("at")).alias("rest"))
    spread = written(spread.join(spread.groupBy("e").agg(F.count("*").alias("size")).where("size > 1"), "e", "left_semi"))

    # lists of sets to compare: those of a group, and one of each group that shares an element
    heads = sets.groupBy("group").agg(F.min("id").alias("id"))
    lists = spread.join(heads, "id", "left_semi").select("id", "n", "e").unionByName(
        sets.select("id", "n", F.col("group").alias("e")))
    middle = lists.groupBy("e").agg(F.min(F.struct("n", "id")).alias("low"), F.max(F.struct("n", "id")).alias("high"),
                                    F.count("*").alias("size")).where("size > 1")
    first = (lists.join(middle, "e").select("id", "n", F.explode(F.array("low", "high")).alias("to"))
             .where((F.col("id") != F.col("to.id")) & near(F.col("n"), F.col("to.n")))
             .select(F.least("id", "to.id").alias("a"), F.greatest("id", "to.id").alias("b")).distinct())
    first = written(first.join(bits.alias("x"), F.col("a") == F.col("x.id")).join(bits.alias("y"), F.col("b") == F.col("y.id"))
                    .where(alike("x", "y")).select("a", "b"))

    def verified(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = rows.join(written(ids), F.col("key") == F.col("id")).select("id", "text").dropDuplicates(["id"])
        grams = written(texts.mapInArrow(_sets(width), f"id {kind}, grams binary"))
        both = (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
                .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b").select("a", "b", "x", "y"))
        return written(both.mapInArrow(_linked(percent), f"a {kind}, b {kind}"))

    links = verified(first)
    members = written(components(links))

    # at the first element two sets share, what follows in either must be enough for the overlap a link takes
    may_link = alike("x", "y") & ((100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n")))
    pair = (F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    def apart(spread: DataFrame, members: DataFrame) -> DataFrame:
        """Elements whose sets aren't in one component yet."""
        spread = (spread.join(members.withColumnRenamed("node", "id"), "id", "left")
                  .withColumn("c", F.coalesce("component", "id")).drop("component"))
        return spread.join(spread.groupBy("e").agg(F.min("c").alias("c1"), F.max("c").alias("c2"), F.count("*").alias("size"))
                           .where("c1 != c2").select("e", "size"), "e")

    # small cells of each list, drawn by hash: joins most of what a long list links
    cells = written(apart(spread, members).join(bits.select("id", "bits"), "id")).withColumn("cell", F.pmod(F.xxhash64("e", "id"), F.ceil(F.col("size") / CELL)))
    second = written(cells.alias("x").join(cells.alias("y"), ["e", "cell"]).where((F.col("x.c") < F.col("y.c")) & may_link)
              .select(*pair).distinct().join(first, ["a", "b"], "left_anti"))
    links = links.union(verified(second))
    members = written(components(links))

    # every two sets that share an element and still aren't in one component
    spread = written(apart(cells.select("id", "n", "e", "rest", "bits"), members).drop("size"))
    parts = spread.groupBy("e", "c").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("rest").alias("rest"),
                                         F.count("*").alias("size"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    # the smaller part is spread out first, so that what is made is about what may link
    facing = (parts.alias("p").join(parts.alias("q"), "e").where(F.struct("p.size", "p.c") < F.struct("q.size", "q.c"))
              .where(f"100 * p.high >= {percent} * q.low AND 100 * q.high >= {percent} * p.low")
              .where(f"{100 + percent} * least(p.rest, q.rest) >= {percent} * (p.low + q.low)")
              .where(F.expr("q.size > 1") | alike("p", "q"))
              .select("e", F.col("p.c").alias("c"), F.col("q.c").alias("other")))
    third = written(facing.join(spread, ["e", "c"]).select("e", F.col("other").alias("c"), "id", "n", "rest", "bits").alias("x")
             .join(spread.alias("y"), ["e", "c"]).where(may_link).select(*pair).distinct()
             .join(first.union(second), ["a", "b"], "left_anti"))
    members = components(links.union(verified(third)))
    named = sets.select("digest", "id").join(members.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return (found.select("key", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component")))
