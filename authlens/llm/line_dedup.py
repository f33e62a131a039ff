"""Removes lines that repeat an earlier line, word for word or but for a few edits.

Equal lines are found by their hash, whatever their length.  How many edits two
lines may differ by depends on the shorter one: one for every ``CHARS_AN_EDIT``
characters, and ``EDITS`` at most.

Lines within n edits of each other share one of n + 1 segments: a line of each
length is cut into so many even segments, and its segments go into an index keyed
by length, segment number and content.  A line probes the index of each length up
to n below its own, with those of its substrings that could be a segment of a line
so close.  Pairs found this way are verified with Spark's edit distance, which works
out only the band that so few edits can reach.

Column expressions and joins only; equal lines are one line throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written

EDITS = 2
CHARS_AN_EDIT = 20


def within_edits(a: Column, b: Column, edits: int, allowed: Column | None = None) -> Column:
    """Whether two texts, or arrays of characters, are at most ``edits`` edits apart, or
    at most ``allowed``, which may differ from row to row but not exceed ``edits``."""
    return F.levenshtein(F.concat_ws("", a), F.concat_ws("", b), edits).between(0, F.lit(edits) if allowed is None else allowed)


def _allowed(size: Column, edits: int, chars_an_edit: int) -> Column:
    """How many edits a line of ``size`` characters may be from a longer one."""
    return F.least(F.lit(edits), F.floor(size / chars_an_edit).cast("int"))


def _keys(line: Column, size: Column, edits: int, chars_an_edit: int) -> tuple[Column, Column]:
    """The index keys of a line and the keys it probes with."""
    def bounds(length: Column, i: int, parts: int) -> tuple[Column, Column]:
        """Start and length of segment ``i``; the last ones are longer by one."""
        short, longer = F.floor(length / parts).cast("int"), (length % parts).cast("int")
        extra = F.greatest(F.lit(0), longer - (parts - i))
        return short * i + extra, short + F.when(longer >= parts - i, 1).otherwise(0)

    def key(length: Column, i: int, start: Column, n: Column) -> Column:
        return F.xxhash64(length, F.lit(i), F.substr(line, start + 1, n))

    def where_allowed(length: Column, n: int, keys: list[Column]) -> Column:
        return F.when(_allowed(length, edits, chars_an_edit) == n, F.array(*keys)).otherwise(F.array().cast("array<bigint>"))

    index, probe = [], []
    for n in range(1, edits + 1):
        index.append(where_allowed(size, n, [key(size, i, *bounds(size, i, n + 1)) for i in range(n + 1)]))
        for less in range(n + 1):
            keys = []
            for i in range(n + 1):
                start, length = bounds(size - less, i, n + 1)
                for shift in range(max(-i, less - (n - i)), min(i, less + (n - i)) + 1):
                    keys.append(key(size - less, i, start + shift, length))
            probe.append(where_allowed(size - less, n, keys))
    return F.concat(*index), F.concat(*probe)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                   chars_an_edit: int = CHARS_AN_EDIT) -> DataFrame:
    """Lines to remove: ``row`` (a hash of key and text) and ``line``, its number from 0.

    A line goes if it equals a line that comes earlier by key, then text hash, then
    line number, or is close to one: within one edit for every ``chars_an_edit``
    characters of the shorter line, and ``edits`` at most.  All are judged on the
    input.  Blank lines stay: they part paragraphs.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).where("text IS NOT NULL")
    lines = (rows.select("key", F.xxhash64("key", "text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "words"))
             .withColumn("size", F.length("words")).where(F.col("words").rlike(r"\S")))
    place = F.struct("key", "row", "line")
    hashed = lines.select(F.xxhash64("words").alias("h"), place.alias("place"))
    firsts = written(hashed.groupBy("h").agg(F.min("place").alias("first"), F.count("*").alias("n")))

    index, probe = _keys(F.col("words"), F.col("size"), edits, chars_an_edit)
    keyed = lambda keys: lines.where(F.col("size") >= chars_an_edit).select(F.xxhash64("words").alias("h"), F.explode(keys).alias("k")).distinct()
    pairs = (keyed(index).withColumnRenamed("h", "a").join(keyed(probe).withColumnRenamed("h", "b"), "k")
             .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = written(pairs)
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct().join(firsts, "h").select("h", "first"))
    words = (lines.join(wanted, (F.xxhash64("words") == F.col("h")) & place.eqNullSafe(F.col("first")))
             .select("h", "first", "words").dropDuplicates(["h"]))
    side = lambda name: words.select(F.col("h").alias(name), F.col("first").alias(f"{name}_first"),
                                     F.length("words").alias(f"{name}_size"), F.col("words").alias(f"{name}_words"))
    allowed = _allowed(F.least("a_size", "b_size"), edits, chars_an_edit)
    close = (pairs.join(side("a"), "a").join(side("b"), "b")
             .where(within_edits(F.col("a_words"), F.col("b_words"), edits, allowed))
             .select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("h")).distinct())
    later = written(firsts.where("n > 1").select("h", "first").join(close.withColumn("close", F.lit(True)), "h", "full_outer"))
    return (hashed.join(later, "h").where(F.col("close").isNotNull() | ~F.col("place").eqNullSafe(F.col("first")))
            .select("place.row", "place.line").distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = EDITS,
                        chars_an_edit: int = CHARS_AN_EDIT) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; see
    :func:`repeated_lines`.  All rows stay, those with a null text too; repeated
    rows are one document and lose the same lines.  The columns ``n_lines`` and
    ``n_removed`` (long) are added or replaced."""
    gone = (repeated_lines(docs, key, text, edits, chars_an_edit).groupBy("row")
            .agg(F.collect_set("line").alias("_lines")).withColumnRenamed("row", "_row"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.join(written(gone), F.xxhash64(docs[key], docs[text]) == F.col("_row"), "left")
    parts = F.split(docs[text], "\n")
    left = F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("_lines", i)), "\n")
    return joined.select(*[F.when(F.col("_lines").isNull(), docs[c]).otherwise(left).alias(c) if c == text else docs[c]
                           for c in names],
                         F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_removed"))
