"""Quality rules learned as an ordered list of threshold conjunctions.

Text statistics are computed with column expressions.  From labelled rows,
sequential covering learns one conjunction after another that covers bad texts
and hardly any good ones: it grows on two thirds of the rows, adding the
threshold that gains most information, and is pruned on the last third.  Rows
it covers leave, and the next is learned from the rest.  The result is a list of
:class:`Rule`, and :func:`verdict` turns it into one Spark CASE expression.

Each step is one grouped count over all labelled rows, binned per feature, so the
driver sees a table of features x bins x 2 counts however many rows are labelled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import kept

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_STATS = ("n_capitals", "n_marks", "n_distinct_words")
#: What the rules may look at: rates, so that a rule means the same for short and long texts.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "capital_share": "n_capitals / word_chars",
    "marks_per_word": "n_marks / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
}


def _count_of(text: Column, characters: str) -> Column:
    """How often single-byte characters occur in a text."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more."""
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                        lambda i: F.xxhash64(*[F.get(words, i + (j - 1)) for j in range(WINDOW)]))

    def lengths(at: Column) -> Column:
        # each window adds what lies before the next one, five words at most
        return F.aggregate(F.transform(at, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    def repeated(placed: Column) -> Column:
        twice = F.filter(placed, lambda x, k: F.coalesce(F.get(placed, k - 1)["g"] == x["g"], F.lit(False))
                         | F.coalesce(F.get(placed, k + 1)["g"] == x["g"], F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda x: x["i"])), lengths)

    def covered(grams: Column) -> Column:
        return _let(F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))), repeated)

    def if_any(grams: Column) -> Column:
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(_let(grams, covered))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(grams, if_any))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_stats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of each whole text; null counts as empty.

    ``n_words`` and ``word_chars``: runs of non-space characters and their code
    points; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with
    a word that equal an earlier line; ``n_repeat_words``: see above.
    ``n_capitals`` (A-Z), ``n_marks`` (``!``) and ``n_distinct_words`` feed the
    rules only.  One row per row of ``docs``, repeated rows included.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    words = F.filter(F.split("text", SPACES), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.ltrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    counts = F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(x["words"])).cast("long").alias("n_distinct_words"),
        _repeated_words(x["words"]).cast("long").alias("n_repeat_words")))
    return rows.select(
        "key", F.explode(counts).alias("c"),
        _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        _count_of(F.col("text"), "!").cast("long").alias("n_marks"),
    ).select("key", *[F.col(f"c.{n}") if n not in ("n_symbols", "n_capitals", "n_marks") else F.col(n)
                      for n in (*STATS, *MORE_STATS)])


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


class Test(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """Texts for which all tests hold are rejected."""

    tests: tuple[Test, ...]
    bad: int
    good: int

    def holds(self) -> Column:
        out = self.tests[0].holds()
        for test in self.tests[1:]:
            out = out & test.holds()
        return F.coalesce(out, F.lit(False))

    def __str__(self) -> str:
        return " and ".join(f"{t.feature} {'>' if t.above else '<='} {t.threshold:.4g}" for t in self.tests)


def verdict(rules: Sequence[Rule]) -> Column:
    """False where a rule rejects the text, in the order of the list; else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(rule.holds(), F.lit(False)).otherwise(out)
    return out


def _bin(value: Column, edges: Sequence[float]) -> Column:
    """How many of the edges lie below a value."""
    return F.size(F.filter(F.lit(list(edges)).cast("array<double>"), lambda e: e < value))


def _gain(bad: int, good: int, bad0: int, good0: int) -> float:
    """Information gained about bad texts by narrowing a rule."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad0 / (bad0 + good0)))


def learn_rules(stats: DataFrame, bad: str = "bad", fold: str = "fold", bins: int = 40,
                most_rules: int = 8, most_tests: int = 3, precision: float = 0.97,
                support: float = 0.005) -> list[Rule]:
    """Rules from labelled statistics: ``bad`` is a boolean, ``fold`` a number
    (0 and 1 to grow rules, 2 to prune them).

    A rule is kept if on the pruning rows at least ``precision`` of what it covers
    is bad and it covers ``support`` of the bad rows.  Without labelled rows of
    both kinds the list is empty, which keeps every text.
    """
    names = list(FEATURES)
    values = stats.select(F.col(bad).alias("bad"), (F.col(fold) == 2).alias("prune"),
                          *[F.coalesce(F.expr(FEATURES[n]).cast("double"), F.lit(0.0)).alias(n) for n in names]
                          ).where("bad IS NOT NULL")
    levels = [i / bins for i in range(1, bins)]
    summary = values.agg(*[F.percentile_approx(n, levels, 10_000).alias(n) for n in names],
                         *[F.percentile_approx(F.when(F.col("bad"), F.col(n)), levels, 10_000).alias(f"bad_{n}")
                           for n in names]).first()
    edges = {n: sorted({*(summary[n] or []), *(summary[f"bad_{n}"] or [])}) for n in names}
    binned = kept(values.select("bad", "prune", *[_bin(F.col(n), edges[n]).alias(n) for n in names]))
    # a bin of k means: above the first k edges; test (feature, above, k): bin > k or bin <= k

    def covers(tests: Sequence[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for n, above, k in tests:
            out = out & ((F.col(n) > k) if above else (F.col(n) <= k))
        return out

    def counted(rows: DataFrame, of: Column) -> tuple[int, int]:
        row = rows.where(of).agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
        return row[0], row[1]

    rules: list[Rule] = []
    left = binned
    all_bad, _ = counted(binned.where("prune"), F.lit(True))
    while len(rules) < most_rules:
        tests: list[tuple[str, bool, int]] = []
        now = counted(left.where("NOT prune"), F.lit(True))
        while len(tests) < most_tests and now[0] and now[1]:
            table: dict[tuple[str, int], list[int]] = {}
            cells = (left.where("NOT prune").where(covers(tests))
                     .select("bad", F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin"))
                                                         for n in names])).alias("x"))
                     .groupBy("x.feature", "x.bin").agg(F.count_if("bad"), F.count_if(~F.col("bad"))))
            for feature, k, b, g in cells.collect():
                table[feature, k] = [b, g]
            best, ties = 0.0, []
            for n in names:
                b = g = 0
                for k in range(len(edges[n])):
                    b, g = b + table.get((n, k), [0, 0])[0], g + table.get((n, k), [0, 0])[1]
                    for above, part in ((False, (b, g)), (True, (now[0] - b, now[1] - g))):
                        gain = _gain(*part, *now)
                        if gain > best:
                            best, ties = gain, []
                        if gain == best and gain > 0 and (not ties or ties[0][0][:2] == (n, above)):
                            ties.append(((n, above, k), part))
            if not ties:
                break
            # of thresholds that divide the rows alike, the middle one
            pick, now = ties[len(ties) // 2]
            tests.append(pick)
        if not tests:
            break
        row = left.where("prune").agg(*[F.count_if(covers(tests[:i]) & (F.col("bad") == b)).alias(f"c{i}_{b}")
                                        for i in range(1, len(tests) + 1) for b in (True, False)]).first()
        found = [(row[f"c{i}_True"], row[f"c{i}_False"], i) for i in range(1, len(tests) + 1)]
        # the shortest rule that is precise enough
        good = [(b, g, i) for b, g, i in found if b >= max(1, support * all_bad) and b >= precision * (b + g)]
        if not good:
            break
        b, g, i = good[0]
        rules.append(Rule(tuple(Test(n, above, float(edges[n][k])) for n, above, k in tests[:i]), b, g))
        left = left.where(~covers(tests[:i]))
    return rules


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          quality: str = "quality") -> DataFrame:
    """Statistics and verdict of every text: the columns ``key``, ``STATS``,
    ``base_failed`` and ``kept``.

    ``labels`` marks keys with 1 (good) or 0 (bad); rows with a null there, and
    keys that aren't in ``docs``, don't count.  One row per row of ``docs``.
    """
    stats = kept(text_stats(docs, key, text))
    marks = labels.select(labels[key].alias("key"), (labels[quality] == 0).alias("bad")).where("bad IS NOT NULL")
    marked = stats.join(marks, "key").where(~base_failed()).withColumn(
        "fold", F.pmod(F.xxhash64("key"), F.lit(3)))
    rules = learn_rules(marked)
    return stats.select("key", *STATS, base_failed().alias("base_failed"),
                        (~base_failed() & verdict(rules)).alias("kept")).withColumnRenamed("key", key)
