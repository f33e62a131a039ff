"""Each text operator against a plain Python version, on small texts made up here:
copies, near copies, shared passages, and odd rows (null, empty, blank, repeated)."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from authlens.llm import (
    block_anchors, bpe_automaton, bwt_dedup, decision_lists, decontamination, factorisation, jaccard_join, line_dedup,
    queries, sharding, suffix_tree,
)
from authlens.llm.shared import importable

COLUMNS = "doc_id long, text string, row string, key string, n long"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    out = [say(draw.randrange(1, 160)) for _ in range(40)]
    shared = say(60)
    out += [say(20) + "\n" + shared + "\n" + say(15) for _ in range(6)]
    long = say(150).split(" ")
    for i in range(12):
        changed = list(long)
        changed[10 * i] = "other"
        out.append(" ".join(changed))
    return out + [out[3], out[3], None, "", " \n\t ", "x", "ab " * 300, "\x00 null byte", "ÀÉ Z", "a\n\na\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    importable(spark)
    # columns named like the operators' own must do no harm
    return spark.createDataFrame([(i, t, "r", "k", 1) for i, t in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_passages_of_earlier_documents_go(docs, texts, none):
    first = {}
    for i, t in enumerate(texts):
        w = split(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = by_id(block_anchors.remove_repeated_passages(docs))
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        w = split(t)
        gone = {p for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for p in range(k, k + 13)}
        assert found[i].kept_text == " ".join(x for p, x in enumerate(w) if p not in gone)
    assert not block_anchors.remove_repeated_passages(none).count()


def test_repeated_bytes_go(docs, texts, none):
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(d[i:i + 50] for d in data for i in range(len(d) - 49))
    found = by_id(bwt_dedup.remove_repeats(docs, width=50))
    for i, d in enumerate(data):
        gone = {p for k in range(len(d) - 49) if count[d[k:k + 50]] > 1 for p in range(k, k + 50)}
        assert bytes(found[i].kept) == bytes(x for p, x in enumerate(d) if p not in gone)
        assert found[i].n_spans == sum(p - 1 not in gone for p in gone)
    assert not bwt_dedup.remove_repeats(none).count()


def test_a_passage_between_many_neighbours_is_dealt_to_several_tasks(spark):
    draw = random.Random(8)
    say = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    shared, sides = say(60), [say(30) for _ in range(12)]
    texts = [say(20) + draw.choice(sides) + shared + draw.choice(sides) + say(20) for _ in range(150)]
    count = collections.Counter(t[i:i + 50] for t in texts for i in range(len(t) - 49))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    importable(spark)
    for size in (1_000, 5_000, bwt_dedup.BYTES_A_TASK):
        found = by_id(bwt_dedup.remove_repeats(df, width=50, task_bytes=size))
        for i, t in enumerate(texts):
            gone = {p for k in range(len(t) - 49) if count[t[k:k + 50]] > 1 for p in range(k, k + 50)}
            assert bytes(found[i].kept).decode() == "".join(x for p, x in enumerate(t) if p not in gone)
    sent = spark.range(4000).selectExpr("7L AS anchor", "id AS row", "0 AS start", "4000L AS kinds")
    tasks = bwt_dedup.deal_regions(sent, 4000 * 400, 200, 100_000).groupBy("owner").count().collect()
    assert len(tasks) == 16 and max(r["count"] for r in tasks) * 400 < 200_000


@pytest.mark.parametrize("width,percent", [(5, 80), (4, 85)])
def test_groups_of_near_copies(docs, texts, none, width, percent):
    sets = []
    for t in texts:
        w = split((t or "").lower())
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(jaccard_join.group_near_copies(docs, width=width, percent=percent))
    assert [(found[i].n_shingles, found[i].component) for i in range(len(sets))] == [
        (len(s), g) for s, g in zip(sets, group)]
    assert len(set(group)) < len(group) - 8
    assert not jaccard_join.group_near_copies(none).count()


def test_bitmaps_differ_in_no_more_bits_than_their_sets():
    rng = np.random.default_rng(6)
    sets = [rng.integers(0, 2**64, n, dtype=np.uint64) for n in (0, 1, 40, 147, 0, 700)]
    sets += [np.concatenate([sets[3][k:], sets[5][:k]]) for k in (1, 8, 60)] + [sets[0]]
    bits = jaccard_join.bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            apart, flipped = len(np.setxor1d(a, b)), int(np.bitwise_count(x ^ y).sum())
            assert flipped <= apart and (apart - flipped) % 2 == 0
    assert np.bitwise_count(bits[3] ^ bits[8]).sum() > 80  # 120 elements apart


def test_texts_too_far_apart_to_link_never_become_pairs(spark, monkeypatch):
    """Made-up versions of one text: all share passages, few are close enough to link."""
    draw = random.Random(12)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(120):
        words = list(base)
        for at in draw.sample(range(150), 9):
            words[at] = f"x{draw.randrange(10**9)}"
        texts.append(" ".join(words))
    texts += [texts[0] + " end", texts[7] + " end"]
    made, write = [], jaccard_join.written
    monkeypatch.setattr(jaccard_join, "written", lambda df: made.append(write(df)) or made[-1])
    importable(spark)
    found = by_id(jaccard_join.group_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].component for i in range(122)] == [*range(120), 0, 7]
    assert sum(df.count() for df in made if df.columns == ["a", "b"]) < 122


def test_banded_distance(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.randrange(9)))
    df = spark.createDataFrame([(word(), word()) for _ in range(600)], "a string, b string")
    letters = lambda c: F.filter(F.split(c, ""), lambda x: x != "")
    close = line_dedup.within_edits(letters("a"), letters("b"), 2)
    assert df.where(close != (F.levenshtein("a", "b") <= 2)).count() == 0 < df.where(close).count()


def test_texts_are_compared_whole(spark):
    rows = [("naïve 😀 text", "naive 😀 text", 1, True), ("one line", "on lime", 1, False), ("one line", "on lime", 2, True), ("", "", 0, True)]
    df = spark.createDataFrame(rows, "a string, b string, allowed int, close boolean")
    close = line_dedup.within_edits(F.col("a"), F.col("b"), 2, F.col("allowed"))
    assert df.where(close == F.col("close")).count() == len(rows)


def test_repeated_lines_go(spark, none):
    line = "a line that is long enough to be compared with all others"
    rows = [(1, line + "\nshort\nshort"), (2, "new\n" + line), (3, line[:9] + "X" + line[9:] + "\nlast"),
            (4, line.replace("long", "brief")), (5, None), (6, "")]
    found = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].text for i in range(1, 7)] == [line + "\nshort", "new", "last", rows[3][1], None, ""]
    assert not line_dedup.drop_repeated_lines(none).count()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_short_lines_that_repeat_go(spark):
    draw = random.Random(9)
    lines = ["All rights reserved.", "", " ", "}", "x", "é"]
    lines += ["".join(draw.choice("abcdeé ") for _ in range(n)) for n in (5, 18, 19, 20, 21, 22, 38, 39, 40, 41, 42, 60) * 3]
    for line in lines[6:] * 4:
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice(["", "X", line[at] + "Y"]) + line[at + 1:]
        lines.append(line)
    draw.shuffle(lines)
    lines += ["All rights reserved.", "", " ", "}", "x"]
    rows = [(i, "\n".join(lines[5 * i:5 * i + 5])) for i in range(-(-len(lines) // 5))]
    close = lambda a, b: a == b or distance(a, b) <= min(2, min(len(a), len(b)) // 20)
    stay = [not x.strip() or not any(close(x, y) for y in lines[:i]) for i, x in enumerate(lines)]
    found = by_id(line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, _ in rows:
        part = slice(5 * i, 5 * i + 5)
        assert found[i].text == "\n".join(x for x, s in zip(lines[part], stay[part]) if s)


def test_benchmark_passages_are_found_and_cut(spark, docs, texts, none):
    items = [("b", " ".join(split(texts[0])[:40])), ("a", "X"), ("c", None), (None, texts[41]), ("e", "...")]
    table = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for name, t in items:
        w = words(t)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(name or "null")
    for size in (decontamination.ITEM_BYTES, 300):  # one block of items, and several
        found = by_id(decontamination.find_items(docs, table, item_bytes=size))
        for i, t in enumerate(texts):
            w, hit, names = words(t), set(), set()
            for k in range(len(w)):
                for n in {len(x) for x in windows}:
                    if k + n <= len(w) and (got := windows.get(tuple(w[k:k + n]))):
                        hit |= set(range(k, k + n))
                        names |= got
            spans = found[i].hits
            assert {p for a, b in zip(spans[::2], spans[1::2]) for p in range(a, b)} == hit
            assert found[i]["items"] == sorted(names)
    assert decontamination.cut_out("one two, three", [1, 2]) == "one , three"
    assert decontamination.remove_items(docs, table.where("item_id = 'none'")).count() == len(texts)
    assert not decontamination.find_items(none, table).count()


def test_scores_of_the_suffix_tree(docs, texts, none):
    found = by_id(suffix_tree.score_texts(docs, F.col("doc_id") % 5 != 0))
    tokens = [[w.lower() for w in split(t)] + ["\n"] for t in texts]
    count = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(count.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(count[w] > 0 for w in t))
        assert math.isfinite(found[i].score) and found[i].score < 0
    assert not suffix_tree.score_texts(none, F.lit(True)).count()


def test_word_contexts_match_a_plain_count():
    """Two packs of one owner, with made-up words and byte probabilities."""
    rng = np.random.default_rng(3)
    parts = []
    for first in (0, 5):
        n = 300
        parts.append((rng.integers(1, 9, n).astype(np.uint64), rng.integers(0, 4, n).astype(np.uint32),
                      -rng.integers(1, 5000, n) / 1024, np.sort(rng.integers(0, 5, n)),
                      np.arange(first, first + 5), np.arange(first, first + 5) % 3 != 0))
    packs = [pack for part in parts for _, pack in suffix_tree._packs(*part, 1)]
    for owner in (0, 1):
        found = suffix_tree._owned(1)(pa.table({"owner": [owner] * len(packs), "pack": packs})).to_pylist()
        rows = [(k, f, q, ids[t], train[t]) for keys, follow, log_q, text, ids, train in parts
                for k, f, q, t in zip(keys, follow, log_q, text)]
        seen = collections.Counter(k for k, *_, train in rows if train)
        both = collections.Counter((k, f) for k, f, *_, train in rows if train)
        pull = lambda n: suffix_tree.PULL_WORD * max(n, 1) ** suffix_tree.PULL_GROWTH
        gain, score = collections.Counter(), collections.Counter()
        for k, f, q, _, train in rows:
            if train and f:
                n, p = pull(seen[k] - 1), 10 ** q
                gain[k] += math.log((both[k, f] - 1 + n * p) / (seen[k] - 1 + n) / p)
        for k, f, q, row, _ in rows:
            if owner:
                score[row] += math.log10(both[k, f] + 10 ** q)
            elif f:
                n = pull(seen[k])
                score[row] += math.log10((both[k, f] + n * 10 ** q) / (seen[k] + n)) if gain[k] >= suffix_tree.GAIN else q
        assert {r["row"]: pytest.approx(r["score"], rel=1e-3) for r in found} == {i: score[i] for i in range(10)}


def test_owned_words_are_scored_range_by_range():
    """Packs of one owner, with made-up words: the same sums in ranges of any size, in little memory."""
    rng = np.random.default_rng(4)
    n, rows = 1_000_000, np.arange(2_000)
    packs = [pack for _ in range(2) for _, pack in suffix_tree._packs(
        rng.integers(0, 2**64, 50_000, dtype=np.uint64)[rng.integers(0, 50_000, n)], rng.integers(0, 4, n).astype(np.uint32),
        -rng.random(n), np.sort(rng.integers(0, 2_000, n)), rows, rows % 3 != 0, 1)]
    table = pa.table({"owner": [0] * len(packs), "pack": packs})
    whole = suffix_tree._owned(1, 10 * n)(table)
    tracemalloc.start()
    parts = suffix_tree._owned(1, n // 10)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * n
    assert parts.column("n_known").equals(whole.column("n_known"))
    for name in ("score", "logs"):
        assert np.allclose(parts.column(name), whole.column(name), rtol=1e-12)


def test_word_contexts_foretell_texts_not_learned_from(spark):
    """Made-up sentences in which each word fixes the next; the last texts keep to that or don't."""
    words = [f"w{i * 7919 % 1000:03d}" for i in range(200)]
    texts = [" ".join(words[i % 150:i % 150 + 40]) for i in range(300)]
    texts += [" ".join(words[20:50]), " ".join(sorted(words[20:50])), None, "", "x" * 5_000_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(suffix_tree.score_texts(frame, F.col("doc_id") < 300))
    assert found[300].score > found[301].score and found[300].score > found[300].base_score
    assert found[302].score == pytest.approx(found[303].score)
    assert math.isfinite(found[304].score)


def test_tokens_equal_the_library(docs, texts, none):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = by_id(bpe_automaton.encode_texts(docs, queries.vocabulary(folder)))
    automaton = bpe_automaton.compiled(queries.vocabulary(folder))
    for i, t in enumerate(texts):
        assert found[i].ids == library.encode(t or "", add_special_tokens=False).ids
        assert automaton.decode(found[i].ids) == (t or "")
    for t in ("<|endoftext|>a <|endoftext|>", "aaaaaaaaaaa", "I'll  they're\n\n x"):
        assert automaton.encode(t) == library.encode(t, add_special_tokens=False).ids
    assert not bpe_automaton.encode_texts(none, queries.vocabulary(folder)).count()


def test_quality_scores_on_texts_left_out(spark):
    draw = random.Random(2)
    word = lambda: draw.choice(["the", "of", "and", "river", "stone", "light", "under", "goes"])
    rows = [(i, " ".join(word() + ("###" if i % 2 else "") for _ in range(30)), 1 - i % 2) for i in range(300)]
    rows += [(300, "", None), (301, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = by_id(factorisation.score_quality(df, df.select("doc_id", "quality"), F.col("doc_id") < 200))
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found.values())
    assert sum((found[i].score >= 0.5) == (i % 2 == 0) for i in range(200, 300)) >= 97


def test_rules_are_learned_and_keep_good_texts(spark, none):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("$$" if i % 4 == 0 else "") for _ in range(40)), int(i % 4 > 0)) for i in range(400)]
    rows += [(400, None, 1), (401, "one two three four five " * 4, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = by_id(decision_lists.judge(df, df.select("doc_id", "quality")))
    assert all(found[i].kept == (i % 4 > 0) for i in range(400))
    assert found[400].base_failed and found[401].n_repeat_words == 20 and not found[401].kept
    assert not decision_lists.judge(none, df.select("doc_id", "quality")).count()


def test_a_new_shard_takes_rows_only_into_itself(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    for n in (5, 16, 17):
        out = sharding.assign_shards(df, "doc_id", sharding.even_tree(n), sharding.even_tree(n + 1))
        assert out.where(f"shard != grown_shard AND grown_shard != {n}").count() == 0
        sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
        assert len(sizes) == n and min(sizes) > 0.7 * 4000 / n
    slots = sharding.with_slots(out, "shard", ["doc_id"]).groupBy("shard").agg(
        F.countDistinct("slot").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"))
    assert all((r.low, r.high) == (0, r.n - 1) for r in slots.collect())
    heavy = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(0, 1, 1), sharding.Shard(1, 2, 2, 0.0)]
    share = df.where(sharding.shard_of(F.col("doc_id"), heavy) == 0).count() / 4000
    assert 0.7 < share < 0.8
