"""Finds and removes benchmark items in training texts with a suffix automaton.

All items' words go into one generalised suffix automaton.  A text streams
through it word by word; the state and the matched length say which windows of
items end at each word.  A window is ``WINDOW`` consecutive words of an item, or
the whole of a shorter item.  Only stretches in which every two neighbours are
also neighbours in some item are streamed, since no window can lie elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written
from authlens.llm.text_arrays import LOWER, U64, Piece, byte_prefix, mixed, pieces, span_hash

WINDOW = 10
ITEM_BYTES = 16_000_000  # of items whose automaton a worker holds at once
#: Digits, letters and all that isn't ASCII, after lower-casing.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0xFF)]] = True


class ItemAutomaton:
    """Suffix automaton of word sequences; remembers where items' windows end."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.shortest = window
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[str]]] = {}  # state: length: items
        for name, words in items:
            length = min(window, len(words))
            self.shortest = min(self.shortest, length)
            state = matched = 0
            for i, word in enumerate(words):
                state, matched = self.step(state, matched, word)
                if i + 1 >= length:
                    at = state
                    while self.size[self.link[at]] >= length:
                        at = self.link[at]
                    self.windows.setdefault(at, {}).setdefault(length, set()).add(name)
        # the nearest state with windows, from each state along its links
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.size.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]] if state else -1

    def _copy(self, state: int, word: int, at: int) -> int:
        """Splits the state behind ``word`` where it also stands for longer texts."""
        to = self.next[at][word]
        if self.size[to] == self.size[at] + 1:
            return to
        new = len(self.next)
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.size.append(self.size[at] + 1)
        self.link[to] = new
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._copy(last, word, last)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.size.append(self.size[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._copy(last, word, at)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest suffix of the text so far that lies in an item."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.size[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0

    def ending(self, state: int, matched: int) -> Iterator[tuple[int, set[str]]]:
        """Windows that end here: their lengths and items."""
        at = self.nearest[state]
        while at >= 0:
            for length, items in self.windows[at].items():
                if length <= matched:
                    yield length, items
            at = self.nearest[self.link[at]] if at else -1


def word_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the normalised words, their bounds, and words before each text."""
    begin, end, before = piece.words(IN_WORD)
    return span_hash(byte_prefix(LOWER[piece.data]), begin, end), begin, end, before


class Items:
    """The automaton with the words and neighbours that occur in its items."""

    def __init__(self, names: list[str], texts: pa.Array):
        sequences: list[list[int]] = []
        for piece in pieces(texts):
            words, _, _, before = word_hashes(piece)
            sequences += [words[a:b].tolist() for a, b in zip(before, before[1:])]
        self.automaton = ItemAutomaton(zip(names, sequences))
        self.words = np.array(sorted({w for s in sequences for w in s}) or [0], U64)
        pairs = [np.array(s, U64) for s in sequences if len(s) > 1]
        self.pairs = np.unique(np.concatenate([self.pair(s[:-1], s[1:]) for s in pairs])) if pairs else np.zeros(1, U64)

    @staticmethod
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mixed(a * U64(3) + b)

    def find(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words of a piece lie in windows of items, and each text's items."""
        hit, found = np.zeros(len(words), bool), {}
        known = self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] == words
        joined = known.copy()  # whether a word goes on from the one before it
        joined[before[:-1][before[:-1] < len(words)]] = False
        at = np.flatnonzero(joined[1:] & known[:-1]) + 1
        pairs = self.pair(words[at - 1], words[at])
        joined[:] = False
        joined[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        starts = np.flatnonzero(known & ~joined)
        ends = np.searchsorted(cut := np.flatnonzero(~joined), starts, "right")
        ends = np.append(cut, len(words))[ends]
        long = ends - starts >= self.automaton.shortest
        step, ending = self.automaton.step, self.automaton.ending
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            state = matched = 0
            text = int(np.searchsorted(before, start, "right")) - 1
            for i, word in enumerate(words[start:end].tolist(), start + 1):
                state, matched = step(state, matched, word)
                for length, items in ending(state, matched):
                    hit[i - length:i] = True
                    found.setdefault(text, set()).update(items)
        return hit, found


_built: dict[str, Items] = {}


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.id not in _built:
            _built.clear()
            _built[shared.id] = Items(shared.value[0], pa.array(shared.value[1], pa.string()))
        items = _built[shared.id]
        for batch in batches:
            for piece in pieces(batch.column("text")):
                rows = batch.slice(piece.first, piece.last - piece.first)
                words, begin, end, before = word_hashes(piece)
                hit, found = items.find(words, before)
                earlier, texts = rows.column("hits").to_pylist(), rows.column("items").to_pylist()
                spans = []
                for i, (a, b) in enumerate(zip(before.tolist(), before[1:].tolist())):
                    for x, y in zip(*[iter(earlier[i])] * 2):
                        hit[a + x:a + y] = True
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8)))
                    spans.append(edge.tolist())
                    texts[i] = sorted(found.get(i, set()) | set(texts[i]))
                out = {name: rows.column(name) for name in ("key", "text")}
                out |= {"n_words": pa.array(np.diff(before)), "hits": pa.array(spans, pa.list_(pa.int32())),
                        "items": pa.array(texts, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_pydict(out)
    return run


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text``, ``n_words``, ``hits`` (the
    words inside items' windows, as first word and the one behind the last, in
    turn) and ``items`` (names of the items with windows in the text, sorted).

    Null texts and items without words match nothing.  Items of one name count as
    one item, a null name as "null".  Items are broadcast in blocks of at most
    ``item_bytes``; each further block is one more pass over the texts.
    """
    wanted = items.select(F.coalesce(items[item].cast("string"), F.lit("null")).alias("item"),
                          items[item_text].alias("text")).where("text IS NOT NULL")
    size = wanted.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = 1 if size <= item_bytes else -(-2 * size // item_bytes)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = _Shared(docs.sparkSession, ([r.item for r in part], [r.text for r in part]))
        rows = rows.mapInArrow(_scan(shared), rows.schema)
        if block + 1 < blocks:
            rows = written(rows)
    return rows.withColumnRenamed("key", key)


def cut_out(text: str | None, spans: list[int]) -> str | None:
    """``text`` without the words in ``spans`` (first, behind the last, ...)."""
    if not spans:
        return text
    piece = next(pieces(pa.array([text])))
    begin, end, _ = piece.words(IN_WORD)
    keep = np.ones(len(piece.data) - 1, bool)
    for a, b in zip(spans[::2], spans[1::2]):
        keep[begin[a]:end[b - 1]] = False
    return piece.data[:-1][keep].tobytes().decode()


def remove_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 most_share: float = 0.5, **names) -> DataFrame:
    """``docs`` without the words inside items' windows.  A text in which they make
    up more than ``most_share`` of the words goes as a whole; all others stay, and
    what isn't hit stays as it is."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(cut_out, batch.column("text").to_pylist(), batch.column("hits").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("share"), pa.array(texts, pa.string())], ["row", "share", "clean"])

    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: x - n)
    found = find_items(docs, items, key, text, **names).where(F.size("hits") > 0)
    found = written(found.select(F.xxhash64(key, "text").alias("row"), (hit / F.col("n_words")).alias("share"), "text", "hits")
                    .dropDuplicates(["row"]).mapInArrow(clean, "row long, share double, clean string"))
    return (docs.join(found, F.xxhash64(docs[key], docs[text]) == found["row"], "left")
            .where(found["share"].isNull() | (found["share"] <= most_share))
            .select(*[F.when(found["row"].isNull(), docs[c]).otherwise(found["clean"]).alias(c) if c == text else docs[c]
                      for c in docs.columns]))


class _Shared:
    """A broadcast value with an identity that workers can keep results by."""

    def __init__(self, spark, value):
        self.id, self.sent = uuid.uuid4().hex, spark.sparkContext.broadcast(value)

    @property
    def value(self):
        return self.sent.value
