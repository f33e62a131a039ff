"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce.  It
starts with one state and an arc for each byte.  Each merge (a, b) -> c adds a
gadget, in the order of the merges: arcs labelled a now lead to a copy of their
state that lacks the arc b, and c leads where a and then b led before.  A state
is thus a state it was copied from without one arc, and whether it has an arc
follows from the merges along that chain; :meth:`Automaton.has_arc` works
such an arc out once and then keeps it in the transition table.

Exactly one path spells each word, and encoding follows it from left to right.
Decoding emits the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from authlens.llm.text_arrays import pieces

#: How byte-level vocabularies split a text into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_WORDS = 300_000
KEPT_LENGTH = 64


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the rest for U+0100 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Compiled from a vocabulary (token bytes by id), the merges in order as
    pairs of token ids with the id they make, and the special tokens."""

    def __init__(self, labels: Sequence[bytes], merges: Iterable[tuple[int, int, int]], special: dict[str, int]):
        self.labels = list(labels)
        self.special = special
        self.ids = {label: i for i, label in enumerate(self.labels)}
        self.longest = max(map(len, self.labels), default=1)
        self.made: dict[int, tuple[int, int, int]] = {}  # token: when, from which two
        self.cut: dict[tuple[int, int], int] = {}  # token, arc: when the arc went
        # state 0 is the start; the arc of a token leads to a state of its own
        for when, (a, b, c) in enumerate(merges):
            if (a, b) not in self.cut:
                self.cut[a, b] = when
            if c not in self.made:
                self.made[c] = (when, a, b)
        for c, (when, a, b) in self.made.items():
            if not self._arc(a, b, when):  # other merges come first: no path has this arc
                self.ids.pop(self.labels[c], None)
        self.table: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        kinds = [regex.escape(s) for s in sorted(special, key=len, reverse=True)]
        self.specials = regex.compile("(" + "|".join(kinds) + ")") if kinds else None

    @classmethod
    def from_json(cls, text: str) -> Automaton:
        """From a byte-level BPE file of the ``tokenizers`` library."""
        spec = json.loads(text)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        labels = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            if token not in special:
                labels[i] = bytes(letters[x] for x in token)
        for token, i in special.items():
            labels[i] = token.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        out = cls(labels, ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), special)
        for i in special.values():
            if out.ids.get(labels[i]) == i:
                del out.ids[labels[i]]
        return out

    def _arc(self, state: int, arc: int, before: int) -> bool:
        """Whether the state behind token ``state`` has an arc ``arc`` after the
        first ``before`` merges."""
        while True:
            # the chain of states that the state was copied from, back to ``before``
            at, bound = state, before
            while True:
                if self.cut.get((at, arc), bound) < bound:
                    return False
                if at not in self.made or self.made[at][0] >= len(self.cut):
                    break
                when, _, right = self.made[at]
                at, bound = right, min(bound, when)
            if arc not in self.made:
                return True
            # the arc was added where its first half still led on after this merge
            when, left, _ = self.made[arc]
            arc, before = left, min(before, when + 1)

    def has_arc(self, state: int, arc: int) -> bool:
        known = self.table.get((state, arc))
        if known is None:
            if len(self.table) > 4_000_000:
                self.table.clear()
            known = self.table[state, arc] = self._arc(state, arc, len(self.cut))
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The path that spells one word.

        Takes the longest arc at each position and steps back where none leads
        on.  One path at most spells the text before a position, so a position
        that was left once need not be tried again: the work is linear.
        """
        ids, size = self.ids, len(word)
        out: list[int] = []
        at, places, left = 0, [], set()
        while at < size:
            for end in range(min(size, at + self.longest), at, -1):
                if end in left:
                    continue
                token = ids.get(word[at:end])
                if token is not None and (not out or self.has_arc(out[-1], token)):
                    out.append(token)
                    places.append(at)
                    at = end
                    break
            else:
                if not out:
                    raise ValueError(f"the vocabulary can't spell {word[:40]!r}")
                left.add(at)
                out.pop()
                at = places.pop()
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens become these tokens."""
        out: list[int] = []
        words = self.words
        parts = self.specials.split(text) if self.specials else [text]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            for word in SPLIT.findall(part):
                ids = words.get(word)
                if ids is None:
                    ids = self.encode_word(word.encode())
                    if len(word) <= KEPT_LENGTH:
                        if len(words) >= KEPT_WORDS:
                            words.clear()
                        words[word] = ids
                out += ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_compiled: dict[int, Automaton] = {}


def compiled(spec: str) -> Automaton:
    """The automaton of a vocabulary file's content, compiled once per worker."""
    if (key := hash(spec)) not in _compiled:
        _compiled.clear()
        _compiled[key] = Automaton.from_json(spec)
    return _compiled[key]


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 ids: bool = True, digests: bool = False) -> DataFrame:
    """Token ids of each whole text, one row per row of ``docs``: ``key``,
    ``n_tokens`` and, as asked, ``ids`` or the digests ``ids_sha256`` (of the ids
    as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text
    decoded from them).  Null counts as an empty text, which has no tokens.

    ``vocabulary`` is the content of a byte-level BPE file, of a fixed size; it is
    broadcast.  Words seen before are looked up, up to a fixed number per worker.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    wanted = ["n_tokens long"] + ["ids array<int>"] * ids + ["ids_sha256 string", "decoded_sha256 string"] * digests

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = compiled(shared.value)
        for batch in batches:
            keys, texts = batch.column("key"), batch.column("text")
            for piece in pieces(texts):
                part = texts.slice(piece.first, piece.last - piece.first).to_pylist()
                found = [np.array(bpe.encode(t or ""), "<u4") for t in part]
                out = {"key": keys.slice(piece.first, len(part)),
                       "n_tokens": pa.array([len(x) for x in found], pa.int64())}
                if ids:
                    ends = np.cumsum([0, *map(len, found)])
                    out["ids"] = pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
                if digests:
                    out["ids_sha256"] = pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in found])
                    out["decoded_sha256"] = pa.array(
                        [hashlib.sha256(bpe.decode(x.tolist()).encode()).hexdigest() for x in found])
                yield pa.RecordBatch.from_pydict(out)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {', '.join(wanted)}").withColumnRenamed("key", key)
