"""Encoding whole columns of texts with a tokenizer's own library, each distinct
word of a column once.

Byte-level BPE always ends a token before a single space that a word follows, and
so do SentencePiece models whose pieces hold no space behind another character.
Texts can therefore be cut there.  The distinct words are handed to the library
many at a time, and the ids are put together again with NumPy.  A text without such
places is one word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from authlens.llm.bpe_automaton import byte_letters

PIECE_BYTES = 2_500_000
#: Words are handed over in strings of about this many bytes.
CHUNK_BYTES = 4096
#: Known words are dropped when they take more than this.
KEPT_BYTES = 8_000_000
SPACE = 0x20
#: First bytes of characters that surely aren't white space.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
VISIBLE[0xC3:0xF5] = True
VISIBLE[0xE1:0xE4] = False  # some spaces of Unicode begin with these


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry of a ``large_binary`` column begins (and the last ends), and the bytes."""
    _, offsets, data = texts.buffers()
    return (np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if offsets else np.zeros(1, np.int64),
            np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))


def slices(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a column of about ``most`` bytes with the row each begins at; a
    longer text is a part of its own.  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets, _ = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def cut_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a ``large_binary`` column, and per text the number of words before it
    (and after the last one)."""
    offsets, data = buffers(texts)
    data = data[offsets[0]:offsets[-1]]
    cuts = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cuts[1:-2] = (data[1:-1] == SPACE) & (data[:-2] != SPACE) & VISIBLE[data[2:]]
    bounds = offsets - offsets[0]
    cuts[bounds] = False
    full = bounds[:-1][np.diff(bounds) > 0]
    cuts[full] = True
    starts = np.flatnonzero(cuts)
    ends = np.append(starts, len(data))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts``, one run after the other."""
    total = int(sizes.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if total else np.zeros(0, np.int64)
    return shift + np.arange(total)


class Encoder:
    """A tokenizer: the bytes of each token, what encodes a list of strings, and whether
    its tokens spell every text, so that this needn't be compared."""

    def __init__(self, labels: list[bytes], encode: Callable[[list[str]], list[list[int]]], exact: bool = False):
        self.labels, self.encode, self.exact = labels, encode, exact
        self.sizes = np.fromiter(map(len, labels), np.int64, len(labels))
        self.forget()

    def forget(self) -> None:
        """Drops the words encoded so far."""
        self.known = pa.array([], pa.large_binary())
        self.ids, self.bounds, self.wrong = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among the known ones; encodes those that are new."""
        places = pc.index_in(words, value_set=self.known)
        new = words.filter(places.is_null())
        ids, bounds = self.words(new)
        found = places.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        found[found < 0] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.wrong = np.concatenate([self.wrong, self.misspelled(new, ids, bounds)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
        return found

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids begin (and the last ones end)."""
        offsets, data = buffers(words)
        starts = offsets[:-1]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        # words that may follow others in one string, as tokens surely end before them
        follows = np.zeros(len(starts), bool)
        inner = np.flatnonzero((starts > 0) & (np.diff(offsets) > 1))
        at = starts[inner]
        follows[inner] = (data[at] == SPACE) & VISIBLE[data[at + 1]] & (data[at - 1] != SPACE)
        follows[1:] &= starts[1:] // CHUNK_BYTES == starts[:-1] // CHUNK_BYTES
        first = np.flatnonzero(~follows)
        bounds = np.append(starts[first], offsets[-1])
        found = self.encode([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
        ends = np.cumsum(self.sizes[ids])
        if np.array_equal(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])], bounds - bounds[0]):
            return ids, np.searchsorted(ends, offsets - offsets[0], "right")
        # some string isn't spelled by its tokens: words can't be told apart by their lengths
        found = self.encode([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])])
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), np.concatenate([[0], np.cumsum(counts)])

    def misspelled(self, words: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which words differ from what their tokens spell."""
        if self.exact:
            return np.zeros(len(words), bool)
        spell = lambda a, b: b"".join(map(self.labels.__getitem__, ids[a:b].tolist()))
        offsets, data = buffers(words)
        if spell(0, len(ids)) == data[offsets[0]:offsets[-1]].tobytes() and np.array_equal(
                np.concatenate([[0], np.cumsum(self.sizes[ids])])[bounds], offsets - offsets[0]):
            return np.zeros(len(words), bool)
        return np.array([spell(*b) != w for b, w in zip(zip(bounds, bounds[1:]), words.to_pylist())], bool)

    def texts(self, words: pa.DictionaryArray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts that :func:`cut_words` cut, where each text's ids begin (and
        the last ones end), and whether each text's tokens spell it."""
        codes = self.look_up(words.dictionary)[words.indices.to_numpy(zero_copy_only=False)]
        sizes = np.diff(self.bounds)[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bad = np.concatenate([[0], np.cumsum(self.wrong[codes])])[before]
        ids = self.ids[gather(self.bounds[:-1][codes], sizes)].astype(np.int64)
        if self.known.nbytes > KEPT_BYTES:
            self.forget()
        return ids, ends[before], np.diff(bad) == 0


@lru_cache(4)
def byte_level_encoder(vocabulary: str, special: bool = True) -> Encoder:
    """From a file's content of the ``tokenizers`` library.  Strings of special tokens
    become these tokens, unless ``special`` is false.  Made once per worker."""
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark uses the cores
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    spec, letters = json.loads(vocabulary), byte_letters()
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
    tokens = spec["model"]["vocab"] | added
    labels = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        labels[i] = token.encode() if token in added else bytes(letters[x] for x in token)

    def encode(strings: list[str]) -> list[list[int]]:
        found: list[list[int]] = []
        for first in range(0, len(strings), 200):  # bounds what the library keeps of the strings
            found += [x.ids for x in tokenizer.encode_batch_fast(strings[first:first + 200], add_special_tokens=False)]
        return found
    whole = spec.get("normalizer") is None and set(letters) <= set(tokens)
    return Encoder(labels, encode, exact=whole)


@lru_cache(4)
def piece_encoder(model: bytes) -> Encoder:
    """From a SentencePiece model that itself puts a space before a text; the strings
    to encode begin with that space.  Made once per worker."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=model)
    labels = [bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(pieces.id_to_piece, range(len(pieces))))]
    return Encoder(labels, lambda strings: pieces.encode([s[1:] for s in strings], num_threads=1))
