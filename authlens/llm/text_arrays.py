"""Texts of an Arrow batch as NumPy arrays: bytes, word bounds and word hashes.

Texts are joined into one byte array in which ``END`` follows each text, so that
no word and no rolling window runs over the end of a text.  UTF-8 never holds
``END``.  Batches are cut into pieces of bounded size; a single longer text is a
piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

END = 0xFF
PIECE_BYTES = 4_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15 | 1)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + PIECE_BYTES // 4)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def hash_prefix(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit ``codes``; see :func:`span_hash`."""
    up, _ = powers(len(codes))
    out = np.empty(len(codes) + 1, U64)
    out[0] = 0
    np.multiply(codes, up, out=out[1:])
    np.add.accumulate(out[1:], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the half-open spans; equal for equal content wherever it lies."""
    _, down = powers(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


def byte_prefix(data: np.ndarray) -> np.ndarray:
    return hash_prefix(_BYTE_CODE[data])


@dataclass
class Piece:
    """Rows ``first`` to ``last`` of a batch.  ``ends[i]`` is the position of the
    ``END`` behind text ``i``; ``starts[i]`` is where the text begins."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that ``in_word`` marks, and
        per text the number of runs before it (one more entry than texts)."""
        inside = in_word[self.data]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edge = np.concatenate([[0], edge])
        begin, end = edge[0::2], edge[1::2]
        return begin, end, np.concatenate([[0], np.searchsorted(begin, self.ends)])


NOT_SPACE = ~SPACE
NOT_SPACE[END] = False


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string column, piece by piece; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not n:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, kind, n + 1, column.offset * np.dtype(kind).itemsize).astype(np.int64)
    values = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        sizes = np.diff(offsets[first:last + 1])
        ends = np.cumsum(sizes + 1) - 1
        data = np.full(int(ends[-1]) + 1, END, np.uint8)
        text = np.ones(len(data), bool)
        text[ends] = False
        data[text] = values[offsets[first]:offsets[last]]
        yield Piece(first, last, data, ends - sizes, ends)
        first = last
