"""Quality score of texts by a factorisation machine.

A text's features are its hashed lower-cased words, each with its share of the
words, and statistics of its form.  The machine weighs each feature and, through
vectors of low rank, each pair of features.  The sum over pairs is half of
(sum of vectors)^2 - sum of squares, which takes time linear in the features.

It is fitted on the driver with at most ``SAMPLE`` labelled texts, those whose
keys hash lowest, of which only the features are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.text_arrays import LOWER, NOT_SPACE, U64, Piece, byte_prefix, pieces, span_hash

BUCKETS = 1 << 15
RANK = 6
SAMPLE = 12_000
EPOCHS = 6
BATCH = 128
FORMS = ("size", "word length", "capitals", "digits", "symbols", "marks", "other punctuation", "lines",
         "distinct words", "repeated neighbours", "any word")


def _shares() -> np.ndarray:
    out = np.zeros((5, 256), np.float32)
    out[0, 65:91] = out[1, 48:58] = 1
    for row, characters in ((2, b"#*$%&|<>"), (3, b"!"), (4, b"\"'(),-./:;=?@[]^_`{}~+")):
        out[row, list(characters)] = 1
    return out


class Features(NamedTuple):
    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    texts: int


def features(piece: Piece) -> Features:
    """The features of each text of a piece that aren't 0."""
    begin, end, before = piece.words(NOT_SPACE)
    n, words = len(piece.ends), np.diff(before)
    hashes = span_hash(byte_prefix(LOWER[piece.data]), begin, end)
    text = np.repeat(np.arange(n), words)
    cells = np.sort((text.astype(U64) << U64(16)) | (hashes >> U64(49)))
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else np.zeros(0, int)
    count = np.diff(np.append(first, len(cells)))
    of, bucket = (cells[first] >> U64(16)).astype(int), (cells[first] & U64(0xFFFF)).astype(int)
    some, size = np.maximum(words, 1), np.maximum(piece.ends - piece.starts, 1)
    form = np.zeros((n, len(FORMS)))
    form[:, 0] = np.log1p(words) / 8
    form[:, 1] = np.minimum(size / some, 50) / 10
    for i, kind in enumerate(_shares()):
        total = np.concatenate([[0], np.cumsum(kind[piece.data], dtype=np.float64)])
        form[:, 2 + i] = np.minimum((total[piece.ends] - total[piece.starts]) / some, 5)
    lines = np.concatenate([[0], np.cumsum(piece.data == 10)])
    form[:, 7] = (lines[piece.ends] - lines[piece.starts]) / some
    form[:, 8] = np.bincount(of, minlength=n) / some
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    form[:, 9] = np.bincount(text[same], minlength=n) / some
    form[:, 10] = words > 0
    i, j = np.nonzero(form)
    order = np.argsort(np.concatenate([of, i]), kind="stable")
    return Features(np.concatenate([of, i])[order], np.concatenate([bucket, BUCKETS + j])[order],
                    np.concatenate([np.sqrt(count / some[of]), form[i, j]])[order].astype(np.float32), n)


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit and sum of vectors."""
        total = np.stack([np.bincount(x.text, self.vectors[x.feature, r] * x.value, x.texts)
                          for r in range(self.vectors.shape[1])], 1)
        squares = np.bincount(x.text, (self.vectors ** 2).sum(1)[x.feature] * x.value ** 2, x.texts)
        linear = np.bincount(x.text, self.weights[x.feature] * x.value, x.texts)
        return self.bias + linear + ((total ** 2).sum(1) - squares) / 2, total

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30)))


def fit(x: Features, label: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02, decay: float = 1e-5) -> Machine:
    """Logistic loss, in small batches, each weight with a step size of its own.
    Few texts are gone through more often, for 600 batches at least."""
    epochs = max(epochs, -(-600 * BATCH // max(x.texts, 600)))
    size, draw = BUCKETS + len(FORMS), np.random.default_rng(7)
    share = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
    bias, weights = float(np.log(share / (1 - share))), np.zeros(size)
    vectors = draw.normal(0, 0.01, (size, RANK))
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    bounds = np.searchsorted(x.text, np.arange(x.texts + 1))
    for _ in range(epochs):
        order = draw.permutation(x.texts)
        for i in range(0, len(order), BATCH):
            rows = order[i:i + BATCH]
            at = np.concatenate([np.arange(bounds[r], bounds[r + 1]) for r in rows])
            part = Features(np.repeat(np.arange(len(rows)), bounds[rows + 1] - bounds[rows]), x.feature[at],
                            x.value[at], len(rows))
            logit, total = Machine(bias, weights, vectors).sums(part)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label[rows]) / len(rows)
            used, of = np.unique(part.feature, return_inverse=True)
            e = error[part.text] * part.value
            g = np.bincount(of, e) + decay * weights[used]
            seen_w[used] += g ** 2
            weights[used] -= rate * g / np.sqrt(seen_w[used])
            own = vectors[used]
            square = np.bincount(of, e * part.value)
            g = np.stack([np.bincount(of, e * total[part.text, r]) for r in range(RANK)], 1) - own * square[:, None]
            g += decay * own
            seen_v[used] += g ** 2
            vectors[used] -= rate * g / np.sqrt(seen_v[used])
            bias -= rate * float(error.sum())
    return Machine(bias, weights, vectors)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for piece in pieces(batch.column("text")):
            x = features(piece)
            ends = pa.array(np.searchsorted(x.text, np.arange(x.texts + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "label": pa.array(labels[piece.first:piece.last]),
                "feature": pa.ListArray.from_arrays(ends, pa.array(x.feature, pa.int32())),
                "value": pa.ListArray.from_arrays(ends, pa.array(x.value, pa.float32()))})


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``key`` and ``score``, the chance that the label is 1, for each row of ``docs``.

    ``learn`` selects the rows of ``labels`` to learn from.  Null texts count as
    empty, and an empty text has a score too.  Null labels are left out; without
    labels each score is near one half.
    """
    chosen = (labels.where(learn).select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
              .where("label IN (0, 1)").orderBy(F.xxhash64("key"), "label").limit(sample))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    found = (rows.join(F.broadcast(chosen), "key").select("label", "text")
             .mapInArrow(_gather, "label int, feature array<int>, value array<float>").toArrow())
    sizes = found["feature"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if len(found) else []
    x = Features(np.repeat(np.arange(len(found)), sizes),
                 found["feature"].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0, int),
                 found["value"].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0), len(found))
    machine = docs.sparkSession.sparkContext.broadcast(fit(x, found["label"].to_numpy().astype(float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").slice(piece.first, piece.last - piece.first),
                    "score": pa.array(machine.value.score(features(piece)))})

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
