"""Scores texts with a probabilistic suffix tree learned from the corpus.

A text is the sequence of its lower-cased words.  The tree has two parts.

Near the root, contexts are bytes: each word is spelled byte by byte and closed by a
space or the end, so that words never seen before get a sensible probability too.  A
context is the text just before a symbol, up to ``DEPTH`` bytes long.  It is kept if it
occurs at least ``LEAST`` times per byte of text and if what follows it diverges from what
follows the context without its first byte: their relative entropy times its count must
reach ``GAIN`` nats.  A kept context's suffixes and prefixes are kept too, so this part
is also an automaton whose state is the longest kept suffix of the text so far.  At most
``(DEPTH + 1) / LEAST`` contexts reach ``LEAST``, which bounds what is broadcast.

Below, contexts are whole words, and what follows is the next word.  This part grows with
the corpus: it holds every word of the training texts that passes the same test, judged
by how well the other occurrences of the word foretell each one.  It is never in one
place.  Texts send their words, each with the word behind it and the probability that
the bytes give it, to the tasks that own them; those count, test, score, and send back
sums per text.  Each distribution is smoothed with the one of the shorter context.

The word-frequency baseline comes from the same counts.  Words and pairs that make up a
large share of the text are counted first and broadcast, so that no owner gets them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.shared import written
from authlens.llm.text_arrays import END, LOWER, NOT_SPACE, U64, Piece, byte_prefix, mixed, pieces, span_hash

DEPTH = 5
LEAST = 1e-5
GAIN = 3.0
PULL_WORD, PULL_GROWTH = 2.5, 0.8
PULL = 2.5  # how many observations the parent counts for, per distinct symbol
FREQUENT = 1e-4  # share of all tokens from which a word's count is broadcast
FREQUENT_PAIR = 1e-3  # the same for pairs; both words of such a pair are as frequent
LEAST_LOG = 60_000.0
TOKENS_A_TASK = 4_000_000
TOKENS_AT_ONCE = 500_000  # of a task's, which bounds what it holds besides its input
HELD = 4_000_000


def _spelled(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as symbols, each behind ``DEPTH`` ends; where each begins; and where
    each word is closed."""
    begin, _, before = piece.words(NOT_SPACE)
    keep = NOT_SPACE[piece.data]
    keep[piece.ends] = True
    first = np.zeros(len(begin), bool)
    first[before[:-1][before[:-1] < before[1:]]] = True
    gaps = begin[~first] - 1
    keep[gaps] = True
    data = LOWER[piece.data]
    data[gaps] = 0x20
    ends = np.cumsum(keep)[piece.ends] - 1
    shift = (np.arange(len(ends)) + 1) * DEPTH
    out = np.full(len(ends) * DEPTH + int(keep.sum()), END, np.uint8)
    sizes = np.diff(np.concatenate([[-1], ends]))
    out[np.arange(int(ends[-1]) + 1) + np.repeat(shift, sizes)] = data[keep]
    text = np.repeat(np.arange(len(ends)), np.diff(before))
    last = np.append(text[1:] != text[:-1], True)[:len(text)]
    close = np.where(last, piece.ends[text], np.append(begin[1:], 0)[:len(text)] - 1)
    return out, np.concatenate([[0], ends[:-1] + 1]) + shift, (np.cumsum(keep) - 1)[close] + shift[text]


def _runs(x: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``x``, sorted, with how often each occurs."""
    if n is None:
        x = np.sort(x)
    else:
        order = np.argsort(x)
        x, n = x[order], n[order]
    at = np.flatnonzero(np.concatenate([[True], x[1:] != x[:-1]])) if len(x) else np.zeros(0, int)
    return x[at], (np.diff(np.append(at, len(x))) if n is None else np.add.reduceat(n, at) if len(at) else n)


def _token_hashes(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and each word's text."""
    begin, end, before = piece.words(NOT_SPACE)
    prefix = byte_prefix(LOWER[piece.data])
    return span_hash(prefix, begin, end), np.repeat(np.arange(len(piece.ends)), np.diff(before))


def _counts(batches: Iterator[pa.RecordBatch], of) -> Iterator[pa.RecordBatch]:
    """Rows (key, n), summed over as many pieces as fit ``HELD``."""
    def out(parts):
        key, n = _runs(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))
        for i in range(0, len(key), 200_000):
            yield pa.RecordBatch.from_pydict({"key": pa.array(key[i:i + 200_000].view(np.int64)),
                                              "n": pa.array(n[i:i + 200_000].astype(np.int64))})

    parts, size = [], 0
    for batch in batches:
        for piece in pieces(batch.column("text")):
            parts.append(_runs(of(piece)))
            size += len(parts[-1][0])
            if size > HELD:
                yield from out(parts)
                parts, size = [], 0
    if parts:
        yield from out(parts)


def _contexts(piece: Piece) -> np.ndarray:
    """Each symbol with the ``DEPTH`` before it, as one number."""
    symbols, starts, _ = _spelled(piece)
    symbols = symbols.astype(U64)
    out = np.zeros(len(symbols) - DEPTH, U64)
    for i in range(DEPTH + 1):
        out = (out << U64(8)) | symbols[i:len(symbols) - DEPTH + i]
    before = np.zeros(len(symbols), bool)  # the ends before a text are no symbols of it
    for i in range(1, DEPTH + 1):
        before[starts - i] = True
    return out[~before[DEPTH:]]


class Tree(NamedTuple):
    """The automaton: per state and symbol class, log10 probability and next state."""

    classes: np.ndarray
    log_p: np.ndarray
    moves: np.ndarray


def grow_tree(rows: list[tuple[int, int, int, list]]) -> Tree:
    """The tree from contexts (length, context, count, [(symbol, count)])."""
    seen = sorted({s for row in rows for s, _ in row[3]} | {END})
    classes = np.zeros(256, np.uint8)  # class 0: symbols never seen in training
    classes[seen] = np.arange(1, len(seen) + 1)
    width, rare = len(seen) + 1, max(1, 256 - len(seen))
    root = np.full(width, 0.1)
    root[0] = 0.1 * rare
    p = {(0, 0): root / root.sum()}
    states = {(0, 0)}
    for size, context, total, symbols in sorted(rows, key=lambda r: r[0]):
        counts = np.zeros(width)
        counts[classes[[s for s, _ in symbols]]] = [n for _, n in symbols]
        parent = p[0, 0] if not size else p.get((size - 1, context & ((1 << 8 * (size - 1)) - 1)))
        if parent is None:
            continue
        pull = PULL * len(symbols) + (not size)
        own = (counts + pull * parent) / (total + pull)
        p[size, context] = own
        seen_here = counts > 0
        if total * float((own * np.log(own / parent))[seen_here].sum()) >= GAIN:
            while size and (size, context) not in states:  # suffixes; their prefixes follow below
                states.add((size, context))
                size, context = size - 1, context & ((1 << 8 * (size - 1)) - 1)
    for size, context in sorted(states, reverse=True):
        while size and (size - 1, context >> 8) not in states and (size - 1, context >> 8) in p:
            size, context = size - 1, context >> 8
            states.add((size, context))
    order = {s: i for i, s in enumerate(sorted(states))}
    log_p = np.log10(np.array([p[s] for s in order])).astype(np.float32)
    log_p[:, 0] -= np.log10(rare)
    moves = np.zeros((len(order), width), np.int32)
    for size in range(DEPTH + 1):
        # a state moves as its suffix does, unless a longer context is a state too
        level = [(c, i) for (k, c), i in order.items() if k == size]
        if size:
            for context, i in level:
                moves[i] = moves[order[size - 1, context & ((1 << 8 * (size - 1)) - 1)]]
        for (k, context), i in order.items():
            if k == size + 1 and (size, context >> 8) in order:
                moves[order[size, context >> 8], classes[context & 255]] = i
    return Tree(classes, log_p, moves)


def tree_scores(tree: Tree, piece: Piece, stretch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each text and of each word with what closes it.  Stretches of the piece advance side by
    side; each first reads the ``DEPTH`` symbols before it, which fix its state."""
    symbols, starts, closed = _spelled(piece)
    rows = -(-len(symbols) // stretch)
    padded = np.full(rows * stretch + DEPTH, END, np.uint8)
    padded[DEPTH:DEPTH + len(symbols)] = symbols
    lanes = np.ascontiguousarray(np.lib.stride_tricks.as_strided(
        tree.classes[padded], (rows, stretch + DEPTH), (stretch, 1)).T)
    width = tree.moves.shape[1]
    log_p, moves = tree.log_p.ravel(), tree.moves.ravel()
    state = np.zeros(rows, np.int64)
    out = np.empty((stretch, rows), np.float32)
    for i, symbol in enumerate(lanes):
        at = state * width + symbol
        if i >= DEPTH:
            out[i - DEPTH] = log_p[at]
        state = moves[at].astype(np.int64)
    total = np.zeros(out.size + 1)
    np.cumsum(out.T.ravel(), dtype=np.float64, out=total[1:])
    ends = np.append(starts[1:] - DEPTH, len(symbols))
    texts, at = total[ends] - total[starts], total[closed + 1]
    first = np.searchsorted(starts, closed, "right") - 1
    new = np.append(True, first[1:] != first[:-1])[:len(first)]
    return texts, at - np.where(new, total[starts[first]], np.append(0, at[:-1])[:len(at)])


def _pull(n: np.ndarray) -> np.ndarray:
    """How many observations the shorter context counts for behind a word seen ``n``
    times; the kinds of words that follow it grow about so."""
    return PULL_WORD * np.maximum(n, 1) ** PULL_GROWTH


def _log_sum(n: np.ndarray, log_rest: np.ndarray) -> np.ndarray:
    """log10 of ``n`` and a part given as log10, which may be far too small for a float."""
    return np.where(n > 0, np.log10(np.maximum(n, 1) + 10.0 ** log_rest), log_rest)


def _followers(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes and texts, and a number over 0 for the word behind each and
    whether it is the text's last; 0 behind the last."""
    hashes, text = _token_hashes(piece)
    last = np.append(text[1:] != text[:-1], True)[:len(text)]
    kind = ((hashes >> U64(34)).astype(np.int64) << 1) + last + 2
    follow = np.where(last, 0, np.append(kind[1:], 0)[:len(text)])
    return hashes, text, follow.astype(np.uint32)


def _pair_hashes(words: np.ndarray, follow: np.ndarray) -> np.ndarray:
    return mixed(words ^ (follow.astype(U64) * U64(0x9E3779B97F4A7C15)))


def _place(table: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of ``x`` are in the sorted ``table``, and whether they are."""
    at = np.minimum(np.searchsorted(table, x), len(table) - 1)
    return at, table[at] == x


def _pairs_of(words: np.ndarray):
    """Hashes of the pairs in a piece whose words are both among ``words``."""
    def of(piece: Piece) -> np.ndarray:
        hashes, _, follow = _followers(piece)
        often = _place(words, hashes)[1]
        return _pair_hashes(hashes, follow)[(follow > 0) & often & np.append(often[1:], False)[:len(often)]]
    return of


def _packs(keys, follow, log_q, text, ids, train, owners: int) -> Iterator[tuple[int, bytes]]:
    """The occurrences each owner gets, as arrays behind their lengths."""
    order = np.argsort(keys)
    keys, follow, log_q, text = keys[order], follow[order], log_q[order], text[order]
    bounds = np.array([(i << 64) // owners for i in range(1, owners)], U64)
    cut = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    for owner in np.flatnonzero(np.diff(cut)).tolist():
        part = slice(cut[owner], cut[owner + 1])
        key, n = _runs(keys[part])
        used, t = np.unique(text[part], return_inverse=True)
        arrays = (np.array([len(key), len(used), len(t)], np.int64), key, ids[used], n.astype(np.uint32), follow[part],
                  log_q[part].astype(np.float16),
                  t.astype(np.uint32 if len(used) > 65_535 else np.uint16), train[used])
        yield owner, b"".join(x.tobytes() for x in arrays)


def _unpacked(packs: pa.ChunkedArray, at_once: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """The rows of all packs; and, for one range of keys after another, per occurrence
    its key, follower, log10 probability, place among the rows, and whether it is
    learned from.  A range holds about ``at_once`` occurrences, all there are of a key."""
    parts, rows, before, total = [], [], 0, 0
    for pack in packs:
        pack = pack.as_buffer()
        keys, size, tokens = np.frombuffer(pack, np.int64, 3)
        at, arrays = 24, []
        for kind, n in ((U64, keys), (np.int64, size), (np.uint32, keys), (np.uint32, tokens), (np.float16, tokens),
                        (np.uint32 if size > 65_535 else np.uint16, tokens), (bool, size)):
            arrays.append(np.frombuffer(pack, kind, n, at))
            at += arrays[-1].nbytes
        parts.append((arrays, before))
        rows.append(arrays[1])
        before, total = before + int(size), total + int(tokens)

    def ranges() -> Iterator[tuple[np.ndarray, ...]]:
        low, high = (int(of(arrays[0][i] for arrays, _ in parts)) for of, i in ((min, 0), (max, -1)))
        count = -(-total // at_once)
        bounds = np.array([low + (high - low) * i // count for i in range(1, count)], U64)
        cuts = [np.concatenate([[0], np.searchsorted(arrays[0], bounds), [len(arrays[0])]]) for arrays, _ in parts]
        ends = [np.concatenate([[0], np.cumsum(arrays[2], dtype=np.int64)])[cut] for (arrays, _), cut in zip(parts, cuts)]
        for i in range(count):
            found = []
            for ((key, _, n, follow, log_q, text, train), first), cut, end in zip(parts, cuts, ends):
                own, of = slice(cut[i], cut[i + 1]), slice(end[i], end[i + 1])
                found.append((np.repeat(key[own], n[own]), follow[of], log_q[of], text[of].astype(np.int64) + first, train[text[of]]))
            key, follow, log_q, text, train = (np.concatenate(x) for x in zip(*found))
            if len(key):
                yield key, follow, log_q.astype(float), text, train
    return np.concatenate(rows), ranges()


def _scan(tree, words, pairs, owners: int):
    """Per text what can be said where it is: its length, the score of its first word,
    and what frequent words and pairs add; owners below 0 pass these on.  Per owner the other occurrences; owners from
    ``owners`` on get pairs whose first word is frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (often, often_n), (pair, pair_n) = words.value, pairs.value
        for batch in batches:
            train = np.asarray(batch.column("train").to_numpy(zero_copy_only=False), bool)
            ids = batch.column("row").to_numpy()
            for piece in pieces(batch.column("text")):
                own, of = slice(piece.first, piece.last), len(piece.ends)
                hashes, text, follow = _followers(piece)
                whole, log_q = tree_scores(tree.value, piece)
                count = np.bincount(text, minlength=of)
                first = np.append(True, text[1:] != text[:-1])[:len(text)]
                score = np.where(count > 0, np.bincount(text[first], log_q[first], of), whole)
                log_q = np.append(log_q[1:], 0.0)[:len(text)]  # of the word behind each
                log_q[follow == 0] = 0
                # what half precision can't hold, of words of many thousand bytes, is added here
                score += np.bincount(text, np.minimum(log_q + LEAST_LOG, 0), of)
                log_q = np.maximum(log_q, -LEAST_LOG)
                at, known = _place(often, hashes)
                logs = np.bincount(text[known], np.log10(often_n[at[known]] + 0.1), of)
                behind = known & (follow > 0)
                n, key = often_n[at[behind]], _pair_hashes(hashes[behind], follow[behind])
                pull, to = _pull(n), text[behind]
                score = score - np.bincount(to, np.log10(n + pull), of)
                scaled = log_q[behind] + np.log10(pull)
                place, common = _place(pair, key)
                score += np.bincount(to[common], _log_sum(pair_n[place[common]], scaled[common]), of)
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array((-1 - ids[own] % owners).astype(np.int32)), "row": pa.array(ids[own]), "pack": pa.nulls(of, pa.binary()),
                    "score": pa.array(score.astype(float)), "n_tokens": pa.array(count + 1),
                    "n_known": pa.array(np.bincount(text[known], minlength=of)), "logs": pa.array(logs.astype(float))})
                rare = ~common
                sent = [*_packs(hashes[~known], follow[~known], log_q[~known], text[~known], ids[own], train[own], owners)]
                sent += [(owner + owners, pack) for owner, pack in _packs(
                    key[rare], np.ones(int(rare.sum()), np.uint32), scaled[rare], to[rare], ids[own], train[own], owners)]
                none, whole = pa.nulls(len(sent), pa.float64()), pa.nulls(len(sent), pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array([o for o, _ in sent], pa.int32()), "row": whole,
                    "pack": pa.array([x for _, x in sent], pa.binary()), "score": none, "n_tokens": whole,
                    "n_known": whole, "logs": none})
    return run


def _owned(owners: int, at_once: int = TOKENS_AT_ONCE):
    """Counts an owner's words and what follows them over all texts, keeps the contexts
    that pass the test, and sums scores and logarithms per text."""
    def run(table: pa.Table) -> pa.Table:
        if table.column("owner")[0].as_py() < 0:
            return table.select(["row", "score", "n_tokens", "n_known", "logs"]).append_column("copies", pa.array(np.ones(len(table), int)))
        ids, ranges = _unpacked(table.column("pack"), at_once)
        size = len(ids)
        score, logs, known = np.zeros(size), np.zeros(size), np.zeros(size, int)
        for key, follow, log_q, text, train in ranges:
            key = np.unique(key, return_inverse=True)[1]
            pair = np.unique((key << 32) | follow, return_inverse=True)[1]
            both = np.bincount(pair, train)[pair]
            if table.column("owner")[0].as_py() >= owners:  # the frequent first word is accounted for where the text is
                score += np.bincount(text, _log_sum(both, log_q), size)
                continue
            seen = np.bincount(key, train)[key]
            others = np.maximum(seen - 1, 0)
            pull = _pull(others)
            gain = np.log(10) * (_log_sum(both - 1, log_q + np.log10(pull)) - np.log10(others + pull) - log_q)
            kept_here = np.bincount(key, gain * (train & (follow > 0)))[key] >= GAIN
            pull = _pull(seen)
            score += np.bincount(text, np.where(kept_here, _log_sum(both, log_q + np.log10(pull)) - np.log10(seen + pull), log_q)
                                 * (follow > 0), size)
            known += np.bincount(text[seen > 0], minlength=size)
            logs += np.bincount(text, np.log10(seen + 0.1), size)
        return pa.table({"row": ids, "n_known": known, "logs": logs, "score": score,
                         "n_tokens": np.zeros(size, int), "copies": np.zeros(size, int)})
    return run


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``train`` (whether it was learned
    from), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities.

    ``train`` selects the rows to learn from.  Null counts as an empty text, whose
    only token is the end.  Without training rows every symbol is as likely.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    learn = rows.where("train").select("text")
    texts, size = learn.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    pair = "key long, n long"
    words = written(learn.mapInArrow(lambda b: _counts(b, lambda p: _token_hashes(p)[0]), pair)
                 .groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    often = words.where(F.col("n") >= max(1.0, FREQUENT * total)).toArrow()
    context = docs.sparkSession.sparkContext

    def table(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(found["key"].to_numpy().view(U64))
        key, n = found["key"].to_numpy().view(U64)[order], found["n"].to_numpy()[order].astype(float)
        return (key, n) if len(key) else (np.zeros(1, U64), np.zeros(1))

    frequent = table(often)
    both = frequent[0][frequent[1] >= FREQUENT_PAIR * total]
    both = both if len(both) else np.zeros(1, U64)
    pairs = (learn.mapInArrow(lambda b: _counts(b, _pairs_of(both)), pair).groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(1.0, FREQUENT_PAIR * total)).toArrow())

    grams = learn.mapInArrow(lambda b: _counts(b, _contexts), pair).groupBy("key").agg(F.sum("n").alias("n"))
    parts = grams.select("n", F.col("key").bitwiseAND(255).alias("symbol"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), F.shiftright("key", 8).bitwiseAND((1 << 8 * k) - 1).alias("context"))
        for k in range(DEPTH + 1)])).alias("c"))
    contexts = (parts.groupBy("c.size", "c.context", "symbol").agg(F.sum("n").alias("n"))
                .groupBy("size", "context").agg(F.sum("n").alias("total"), F.collect_list(F.struct("symbol", "n")).alias("next")))
    found = [(r.size, r.context, r.total, [tuple(x) for x in r.next])
             for r in contexts.where(F.col("total") >= LEAST * size)
             .select(F.col("size").alias("size"), "context", "total", "next").collect()]
    tree = context.broadcast(grow_tree(found))
    frequent, pairs = context.broadcast(frequent), context.broadcast(table(pairs))

    owners = max(1, -(-total // TOKENS_A_TASK))
    keyed = rows.select(F.xxhash64("key", "text").alias("row"), "text", "train")
    scanned = keyed.mapInArrow(_scan(tree, frequent, pairs, owners),
                               "owner int, row long, pack binary, score double, n_tokens long, n_known long, logs double")
    sums = (scanned.groupBy("owner").applyInArrow(
        _owned(owners), "row long, score double, n_tokens long, n_known long, logs double, copies long").groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in ("score", "n_tokens", "n_known", "logs", "copies")]))
    scale = float(np.log10(total + 0.1 * (distinct + 1)))
    each = lambda c: (F.col(c) / F.col("copies"))  # repeated rows share a row id
    names = rows.select("key", "train", F.xxhash64("key", "text").alias("row"))
    return names.join(sums, "row").select(
        F.col("key").alias(key), "train", each("n_tokens").cast("long").alias("n_tokens"),
        (each("n_known") + F.lit(int(texts > 0))).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (each("logs") + float(np.log10(texts + 0.1)) - each("n_tokens") * scale).alias("base_score"),
        each("score").alias("score"))
