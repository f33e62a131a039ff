"""Token files and token alignment against plain Python versions that use the
tokenizers directly, on small texts made up here."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from authlens.llm import queries, token_alignment, token_files
from authlens.llm.bpe_automaton import byte_letters
from authlens.llm.shared import importable

FOLDER = os.environ["TOKENIZER_DIR"]


def file(name, how="r"):
    with open(os.path.join(FOLDER, name), how, **({} if "b" in how else {"encoding": "utf-8"})) as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdeéß漢字 \n\t.,1") for _ in range(draw.randrange(1, 9))) for _ in range(150)]
    say = lambda n: draw.choice([" ", "  ", " "]).join(draw.choice(words) for _ in range(n))
    odd = [None, "", " ", "  x", "x  ", "a  b", "　 c", "no<|endoftext|>end", "<s> </s> <0x0A>", "a▁b c", "x" * 900,
           "漢字" * 200, "tab\t x", "\x00 \x1c y", "😀 é z"]
    return [say(draw.randrange(1, 120)) for _ in range(40)] + odd + odd[2:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    importable(spark)
    # keys descend, and columns named like the operators' own must do no harm
    rows = [(1000 - i, t, "k", 7, "g") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_a long, links string").repartition(4)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [7, 7, 900_000], list(range(1000)), [3**i for i in range(30)]])
def test_boundaries_come_back(values):
    found = token_files.EliasFano.of(np.array(values, np.int64))
    assert found.values().tolist() == values
    assert [found.select(i) for i in range(len(values))] == values
    with pytest.raises(IndexError):
        found.select(len(values))


def test_boundaries_are_small():
    draw = random.Random(3)
    ends = np.cumsum([draw.randrange(1, 1200) for _ in range(20_000)])
    found = token_files.EliasFano.of(ends)
    assert 8 * sum(map(len, found[2:])) < 12.5 * len(ends)
    assert all(found.select(i) == ends[i] for i in draw.sample(range(len(ends)), 300))


@pytest.mark.parametrize("segment_ids", [1, 700, token_files.SEGMENT_IDS])
def test_token_files_come_back(spark, docs, texts, scratch_dir, segment_ids):
    path = f"{scratch_dir}/tokens"
    token_files.write_tokens(docs, path, file("byte_bpe_50k.json"), end_id=2, segment_ids=segment_ids)
    found = token_files.read_tokens(spark, path, crc32=True).orderBy("doc_id").collect()
    tokenizer, at = Tokenizer.from_str(file("byte_bpe_50k.json")), 0
    for i, row in enumerate(found):
        ids = tokenizer.encode(texts[len(texts) - 1 - i] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert len(found) == len(texts)


def test_token_files_without_documents(spark, docs, scratch_dir):
    token_files.write_tokens(docs.where("false"), f"{scratch_dir}/tokens", file("byte_bpe_50k.json"))
    assert token_files.read_tokens(spark, f"{scratch_dir}/tokens").isEmpty()


def test_token_files_with_null_and_repeated_keys(spark, scratch_dir):
    importable(spark)
    rows = spark.createDataFrame([(None, "b"), (3, "two"), (3, "two"), (None, None), (3, "a")], "doc_id long, text string")
    token_files.write_tokens(rows, f"{scratch_dir}/tokens", file("byte_bpe_50k.json"), end_id=2)
    found = token_files.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 3, 3, 3] and [r.n_tokens for r in found] == [1, 2, 2, 2, 2]


def plain_alignment(texts):
    a, b = Tokenizer.from_str(file("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=file("piece_bpe_32k.model", "rb"))
    a.encode_special_tokens = True
    letters = byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    rows, count = [], collections.Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        ends = [np.cumsum([len(spell(i)) for i in x]).tolist() for x, spell in zip(ids, (spell_a, spell_b))]
        if not text or any(b"".join(map(spell, x)) != (" " + text).encode() for x, spell in zip(ids, (spell_a, spell_b))):
            ids, ends = ([], []), ([], [])
        groups, links, last = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append("|".join(",".join(map(str, x[p:q])) for x, p, q in zip(ids, last, here)))
            links.append((ids[0][here[0] - 1], ids[1][here[1] - 1]))
            last = here
        count.update(links)
        rows.append((*map(len, ids), links, ";".join(groups)))
    most = collections.Counter()
    for (_, piece), n in count.items():
        most[piece] = max(most[piece], n)
    return [(n_a, n_b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups) for n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("stretch,frequent", [(token_alignment.STRETCH_BYTES, token_alignment.FREQUENT), (60, 0.01), (7, 1.0)])
def test_alignment(docs, texts, stretch, frequent):
    """Also with texts cut into many stretches, and with few or no pairs broadcast."""
    found = token_alignment.align_texts(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model", "rb"), groups=True,
                                        stretch=stretch, frequent=frequent)
    rows = {1000 - r.doc_id: tuple(r)[1:] for r in found.collect()}
    want = plain_alignment(texts)
    assert [rows[i] for i in range(len(texts))] == want
    assert sum(not r[0] for r in want) == 3 and found.columns[0] == "doc_id"


def test_alignment_of_nothing(docs):
    tools = file("byte_bpe_50k.json"), file("piece_bpe_32k.model", "rb")
    assert token_alignment.align_texts(docs.where("false"), *tools).isEmpty()
    row, = token_alignment.align_texts(docs.where("text = ''"), *tools).collect()
    assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")


def test_joining_stretches_is_associative():
    tool = token_alignment.Aligner(file("byte_bpe_50k.json"), file("piece_bpe_32k.model", "rb"))
    text = b" " + "It's  a   long\n day, 漢字  for  <|endoftext|>   walks ".encode() * 3
    parts = [tool.stretch(p["text_a"], p["start_a"], p["text_b"], p["start_b"]) for p in token_alignment.stretches(text, 5)]
    whole = tool.stretch(text, 0, text, 0)
    left, right = token_alignment.joined(parts, tool.names), parts[-1]
    for part in parts[-2::-1]:
        right = part.join(right, tool.names)
    assert len(parts) > 20
    for one in (left, right):
        assert tool.names.group(*one.left) + one.closed == tool.names.group(*whole.left) + whole.closed
        assert one.links.tolist() == whole.links.tolist() and (one.n_a, one.n_b) == (whole.n_a, whole.n_b)


def test_registered_columns(spark, sf_dir):
    base = os.path.join(os.path.dirname(sf_dir), "odd")
    files, pairs = queries.store_tokens(spark, base), queries.align_tokens(spark, base)
    assert files.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert pairs.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert files.count() == pairs.count() == spark.read.parquet(f"{base}/documents.parquet").count()
