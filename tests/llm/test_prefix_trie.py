"""The trie of conversations against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from authlens.llm.prefix_trie import build_trie
from authlens.llm.shared import importable

COLUMNS = "conv_id long, turn int, role string, text string, conv string, depth string"


def plain_trie(conversations):
    """(smallest member, depth): the other columns."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        out[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns of a few letters, so that many conversations begin alike."""
    draw = random.Random(2)
    out = {}
    for c in draw.sample(range(-50, 100_000), 120):
        start = draw.choice(list(out.values()))[:draw.randrange(12)] if out and draw.random() < 0.8 else []
        out[c] = start + [(draw.choice("ua"), draw.choice(["", "é", "yes", "no no"])) for _ in range(draw.randrange(9))]
    alike = [("u", "long")] * 40
    return out | {200_000: [], 200_001: [], 200_002: alike, 200_003: alike, 200_004: alike[:20], 200_005: alike + [("a", "")]}


@pytest.mark.parametrize("block", [1, 3, 8])
def test_trie(spark, conversations, block):
    importable(spark)
    rows = [(c, i if i else None, role or None, text, "x", "y") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x", "y") for c in conversations] + [(None, 1, "u", "no id", "x", "y")]
    random.Random(3).shuffle(rows)
    found = build_trie(spark.createDataFrame(rows, COLUMNS).repartition(3), block=block).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(conversations)
    assert len({(r.conv_id, r.depth) for r in found}) == len(found)


def test_turns_with_equal_numbers_and_no_turns(spark):
    importable(spark)
    same = [(c, 1, "u", text, "", "") for c in (1, 2) for text in ("a", "b", "b")]
    found = build_trie(spark.createDataFrame(same + same[::-1], COLUMNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(1, d, 2) for d in range(7)]
    assert build_trie(spark.createDataFrame([], COLUMNS)).isEmpty()
