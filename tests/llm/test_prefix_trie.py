"""Shared beginnings of conversations against a plain dictionary of prefixes.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from airshed.llm import prefix_trie as module
from airshed.llm.prefix_trie import SearchTree, medians_first, prefix_trie


def plain(conversations):
    """Every node from all prefixes of all conversations, given as {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(map(str, sorted(c for c in held if len(conversations[c]) == len(node))))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        above = min(members[node[:-1]]) if node else None
        rows.append((min(held), len(node), above, len(held), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("shard", "run"), [(50_000, 4096), (25, 3), (4, 1000)])
def test_nodes_match_plain_prefixes(spark, monkeypatch, shard, run):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "RUN", run)
    rng = random.Random(7)
    said = [("user", "hi there"), ("assistant", "yes"), ("user", ""), ("us", "erhi there"), ("", "a  b\nc")]
    conversations = {c * 3 - 100: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(160)}
    conversations |= {1000 + c: said[:3] for c in range(60)}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, shard string")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == plain(conversations)


def test_repeated_turn_numbers_and_empty_tables(spark):
    rows = [(c, 1, role, "same words") for c in (1, 2) for role in ("b", "a", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefix_trie(turns).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert prefix_trie(turns.where("conv_id > 5")).count() == 0


def test_medians_keep_the_tree_flat():
    tree = SearchTree()
    for i in medians_first(1000):
        assert len(list(tree.walk([i], add=True))) == 1
    longest, level = 0, [tree.same[0]]
    while level:
        longest, level = longest + 1, [c for n in level for c in (tree.low[n], tree.high[n]) if c]
    assert longest == 10 and len(tree.turn) == 1001
