"""Exact and near duplicates against brute force, on rows made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from airshed.llm import simhash
from airshed.llm.components import connected_components
from airshed.llm.exact_dedup import find_copies, repeated_fingerprints
from airshed.llm.simhash import fingerprint, near_duplicates, plan_parts

SCHEMA = "doc_id long, text string, keep_id string, row int, fingerprint string, kept string"
STORY = "the river rose past the old mill and nobody in the village slept that night because of the noise"


def rows_of(texts):
    return [(i, t, "x", 1, "y", "z") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        (5, "one  two"), (3, "one two"), (9, "one\n\ttwo"), (4, "one two "), (4, "one two "), (7, None), (8, ""),
        (None, "lost"), (2, "lost"), (None, "alone"), (None, "alone"), (10, " "), (11, "One two"), (12, "x" * 200_000),
        (13, "x" * 200_000), (14, "one two"), (15, STORY), (16, STORY.upper()), (17, STORY + " again"),
    ]
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)


def test_exact_copies_match_brute_force(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups: dict = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    expected = Counter(
        (i, min((j for j in groups[t] if j is not None), default=None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in rows
    )
    found = find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def test_filters_merge_without_loss(spark):
    values = [0, -1, 5, 5, 2**63 - 1, -(2**63), -(2**63), *([42] * 500), *range(100, 900)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(7)
    found = {r.fingerprint: r.copies for r in repeated_fingerprints(prints, quotient_bits=4).collect()}
    assert found == {v: n for v, n in Counter(values).items() if n > 1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_copies(none).count() == 0
    assert near_duplicates(none).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Group numbers of fingerprints linked at three bits or fewer."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_match_brute_force(docs):
    rows = docs.collect()
    prints = [slow_fingerprint(r.text) for r in rows]
    group = slow_groups(prints)
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == Counter(
        (r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group)
    )
    assert sum(r.kept for r in found) == len(set(group))
    assert all(r.doc_id == r.component_id for r in found if r.kept)


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 7)
    assert fingerprint(text.encode()) == whole == np.uint64(slow_fingerprint(text)).astype(np.int64)


@pytest.mark.parametrize("count", [100, 10**7, 10**10])
def test_every_plan_finds_all_links(count):
    rng = np.random.default_rng(count % 97)
    values = rng.integers(0, 2**63, 60, dtype=np.uint64)
    ones = np.full((64, 64), count / 4) + np.eye(64) * count / 4
    parts = plan_parts(ones, count, 3)
    for bits in (1, 2, 3):
        near = values.copy()
        for i in range(values.size):
            for b in rng.choice(64, bits, replace=False):
                near[i] ^= np.uint64(1 << int(b))
        met = set()
        for part in parts:
            keys = [{(int(r), int(k)) for rows, key in part.keys(v.view(np.int64)) for r, k in zip(rows, key)} for v in (values, near)]
            met |= {r for r, _ in keys[0] & keys[1]}
        assert met == set(range(values.size))


def test_large_groups_are_linked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    values = [1 << b for b in range(40)] + [0xFFFF_FFFF << 20]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    parts = [simhash.Part(tuple(range(i, i + 16)), 0) for i in range(0, 64, 16)]
    links = simhash.link_fingerprints(prints, parts, 3)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {1 << b: 1 for b in range(40)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (2000, 2001), (2001, 2000)]
    found = connected_components(spark.createDataFrame(edges, "node long, other long")).collect()
    expected = {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(50)} | {2000: 2000, 2001: 2000}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)
