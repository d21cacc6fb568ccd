"""Near-duplicate documents by SimHash, found with the general pigeonhole principle.

Two fingerprints that differ in at most ``distance`` bits, cut into ``m`` parts
with thresholds that add up to ``distance - m + 1``, differ in some part by no
more than that part's threshold.  Bits that go together across the corpus share
a part, and dynamic programming gives each part the threshold that keeps the
expected number of candidates low.  Candidates meet by equal keys, and only
fingerprints within the full distance are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import free_name, staged, text_of
from airshed.llm.components import connected_components

BITS = 64
WORDS_AT_ONCE = 1 << 16
# Groups of one key larger than this are compared block by block.
BLOCK = 4096
# What writing and moving one key costs, in comparisons of two fingerprints.
KEY_COST = 200.0


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space and A-Z are lower-cased.  A bit is 1
    if it is set in over half of the shingles' XXH64 hashes (seed 42).  A text
    shorter than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(part) >= shingle else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str, shingle: int, keep: dict[str, str]) -> DataFrame:
    """``fingerprint`` of every text with the columns of ``keep`` (old name to new name)."""
    rows = docs.select(*[F.col(a).alias(b) for a, b in keep.items()], text_of(text_col).cast("binary").alias("plain"))

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype=np.int64)

    return rows.select(*keep.values(), prints("plain").alias("fingerprint"))


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, the lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    together = np.zeros((BITS, BITS))
    for batch in batches:
        ones = _bits(batch["fingerprint"].to_numpy(np.int64)).astype(np.float32)
        together += ones.T @ ones
    yield pd.DataFrame({"bit": np.arange(BITS), "together": list(together)})


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set (64 by 64)."""
    counts = prints.select("fingerprint").mapInPandas(_count_pairs, "bit int, together array<double>")
    sums = [F.sum(F.col("together")[j]).alias(str(j)) for j in range(BITS)]
    rows = counts.groupBy("bit").agg(*sums).collect()
    together = np.zeros((BITS, BITS))
    for r in rows:
        together[r["bit"]] = r[1:]
    return prints.count(), together


@dataclass(frozen=True)
class Part:
    """A group of bits and the greatest number of them in which candidates differ."""

    bits: tuple[int, ...]
    threshold: int

    def keys(self, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pairs of row numbers and keys, such that parts within the threshold share a key.

        Both sides change a part in up to half the threshold.  For an odd
        threshold, parts of even parity change one bit more: two parts an odd
        number of bits apart have different parities.
        """
        mask = np.uint64(sum(1 << b for b in self.bits))
        own = values.view(np.uint64) & mask
        rows = np.arange(own.size)
        even = rows[np.bitwise_count(own) % 2 == 0]
        found = [(rows, own)]
        for radius in range(1, (self.threshold + 1) // 2 + 1):
            who = even if 2 * radius > self.threshold else rows
            for flipped in combinations(self.bits, radius):
                found.append((who, own[who] ^ np.uint64(sum(1 << b for b in flipped))))
        return found


def correlated_groups(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Bits dealt to groups of nearly equal size, each bit joining those it correlates with most."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        first = max(free, key=lambda b: (tie[b, list(free)].sum(), -b))
        group = [first]
        free.remove(first)
        while len(group) < (len(free) + len(group)) // left:
            best = max(free, key=lambda b: (tie[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(group)
    return groups


def _within(share: np.ndarray, bits: list[int], most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits."""
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for b in bits:
        differ = 2 * share[b] * (1 - share[b])
        chance = chance * (1 - differ) + np.concatenate([[0.0], chance[:-1]]) * differ
    return np.cumsum(chance)


def _keys_each(size: int, threshold: int) -> float:
    """Keys that :meth:`Part.keys` gives an average fingerprint."""
    radii = range(1, (threshold + 1) // 2 + 1)
    return 1 + sum(comb(size, r) * (0.5 if 2 * r > threshold else 1.0) for r in radii)


def plan_parts(together: np.ndarray, count: int, distance: int) -> list[Part]:
    """The parts and thresholds with the lowest expected cost of keys and candidate pairs.

    Any plan finds all links; a larger corpus gets wider parts, since narrow
    ones would fill with chance candidates.
    """
    share = np.diag(together) / max(count, 1)
    best: tuple[float, list[Part]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = correlated_groups(together, count, parts)
        # state: thresholds used so far (plus one for each part) to cost and thresholds.
        state: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            chance, following = _within(share, group, distance), {}
            for used, (cost, chosen) in state.items():
                for t in range(-1, distance - used + 1):
                    more = 0.0
                    if t >= 0:
                        pairs = count * count / 2 * chance[min(t + t % 2, distance)]
                        more = count * _keys_each(len(group), t) * KEY_COST + pairs
                    total = (cost + more, (*chosen, t))
                    if used + t + 1 not in following or total < following[used + t + 1]:
                        following[used + t + 1] = total
            state = following
        cost, chosen = state.get(distance + 1, (np.inf, ()))
        if cost < best[0]:
            best = (cost, [Part(tuple(sorted(g)), t) for g, t in zip(groups, chosen, strict=True) if t >= 0])
    return best[1]


def _emit_keys(parts: list[Part]):
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for number, part in enumerate(parts):
                for rows, keys in part.keys(values):
                    yield pd.DataFrame({"part": number, "key": keys.view(np.int64), "fingerprint": values[rows]})

    return emit


def _forest(values: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever fingerprints within ``distance`` of each other connect, one fewer than nodes at most."""
    links, rest = [], values
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                links.append((np.full(near.sum(), at), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def _link_groups(distance: int, small: int = 16):
    """Links inside each group of equal keys; the rows come sorted by group."""

    def links(groups: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, values.size))
        number = np.repeat(np.arange(starts.size), sizes)
        found = []
        few = sizes[number] <= small
        n, v = number[few], values[few]
        for lag in range(1, small):
            near = (n[lag:] == n[:-lag]) & (np.bitwise_count(v[lag:] ^ v[:-lag]) <= distance)
            found.append((v[:-lag][near], v[lag:][near]))
        for i in np.flatnonzero(sizes > small):
            found += _forest(values[starts[i] : starts[i] + sizes[i]], distance)
        a, b = (np.concatenate([f[side] for f in found]).view(np.int64) for side in (0, 1))
        return pd.DataFrame({"node": a, "other": b})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, values = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch[["part", "key", "low", "high"]].to_numpy(np.int64)])
            values = np.concatenate([values, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            if values.size:
                # The last group may go on in the next batch.
                last = np.flatnonzero((groups != groups[-1]).any(axis=1))
                end = last[-1] + 1 if last.size else 0
                if end:
                    yield links(groups[:end], values[:end])
                    groups, values = groups[end:], values[end:]
        if values.size:
            yield links(groups, values)

    return link


def link_fingerprints(prints: DataFrame, parts: list[Part], distance: int) -> DataFrame:
    """``node, other`` pairs of distinct fingerprints that connect all those within ``distance``.

    Inside a group of equal keys only as many pairs are returned as connect it.
    """
    keys = prints.select("fingerprint").mapInPandas(_emit_keys(parts), "part int, key long, fingerprint long")
    large = staged(
        keys.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "large_groups"
    )
    # A large group is cut into blocks, and every two blocks meet in a group of their own.
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    met = (
        keys.join(large, ["part", "key"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "part", "key", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "fingerprint"
        )
    )
    group = ["part", "key", "low", "high"]
    return met.repartition(*group).sortWithinPartitions(*group).mapInPandas(_link_groups(distance), "node long, other long")


def near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    carry: tuple[str, ...] = (),
    shingle: int = 3,
    distance: int = 3,
) -> DataFrame:
    """One row per document: the near-duplicate group it belongs to.

    Documents link when their SimHashes (see :func:`fingerprint`) differ in at
    most ``distance`` bits, and a group is everything that links reach.
    Columns: the id column, ``fingerprint`` (a signed long), ``component_id``
    (the group's smallest id), ``kept`` and the ``carry`` columns, which must
    have other names.

    Exactly one row of each group is kept: one with the smallest id, the first
    read if several have it.  Null and empty texts have fingerprint 0 and link
    like any others.  Null ids count as the largest.
    """
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    keep = {row: "row", id_col: "id"} | {c: f"carry_{i}" for i, c in enumerate(carry)}
    prints = staged(fingerprints(numbered, text_col, shingle, keep), "fingerprints")
    # Copies and texts of equal fingerprint are one node from here on.
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    nodes = staged(prints.groupBy("fingerprint").agg(first), "nodes")
    count, together = bit_statistics(nodes)
    links = link_fingerprints(nodes, plan_parts(together, count, distance), distance)
    groups = connected_components(links)
    linked = nodes.join(groups, nodes["fingerprint"] == groups["node"])
    heads = linked.groupBy("root").agg(F.min("first").alias("head"))
    joined = linked.join(heads, "root").select("fingerprint", "head")
    heads = nodes.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("head", "first").alias("head"))
    return prints.join(heads, "fingerprint").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("head.id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("kept"),
        *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)],
    )
