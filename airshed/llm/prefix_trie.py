"""The trie of shared beginnings of conversations, with what it saves in tokens.

Equal conversations are counted as one sequence of turns.  The sequences are
sorted into range shards, and every shard builds a ternary search tree over
numbers for its turns, balanced by inserting medians first.  One iterative
traversal then sums up each node's subtree.  Only nodes on a shard's first or
last sequence can go on in other shards; a shard knows where its neighbours end
and begin, so its sums for these nodes just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import staged, text_of, word_count

# Distinct conversations that one shard holds, about.
SHARD = 50_000
# Ids of equal conversations become one text for each quotient by this, before they are hashed one after another.
RUN = 4096
CODE = 16  # bytes of a turn's code
NO_ENDS = hashlib.sha256(b"").hexdigest()

_SEQUENCES = "turns binary, words array<int>, members long, conv_id long, ends_sha256 string"
_NODES = (
    "shard int, node binary, parent binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _coded(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, words``: the codes of each conversation's turns, one after another, and their words."""
    role, text = text_of("role"), text_of("text")
    # The length of the role keeps it apart from the text.
    code = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, CODE)
    turn = F.struct("turn", code.alias("code"), word_count(text).cast("int").alias("words"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("path"))
    if conversations is not None:
        whole = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "full")
    path = F.coalesce("path", F.array().cast(whole.schema["path"].dataType))
    codes = F.unhex(F.array_join(F.transform(path, lambda t: F.hex(t["code"])), ""))
    return whole.select("conv_id", codes.alias("turns"), F.transform(path, lambda t: t["words"]).alias("words"))


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each sequence of turns, from its runs in ascending order."""
    at = None
    for batch in batches:
        done = []
        for turns, words, members, first, ids in batch.itertuples(index=False):
            if at and turns == at[0]:
                at[2] += members
                at[4].update(b",")
            else:
                done.append(at)
                at = [turns, words, members, first, hashlib.sha256()]
            at[4].update(ids.encode())
        yield _closed(done)
    yield _closed([at])


def _closed(rows: list) -> pd.DataFrame:
    return pd.DataFrame([(*r[:4], r[4].hexdigest()) for r in rows if r], columns=_names(_SEQUENCES))


def _sequences(coded: DataFrame) -> DataFrame:
    """Each distinct sequence of turns with its members: their number, the smallest and a digest of them all."""
    runs = coded.groupBy("turns", F.floor(F.col("conv_id") / RUN).alias("run")).agg(
        F.first("words").alias("words"), F.count("*").alias("members"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    texts = runs.repartition("turns").sortWithinPartitions("turns", "run").select(
        "turns", "words", "members", F.get("ids", F.lit(0)).alias("conv_id"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
    )
    return texts.mapInPandas(_count_runs, _SEQUENCES)


class SearchTree:
    """A ternary search tree.  Node 0 is the root; nodes come after the one they follow.

    ``same`` leads to the turns that follow a node's turn, ``low`` and ``high``
    to smaller and larger turns that could stand in its place; 0 is none.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.same, self.high, self.parent = [-1], [0], [0], [0], [-1]

    def walk(self, turns: list[int], add: bool = False) -> Iterator[int]:
        """The nodes along the turns, up to the first that is missing or, with ``add``, all of them."""
        above = 0
        for turn in turns:
            before, side, at = above, self.same, self.same[above]
            while at and self.turn[at] != turn:
                before, side = at, self.low if turn < self.turn[at] else self.high
                at = side[at]
            if not at:
                if not add:
                    return
                at = side[before] = len(self.turn)
                for column, value in zip((self.turn, self.low, self.same, self.high, self.parent), (turn, 0, 0, 0, above), strict=True):
                    column.append(value)
            yield at
            above = at


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def _shard_nodes(group: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard, summed up over the shard.

    The shard's rows come with the last sequence before it (``side`` -1) and
    the first after it (1), if there are any.
    """
    cut = {turns: [turns[i : i + CODE] for i in range(0, len(turns), CODE)] for turns in group["turns"]}
    numbers = {code: i for i, code in enumerate(sorted(set().union(*cut.values())))}
    own = group[group["side"] == 0].sort_values("turns")
    rows = list(own[_names(_SEQUENCES)].itertuples(index=False))

    tree, words, members, smallest, ends = SearchTree(), {0: 0}, {}, {}, {}
    for i in medians_first(len(rows)):
        turns, sizes, count, conv, digest = rows[i]
        path = [0, *tree.walk([numbers[c] for c in cut[turns]], add=True)]
        words.update(zip(path[1:], map(int, sizes), strict=True))
        members[path[-1]], smallest[path[-1]], ends[path[-1]] = count, conv, digest

    # Nodes that go on beyond the shard, by name; what an earlier shard has too is counted there.
    names: dict[int, bytes] = {}
    beyond = {-1: set(), 1: set()}
    for side, turns in group.loc[group["side"] != 0, ["side", "turns"]].itertuples(index=False):
        path = [0, *tree.walk([numbers[c] for c in cut[turns]])]
        beyond[side] = set(path)
        hashes = accumulate(cut[turns][: len(path) - 1], lambda h, c: hashlib.sha256(h + c).digest(), initial=b"")
        names.update(zip(path, hashes, strict=True))

    size = len(tree.turn)
    depth, children, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    inner = set(tree.parent)
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    # Backwards, every node comes after its whole subtree.
    for node in range(size - 1, -1, -1):
        new, above = node not in beyond[-1], tree.parent[node]
        leaves[node] += node not in inner and node not in beyond[1]
        saved[node] += (members[node] - new) * words[node]
        if node:
            children[above] += new
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            members[above] = members.get(above, 0) + members[node]
            smallest[above] = min(smallest.get(above, smallest[node]), smallest[node])
    shard = int(group["shard"].iloc[0])
    found = []
    for n, above in enumerate(tree.parent):
        near = None if n == 0 or above in names else smallest[above]
        sums = members[n], children[n], leaves[n], saved[n], ends.get(n, NO_ENDS)
        found.append((shard, names.get(n), names.get(above), smallest[n], near, depth[n], *sums))
    return pd.DataFrame(found, columns=_names(_NODES)).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations given as ``conv_id, turn, role, text``.

    A conversation's turns are ordered by ``turn``, null first, equal numbers
    by a hash of what was said.  The empty beginning is the root.  The columns:

    * ``conv_id``: the smallest conversation that begins so (a member), ``depth``: turns, ``parent_conv_id``: the
      ``conv_id`` of the beginning with one turn less;
    * ``n_convs``: members, ``n_children``: beginnings with one turn more, ``n_leaves``: those below without any;
    * ``saved_tokens``: words that need not be processed again when every beginning is processed once for all
      its members, over the node and all below;
    * ``ends_sha256``: SHA-256 of the ids of the members that end here, ascending and comma-joined.

    ``conversations`` may name further ``conv_id`` without any turn; they are
    members of the root.  Null roles and texts count as empty, rows without a
    ``conv_id`` do not count, repeated rows are repeated turns, and no
    conversations give no rows.  Other columns are ignored.  The turns of one
    conversation pass through one task as codes, whatever their texts' length.
    """
    same = staged(_sequences(staged(_coded(turns, conversations), "conversations")), "sequences")
    shards = same.count() // SHARD + 1
    sorted_ = same.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id())
    sorted_ = staged(sorted_.withColumn("side", F.lit(0)), "shards")
    # Two sequences for each shard.
    in_order = Window.orderBy("shard")
    ends = sorted_.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    near = ends.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    edges = near.select("shard", F.expr("stack(2, -1, before, 1, after) as (side, turns)")).where("turns is not null")
    nodes = sorted_.unionByName(edges, allowMissingColumns=True).groupBy("shard").applyInPandas(_shard_nodes, _NODES)
    nodes = staged(nodes, "nodes")

    parts = nodes.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    end = F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256")))
    merged = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *sums, F.coalesce(end, F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    # By shard, so that the many children of one node do not meet in one task.
    above_in = parts.select("shard", F.col("node").alias("parent")).join(above, "parent")
    inner = nodes.where("node is null").join(above_in, ["shard", "parent"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    border = merged.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(columns).unionByName(border.select(columns))
