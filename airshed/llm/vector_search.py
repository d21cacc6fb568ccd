"""Exact search for the vectors with the highest inner products, by a Voronoi join.

Vectors and queries belong to the cell of their nearest pivot.  Summaries of
the cells (how far the nearest vectors and the farthest query are from their
pivots) give each group of queries a score that all of them reach often enough.
A vector is copied only to groups where it may exceed that score, and each
group is then solved on its own, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import staged

MOST_PIVOTS = 2048
BLOCK = 4096
MATCHES = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows, shorter ones ending in zeros."""
    width = max(width, max(map(len, vectors), default=0))
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


def _spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the vectors, each the farthest from those before it, so that the first ones already lie everywhere."""
    chosen, far = [0], np.full(len(vectors), np.inf)
    while len(chosen) < n:
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def _cell_of(pivots: np.ndarray):
    """The cell of each vector, and how far the vector is from its pivot."""

    @F.pandas_udf("struct<cell:int,distance:double>")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, pivots.shape[1])
        centre = np.pad(pivots, ((0, 0), (0, rows.shape[1] - pivots.shape[1])))
        square = (rows**2).sum(1)[:, None] - 2 * rows @ centre.T + (centre**2).sum(1)
        cell = square.argmin(1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "distance": np.linalg.norm(rows - centre[cell], axis=1)})

    return nearest


def _nearest_distances(k: int):
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each cell of a partition its ``k`` smallest distances."""
        kept: dict[int, np.ndarray] = {}
        for batch in batches:
            for cell, far in batch.groupby("cell")["distance"]:
                kept[cell] = np.sort(np.concatenate([kept.get(cell, np.empty(0)), far.to_numpy()]))[:k]
        yield pd.DataFrame(kept.items(), columns=["cell", "least"])

    return partial


def _floors(pivots: np.ndarray, cells: pd.DataFrame, groups: pd.DataFrame, k: int) -> np.ndarray:
    """For each group of queries a score that every one of its queries reaches ``k`` times among other vectors."""
    at = pivots[np.repeat(cells["cell"].to_numpy(), [len(v) for v in cells["least"]])]
    far, length = np.concatenate(list(cells["least"])), np.linalg.norm(at, axis=1)
    floors = np.full(len(groups), -np.inf)
    # One of the vectors may be the query itself.
    if len(far) > k:
        for i, (group, radius) in enumerate(zip(groups["group"], groups["radius"], strict=True)):
            # Both vectors may lie off their pivots, the one by ``far``, the other by ``radius``.
            least = at @ pivots[group] - np.linalg.norm(pivots[group]) * far - radius * (length + far)
            floors[i] = np.partition(least, -(k + 1))[-(k + 1)]
    return floors


def _needed_by(pivots: np.ndarray, groups: pd.DataFrame, floors: np.ndarray):
    """The groups in which some query may have a vector among its best."""
    at, radius = groups["group"].to_numpy(), groups["radius"].to_numpy()
    floors = floors - 1e-6 * (1 + np.where(np.isfinite(floors), np.abs(floors), 0))

    @F.pandas_udf("array<int>")
    def needed(vectors: pd.Series) -> pd.Series:
        rows = _matrix(vectors, pivots.shape[1])
        most = rows[:, : pivots.shape[1]] @ pivots[at].T + np.linalg.norm(rows, axis=1)[:, None] * radius
        return pd.Series([at[m >= floors] for m in most])

    return needed


def _best(k: int):
    def best(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best rows of one block for each query that visits it."""
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        x, q = _matrix(rows["vector"]), _matrix(queries["vector"])
        width = max(x.shape[1], q.shape[1])
        x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
        # Whole numbers are exact in floating point up to 2**53.
        if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * width >= 2**53:
            x, q = x.astype(np.int64), q.astype(np.int64)
        ids, asked = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        found = []
        for i in range(0, len(q), 256):
            score = q[i : i + 256] @ x.T
            other = ids[None, :] != asked[i : i + 256, None]
            lowest = np.where(other, score, score.min())
            cut = np.partition(lowest, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            at, hit = np.nonzero(other & (score >= cut[:, None]))
            order = np.lexsort((ids[hit], -score[at, hit], at))
            at, hit = at[order], hit[order]
            rank = np.arange(at.size) - np.searchsorted(at, at)
            at, hit = at[rank < k], hit[rank < k]
            found.append(pd.DataFrame({"query_id": asked[i + at], "vec_id": ids[hit], "score": score[at, hit]}))
        return pd.concat(found).astype("int64")

    return best


def top_matches(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the highest inner product for each query.

    Components become ``floor(scale * x)`` and scores are whole numbers; ties go
    to the smaller id, and a query with fewer than ``k`` others has them all.
    ``is_query`` selects the queries by their id column.

    Null ids, null vectors and vectors with a null or non-finite component take
    no part.  Of rows that repeat an id one counts, that with the smallest
    vector.  Vectors of different lengths compare as if the shorter ended in
    zeros.  About one vector in 4,096, 2,048 at most, serves as a pivot; the
    choice affects the speed, never the result.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = staged(
        vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
        .groupBy(F.col(id_col).cast("long").alias("vec_id"))
        .agg(F.min(whole).alias("vector"), F.max(is_query).alias("is_query")),
        "vectors",
    )
    dealt = deal(rows, k)
    if dealt is None:
        return rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    data, asked = (side.groupBy("group", "block", "part") for side in dealt)
    found = data.cogroup(asked).applyInPandas(_best(k), MATCHES)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def deal(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame] | None:
    """Vectors and queries by ``group``, ``block`` and ``part``, such that each query meets all vectors it needs.

    A group with many vectors has several blocks and one with many queries
    several parts, each of about 4,096 rows.  Without queries there is nothing
    to deal.
    """
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    if not asked:
        return None
    wanted = min(MOST_PIVOTS, 1 + total // BLOCK)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * wanted)
    pivots = _spread(_matrix(drawn.select("vector").toPandas()["vector"]), wanted)
    cells = (
        rows.select(_cell_of(pivots)("vector").alias("near"))
        .select("near.cell", "near.distance")
        .mapInPandas(_nearest_distances(k + 1), "cell int, least array<double>")
        .groupBy("cell")
        .agg(F.slice(F.sort_array(F.flatten(F.collect_list("least"))), 1, k + 1).alias("least"))
        .toPandas()
    )
    # As many groups as there are blocks of queries: each costs copies of the vectors it needs.
    centres = pivots[: 1 + asked // BLOCK]
    queries = rows.where("is_query").withColumn("near", _cell_of(centres)("vector"))
    queries = staged(queries.select("vec_id", "vector", F.col("near.cell").alias("group"), "near.distance"), "queries")
    groups = queries.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    needed = _needed_by(pivots, groups, _floors(pivots, cells, groups, k))
    copied = staged(rows.select("vec_id", "vector", needed("vector").alias("groups")), "needed")
    sizes = copied.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias("n")).toPandas()
    blocks, parts = _number_of_blocks(sizes), _number_of_blocks(groups)
    at = F.xxhash64("vec_id")
    data = (
        copied.select("vec_id", "vector", F.explode("groups").alias("group"))
        .withColumn("block", F.pmod(at, blocks))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    asked = (
        queries.drop("distance")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("part", F.pmod(at, parts))
    )
    return data, asked


def _number_of_blocks(groups: pd.DataFrame) -> Column:
    """Number of blocks for the ``n`` rows of each group, by its number."""
    blocks = [1] * (int(groups["group"].max()) + 1)
    for group, n in zip(groups["group"], groups["n"], strict=True):
        blocks[group] = -(-int(n) // BLOCK)
    return F.element_at(F.lit(blocks), F.col("group") + 1).cast("long")
