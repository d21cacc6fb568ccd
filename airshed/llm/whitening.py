"""Whitening of vectors: centred, turned onto their principal components and scaled to unit variance.

The centred vectors lie in distributed blocks.  The blocks' transpose times the
blocks gives the scatter matrix, whose size is that of one vector squared; its
eigenvectors are found locally, and a second block product projects all rows.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import free_name, staged

BLOCK_ROWS = 1024
# Blocks that one task multiplies for the scatter matrix.
BLOCKS_A_TASK = 16
# Rows projected by one block product.  Its result has only about the square
# root of its input's partitions, so larger tables take several products.
SLAB_ROWS = 1 << 22


def usable(vector: str) -> Column:
    """Whether a vector is present, not empty and holds finite numbers only."""
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(entry) > 0) & finite, F.lit(False))


def _numbered(rows: DataFrame, into: str) -> DataFrame:
    """The rows, written once, with numbers from 0 without gaps."""
    place, part, before = free_name(rows, "place"), free_name(rows, "part"), free_name(rows, "before")
    rows = staged(rows.withColumn(place, F.monotonically_increasing_id()), "vectors")
    rows = rows.withColumn(part, F.shiftright(place, 33))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part).count().select(part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    # One row for each partition that was written.
    rows = rows.join(F.broadcast(starts), part)
    return rows.withColumn(into, F.col(before) + F.col(place).bitwiseAND((1 << 33) - 1)).drop(place, part, before)


def _blocks(vectors: DataFrame, mean: list[float], rows: int) -> BlockMatrix:
    """The ``row, x`` vectors less their mean as blocks; rows that are absent are zero."""
    centred = F.zip_with("x", F.lit(mean), lambda a, b: a - b)
    indexed = MLUtils.convertVectorColumnsFromML(vectors.select("row", array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(indexed, rows, len(mean)).toBlockMatrix(BLOCK_ROWS, max(len(mean), 1))
    # A product reads its blocks several times; lost ones are made again.
    return blocks.persist(StorageLevel.DISK_ONLY)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """Transpose of the blocks times the blocks."""
    # The middle dimension is split, so that no task multiplies all blocks; only the JVM's method can.
    splits = max(1, blocks.numRowBlocks // BLOCKS_A_TASK)
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _pair(row: IndexedRow) -> tuple[int, list[float]]:
    return row.index, row.vector.toArray().tolist()


def _projected(vectors: DataFrame, mean: list[float], matrix: np.ndarray, rows: int) -> DataFrame:
    """``row, whitened`` for all ``row, x`` vectors."""
    spark = vectors.sparkSession
    local = DenseMatrix(*matrix.shape, matrix.ravel(order="F").tolist())
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *matrix.shape)
    slabs = []
    for start in range(0, rows, SLAB_ROWS):
        slab = vectors.where(F.col("row").between(start, start + SLAB_ROWS - 1)).select((F.col("row") - start).alias("row"), "x")
        product = _blocks(slab, mean, min(SLAB_ROWS, rows - start)).multiply(right)
        found = spark.createDataFrame(product.toIndexedRowMatrix().rows.map(_pair), "row long, whitened array<double>")
        slabs.append(found.select((F.col("row") + start).alias("row"), "whitened"))
    return functools.reduce(DataFrame.union, slabs)


def whiten(rows: DataFrame, vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Add each vector's coordinates on the strongest principal components, scaled to unit variance.

    The covariance is that of the distinct vectors, each counted once, with
    their number as divisor.  Added are ``whitened`` (an array, strongest
    component first), ``explained`` (each component's share of the variance),
    ``fitted`` and ``sums`` (number of the distinct vectors, and their sum) and
    ``identity_error``, by how much the covariance of the whitened distinct
    vectors differs from the identity at most.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are
    left out, and so are vectors of another length than most have (of equally
    frequent lengths the longest counts).  Repeated rows all stay.  Components
    without variance are left out, so equal vectors give empty arrays, and an
    empty table an empty one.  Columns named like the added ones are replaced.
    """
    rows = rows.drop("whitened", "explained", "fitted", "sums", "identity_error").where(usable(vector_col))
    number = free_name(rows, "row")
    rows = _numbered(rows, number)
    widths = rows.groupBy(F.size(vector_col).alias("width")).count()
    width = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    rows = rows.where(F.size(vector_col) == width)
    vectors = rows.select(F.col(number).alias("row"), F.col(vector_col).alias("x"))
    # Of equal vectors the first stands for all.
    distinct = staged(vectors.groupBy("x").agg(F.min("row").alias("row")), "distinct_vectors")
    n = distinct.count()
    totals = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total"))
    sums = [r["total"] for r in totals.orderBy("place").collect()]
    mean = [float(s) / n for s in sums]
    last = vectors.agg(F.max("row")).first()[0]
    size = 0 if last is None else last + 1

    values, directions = np.zeros(0), np.zeros((width, 0))
    if n > 1:
        covariance = _scatter(_blocks(distinct, mean, size)) / n
        values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
        total = values.sum()
        strongest = [i for i in np.argsort(-values)[:components] if values[i] > total * width * np.finfo(float).eps]
        values, directions = values[strongest], directions[:, strongest]
    if not values.size:
        empty = F.array().cast("array<double>")
        added = {"whitened": empty, "explained": empty, "fitted": F.lit(n), "sums": _whole(sums), "identity_error": F.lit(0.0)}
        return rows.drop(number).withColumns(added)

    found = staged(_projected(vectors, mean, directions / np.sqrt(values), size), "whitened")
    held = found.join(distinct.select("row"), "row")
    k = range(values.size)
    w = [F.get("whitened", F.lit(i)) for i in k]
    moments = held.agg(*[F.avg(w[i] * w[j]) for i in k for j in k], *[F.avg(w[i]) for i in k]).first()
    second, first = np.reshape(moments[: len(k) ** 2], (len(k), len(k))), np.array(moments[len(k) ** 2 :])
    error = float(np.abs(second - np.outer(first, first) - np.eye(len(k))).max())
    found = found.withColumnRenamed("row", number)
    return rows.join(found, number).drop(number).withColumns(
        {
            "explained": F.lit((values / total).tolist()),
            "fitted": F.lit(n),
            "sums": _whole(sums),
            "identity_error": F.lit(error),
        }
    )


def _whole(sums: list) -> Column:
    """The sums as an array of their own type."""
    kind = "double" if any(isinstance(s, float) for s in sums) else "long"
    return F.array(*map(F.lit, sums)).cast(f"array<{kind}>")
