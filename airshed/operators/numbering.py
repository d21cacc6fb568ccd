"""Numbering rows 1..N by a unique order column without moving them into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_by(df: DataFrame, order: str, out: str, buckets: int | None = None) -> DataFrame:
    """Adds ``out`` = 1-based position of each row in ascending ``order`` (a unique, non-null column).

    Rows are grouped into ``buckets`` contiguous ranges of ``order``; each
    range is numbered by its own window partition, and a running total over
    the per-range counts (one row per range) gives each range's offset.
    Ranges come from the column's minimum and maximum, not from sampling, so
    a recomputed task numbers its rows the same way.
    """
    spark = df.sparkSession
    buckets = buckets or max(1, spark.sparkContext.defaultParallelism)
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds.lo is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    width = max(1, (int(bounds.hi) - int(bounds.lo)) // buckets + 1)
    tagged = df.withColumn("_bucket", F.floor((F.col(order) - F.lit(int(bounds.lo))) / F.lit(width)))
    local = tagged.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    return local.join(offsets, "_bucket").withColumn(out, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop(
        "_bucket", "_pos", "_offset"
    )
