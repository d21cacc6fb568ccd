"""Percentiles of every pollutant for any range of days, from kept daily summaries.

A summary holds, per province and day, the number of values of each pollutant
and a quantile sketch of them.  Sketches merge without growing beyond a fixed
size, so a period of any length is answered from one small row per province and
day, never from the readings.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import nan_to_null
from airshed.plans.loads import FACTS
from airshed.schemas import POLLUTANTS
from airshed.sources.tables import Warehouse

SUMMARIES = "daily_percentiles"
# Values that a sketch keeps as they are; beyond, ranks are off by about 0.2% of all values.
SKETCH_SIZE = 2048
SUMMARY_SCHEMA = (
    f"province_id bigint, {', '.join(f'n_{p} bigint, sketch_{p} binary' for p in POLLUTANTS)}, day date"
)


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Count and sketch of each pollutant's values (nulls and NaN left out) per province and day."""
    clean = readings.select("province_id", F.to_date("date_time").alias("day"), *[nan_to_null(p).alias(p) for p in POLLUTANTS])
    return clean.groupBy("province_id", "day").agg(
        *[c for p in POLLUTANTS
          for c in (F.count(p).alias(f"n_{p}"), F.kll_sketch_agg_double(p, SKETCH_SIZE).alias(f"sketch_{p}"))]
    )


def summarize_days(wh: Warehouse, days: Iterable[_dt.date] | None = None) -> None:
    """Write the summaries of the stored readings, or replace those of ``days`` whose readings changed."""
    facts, mode = wh.read_partitioned(FACTS), "static"
    if days is not None:
        days, mode = sorted(set(days)), "dynamic"
        facts = facts.where(
            F.col("ym").isin(sorted({d.year * 100 + d.month for d in days})) & F.to_date("date_time").isin(days)
        )
    (
        daily_summaries(facts).repartition("day").write.mode("overwrite")
        .option("partitionOverwriteMode", mode).partitionBy("day").parquet(wh.path(SUMMARIES))
    )


def read_summaries(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(SUMMARY_SCHEMA).parquet(wh.path(SUMMARIES))


def pollutant_percentiles_by_period(summaries: DataFrame, periods: Iterable[tuple[str, _dt.date, _dt.date]]) -> DataFrame:
    """Count, p50, p95 and p99 per period, province and pollutant.

    ``periods`` are names with a first and a last day, both included; they may
    overlap.  A percentile is one of the values.  Pollutants without a value in
    a period give no row.
    """
    within = {name: F.col("day").between(F.lit(first), F.lit(last)) for name, first, last in periods}
    if not within:
        raise ValueError("name at least one period")
    names = F.array_compact(F.array(*[F.when(inside, F.lit(name)) for name, inside in within.items()]))
    merged = (
        summaries.where(reduce(or_, within.values()))
        .withColumn("period", F.explode(names))
        .groupBy("period", "province_id")
        .agg(*[c for p in POLLUTANTS
               for c in (F.sum(f"n_{p}").alias(f"n_{p}"), F.kll_merge_agg_double(f"sketch_{p}", SKETCH_SIZE).alias(f"sketch_{p}"))])
    )
    each = F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(f"n_{p}").alias("n"), F.col(f"sketch_{p}").alias("sketch")) for p in POLLUTANTS
    ])
    rows = merged.select("period", "province_id", F.inline(each)).where("n > 0")
    return rows.select(
        "period", "province_id", "pollutant", "n",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))],
    )
