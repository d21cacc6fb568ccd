"""Monthly report figures kept current from the changed hours of each load.

The kept table has one row per province, month and index value with the number
of such readings and the sum and count of every pollutant.  All of these can be
added to and taken from, so a load changes them by the old and new values of
its hours and no month is counted again; the highest and lowest index are those
whose number is above zero.

A load writes what it will store into a staging folder first, then a note that
names the folder, and only then touches the tables.  Whoever comes after a lost
writer finishes its load from there, so no hour counts twice or not at all.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import nan_to_null, ntz_literal
from airshed.operators.upsert import (
    finish_replacement,
    landing_order,
    read_notes,
    replace_from_staged,
    to_fact_storage,
    touched_partitions,
    upsert_facts,
)
from airshed.plans import loads, reports
from airshed.plans.readings import READING_KEY
from airshed.schemas import AIR_POLLUTION, AQI, FACT_STORAGE, POLLUTANTS
from airshed.sources.tables import Warehouse, conform

FIGURES, CHANGES = "monthly_figures", "monthly_figures_changes"
PENDING = "_pending/monthly_figures"
VALUES = (AQI, *POLLUTANTS)
# Sums are kept as decimals, so that taking a value out leaves no rounding error behind.
VALUE, SUM = "decimal(28,12)", "decimal(38,12)"
FIGURE_KEY = ("province_id", "ym", AQI)
AMOUNTS = {
    "readings": "bigint",
    "unsummed": "bigint",
    **{f"sum_{p}": SUM for p in POLLUTANTS},
    **{f"n_{p}": "bigint" for p in POLLUTANTS},
}
FIGURES_SCHEMA = f"province_id bigint, {AQI} int, {', '.join(f'{c} {t}' for c, t in AMOUNTS.items())}, ym int"
CHANGES_SCHEMA = "province_id bigint, ym int, inserted_hours bigint, corrected_hours bigint"


def _signed(value: Column) -> Column:
    return F.when(F.col("sign") > 0, value).otherwise(-value)


def _amounts(hours: DataFrame) -> DataFrame:
    """What hours with ``sign`` 1 add to the figures and those with -1 take from them."""
    clean = {p: nan_to_null(p) for p in POLLUTANTS}
    exact = {p: c.try_cast(VALUE) for p, c in clean.items()}
    beyond = sum((F.when(clean[p].isNotNull() & exact[p].isNull(), F.col("sign")).otherwise(0) for p in POLLUTANTS), F.lit(0))
    return hours.groupBy(*FIGURE_KEY).agg(
        F.sum("sign").alias("readings"),
        F.sum(beyond).alias("unsummed"),
        *[F.coalesce(F.sum(_signed(exact[p])), F.lit(0)).cast(SUM).alias(f"sum_{p}") for p in POLLUTANTS],
        *[F.sum(F.when(clean[p].isNotNull(), F.col("sign")).otherwise(0)).alias(f"n_{p}") for p in POLLUTANTS],
    )


def count_figures(wh: Warehouse) -> None:
    """Count the kept figures from all stored readings: the start, and after writes by other means than these loads."""
    finish_load(wh)
    finish_replacement(wh.spark, wh.path(FIGURES))
    counted = _amounts(wh.read_partitioned(loads.FACTS).withColumn("sign", F.lit(1)))
    # Few rows a month are left, so one file is enough for each.
    counted.repartition("ym").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ym").parquet(
        wh.path(FIGURES)
    )
    wh.spark.createDataFrame([], CHANGES_SCHEMA).write.mode("overwrite").parquet(wh.path(CHANGES))


def _loaded_hours(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's readings that the load stores, each with the values stored ``before`` (null for a new hour)."""
    rest = [c for c in FACT_STORAGE.fieldNames() if c not in READING_KEY]
    both = stored.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
    merged = both.groupBy(*READING_KEY).agg(
        F.max_by(F.struct(*rest, "_new"), landing_order()).alias("now"),
        F.max(F.when(F.col("_new") == 0, F.struct(*VALUES))).alias("before"),
    )
    return merged.where("now._new = 1").select(*READING_KEY, *[f"now.{c}" for c in rest], "before")


def _changed(hours: DataFrame) -> DataFrame:
    now = F.struct(AQI, *[nan_to_null(p).alias(p) for p in POLLUTANTS])
    before = F.struct(f"before.{AQI}", *[nan_to_null(f"before.{p}").alias(p) for p in POLLUTANTS])
    return hours.where(F.col("before").isNull() | ~now.eqNullSafe(before))


def load_readings(wh: Warehouse, responses: DataFrame, load_time: _dt.datetime | None = None) -> None:
    """Merge landed payloads into the stored readings, as ``loads.upsert_readings`` does, and bring the figures up to date."""
    finish_load(wh)
    spark, staging = wh.spark, f"{wh.root}/_staging/figures-{uuid.uuid4().hex[:12]}"
    staged = loads.stage_landed_payloads(wh, responses).where("reason is null")
    batch = to_fact_storage(staged.withColumn("created_at", ntz_literal(load_time or loads.default_load_time(responses))))
    months = touched_partitions(batch)
    if not months:
        spark.createDataFrame([], CHANGES_SCHEMA).write.mode("overwrite").parquet(wh.path(CHANGES))
        return
    touched = F.col("ym").isin(months)
    _loaded_hours(wh.read_partitioned(loads.FACTS).where(touched), batch).write.parquet(f"{staging}/hours")
    changed = _changed(spark.read.parquet(f"{staging}/hours"))
    new = F.col("before").isNull()
    changed.groupBy("province_id", "ym").agg(
        F.count_if(new).alias("inserted_hours"), F.count_if(~new).alias("corrected_hours")
    ).write.parquet(f"{staging}/changes")
    added = changed.select("province_id", "ym", *VALUES, F.lit(1).alias("sign"))
    taken = changed.where(~new).select("province_id", "ym", "before.*", F.lit(-1).alias("sign"))
    both = _kept(wh).where(touched).unionByName(_amounts(added.unionByName(taken)))
    figures = both.groupBy(*FIGURE_KEY).agg(*[F.sum(c).cast(t).alias(c) for c, t in AMOUNTS.items()]).where("readings > 0")
    figures.repartition("ym").write.partitionBy("ym").parquet(f"{staging}/figures")
    spark.createDataFrame([(staging,)], "staging string").coalesce(1).write.mode("overwrite").parquet(wh.path(PENDING))
    finish_load(wh)


def finish_load(wh: Warehouse) -> None:
    """Store what a load has staged; also the one of a writer that was lost midway, each step of which may be done again."""
    spark = wh.spark
    for note in read_notes(spark, wh.path(PENDING), "staging string"):
        hours = spark.read.schema(FACT_STORAGE).parquet(f"{note.staging}/hours")
        upsert_facts(spark, wh.path(loads.FACTS), hours, f"{note.staging}/upsert", wh.fact_partitions)
        loads.refresh_published(wh, loads.FACTS)
        replace_from_staged(spark, f"{note.staging}/figures", wh.path(FIGURES), ("ym",))
        replace_from_staged(spark, f"{note.staging}/changes", wh.path(CHANGES))
        spark.createDataFrame([], "staging string").write.mode("overwrite").parquet(wh.path(PENDING))


def _kept(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(FIGURES_SCHEMA).parquet(wh.path(FIGURES))


def read_monthly_reports(wh: Warehouse) -> DataFrame:
    """The monthly rollup from the kept figures, with the hours that the latest load inserted and corrected.

    Measures count to 12 decimals.  Months holding a value of 10^16 or more,
    which no sensor gives, are counted from their readings.
    """
    rows, index = F.col("readings"), F.col(AQI)
    known = F.sum(F.when(index.isNotNull(), rows))
    months = _kept(wh).groupBy("province_id", "ym").agg(
        F.sum(rows).alias("readings"),
        F.sum("unsummed").alias("unsummed"),
        (F.sum(index * rows).cast("double") / known).alias(f"avg_{AQI}"),
        F.max(index).alias(f"highest_{AQI}"),
        F.min(index).alias(f"lowest_{AQI}"),
        *[c for p in POLLUTANTS for c in _total_and_mean(p)],
    )
    year, month = F.expr("ym div 100").cast("int").alias("year"), (F.col("ym") % 100).alias("month")
    figures = [c for c in months.columns if c not in ("province_id", "ym", "unsummed")]
    out = months.where("unsummed = 0").select("province_id", year, month, *figures)
    uncounted = months.where("unsummed > 0").select("province_id", "ym")
    recount = [r.ym for r in uncounted.select("ym").distinct().collect()]
    if recount:
        facts = wh.read_partitioned(loads.FACTS).where(F.col("ym").isin(recount))
        facts = facts.join(uncounted, ["province_id", "ym"], "left_semi")
        out = out.unionByName(reports.monthly_province_rollup(conform(facts, AIR_POLLUTION)))
    changes = wh.spark.read.schema(CHANGES_SCHEMA).parquet(wh.path(CHANGES))
    changes = changes.select("province_id", year, month, "inserted_hours", "corrected_hours")
    return out.join(changes, ["province_id", "year", "month"], "left").fillna(0, ["inserted_hours", "corrected_hours"])


def _total_and_mean(pollutant: str) -> tuple[Column, Column]:
    total, n = F.sum(f"sum_{pollutant}").cast("double"), F.sum(f"n_{pollutant}")
    return F.when(n > 0, total).alias(f"total_{pollutant}"), F.when(n > 0, total / n).alias(f"avg_{pollutant}")


def _summed_exactly(statement: str) -> str:
    """The statement with sums and means of pollutants over decimals, which don't depend on the order of the readings."""
    for p in POLLUTANTS:
        exact = f"try_cast({p} as {VALUE})"
        total = f"(case when count({exact}) = count({p}) then cast(sum({exact}) as double) else sum({p}) end)"
        statement = statement.replace(f"avg({p})", f"sum({p}) / nullif(count({p}), 0)").replace(f"sum({p})", total)
    return statement


# Statement stating the figures after the load (DuckDB dialect).
REFRESH_MONTHLY_REPORTS_SQL = f"""
with loaded as ({loads.UPSERT_READINGS_SQL}),
pairs as (
  select n.province_id, year(n.date_time) as year, month(n.date_time) as month, o.province_id is null as is_new,
         {" or ".join(f"(case when isnan(n.{p}) then null else n.{p} end) is distinct from (case when isnan(o.{p}) then null else o.{p} end)"
                      for p in POLLUTANTS)} or n.{AQI} is distinct from o.{AQI} as differs
  from loaded n left join air_pollution o on o.province_id = n.province_id and o.date_time = n.date_time
),
changes as (
  select province_id, year, month, count(*) filter (is_new) as inserted_hours,
         count(*) filter (not is_new and differs) as corrected_hours
  from pairs group by all
)
select r.*, c.inserted_hours, c.corrected_hours
from ({_summed_exactly(reports.MONTHLY_PROVINCE_ROLLUP_SQL.replace("air_pollution", "loaded"))}) r
join changes c using (province_id, year, month)
"""
