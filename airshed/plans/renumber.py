"""Carrying the stored tables over to the province ids of a rebuilt gazetteer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.columns import strip_ws
from airshed.operators.ordering import first_by, last_by
from airshed.operators.upsert import finish_replacement, replace_together
from airshed.plans import dimensions
from airshed.plans.loads import FACTS, refresh_published
from airshed.schemas import FACT_STORAGE, POPULATION, PROVINCE
from airshed.sources.tables import Warehouse, conform

SET_ASIDE = {FACTS: "air_pollution_set_aside", "population": "population_set_aside"}


def renumber_provinces(wh: Warehouse, gazetteer: DataFrame) -> None:
    """Replace the province table by a fresh build and give stored readings and population its ids.

    A stored province goes over to the fresh one with its name, outer white
    space aside.  Rows whose id has no province row, no name or no fresh
    province go to ``air_pollution_set_aside`` and ``population_set_aside``,
    with their old ids, beside what earlier runs put there.  Where several old
    provinces become one, the reading loaded last counts for an hour, of equally
    late ones that of the smallest old id; for a year's population the smallest
    old id counts.

    All tables are written before the first is replaced, and they are replaced
    together: a run that fails leaves them all old, or the next writer makes
    them all new.  A second run changes nothing.
    """
    spark, staging = wh.spark, f"{wh.root}/_staging/renumber-{uuid.uuid4().hex[:12]}"
    finish_replacement(spark, wh.path("province"))
    staged = {}

    def stage(name: str, rows: DataFrame, schema: T.StructType, partitions: tuple[str, ...] = ()) -> None:
        conform(rows, schema).write.partitionBy(*partitions).parquet(f"{staging}/{name}")
        staged[wh.path(name)] = (f"{staging}/{name}", schema, partitions)

    stage("province", dimensions.province_dimension(gazetteer), PROVINCE)
    fresh = spark.read.schema(PROVINCE).parquet(f"{staging}/province").select("province_name", F.col("province_id").alias("new_id"))
    names = wh.read("province").select(F.col("province_id").alias("old_id"), strip_ws("province_name").alias("province_name"))
    names.join(fresh, "province_name").select("old_id", "new_id").write.parquet(f"{staging}/_ids")
    ids = spark.read.schema("old_id bigint, new_id bigint").parquet(f"{staging}/_ids")

    tables = {FACTS: (wh.read_partitioned(FACTS), FACT_STORAGE, wh.fact_partitions), "population": (wh.read("population"), POPULATION, ())}
    for name, (stored, schema, partitions) in tables.items():
        rows = stored.withColumnRenamed("province_id", "old_id").join(ids, "old_id", "left")
        found = rows.where("new_id is not null").withColumnRenamed("new_id", "province_id")
        if name == FACTS:
            found = found.withColumn("first_id", -F.col("old_id"))
            found = last_by(found, ["province_id", "date_time"], ["created_at", "first_id"]).repartitionByRange(*partitions, "province_id", "date_time")
        else:
            found = first_by(found, ["province_id", "year"], ["old_id"])
        stage(name, found, schema, partitions)
        lost = rows.where("new_id is null").withColumnRenamed("old_id", "province_id")
        if wh.exists(SET_ASIDE[name]):
            lost = conform(lost, schema).unionByName(spark.read.schema(schema).parquet(wh.path(SET_ASIDE[name])))
        stage(SET_ASIDE[name], lost, schema)

    replace_together(spark, staged)
    for name in ("province", *tables):
        refresh_published(wh, name)


# Statement stating the renumbered readings (DuckDB dialect).
RENUMBER_PROVINCES_SQL = f"""
with f as ({dimensions.PROVINCE_DIMENSION_SQL}),
m as (
  select p.province_id as old_id, f.province_id
  from province p join f on f.province_name = regexp_replace(p.province_name, '^\\s+|\\s+$', '', 'g')
), r as (
  select m.province_id, a.* exclude (province_id),
         row_number() over (partition by m.province_id, a.date_time order by a.created_at desc, m.old_id) as rn
  from air_pollution a join m on m.old_id = a.province_id
)
select * exclude (rn) from r where rn = 1
"""
