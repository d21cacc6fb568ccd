"""Loading the warehouse: creating, seeding, upserting and publishing tables.

Each job takes a :class:`~airshed.sources.tables.Warehouse` and the landed
inputs as DataFrames.  Intermediate results are written to a staging folder
inside the warehouse, so every step restarts from files rather than from a
long lineage, and a lost executor only costs the tasks of the current step.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import ntz_literal
from airshed.operators.upsert import (
    FACT_STORAGE,
    KeyViolation,
    append_facts,
    finish_replacement,
    partition_key,
    replace_from_staged,
    replace_table,
    upsert_dimension,
    upsert_facts,
    write_partitioned_facts,
)
from airshed.plans import dimensions, readings, reports
from airshed.plans.reports import REPORT_VIEWS
from airshed.schemas import DAILY, DECLARED, POLLUTANTS, POPULATION, POPULATION_KEY, PROVINCE
from airshed.sources.tables import Warehouse, conform

FACTS = "air_pollution"
QUARANTINE = "payload_quarantine"
UNMATCHED_POPULATION = "population_unmatched"


def _staging(wh: Warehouse, step: str) -> str:
    return f"{wh.root}/_staging/{step}-{uuid.uuid4().hex[:12]}"


def default_load_time(responses: DataFrame) -> _dt.datetime:
    """Load time of a run over landed payloads: the latest landing time, in whole seconds.

    Tying the default to the input makes reruns over the same landings agree.
    """
    latest = responses.select(F.max("fetched_at").alias("t")).first().t
    return (latest or _dt.datetime(1970, 1, 1)).replace(microsecond=0)


def create_missing_tables(wh: Warehouse) -> list[str]:
    """Create each declared table that does not exist, empty, with its declared schema."""
    created = []
    for name, (schema, _key) in DECLARED.items():
        finish_replacement(wh.spark, wh.path(name))
        if wh.exists(name):
            continue
        empty = wh.spark.createDataFrame([], schema)
        if name == FACTS:
            write_partitioned_facts(empty, wh.path(name), partitions=wh.fact_partitions)
        else:
            empty.write.mode("overwrite").parquet(wh.path(name))
        created.append(name)
    return created


def import_tables(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Store given tables in the warehouse layout (readings partitioned by month)."""
    for name, df in tables.items():
        if name == FACTS:
            write_partitioned_facts(df, wh.path(name), partitions=wh.fact_partitions)
        else:
            finish_replacement(wh.spark, wh.path(name))
            schema = DECLARED[name][0]
            conform(df, schema).write.mode("overwrite").parquet(wh.path(name))
        refresh_published(wh, name)


def partition_facts_by_month(wh: Warehouse, air_pollution: DataFrame) -> DataFrame:
    """Write the readings partitioned by month ``ym`` (and day, in a daily layout); returns rows per month."""
    write_partitioned_facts(air_pollution, wh.path(FACTS), partitions=wh.fact_partitions)
    refresh_published(wh, FACTS)
    return wh.read_partitioned(FACTS).groupBy("ym").agg(F.count(F.lit(1)).alias("row_count"))


def stage_landed_payloads(wh: Warehouse, responses: DataFrame, load_id: str | None = None) -> DataFrame:
    """Parse landed payloads once into a staging folder and store rejects in the quarantine.

    A load repeated under the same ``load_id`` replaces its rejects; without
    one, every call is a load of its own.
    """
    path = _staging(wh, "payloads")
    readings.stage_payloads(responses).write.mode("overwrite").parquet(path)
    staged = wh.spark.read.parquet(path)
    write_quarantine(wh, readings.quarantine_from_staged(staged), load_id)
    return staged


def write_quarantine(wh: Warehouse, rejects: DataFrame, load_id: str | None = None) -> None:
    """Store one load's rejected payloads (``response_id``, ..., ``reason``) in the quarantine.

    The quarantine is partitioned by ``load_id`` and a load replaces only its
    own partition, so rerunning a load does not add copies.
    """
    load_id = load_id or uuid.uuid4().hex[:12]
    (
        rejects.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(wh.path(QUARANTINE))
    )


def upsert_readings(
    wh: Warehouse,
    responses: DataFrame,
    load_time: _dt.datetime | None = None,
    between: tuple[_dt.date | None, _dt.date | None] = (None, None),
) -> list[int]:
    """Merge landed payloads into the readings: new hours inserted, stored hours replaced.

    Per hour the last reading in landing order wins, carrying every non-key
    column (nulls included) and ``created_at`` = the load time.  Only months
    the batch touches are rewritten.  ``between`` limits the readings to those
    from its first day through its last, where given.  Returns the months touched.
    """
    staged = stage_landed_payloads(wh, responses)
    load_time = load_time or default_load_time(responses)
    batch = staged.filter(F.col("reason").isNull()).withColumn("created_at", ntz_literal(load_time))
    first, last = between
    if first is not None:
        batch = batch.filter(F.col("date_time").cast("date") >= F.lit(first))
    if last is not None:
        batch = batch.filter(F.col("date_time").cast("date") <= F.lit(last))
    months = upsert_facts(wh.spark, wh.path(FACTS), batch, _staging(wh, "upsert"), wh.fact_partitions)
    refresh_published(wh, FACTS)
    return months


def append_readings(wh: Warehouse, responses: DataFrame, load_time: _dt.datetime | None = None) -> None:
    """Append normalized readings only when no key would repeat; otherwise raise and write nothing."""
    load_time = load_time or default_load_time(responses)
    staged = stage_landed_payloads(wh, responses)
    batch = readings.staged_readings(staged).withColumn("created_at", ntz_literal(load_time))
    append_facts(wh.spark, wh.path(FACTS), batch, wh.fact_partitions)
    refresh_published(wh, FACTS)


def repair_nan_measures(wh: Warehouse) -> list[int]:
    """Rewrite stored readings with NaN pollutants as null; only partitions holding a NaN are rewritten.

    Returns the months touched.
    """
    spark = wh.spark
    finish_replacement(spark, wh.path(FACTS))
    stored = wh.read_partitioned(FACTS)
    any_nan = None
    for p in POLLUTANTS:
        c = F.isnan(F.col(p))
        any_nan = c if any_nan is None else any_nan | c
    key = partition_key(wh.fact_partitions)
    parts = sorted(r.part for r in stored.filter(any_nan).select(key.alias("part")).distinct().collect())
    if not parts:
        return []
    touched = stored.filter(key.isin(parts))
    fixed = touched.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in POLLUTANTS else F.col(c) for c in touched.columns])
    path = _staging(wh, "repair")
    conform(fixed, FACT_STORAGE).write.mode("overwrite").partitionBy(*wh.fact_partitions).parquet(path)
    replace_from_staged(spark, path, wh.path(FACTS), wh.fact_partitions)
    refresh_published(wh, FACTS)
    return sorted({p // 100 for p in parts}) if wh.fact_partitions == DAILY else parts


def population_batch(census: DataFrame, province: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Population rows from the census sheet, split into loadable rows and rows without an id."""
    built = dimensions.population_table(census, province, keep_row_no=True)
    return built.filter(F.col("province_id").isNotNull()), built.filter(F.col("province_id").isNull())


def upsert_population(wh: Warehouse, census: DataFrame) -> DataFrame:
    """Upsert census totals into the stored population; returns the batch rows without an id.

    Rows without an id are written to ``population_unmatched`` instead of
    being loaded.  For a key repeated in the batch the row of the largest
    ``row_no`` wins; a stored row is replaced even by a null count.
    """
    province = wh.read("province")
    good, unmatched = population_batch(census, province)
    unmatched.write.mode("overwrite").parquet(wh.path(UNMATCHED_POPULATION))
    upsert_dimension(
        wh.spark, wh.path("population"), good, POPULATION_KEY, POPULATION, _staging(wh, "population"), order=["row_no"]
    )
    refresh_published(wh, "population")
    return wh.spark.read.parquet(wh.path(UNMATCHED_POPULATION))


def seed_dimensions(wh: Warehouse, gazetteer: DataFrame, census: DataFrame) -> DataFrame:
    """Load province and population from raw files only when their stored tables are empty.

    An existing but empty table is seeded; existence alone is not enough.
    Returns one row per table with its row count and whether it was seeded.
    """
    spark = wh.spark
    create_missing_tables(wh)
    seeded = {}
    if wh.read("province").isEmpty():
        replace_table(spark, dimensions.province_dimension(gazetteer), wh.path("province"), PROVINCE, _staging(wh, "province"))
        refresh_published(wh, "province")
        seeded["province"] = True
    else:
        seeded["province"] = False
    if wh.read("population").isEmpty():
        good, unmatched = population_batch(census, wh.read("province"))
        unmatched.write.mode("overwrite").parquet(wh.path(UNMATCHED_POPULATION))
        replace_table(spark, good, wh.path("population"), POPULATION, _staging(wh, "population"))
        refresh_published(wh, "population")
        seeded["population"] = True
    else:
        seeded["population"] = False
    rows = [
        wh.read(name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.lit(flag).alias("seeded"))
        for name, flag in seeded.items()
    ]
    return rows[0].unionByName(rows[1])


def overwrite_dimension(wh: Warehouse, gazetteer: DataFrame) -> DataFrame:
    """Drop and recreate the province table from a fresh gazetteer build."""
    replace_table(wh.spark, dimensions.province_dimension(gazetteer), wh.path("province"), PROVINCE, _staging(wh, "province"))
    refresh_published(wh, "province")
    return wh.read("province")


ROLLUP = "monthly_province_rollup"


def refresh_rollup(wh: Warehouse, months: list[int] | None = None) -> None:
    """Recompute the shared monthly rollup for ``months`` (all when None) from the stored readings.

    The rollup is partitioned by month and only the given months are
    replaced, so a refresh after a load costs the months the load touched.
    """
    facts = wh.read_partitioned(FACTS)
    if months is not None:
        if not months:
            return
        facts = facts.filter(F.col("ym").isin(list(months)))
    rollup = reports.monthly_province_rollup(conform(facts, DECLARED[FACTS][0])).withColumn(
        "ym", (F.col("year") * 100 + F.col("month")).cast("int")
    )
    (
        rollup.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ym")
        .parquet(wh.path(ROLLUP))
    )


def read_rollup(wh: Warehouse) -> DataFrame:
    return wh.spark.read.parquet(wh.path(ROLLUP)).drop("ym")


def register_tables(wh: Warehouse) -> None:
    """Register the stored tables as catalog tables in the warehouse's database."""
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.root}/_catalog/{wh.database}.db'")
    for name in DECLARED:
        if wh.exists(name):
            # Declared columns, since a table without rows may have no file that tells them.
            parts = wh.fact_partitions if name == FACTS else ()
            schema = FACT_STORAGE if name == FACTS else DECLARED[name][0]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            layout = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
            wh.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{wh.database}`.`{name}` ({columns}) USING parquet {layout} "
                f"LOCATION '{wh.path(name)}'"
            )
            refresh_published(wh, name)


def refresh_published(wh: Warehouse, name: str) -> None:
    """Make the catalog table of a rewritten table, if there is one, list its present files and partitions.

    Every write to a stored table ends with this, so published views never read
    replaced files or miss a new month.
    """
    table = f"`{wh.database}`.`{name}`"
    if not wh.spark.catalog.tableExists(table):
        return
    if name == FACTS:
        wh.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    wh.spark.sql(f"REFRESH TABLE {table}")


def qualify_tables(sql: str, database: str, tables=("air_pollution", "province", "population")) -> str:
    """The statement with its stored tables named in ``database``, so session views cannot shadow them."""
    pattern = r"\b(" + "|".join(tables) + r")\b"
    return re.sub(pattern, lambda m: f"`{database}`.`{m.group(1)}`", sql)


def publish_views(spark: SparkSession, database: str, replace: bool = False) -> DataFrame:
    """Create the five report views in ``database``, leaving existing views alone.

    Returns one row per view with ``created`` true when this call made it.
    """
    made = []
    for name, sql in REPORT_VIEWS.items():
        if not replace and spark.catalog.tableExists(f"`{database}`.`{name}`"):
            made.append((name, False))
            continue
        verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        spark.sql(f"{verb} `{database}`.`{name}` AS {qualify_tables(sql, database)}")
        made.append((name, True))
    return spark.createDataFrame(made, "view_name string, created boolean")


__all__ = [
    "KeyViolation",
    "create_missing_tables",
    "import_tables",
    "partition_facts_by_month",
    "upsert_readings",
    "append_readings",
    "repair_nan_measures",
    "upsert_population",
    "seed_dimensions",
    "overwrite_dimension",
    "register_tables",
    "refresh_published",
    "publish_views",
    "default_load_time",
]


# Statements stating the load jobs' results over the given tables (DuckDB dialect).
UPSERT_READINGS_SQL = f"""
with n as (select * from ({readings.LANDED_READINGS_SQL}) x),
w as (
  select *, row_number() over (partition by province_id, date_time
                               order by fetched_at desc, response_id desc, pos desc) as rn
  from n
)
select a.* from air_pollution a
where not exists (select 1 from w where w.rn = 1 and w.province_id = a.province_id and w.date_time = a.date_time)
union all
select province_id, air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10, date_time,
       (select date_trunc('second', max(fetched_at)) from api_responses) as created_at
from w where rn = 1
"""

# The landed payloads repeat keys, so the checked append refuses them and the table is unchanged.
APPEND_READINGS_SQL = "select * from air_pollution"

REPAIR_NAN_MEASURES_SQL = """
select province_id, air_quality_index,
       case when isnan(co) then null else co end as co, case when isnan(no) then null else no end as no,
       case when isnan(no2) then null else no2 end as no2, case when isnan(o3) then null else o3 end as o3,
       case when isnan(so2) then null else so2 end as so2, case when isnan(pm2_5) then null else pm2_5 end as pm2_5,
       case when isnan(nh3) then null else nh3 end as nh3, case when isnan(pm10) then null else pm10 end as pm10,
       date_time, created_at
from air_pollution
"""

PARTITION_FACTS_BY_MONTH_SQL = """
select cast(extract(year from date_time) * 100 + extract(month from date_time) as int) as ym, count(*) as row_count
from air_pollution group by 1
"""

SEED_DIMENSIONS_SQL = """
select 'province' as table_name, count(*) as row_count, false as seeded from province
union all select 'population', count(*), false from population
"""

UPSERT_POPULATION_SQL = f"""
with b as (
  select p.province_id, k.year, k.num_population, k.row_no
  from ({dimensions.CENSUS_KEPT_SQL}) k join province p on p.province_name = k.clean_name
  where k.age_group = 'Total'
), w as (
  select *, row_number() over (partition by province_id, year order by row_no desc) as rn from b
)
select s.province_id, s.year, s.num_population from population s
where not exists (select 1 from w where w.province_id = s.province_id and w.year = s.year)
union all select province_id, year, num_population from w where rn = 1
"""

PUBLISH_VIEWS_SQL = """
select * from (values ('monthly_avg_pollutants_by_province', true), ('monthly_regulation_by_province', true),
  ('monthly_rank_pollutants_by_provinces', true), ('exposure_pollutants_by_population', true),
  ('air_quality_trend_next_month', true)) v(view_name, created)
"""
