"""Every landed version of each hourly reading, with the time it held.

A version is a run of equal values in landing order.  It holds from the landing
of its first reading until the next version's, so the readings as they stood at
any past time are those versions that held then.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import ntz_literal, ym_of
from airshed.operators.ordering import last_by
from airshed.operators.upsert import finish_replacement, replace_from_staged
from airshed.plans.readings import LANDED_READINGS_SQL, READING_KEY, stage_payloads
from airshed.schemas import AQI, POLLUTANTS
from airshed.sources.tables import Warehouse

HISTORY = "readings_history"
VALUES = (AQI, *POLLUTANTS)
HISTORY_STORAGE = (
    f"province_id bigint, date_time timestamp_ntz, {AQI} int, {', '.join(f'{p} double' for p in POLLUTANTS)}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, ym int"
)


def _versions(landed: DataFrame) -> DataFrame:
    """Runs of equal values among readings with one ``valid_from`` each."""
    in_order = Window.partitionBy(*READING_KEY).orderBy("valid_from")
    value = F.struct(*VALUES)
    rows = landed.withColumns({"before": F.lag(value).over(in_order), "place": F.row_number().over(in_order)})
    starts = rows.where((F.col("place") == 1) | ~value.eqNullSafe(F.col("before")))
    return starts.select(*READING_KEY, *VALUES, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def readings_history(responses: DataFrame) -> DataFrame:
    """All versions of each province's hours in landed payloads.

    Of several readings that landed at the same time only the last in landing
    order counts, which also makes payloads landed twice count once.
    """
    landed = stage_payloads(responses).where("reason is null").withColumnRenamed("fetched_at", "valid_from")
    landed = landed.select(*READING_KEY, *VALUES, "valid_from", "response_id", "pos")
    return _versions(last_by(landed, [*READING_KEY, "valid_from"], ["response_id", "pos"]))


def extend_history(wh: Warehouse, responses: DataFrame) -> None:
    """Add newly landed payloads to the stored history, rewriting only the months they touch.

    Payloads come in landing order, as the scheduled loads bring them; loading
    some again changes nothing.
    """
    path, spark = wh.path(HISTORY), wh.spark
    staging = f"{wh.root}/_staging/history-{uuid.uuid4().hex[:12]}"
    finish_replacement(spark, path)
    if not wh.exists(HISTORY):
        spark.createDataFrame([], HISTORY_STORAGE).write.partitionBy("ym").parquet(path)
    new = readings_history(responses).withColumn("ym", ym_of())
    new.write.parquet(f"{staging}/new")
    new = spark.read.schema(HISTORY_STORAGE).parquet(f"{staging}/new")
    months = [r.ym for r in new.select("ym").distinct().collect()]
    if not months:
        return
    stored = read_history(wh, with_month=True).where(F.col("ym").isin(months))
    both = stored.withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
    landed = last_by(both.drop("valid_to", "ym"), [*READING_KEY, "valid_from"], ["new"]).drop("new")
    merged = _versions(landed).withColumn("ym", ym_of())
    merged.repartitionByRange("ym", *READING_KEY).write.partitionBy("ym").parquet(f"{staging}/merged")
    replace_from_staged(spark, f"{staging}/merged", path, ("ym",))


def read_history(wh: Warehouse, with_month: bool = False) -> DataFrame:
    stored = wh.spark.read.schema(HISTORY_STORAGE).parquet(wh.path(HISTORY))
    return stored if with_month else stored.drop("ym")


def readings_as_of(history: DataFrame, time: _dt.datetime) -> DataFrame:
    """The readings as they stood at ``time``: one row per hour landed by then, with its last landed values."""
    at = ntz_literal(time)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).drop("valid_from", "valid_to")


# Statement stating all versions over the landed payloads (DuckDB dialect).
READINGS_HISTORY_SQL = f"""
with n as (
  select *, row_number() over (partition by province_id, date_time, fetched_at order by response_id desc, pos desc) as rn
  from ({LANDED_READINGS_SQL}) x
), v as (
  select *, row(air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10) as value from n where rn = 1
), s as (
  select *, row_number() over w as place, lag(value) over w as before from v
  window w as (partition by province_id, date_time order by fetched_at)
)
select province_id, date_time, air_quality_index, co, no, no2, o3, so2, pm2_5, nh3, pm10, fetched_at as valid_from,
       lead(fetched_at) over (partition by province_id, date_time order by fetched_at) as valid_to
from s where place = 1 or value is distinct from before
"""
