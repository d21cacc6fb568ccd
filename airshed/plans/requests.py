"""API request planning: which points and time windows to fetch."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import ntz_literal, ntz_to_epoch

# Provinces fetched by default and the default date range of a run.
DEFAULT_PROVINCE_IDS = (1, 2, 3, 4, 5)
DEFAULT_START = _dt.date(2023, 1, 1)
DEFAULT_END = _dt.date(2024, 6, 3)
HISTORY, CURRENT = "history", "current"


def _midnight_epoch(d: _dt.date, zone: str) -> F.Column:
    """Epoch seconds of local midnight of ``d`` in ``zone``."""
    return ntz_to_epoch(ntz_literal(_dt.datetime(d.year, d.month, d.day)), zone)


def request_windows(
    province: DataFrame,
    province_ids: Sequence[int] = DEFAULT_PROVINCE_IDS,
    start_date: _dt.date = DEFAULT_START,
    end_date: _dt.date = DEFAULT_END,
    today: _dt.date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """One ``history`` request per configured province with its point and epoch bounds.

    Dates mean local midnight in ``zone``.  When the range ends today each
    province also gets a ``current`` request.  A range ending in the future or
    starting after its end is refused.
    """
    today = today or _dt.date.today()
    if end_date > today:
        raise ValueError(f"end date {end_date} is after today ({today})")
    if start_date > end_date:
        raise ValueError(f"start date {start_date} is after end date {end_date}")
    points = province.filter(F.col("province_id").isin(list(province_ids))).select("province_id", "lat", "long")
    history = points.select(
        "province_id", "lat", "long", F.lit(HISTORY).alias("endpoint"),
        _midnight_epoch(start_date, zone).alias("start_epoch"),
        _midnight_epoch(end_date, zone).alias("end_epoch"),
    )
    if end_date != today:
        return history
    current = points.select(
        "province_id", "lat", "long", F.lit(CURRENT).alias("endpoint"),
        F.lit(None).cast("bigint").alias("start_epoch"), F.lit(None).cast("bigint").alias("end_epoch"),
    )
    return history.unionByName(current)


def refetch_plan(
    air_pollution: DataFrame,
    province: DataFrame,
    province_ids: Sequence[int] = DEFAULT_PROVINCE_IDS,
    start_date: _dt.date = DEFAULT_START,
    end_date: _dt.date = DEFAULT_END,
    min_hours: int = 20,
) -> DataFrame:
    """Day windows of configured provinces with fewer than ``min_hours`` stored hours.

    Days are generated per province with ``sequence`` (no join against a
    calendar), and stored hours are counted per (province, day) with the
    readings filtered to the configured provinces and span first.
    """
    ids = list(province_ids)
    s = ntz_literal(_dt.datetime(start_date.year, start_date.month, start_date.day))
    e = ntz_literal(_dt.datetime(end_date.year, end_date.month, end_date.day))
    stored = (
        air_pollution.filter(F.col("province_id").isin(ids) & (F.col("date_time") >= s) & (F.col("date_time") < e))
        # Truncating would go through the session's zone, where a day may lack an hour.
        .select("province_id", F.col("date_time").cast("date").cast("timestamp_ntz").alias("day"), F.hour("date_time").alias("h"))
        .groupBy("province_id", "day")
        .agg(F.count_distinct("h").alias("stored_hours"))
    )
    days = province.filter(F.col("province_id").isin(ids)).select(
        "province_id", "lat", "long",
        F.explode(F.sequence(s, F.timestamp_add("DAY", F.lit(-1), e), F.expr("INTERVAL 1 DAY"))).alias("day"),
    )
    j = days.join(stored, ["province_id", "day"], "left").withColumn(
        "stored_hours", F.coalesce("stored_hours", F.lit(0)).cast("bigint")
    )
    start_epoch = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("day"))
    return j.filter(F.col("stored_hours") < min_hours).select(
        "province_id", "lat", "long", start_epoch.alias("start_epoch"),
        (start_epoch + 86400).alias("end_epoch"), "stored_hours",
    )


# Statements stating the default request plans (DuckDB dialect).
REQUEST_WINDOWS_SQL = """
select province_id, lat, long, 'history' as endpoint,
       cast(1672531200 as bigint) as start_epoch, cast(1717372800 as bigint) as end_epoch
from province where province_id in (1, 2, 3, 4, 5)
"""

REFETCH_PLAN_SQL = """
with d as (
  select p.province_id, p.lat, p.long, unnest(generate_series(timestamp '2023-01-01', timestamp '2024-06-02', interval 1 day)) as day
  from province p where p.province_id in (1, 2, 3, 4, 5)
), s as (
  select province_id, date_trunc('day', date_time) as day, count(distinct date_trunc('hour', date_time)) as n
  from air_pollution
  where province_id in (1, 2, 3, 4, 5) and date_time >= timestamp '2023-01-01' and date_time < timestamp '2024-06-03'
  group by 1, 2
)
select d.province_id, d.lat, d.long, cast(epoch(d.day) as bigint) as start_epoch,
       cast(epoch(d.day) as bigint) + 86400 as end_epoch, coalesce(s.n, 0) as stored_hours
from d left join s on s.province_id = d.province_id and s.day = d.day
where coalesce(s.n, 0) < 20
"""
