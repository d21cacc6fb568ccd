"""Monitoring and reading-quality jobs over the stored tables.

Windows here never partition by province alone: one province may hold a large
share of all readings.  Per-reading windows partition by province *and* a time
bucket, bringing in only the neighbouring bucket's rows they need.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import month_of, nan_to_null, ntz_literal, ym_of, year_of
from airshed.operators.combine import union_batches
from airshed.schemas import AQI, POLLUTANTS

# Configured reporting span of the pipeline: hours from SPAN_START up to, not including, SPAN_END.
SPAN_START = _dt.datetime(2023, 1, 1)
SPAN_END = _dt.datetime(2024, 6, 3)

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(c: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(c))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the named tables, repeated rows counted."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return union_batches(*parts)


def ingest_freshness(air_pollution: DataFrame, province: DataFrame) -> DataFrame:
    """Latest reading hour and load time per province, provinces without readings included."""
    per = air_pollution.groupBy("province_id").agg(
        F.max("date_time").alias("last_date_time"),
        F.max("created_at").alias("last_created_at"),
        F.count(F.lit(1)).alias("readings"),
    )
    names = province.select("province_id", "province_name")
    j = per.join(names, "province_id", "full_outer")
    return j.select(
        "province_id",
        "province_name",
        "last_date_time",
        "last_created_at",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
    )


def unknown_province_readings(air_pollution: DataFrame, province: DataFrame) -> DataFrame:
    """Stored readings whose province id has no province row, per province id."""
    per = air_pollution.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date_time").alias("first_date_time"),
        F.max("date_time").alias("last_date_time"),
    )
    return per.join(province.select("province_id"), "province_id", "left_anti")


def daily_avg_by_province(air_pollution: DataFrame) -> DataFrame:
    """Daily mean index and pollutants per province."""
    return air_pollution.groupBy("province_id", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(AQI).alias(f"avg_{AQI}"),
        *[F.avg(nan_to_null(p)).alias(f"avg_{p}") for p in POLLUTANTS],
    )


def aqi_level_hours(air_pollution: DataFrame) -> DataFrame:
    """Hours at each index level per province and month (levels that occur only)."""
    return (
        air_pollution.filter(F.col(AQI).isNotNull())
        .groupBy("province_id", year_of().alias("year"), month_of().alias("month"), AQI)
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def pm25_exceedance_hours(air_pollution: DataFrame, limit: float = 37.5) -> DataFrame:
    """Hours per province and month whose pm2_5 is strictly above ``limit``."""
    pm = nan_to_null("pm2_5")
    per = air_pollution.groupBy("province_id", year_of().alias("year"), month_of().alias("month")).agg(
        F.count(pm).alias("measured_hours"),
        F.count(F.when(pm > F.lit(limit), 1)).alias("exceed_hours"),
    )
    return per.withColumn(
        "exceed_share", F.when(F.col("measured_hours") > 0, F.col("exceed_hours") / F.col("measured_hours"))
    )


def rolling_24h_pm25(air_pollution: DataFrame) -> DataFrame:
    """Trailing 24-hour mean pm2_5 (window ``(t - 24h, t]``) at every stored reading.

    Each reading is placed in its own (province, month) window partition; those
    of a month's last day also go, as context only, to the next month's.  A
    province with many readings thus spreads over many tasks.
    """
    r = air_pollution.select(
        "province_id", "date_time", nan_to_null("pm2_5").alias("pm"), _micros("date_time").alias("t")
    ).withColumns({"ym": ym_of("date_time"), "next_ym": ym_of(F.col("date_time") + F.expr("INTERVAL 1 DAY"))})
    own = F.struct(F.col("ym").alias("ym"), F.lit(False).alias("context"))
    context = F.struct(F.col("next_ym").alias("ym"), F.lit(True).alias("context"))
    placed = r.select(
        "province_id",
        "date_time",
        "pm",
        "t",
        F.explode(F.when(F.col("ym") != F.col("next_ym"), F.array(own, context)).otherwise(F.array(own))).alias("slot"),
    ).select("province_id", "date_time", "pm", "t", "slot.ym", "slot.context")
    w = Window.partitionBy("province_id", "ym").orderBy("t").rangeBetween(-(_DAY_US - 1), 0)
    both = placed.select(
        "province_id",
        "date_time",
        "context",
        F.count("pm").over(w).alias("readings_24h"),
        F.avg("pm").over(w).alias("pm2_5_24h"),
    )
    return both.filter(~F.col("context")).drop("context")


def spike_readings(air_pollution: DataFrame, sigmas: float = 4.0) -> DataFrame:
    """Readings whose pm2_5 exceeds the province-month mean by more than ``sigmas`` standard deviations.

    Mean and population standard deviation per province-month are a partial
    aggregate joined back on the month key, not a window over a whole month.
    """
    r = air_pollution.select(
        "province_id", "date_time", nan_to_null("pm2_5").alias("pm2_5"), ym_of().alias("ym")
    )
    stats = r.groupBy("province_id", "ym").agg(
        F.avg("pm2_5").alias("month_mean"), F.stddev_pop("pm2_5").alias("month_std")
    )
    j = r.join(stats, ["province_id", "ym"], "inner")
    return j.filter(
        (F.col("month_std") > 0) & (F.col("pm2_5") > F.col("month_mean") + F.lit(sigmas) * F.col("month_std"))
    ).select("province_id", "date_time", "pm2_5", "month_mean", "month_std")


def pm25_percentiles_monthly(air_pollution: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of pm2_5 per province and month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; ``accuracy`` 10000 bounds the rank error by n/10000.
    """
    pm = nan_to_null("pm2_5")
    q = F.percentile_approx(pm, [0.5, 0.95, 0.99], accuracy)
    per = air_pollution.groupBy("province_id", year_of().alias("year"), month_of().alias("month")).agg(
        F.count(pm).alias("n"), q.alias("q")
    )
    return per.filter(F.col("n") > 0).select(
        "province_id", "year", "month", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
    )


def _span_months(start: _dt.datetime, end: _dt.datetime) -> F.Column:
    """Array of month starts touching ``[start, end)``."""
    first = _dt.datetime(start.year, start.month, 1)
    last_hour = end - _dt.timedelta(hours=1)
    last = _dt.datetime(last_hour.year, last_hour.month, 1)
    return F.sequence(ntz_literal(first), ntz_literal(last), F.expr("INTERVAL 1 MONTH"))


def hourly_coverage(air_pollution: DataFrame, start: _dt.datetime = SPAN_START, end: _dt.datetime = SPAN_END) -> DataFrame:
    """Share of span hours with a stored reading, per province and calendar month of the span.

    Every province of the readings gets every month of the span (generated
    per province with ``sequence``, not by a join), months without readings
    included.
    """
    s, e = ntz_literal(start), ntz_literal(end)
    in_span = air_pollution.filter((F.col("date_time") >= s) & (F.col("date_time") < e))
    observed = (
        in_span.select("province_id", year_of().alias("year"), month_of().alias("month"), "date_time")
        .groupBy("province_id", "year", "month")
        .agg(F.count_distinct("date_time").alias("observed_hours"))
    )
    months = air_pollution.select("province_id").distinct().select(
        "province_id", F.explode(_span_months(start, end)).alias("m")
    )
    lo = F.greatest(F.col("m"), s)
    hi = F.least(F.col("m") + F.expr("INTERVAL 1 MONTH"), e)
    grid = months.select(
        "province_id",
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        F.timestamp_diff("HOUR", lo, hi).alias("expected_hours"),
    )
    j = grid.join(observed, ["province_id", "year", "month"], "left")
    obs = F.coalesce("observed_hours", F.lit(0)).cast("bigint")
    return j.select(
        "province_id", "year", "month", obs.alias("observed_hours"),
        F.col("expected_hours").cast("bigint").alias("expected_hours"),
        (obs / F.col("expected_hours")).alias("coverage"),
    )


def reading_gaps(air_pollution: DataFrame, min_hours: int = 24) -> DataFrame:
    """Runs of at least ``min_hours`` missing hours between consecutive readings of a province.

    The previous reading is found per (province, month): within a month by
    ``lag``; for a month's first reading, from the last reading of the
    province's previous month with readings (a lag over the small per-month
    summary).  No window ever spans a whole province.
    """
    d = air_pollution.select("province_id", "date_time", ym_of().alias("ym")).distinct()
    in_month = Window.partitionBy("province_id", "ym").orderBy("date_time")
    d = d.withColumn("prev", F.lag("date_time").over(in_month))
    bounds = d.groupBy("province_id", "ym").agg(F.max("date_time").alias("last_dt"))
    bounds = bounds.withColumn(
        "prev_month_last", F.lag("last_dt").over(Window.partitionBy("province_id").orderBy("ym"))
    ).drop("last_dt")
    j = d.join(bounds, ["province_id", "ym"], "inner").withColumn(
        "prev", F.coalesce("prev", "prev_month_last")
    )
    missing = F.timestamp_diff("HOUR", F.col("prev"), F.col("date_time")) - 1
    return j.filter(F.col("prev").isNotNull() & (missing >= min_hours)).select(
        "province_id",
        F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("date_time")).alias("gap_end"),
        missing.cast("bigint").alias("missing_hours"),
    )


# Statements stating the results of the monitoring jobs (DuckDB dialect).
TABLE_COUNTS_SQL = """
select 'air_pollution' as table_name, count(*) as row_count from air_pollution
union all select 'province', count(*) from province
union all select 'population', count(*) from population
union all select 'run_logs', count(*) from run_logs
"""

INGEST_FRESHNESS_SQL = """
with r as (
  select province_id, max(date_time) as last_date_time, max(created_at) as last_created_at, count(*) as readings
  from air_pollution group by province_id
)
select coalesce(r.province_id, p.province_id) as province_id, p.province_name,
       r.last_date_time, r.last_created_at, coalesce(r.readings, 0) as readings
from r full outer join province p on p.province_id = r.province_id
"""

UNKNOWN_PROVINCE_READINGS_SQL = """
select province_id, count(*) as readings, min(date_time) as first_date_time, max(date_time) as last_date_time
from air_pollution
where province_id not in (select province_id from province)
group by province_id
"""

DAILY_AVG_BY_PROVINCE_SQL = """
select province_id, cast(date_time as date) as day, count(*) as readings,
       avg(air_quality_index) as avg_air_quality_index,
       avg(case when isnan(co) then null else co end) as avg_co,
       avg(case when isnan(no) then null else no end) as avg_no,
       avg(case when isnan(no2) then null else no2 end) as avg_no2,
       avg(case when isnan(o3) then null else o3 end) as avg_o3,
       avg(case when isnan(so2) then null else so2 end) as avg_so2,
       avg(case when isnan(pm2_5) then null else pm2_5 end) as avg_pm2_5,
       avg(case when isnan(nh3) then null else nh3 end) as avg_nh3,
       avg(case when isnan(pm10) then null else pm10 end) as avg_pm10
from air_pollution group by 1, 2
"""

AQI_LEVEL_HOURS_SQL = """
select province_id, cast(extract(year from date_time) as int) as year,
       cast(extract(month from date_time) as int) as month, air_quality_index, count(*) as hours
from air_pollution where air_quality_index is not null
group by 1, 2, 3, 4
"""

PM25_EXCEEDANCE_HOURS_SQL = """
with r as (
  select province_id, cast(extract(year from date_time) as int) as year,
         cast(extract(month from date_time) as int) as month,
         case when isnan(pm2_5) then null else pm2_5 end as pm
  from air_pollution
)
select province_id, year, month, count(pm) as measured_hours,
       count(case when pm > 37.5 then 1 end) as exceed_hours,
       case when count(pm) > 0 then count(case when pm > 37.5 then 1 end) / count(pm) end as exceed_share
from r group by 1, 2, 3
"""

ROLLING_24H_PM25_SQL = """
with r as (
  select province_id, date_time, case when isnan(pm2_5) then null else pm2_5 end as pm from air_pollution
)
select a.province_id, a.date_time, count(b.pm) as readings_24h, avg(b.pm) as pm2_5_24h
from r a left join r b
  on b.province_id = a.province_id and b.date_time <= a.date_time
 and b.date_time > a.date_time - interval 24 hours
group by a.province_id, a.date_time
"""

SPIKE_READINGS_SQL = """
with r as (
  select province_id, date_time, case when isnan(pm2_5) then null else pm2_5 end as pm2_5,
         extract(year from date_time) * 100 + extract(month from date_time) as ym
  from air_pollution
), s as (
  select province_id, ym, avg(pm2_5) as month_mean, stddev_pop(pm2_5) as month_std from r group by 1, 2
)
select r.province_id, r.date_time, r.pm2_5, s.month_mean, s.month_std
from r join s using (province_id, ym)
where s.month_std > 0 and r.pm2_5 > s.month_mean + 4 * s.month_std
"""

HOURLY_COVERAGE_SQL = """
with m as (
  select unnest(generate_series(timestamp '2023-01-01', timestamp '2024-06-01', interval 1 month)) as m
), g as (
  select p.province_id, m.m, greatest(m.m, timestamp '2023-01-01') as lo,
         least(m.m + interval 1 month, timestamp '2024-06-03') as hi
  from (select distinct province_id from air_pollution) p, m
), o as (
  select province_id, date_trunc('month', date_time) as m, count(distinct date_time) as observed_hours
  from air_pollution where date_time >= timestamp '2023-01-01' and date_time < timestamp '2024-06-03'
  group by 1, 2
)
select g.province_id, cast(extract(year from g.m) as int) as year, cast(extract(month from g.m) as int) as month,
       coalesce(o.observed_hours, 0) as observed_hours,
       cast(date_diff('hour', g.lo, g.hi) as bigint) as expected_hours,
       coalesce(o.observed_hours, 0) / date_diff('hour', g.lo, g.hi) as coverage
from g left join o on o.province_id = g.province_id and o.m = g.m
"""

READING_GAPS_SQL = """
with d as (select distinct province_id, date_time from air_pollution),
l as (
  select province_id, date_time, lag(date_time) over (partition by province_id order by date_time) as prev from d
)
select province_id, prev + interval 1 hour as gap_start, date_time - interval 1 hour as gap_end,
       cast(date_diff('hour', prev, date_time) - 1 as bigint) as missing_hours
from l where prev is not null and date_diff('hour', prev, date_time) - 1 >= 24
"""


def province_exceedance_streaks(readings: DataFrame, provinces: DataFrame, limit: float = 37.5) -> DataFrame:
    """Runs of consecutive days on which a province's mean pm2_5 exceeds ``limit``.

    Means are compared after rounding to 6 decimals; a day without a value ends
    a run.  The window per province holds one row for each exceeding day.
    """
    value = F.when(~F.isnan("pm2_5"), F.col("pm2_5"))
    daily = readings.groupBy("province_id", F.to_date("date_time").alias("day")).agg(F.avg(value).alias("mean"))
    high = daily.filter(F.round("mean", 6) > limit)
    # Consecutive days less their position fall on one date.
    position = F.row_number().over(Window.partitionBy("province_id").orderBy("day"))
    runs = high.withColumn("run", F.date_sub("day", position)).groupBy("province_id", "run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count("*").alias("days"),
        F.max("mean").alias("peak_pm2_5"),
    )
    names = provinces.select("province_id", "province_name")
    return runs.join(names, "province_id", "left").select(
        "province_id", "province_name", "start_day", "end_day", "days", "peak_pm2_5"
    )
