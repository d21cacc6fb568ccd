"""Monthly province reports over the stored readings.

Every report starts from one monthly aggregate per province
(:func:`monthly_stats`).  Aggregating before joining the province dimension
keeps the join on a few rows per province-month, and Spark's partial
aggregation means the shuffle carries one small record per group and task,
however skewed a province is.  The dimension join is left to Spark's
size-based join selection (broadcast below ``autoBroadcastJoinThreshold``,
re-checked at runtime by adaptive execution, sort-merge beyond it).

NaN measures count as null everywhere; means and sums skip nulls and are null
when a group has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import month_of, nan_to_null, year_of
from airshed.plans import dimensions
from airshed.schemas import AQI, POLLUTANTS

MONTH_KEY = ("province_id", "year", "month")


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


def monthly_stats(air_pollution: DataFrame, measures=POLLUTANTS) -> DataFrame:
    """Sums and non-null counts per province and calendar month.

    Columns: ``province_id, year, month, readings, sum_aqi, n_aqi, max_aqi,
    min_aqi`` and ``sum_<p>, n_<p>`` per measure.  Sums and counts compose,
    so national and weighted figures can be derived without rescanning.
    """
    cleaned = air_pollution.select(
        "province_id",
        year_of("date_time").alias("year"),
        month_of("date_time").alias("month"),
        F.col(AQI),
        *[nan_to_null(p).alias(p) for p in measures],
    )
    aggs = [
        F.count(F.lit(1)).alias("readings"),
        F.sum(AQI).cast("double").alias("sum_aqi"),
        F.count(AQI).alias("n_aqi"),
        F.max(AQI).alias("max_aqi"),
        F.min(AQI).alias("min_aqi"),
    ]
    for p in measures:
        aggs += [F.sum(p).alias(f"sum_{p}"), F.count(p).alias(f"n_{p}")]
    return cleaned.groupBy(*MONTH_KEY).agg(*aggs)


def monthly_province_rollup(air_pollution: DataFrame) -> DataFrame:
    """The shared monthly aggregate from which all five reports derive."""
    s = monthly_stats(air_pollution)
    cols = [
        "province_id",
        "year",
        "month",
        "readings",
        _mean(F.col("sum_aqi"), F.col("n_aqi")).alias(f"avg_{AQI}"),
        F.col("max_aqi").alias(f"highest_{AQI}"),
        F.col("min_aqi").alias(f"lowest_{AQI}"),
    ]
    for p in POLLUTANTS:
        cols += [
            F.col(f"sum_{p}").alias(f"total_{p}"),
            _mean(F.col(f"sum_{p}"), F.col(f"n_{p}")).alias(f"avg_{p}"),
        ]
    return s.select(*cols)


def with_province_name(df: DataFrame, province: DataFrame) -> DataFrame:
    """Left join of the province name by id; unknown provinces keep a null name."""
    names = province.select("province_id", "province_name")
    return df.join(names, "province_id", "left")


def monthly_avg_pollutants_by_province(rollup: DataFrame, province: DataFrame) -> DataFrame:
    """Monthly mean index and mean of each pollutant per province."""
    out = with_province_name(rollup, province).select(
        "province_id",
        "province_name",
        "year",
        "month",
        f"avg_{AQI}",
        *[f"avg_{p}" for p in POLLUTANTS],
    )
    return out.orderBy("year", "month", "province_id")


def monthly_regulation_by_province(rollup: DataFrame, province: DataFrame) -> DataFrame:
    """Monthly mean, highest and lowest index per province; no threshold is applied."""
    out = with_province_name(rollup, province).select(
        "province_id",
        "province_name",
        "year",
        "month",
        f"avg_{AQI}",
        f"highest_{AQI}",
        f"lowest_{AQI}",
    )
    return out.orderBy("province_id")


def monthly_rank_pollutants_by_provinces(
    rollup: DataFrame, province: DataFrame, with_period: bool = False, tie_decimals: int = 4
) -> DataFrame:
    """Monthly totals per province and the province's dense rank in the month, per pollutant.

    Largest total first, null totals first of all; ties are judged on totals
    rounded to ``tie_decimals`` places.  The eight windows share one
    partitioning by month, so Spark shuffles the aggregated rows once.
    """
    by_month = Window.partitionBy("year", "month")
    cols = ["province_id", "province_name"]
    for p in POLLUTANTS:
        order = F.round(F.col(f"total_{p}"), tie_decimals).desc_nulls_first()
        cols += [
            F.dense_rank().over(by_month.orderBy(order)).cast("bigint").alias(f"rank_{p}"),
            F.col(f"total_{p}"),
        ]
    if with_period:
        cols += ["year", "month"]
    return with_province_name(rollup, province).select(*cols).orderBy("province_id")


def latest_census(population: DataFrame) -> DataFrame:
    """Population rows of the table-wide latest census year."""
    latest_year = population.select(F.max("year")).scalar()
    return population.filter(F.col("year") == latest_year)


def exposure_pollutants_by_population(rollup: DataFrame, population: DataFrame) -> DataFrame:
    """Monthly mean of each pollutant per head of the latest census population.

    Provinces without a row in the latest census year are left out; a null or
    zero population gives null ratios.
    """
    latest = latest_census(population).select(
        "province_id", F.col("num_population").alias("total_population")
    )
    out = rollup.join(latest, "province_id", "inner").select(
        "province_id",
        "total_population",
        "year",
        "month",
        *[F.try_divide(F.col(f"avg_{p}"), F.col("total_population")).alias(f"avg_{p}") for p in POLLUTANTS],
    )
    return out.orderBy("year", "month", "province_id")


def people_exposed_by_age_group(
    air_pollution: DataFrame, census: DataFrame, province: DataFrame, limit: float = 37.5
) -> DataFrame:
    """Each month, people by age group, and how many live in provinces whose mean pm2_5 exceeds ``limit``.

    People are those of the sheet's latest year.  A province counts in the
    months that have a mean for it, compared after rounding to 6 decimals.
    """
    year = max(int("".join(filter(str.isdigit, c))) for c in dimensions.year_columns(census))
    known = F.col("province_id").isNotNull() & nan_to_null("num_population").isNotNull()
    people = dimensions.population_by_age_group(census, province).where((F.col("year") == year) & known)
    people = people.groupBy("province_id", "age_group").agg(F.sum("num_population").alias("people"))
    means = air_pollution.groupBy("province_id", year_of().alias("year"), month_of().alias("month")).agg(
        F.avg(nan_to_null("pm2_5")).alias("mean")
    )
    exposed = F.when(F.round("mean", 6) > limit, F.col("people")).otherwise(0.0)
    sums = means.where("mean is not null").join(people, "province_id").groupBy("year", "month", "age_group").agg(
        F.sum("people").alias("people"), F.sum(exposed).alias("exposed_people")
    )
    return sums.withColumn("exposed_share", F.try_divide("exposed_people", "people"))


def air_quality_trend_next_month(rollup: DataFrame, province: DataFrame) -> DataFrame:
    """Monthly mean index beside the province's mean in its previous observed month.

    ``lag`` steps over observed months, so after a month without readings the
    previous value is the last month that had any.  The window holds one row
    per observed month of a province.
    """
    w = Window.partitionBy("province_id").orderBy("year", "month")
    out = with_province_name(rollup, province).select(
        F.col(f"avg_{AQI}").alias(AQI),
        "province_id",
        "province_name",
        F.lag(f"avg_{AQI}", 1).over(w).alias("air_quality_prev_month"),
        "month",
        "year",
    )
    return out.orderBy("year", "month", "province_id")


def best_worst_month_by_province(air_pollution: DataFrame, province: DataFrame) -> DataFrame:
    """Calendar month (1-12, all years pooled) with the lowest and highest mean index."""
    by_month = (
        air_pollution.groupBy("province_id", month_of("date_time").alias("month"))
        .agg(F.avg(AQI).alias("m"))
        .filter(F.col("m").isNotNull())
    )
    best = F.min(F.struct("m", "month"))
    worst = F.max(F.struct(F.col("m"), (-F.col("month")).alias("neg_month")))
    per = by_month.groupBy("province_id").agg(best.alias("b"), worst.alias("w"))
    return with_province_name(per, province).select(
        "province_id",
        "province_name",
        F.col("b.month").alias("best_month"),
        F.col("b.m").alias(f"best_avg_{AQI}"),
        (-F.col("w.neg_month")).cast("int").alias("worst_month"),
        F.col("w.m").alias(f"worst_avg_{AQI}"),
    )


def regulation_priority(rollup: DataFrame, province: DataFrame, top: int = 5) -> DataFrame:
    """Provinces with the worst monthly mean index, dense-ranked per month (ties kept)."""
    ranked = rollup.filter(F.col(f"avg_{AQI}").isNotNull()).withColumn(
        "priority",
        F.dense_rank().over(Window.partitionBy("year", "month").orderBy(F.col(f"avg_{AQI}").desc())),
    )
    return with_province_name(ranked.filter(F.col("priority") <= top), province).select(
        "year", "month", "province_id", "province_name", f"avg_{AQI}", F.col("priority").cast("int")
    )


def exposure_asof_census(rollup: DataFrame, population: DataFrame) -> DataFrame:
    """Monthly mean per head, using the province's latest census count not after the reading year.

    An as-of lookup without a range join: census years and reading years of a
    province are unioned and ordered by year (census before readings of the
    same year), and ``last(..., ignorenulls)`` carries the latest count
    forward.  A window holds only the distinct years of one province.
    """
    census = population.filter(F.col("num_population").isNotNull()).select(
        "province_id",
        "year",
        F.lit(0).alias("kind"),
        F.col("year").alias("census_year"),
        "num_population",
    )
    wanted = rollup.select("province_id", "year").distinct().select(
        "province_id",
        "year",
        F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("census_year"),
        F.lit(None).cast("double").alias("num_population"),
    )
    w = Window.partitionBy("province_id").orderBy("year", "kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = (
        census.unionByName(wanted)
        .select(
            "province_id",
            "year",
            "kind",
            F.last("census_year", ignorenulls=True).over(w).alias("census_year"),
            F.last(
                F.when(F.col("kind") == 0, F.struct("census_year", "num_population")), ignorenulls=True
            ).over(w).alias("c"),
        )
        .filter((F.col("kind") == 1) & F.col("c").isNotNull())
        .select("province_id", "year", F.col("c.census_year").alias("census_year"),
                F.col("c.num_population").alias("total_population"))
    )
    return rollup.join(asof, ["province_id", "year"], "inner").select(
        "province_id",
        "census_year",
        "total_population",
        "year",
        "month",
        *[F.try_divide(F.col(f"avg_{p}"), F.col("total_population")).alias(f"avg_{p}") for p in POLLUTANTS],
    )


def population_weighted_exposure(stats: DataFrame, population: DataFrame) -> DataFrame:
    """National monthly means of province means, weighted by latest census population."""
    weights = latest_census(population).filter(F.col("num_population") > 0).select(
        "province_id", F.col("num_population").alias("w")
    )
    joined = stats.join(weights, "province_id", "inner")
    aggs = [F.count(F.lit(1)).alias("provinces")]
    for p in POLLUTANTS:
        mean = _mean(F.col(f"sum_{p}"), F.col(f"n_{p}"))
        num = F.sum(F.col("w") * mean)
        den = F.sum(F.when(mean.isNotNull(), F.col("w")))
        aggs.append(F.try_divide(num, den).alias(f"weighted_{p}"))
    return joined.groupBy("year", "month").agg(*aggs)


def national_monthly_summary(stats: DataFrame, province: DataFrame) -> DataFrame:
    """Per month: provinces reporting, readings, overall mean index and the worst province."""
    mean = _mean(F.col("sum_aqi"), F.col("n_aqi"))
    worst = F.max(F.when(mean.isNotNull(), F.struct(mean.alias("m"), (-F.col("province_id")).alias("neg_id"))))
    per = stats.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("provinces"),
        F.sum("readings").alias("readings"),
        _mean(F.sum("sum_aqi"), F.sum("n_aqi")).alias(f"avg_{AQI}"),
        worst.alias("w"),
    )
    per = per.withColumn("worst_province_id", -F.col("w.neg_id"))
    names = province.select(
        F.col("province_id").alias("worst_province_id"), F.col("province_name").alias("worst_province_name")
    )
    return per.join(names, "worst_province_id", "left").select(
        "year",
        "month",
        "provinces",
        "readings",
        f"avg_{AQI}",
        "worst_province_id",
        "worst_province_name",
        F.col("w.m").alias(f"worst_avg_{AQI}"),
    )


def year_over_year_monthly(rollup: DataFrame) -> DataFrame:
    """Monthly mean index and pm2_5 beside the same month one year earlier."""
    cur = rollup.select("province_id", "year", "month", f"avg_{AQI}", "avg_pm2_5")
    prev = rollup.select(
        "province_id",
        (F.col("year") + 1).alias("year"),
        "month",
        F.col(f"avg_{AQI}").alias(f"prev_year_avg_{AQI}"),
        F.col("avg_pm2_5").alias("prev_year_avg_pm2_5"),
    )
    return cur.join(prev, list(MONTH_KEY), "left")


# SQL statements of the five published reports over the stored tables
# ``air_pollution``, ``province`` and ``population``.  The same text runs in
# Spark SQL (as catalog views) and in DuckDB.  NaN measures count as null.
_CLEAN_READINGS = """
    select province_id,
           cast(extract(year from date_time) as int) as year,
           cast(extract(month from date_time) as int) as month,
           air_quality_index,
           case when isnan(co) then null else co end as co,
           case when isnan(no) then null else no end as no,
           case when isnan(no2) then null else no2 end as no2,
           case when isnan(o3) then null else o3 end as o3,
           case when isnan(so2) then null else so2 end as so2,
           case when isnan(pm2_5) then null else pm2_5 end as pm2_5,
           case when isnan(nh3) then null else nh3 end as nh3,
           case when isnan(pm10) then null else pm10 end as pm10
    from air_pollution"""

MONTHLY_AVG_POLLUTANTS_BY_PROVINCE_SQL = f"""
with m as (
  select province_id, year, month,
         avg(air_quality_index) as avg_air_quality_index,
         avg(co) as avg_co, avg(no) as avg_no, avg(no2) as avg_no2, avg(o3) as avg_o3,
         avg(so2) as avg_so2, avg(pm2_5) as avg_pm2_5, avg(nh3) as avg_nh3, avg(pm10) as avg_pm10
  from ({_CLEAN_READINGS}) r
  group by province_id, year, month
)
select m.province_id, p.province_name, m.year, m.month, avg_air_quality_index,
       avg_co, avg_no, avg_no2, avg_o3, avg_so2, avg_pm2_5, avg_nh3, avg_pm10
from m
left join province p on m.province_id = p.province_id
order by m.year, m.month, m.province_id
"""

MONTHLY_REGULATION_BY_PROVINCE_SQL = f"""
with m as (
  select province_id, year, month,
         avg(air_quality_index) as avg_air_quality_index,
         max(air_quality_index) as highest_air_quality_index,
         min(air_quality_index) as lowest_air_quality_index
  from ({_CLEAN_READINGS}) r
  group by province_id, year, month
)
select m.province_id, p.province_name, m.year, m.month,
       avg_air_quality_index, highest_air_quality_index, lowest_air_quality_index
from m
left join province p on m.province_id = p.province_id
order by m.province_id
"""

MONTHLY_RANK_POLLUTANTS_BY_PROVINCES_SQL = f"""
with m as (
  select province_id, year, month,
         sum(co) as total_co, sum(no) as total_no, sum(no2) as total_no2, sum(o3) as total_o3,
         sum(so2) as total_so2, sum(pm2_5) as total_pm2_5, sum(nh3) as total_nh3, sum(pm10) as total_pm10
  from ({_CLEAN_READINGS}) r
  group by province_id, year, month
), t as (
  select m.*, p.province_name
  from m
  left join province p on m.province_id = p.province_id
)
select province_id, province_name,
  cast(dense_rank() over (partition by year, month order by round(total_co, 4) desc nulls first) as bigint) as rank_co, total_co,
  cast(dense_rank() over (partition by year, month order by round(total_no, 4) desc nulls first) as bigint) as rank_no, total_no,
  cast(dense_rank() over (partition by year, month order by round(total_no2, 4) desc nulls first) as bigint) as rank_no2, total_no2,
  cast(dense_rank() over (partition by year, month order by round(total_o3, 4) desc nulls first) as bigint) as rank_o3, total_o3,
  cast(dense_rank() over (partition by year, month order by round(total_so2, 4) desc nulls first) as bigint) as rank_so2, total_so2,
  cast(dense_rank() over (partition by year, month order by round(total_pm2_5, 4) desc nulls first) as bigint) as rank_pm2_5, total_pm2_5,
  cast(dense_rank() over (partition by year, month order by round(total_nh3, 4) desc nulls first) as bigint) as rank_nh3, total_nh3,
  cast(dense_rank() over (partition by year, month order by round(total_pm10, 4) desc nulls first) as bigint) as rank_pm10, total_pm10
from t
order by province_id
"""

EXPOSURE_POLLUTANTS_BY_POPULATION_SQL = f"""
with m as (
  select province_id, year, month,
         avg(co) as co, avg(no) as no, avg(no2) as no2, avg(o3) as o3,
         avg(so2) as so2, avg(pm2_5) as pm2_5, avg(nh3) as nh3, avg(pm10) as pm10
  from ({_CLEAN_READINGS}) r
  group by province_id, year, month
)
select m.province_id, pop.num_population as total_population, m.year, m.month,
       m.co / nullif(pop.num_population, 0) as avg_co,
       m.no / nullif(pop.num_population, 0) as avg_no,
       m.no2 / nullif(pop.num_population, 0) as avg_no2,
       m.o3 / nullif(pop.num_population, 0) as avg_o3,
       m.so2 / nullif(pop.num_population, 0) as avg_so2,
       m.pm2_5 / nullif(pop.num_population, 0) as avg_pm2_5,
       m.nh3 / nullif(pop.num_population, 0) as avg_nh3,
       m.pm10 / nullif(pop.num_population, 0) as avg_pm10
from m
join population pop on m.province_id = pop.province_id
where pop.year = (select max(year) from population)
order by m.year, m.month, m.province_id
"""

AIR_QUALITY_TREND_NEXT_MONTH_SQL = f"""
with m as (
  select province_id, year, month, avg(air_quality_index) as air_quality_index
  from ({_CLEAN_READINGS}) r
  group by province_id, year, month
), t as (
  select *, lag(air_quality_index, 1) over (partition by province_id order by year, month) as air_quality_prev_month
  from m
)
select t.air_quality_index, t.province_id, p.province_name, t.air_quality_prev_month, t.month, t.year
from t
left join province p on t.province_id = p.province_id
order by t.year, t.month, t.province_id
"""

# View name -> statement of the published reports.
REPORT_VIEWS = {
    "monthly_avg_pollutants_by_province": MONTHLY_AVG_POLLUTANTS_BY_PROVINCE_SQL,
    "monthly_regulation_by_province": MONTHLY_REGULATION_BY_PROVINCE_SQL,
    "monthly_rank_pollutants_by_provinces": MONTHLY_RANK_POLLUTANTS_BY_PROVINCES_SQL,
    "exposure_pollutants_by_population": EXPOSURE_POLLUTANTS_BY_POPULATION_SQL,
    "air_quality_trend_next_month": AIR_QUALITY_TREND_NEXT_MONTH_SQL,
}


# Statements of the other monthly jobs, stating their results over the stored
# tables (DuckDB dialect).
MONTHLY_PROVINCE_ROLLUP_SQL = f"""
select province_id, year, month, count(*) as readings,
       avg(air_quality_index) as avg_air_quality_index,
       max(air_quality_index) as highest_air_quality_index,
       min(air_quality_index) as lowest_air_quality_index,
       sum(co) as total_co, avg(co) as avg_co, sum(no) as total_no, avg(no) as avg_no,
       sum(no2) as total_no2, avg(no2) as avg_no2, sum(o3) as total_o3, avg(o3) as avg_o3,
       sum(so2) as total_so2, avg(so2) as avg_so2, sum(pm2_5) as total_pm2_5, avg(pm2_5) as avg_pm2_5,
       sum(nh3) as total_nh3, avg(nh3) as avg_nh3, sum(pm10) as total_pm10, avg(pm10) as avg_pm10
from ({_CLEAN_READINGS}) r
group by province_id, year, month
"""

BEST_WORST_MONTH_BY_PROVINCE_SQL = """
with m as (
  select province_id, cast(extract(month from date_time) as int) as month, avg(air_quality_index) as m
  from air_pollution group by 1, 2 having avg(air_quality_index) is not null
), b as (
  select *, row_number() over (partition by province_id order by m asc, month asc) as rb,
            row_number() over (partition by province_id order by m desc, month asc) as rw
  from m
)
select b1.province_id, p.province_name, b1.month as best_month, b1.m as best_avg_air_quality_index,
       b2.month as worst_month, b2.m as worst_avg_air_quality_index
from b b1 join b b2 on b1.province_id = b2.province_id and b1.rb = 1 and b2.rw = 1
left join province p on p.province_id = b1.province_id
"""

REGULATION_PRIORITY_SQL = f"""
with m as (
  select province_id, year, month, avg(air_quality_index) as a
  from ({_CLEAN_READINGS}) r group by 1, 2, 3 having avg(air_quality_index) is not null
), r as (
  select *, cast(dense_rank() over (partition by year, month order by a desc) as int) as priority from m
)
select r.year, r.month, r.province_id, p.province_name, r.a as avg_air_quality_index, r.priority
from r left join province p on p.province_id = r.province_id
where r.priority <= 5
"""

EXPOSURE_ASOF_CENSUS_SQL = f"""
with m as (
  select province_id, year, month,
         avg(co) as co, avg(no) as no, avg(no2) as no2, avg(o3) as o3,
         avg(so2) as so2, avg(pm2_5) as pm2_5, avg(nh3) as nh3, avg(pm10) as pm10
  from ({_CLEAN_READINGS}) r group by 1, 2, 3
), c as (
  select m.province_id, m.year, max(p.year) as census_year
  from (select distinct province_id, year from m) m
  join population p on p.province_id = m.province_id and p.year <= m.year and p.num_population is not null
  group by 1, 2
), cp as (
  select c.*, max(p.num_population) as total_population
  from c join population p on p.province_id = c.province_id and p.year = c.census_year
  where p.num_population is not null group by all
)
select m.province_id, cast(cp.census_year as int) as census_year, cp.total_population, m.year, m.month,
       m.co / nullif(cp.total_population, 0) as avg_co, m.no / nullif(cp.total_population, 0) as avg_no,
       m.no2 / nullif(cp.total_population, 0) as avg_no2, m.o3 / nullif(cp.total_population, 0) as avg_o3,
       m.so2 / nullif(cp.total_population, 0) as avg_so2, m.pm2_5 / nullif(cp.total_population, 0) as avg_pm2_5,
       m.nh3 / nullif(cp.total_population, 0) as avg_nh3, m.pm10 / nullif(cp.total_population, 0) as avg_pm10
from m join cp on cp.province_id = m.province_id and cp.year = m.year
"""

POPULATION_WEIGHTED_EXPOSURE_SQL = f"""
with m as (
  select province_id, year, month,
         avg(co) as co, avg(no) as no, avg(no2) as no2, avg(o3) as o3,
         avg(so2) as so2, avg(pm2_5) as pm2_5, avg(nh3) as nh3, avg(pm10) as pm10
  from ({_CLEAN_READINGS}) r group by 1, 2, 3
), w as (
  select province_id, num_population as w from population
  where year = (select max(year) from population) and num_population > 0
)
select year, month, count(*) as provinces,
  sum(w * co) / sum(case when co is not null then w end) as weighted_co,
  sum(w * no) / sum(case when no is not null then w end) as weighted_no,
  sum(w * no2) / sum(case when no2 is not null then w end) as weighted_no2,
  sum(w * o3) / sum(case when o3 is not null then w end) as weighted_o3,
  sum(w * so2) / sum(case when so2 is not null then w end) as weighted_so2,
  sum(w * pm2_5) / sum(case when pm2_5 is not null then w end) as weighted_pm2_5,
  sum(w * nh3) / sum(case when nh3 is not null then w end) as weighted_nh3,
  sum(w * pm10) / sum(case when pm10 is not null then w end) as weighted_pm10
from m join w using (province_id)
group by year, month
"""

NATIONAL_MONTHLY_SUMMARY_SQL = """
with r as (
  select province_id, cast(extract(year from date_time) as int) as year,
         cast(extract(month from date_time) as int) as month, air_quality_index
  from air_pollution
), m as (
  select year, month, province_id, avg(air_quality_index) as a from r group by 1, 2, 3
), w as (
  select year, month, province_id, a,
         row_number() over (partition by year, month order by a desc, province_id asc) as rn
  from m where a is not null
), t as (
  select year, month, count(distinct province_id) as provinces, count(*) as readings,
         avg(air_quality_index) as avg_air_quality_index
  from r group by 1, 2
)
select t.year, t.month, t.provinces, t.readings, t.avg_air_quality_index,
       w.province_id as worst_province_id, p.province_name as worst_province_name,
       w.a as worst_avg_air_quality_index
from t left join w on w.year = t.year and w.month = t.month and w.rn = 1
left join province p on p.province_id = w.province_id
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
with m as (
  select province_id, year, month, avg(air_quality_index) as a, avg(pm2_5) as pm
  from ({_CLEAN_READINGS}) r group by 1, 2, 3
)
select c.province_id, c.year, c.month, c.a as avg_air_quality_index, c.pm as avg_pm2_5,
       p.a as prev_year_avg_air_quality_index, p.pm as prev_year_avg_pm2_5
from m c left join m p on p.province_id = c.province_id and p.year = c.year - 1 and p.month = c.month
"""


def daily_exposure_by_population(air_pollution: DataFrame, population: DataFrame) -> DataFrame:
    """Daily mean of each pollutant per head of the latest census population, per province.

    Like the monthly exposure report at daily grain: provinces without a row
    in the table-wide latest census year are left out; a null or zero
    population gives null ratios.
    """
    latest = latest_census(population).select("province_id", F.col("num_population").alias("total_population"))
    daily = air_pollution.groupBy("province_id", F.to_date("date_time").alias("day")).agg(
        *[F.avg(nan_to_null(p)).alias(f"m_{p}") for p in POLLUTANTS]
    )
    return daily.join(latest, "province_id", "inner").select(
        "province_id",
        "total_population",
        "day",
        *[F.try_divide(F.col(f"m_{p}"), F.col("total_population")).alias(f"avg_{p}") for p in POLLUTANTS],
    )


DAILY_EXPOSURE_BY_POPULATION_SQL = f"""
select r.province_id, pop.num_population as total_population, cast(r.date_time as date) as day,
       avg(r.co) / nullif(pop.num_population, 0) as avg_co,
       avg(r.no) / nullif(pop.num_population, 0) as avg_no,
       avg(r.no2) / nullif(pop.num_population, 0) as avg_no2,
       avg(r.o3) / nullif(pop.num_population, 0) as avg_o3,
       avg(r.so2) / nullif(pop.num_population, 0) as avg_so2,
       avg(r.pm2_5) / nullif(pop.num_population, 0) as avg_pm2_5,
       avg(r.nh3) / nullif(pop.num_population, 0) as avg_nh3,
       avg(r.pm10) / nullif(pop.num_population, 0) as avg_pm10
from (select province_id, date_time,
             case when isnan(co) then null else co end as co, case when isnan(no) then null else no end as no,
             case when isnan(no2) then null else no2 end as no2, case when isnan(o3) then null else o3 end as o3,
             case when isnan(so2) then null else so2 end as so2, case when isnan(pm2_5) then null else pm2_5 end as pm2_5,
             case when isnan(nh3) then null else nh3 end as nh3, case when isnan(pm10) then null else pm10 end as pm10
      from air_pollution) r
join population pop on r.province_id = pop.province_id
where pop.year = (select max(year) from population)
group by r.province_id, pop.num_population, cast(r.date_time as date)
"""


def weekly_regulation_by_province(air_pollution: DataFrame, province: DataFrame) -> DataFrame:
    """Weekly (Monday-start) mean, highest and lowest index per province; no threshold is applied."""
    per = air_pollution.groupBy("province_id", F.to_date(F.date_trunc("WEEK", "date_time")).alias("week")).agg(
        F.avg(AQI).alias(f"avg_{AQI}"), F.max(AQI).alias(f"highest_{AQI}"), F.min(AQI).alias(f"lowest_{AQI}")
    )
    return with_province_name(per, province).select(
        "province_id", "province_name", "week", f"avg_{AQI}", f"highest_{AQI}", f"lowest_{AQI}"
    )


WEEKLY_REGULATION_BY_PROVINCE_SQL = """
select r.province_id, p.province_name, cast(date_trunc('week', r.date_time) as date) as week,
       avg(r.air_quality_index) as avg_air_quality_index,
       max(r.air_quality_index) as highest_air_quality_index,
       min(r.air_quality_index) as lowest_air_quality_index
from air_pollution r left join province p on r.province_id = p.province_id
group by r.province_id, p.province_name, cast(date_trunc('week', r.date_time) as date)
"""

PEOPLE_EXPOSED_BY_AGE_GROUP_SQL = f"""
with g as (
  select province_id, age_group, num_population as n from ({dimensions.POPULATION_BY_AGE_GROUP_SQL}) x
  where year = (select max(year) from ({dimensions.UNPIVOT_CENSUS_YEARS_SQL}) y)
    and province_id is not null and num_population is not null and not isnan(num_population)
), m as (
  select province_id, cast(extract(year from date_time) as int) as year, cast(extract(month from date_time) as int) as month,
         avg(pm2_5) as mean
  from air_pollution where pm2_5 is not null and not isnan(pm2_5) group by 1, 2, 3
)
select year, month, age_group, sum(n) as people, sum(case when round(mean, 6) > 37.5 then n else 0 end) as exposed_people,
       case when sum(n) <> 0 then sum(case when round(mean, 6) > 37.5 then n else 0 end) / sum(n) end as exposed_share
from m join g using (province_id) group by 1, 2, 3
"""
