"""The five reports on a hand-built month grid: ties, null ranks, unknown provinces, gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.plans import reports
from airshed.schemas import AIR_POLLUTION, POPULATION, PROVINCE

LOAD = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    province = spark.createDataFrame([(1, "Alpha", 1.0, 1.0), (2, "Beta", 2.0, 2.0), (3, "Gamma", 3.0, 3.0)], PROVINCE)
    population = spark.createDataFrame(
        [(1, 2021, 900.0), (1, 2022, 1000.0), (2, 2021, 400.0), (2, 2022, 500.0), (3, 2021, 200.0)], POPULATION
    )
    rows = [
        (1, dt.datetime(2023, 1, 1, 0), 1, 10.0),
        (1, dt.datetime(2023, 1, 31, 23), 2, 30.0),
        (1, dt.datetime(2023, 3, 1, 0), 5, 60.0),
        (2, dt.datetime(2023, 1, 15, 12), 3, 40.0),
        (2, dt.datetime(2023, 2, 1, 0), 4, 8.0),
        (3, dt.datetime(2023, 1, 10, 0), 2, None),
        (9, dt.datetime(2023, 1, 20, 0), 1, 5.0),
    ]
    # other pollutants get distinct values so that swapped columns show
    full = [(p, a, co, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, float("nan"), t, LOAD) for p, t, a, co in rows]
    readings = spark.createDataFrame(full, AIR_POLLUTION)
    return readings, province, population


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_monthly_avg(tables):
    readings, province, _ = tables
    rows = _by(reports.monthly_avg_pollutants_by_province(reports.monthly_province_rollup(readings), province).collect(),
               "province_id", "month")
    assert rows[(1, 1)].avg_air_quality_index == 1.5 and rows[(1, 1)].avg_co == 20.0
    assert rows[(3, 1)].avg_co is None
    assert rows[(9, 1)].province_name is None and rows[(9, 1)].avg_co == 5.0
    assert rows[(1, 1)].avg_no == 1.0 and rows[(1, 1)].avg_pm10 is None


def test_regulation(tables):
    readings, province, _ = tables
    rows = _by(reports.monthly_regulation_by_province(reports.monthly_province_rollup(readings), province).collect(),
               "province_id", "month")
    assert (rows[(1, 1)].highest_air_quality_index, rows[(1, 1)].lowest_air_quality_index) == (2, 1)
    assert (rows[(2, 2)].highest_air_quality_index, rows[(2, 2)].lowest_air_quality_index) == (4, 4)


def test_rank_null_first_and_ties(tables):
    readings, province, _ = tables
    out = reports.monthly_rank_pollutants_by_provinces(reports.monthly_province_rollup(readings), province, with_period=True)
    rows = _by(out.collect(), "province_id", "month")
    assert rows[(3, 1)].rank_co == 1 and rows[(3, 1)].total_co is None
    assert rows[(1, 1)].rank_co == 2 and rows[(2, 1)].rank_co == 2
    assert rows[(9, 1)].rank_co == 3
    assert rows[(2, 2)].rank_co == 1 and rows[(1, 3)].rank_co == 1
    assert "year" not in reports.monthly_rank_pollutants_by_provinces(
        reports.monthly_province_rollup(readings), province).columns


def test_exposure_uses_latest_census_year(tables):
    readings, _, population = tables
    rows = _by(reports.exposure_pollutants_by_population(reports.monthly_province_rollup(readings), population).collect(),
               "province_id", "month")
    assert set(rows) == {(1, 1), (2, 1), (2, 2), (1, 3)}
    assert rows[(1, 1)].avg_co == pytest.approx(0.02)
    assert rows[(2, 1)].avg_co == pytest.approx(0.08)
    assert rows[(2, 2)].avg_co == pytest.approx(0.016)


def test_trend_steps_over_missing_months(tables):
    readings, province, _ = tables
    rows = _by(reports.air_quality_trend_next_month(reports.monthly_province_rollup(readings), province).collect(),
               "province_id", "month")
    assert rows[(1, 3)].air_quality_prev_month == 1.5
    assert rows[(2, 2)].air_quality_prev_month == 3.0
    assert rows[(1, 1)].air_quality_prev_month is None


def test_reports_are_sorted(tables):
    readings, province, _ = tables
    out = reports.monthly_avg_pollutants_by_province(reports.monthly_province_rollup(readings), province).collect()
    keys = [(r.year, r.month, r.province_id) for r in out]
    assert keys == sorted(keys)


def test_view_sql_equals_dataframe_in_spark(spark, tables):
    readings, province, population = tables
    readings.createOrReplaceTempView("air_pollution")
    province.createOrReplaceTempView("province")
    population.createOrReplaceTempView("population")
    rollup = reports.monthly_province_rollup(readings)
    frames = {
        "monthly_avg_pollutants_by_province": reports.monthly_avg_pollutants_by_province(rollup, province),
        "monthly_regulation_by_province": reports.monthly_regulation_by_province(rollup, province),
        "monthly_rank_pollutants_by_provinces": reports.monthly_rank_pollutants_by_provinces(rollup, province),
        "exposure_pollutants_by_population": reports.exposure_pollutants_by_population(rollup, population),
        "air_quality_trend_next_month": reports.air_quality_trend_next_month(rollup, province),
    }
    for name, sql in reports.REPORT_VIEWS.items():
        by_sql = spark.sql(sql)
        assert by_sql.columns == frames[name].columns, name
        assert sorted(map(repr, by_sql.collect())) == sorted(map(repr, frames[name].collect())), name


def test_published_views_read_the_stored_tables(spark, tables, warehouse):
    from airshed.plans import loads

    readings, province, population = tables
    loads.import_tables(warehouse, {"air_pollution": readings, "province": province, "population": population})
    db = warehouse.database
    loads.register_tables(warehouse)
    # session views with the same names must not be picked up by the stored views
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("province")
    first = loads.publish_views(spark, db).collect()
    assert all(r.created for r in first) and len(first) == 5
    again = loads.publish_views(spark, db).collect()
    assert not any(r.created for r in again)
    got = spark.table(f"{db}.monthly_avg_pollutants_by_province").collect()
    want = reports.monthly_avg_pollutants_by_province(reports.monthly_province_rollup(readings), province).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    spark.catalog.dropTempView("province")


def test_published_views_follow_later_writes(spark, tables, warehouse):
    from airshed.plans import loads

    readings, province, population = tables
    first_month = F.date_trunc("month", "date_time") == readings.select(F.min(F.date_trunc("month", "date_time"))).first()[0]
    loads.import_tables(
        warehouse, {"air_pollution": readings.where(first_month), "province": province, "population": population}
    )
    loads.register_tables(warehouse)
    loads.publish_views(spark, warehouse.database)
    views = {name: f"{warehouse.database}.{name}" for name in reports.REPORT_VIEWS}
    before = {name: spark.table(view).count() for name, view in views.items()}

    renamed = province.withColumn("province_name", F.concat("province_name", F.lit(" (new)")))
    doubled = population.withColumn("num_population", F.col("num_population") * 2)
    loads.import_tables(warehouse, {"air_pollution": readings, "province": renamed, "population": doubled})
    rollup = reports.monthly_province_rollup(readings)
    want = {
        "monthly_avg_pollutants_by_province": reports.monthly_avg_pollutants_by_province(rollup, renamed),
        "monthly_regulation_by_province": reports.monthly_regulation_by_province(rollup, renamed),
        "monthly_rank_pollutants_by_provinces": reports.monthly_rank_pollutants_by_provinces(rollup, renamed),
        "exposure_pollutants_by_population": reports.exposure_pollutants_by_population(rollup, doubled),
        "air_quality_trend_next_month": reports.air_quality_trend_next_month(rollup, renamed),
    }
    assert set(want) == set(views)
    for name, view in views.items():
        got = spark.table(view)
        assert got.count() > before[name], name
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want[name].collect())), name


def test_rollup_refresh_replaces_only_touched_months(spark, tables, warehouse):
    from airshed.plans import loads

    readings, _, _ = tables
    loads.import_tables(warehouse, {"air_pollution": readings})
    loads.refresh_rollup(warehouse)
    full = sorted(map(repr, loads.read_rollup(warehouse).select(*reports.monthly_province_rollup(readings).columns).collect()))
    assert full == sorted(map(repr, reports.monthly_province_rollup(readings).collect()))
    loads.refresh_rollup(warehouse, [202301])
    again = sorted(map(repr, loads.read_rollup(warehouse).select(*reports.monthly_province_rollup(readings).columns).collect()))
    assert again == full


def test_exposure_takes_the_census_known_at_the_time(spark, tables):
    _, _, population = tables
    days = [dt.datetime(2020, 5, 1), dt.datetime(2021, 5, 1), dt.datetime(2024, 5, 1)]
    readings = spark.createDataFrame([(1, 1, 90.0, *[None] * 7, day, LOAD) for day in days], AIR_POLLUTION)
    rows = _by(reports.exposure_asof_census(reports.monthly_province_rollup(readings), population).collect(), "year")
    assert {year: (r.census_year, r.avg_co) for (year,), r in rows.items()} == {2021: (2021, 0.1), 2024: (2022, 0.09)}


def test_national_means_weigh_provinces_by_people(tables):
    readings, _, population = tables
    rows = _by(reports.population_weighted_exposure(reports.monthly_stats(readings), population).collect(), "month")
    assert rows[(1,)].provinces == 2
    assert rows[(1,)].weighted_co == pytest.approx((20.0 * 1000 + 40.0 * 500) / 1500)
    assert rows[(3,)].weighted_co == 60.0 and rows[(1,)].weighted_pm10 is None


def test_national_summary_names_the_worst_province(tables):
    readings, province, _ = tables
    rows = _by(reports.national_monthly_summary(reports.monthly_stats(readings), province).collect(), "month")
    january = rows[(1,)]
    assert (january.provinces, january.readings, january.avg_air_quality_index) == (4, 5, 1.8)
    assert (january.worst_province_name, january.worst_avg_air_quality_index) == ("Beta", 3.0)
