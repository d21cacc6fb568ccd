"""Analyst queries over stored tables and runs of days above a limit, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from airshed import jobs
from airshed.plans.quality import province_exceedance_streaks


def test_runs_end_at_gaps_and_at_the_limit(spark):
    nan = float("nan")
    means = {31: 40.0, 32: 50.0, 33: 37.5, 34: 60.0, 36: 41.0, 37: nan, 38: 42.0}
    start = dt.datetime(2022, 12, 31)
    rows = [(1, start + dt.timedelta(days=d, hours=h), v + h if v == v else v) for d, v in means.items() for h in (0, 0)]
    readings = spark.createDataFrame(rows + [(2, start, 99.0)], "province_id long, date_time timestamp_ntz, pm2_5 double")
    provinces = spark.createDataFrame([(1, "Alpha")], "province_id long, province_name string")
    found = sorted((r.province_id, r.province_name, r.start_day.isoformat(), r.days, r.peak_pm2_5)
                   for r in province_exceedance_streaks(readings, provinces).collect())
    assert found == [
        (1, "Alpha", "2023-01-31", 2, 50.0),
        (1, "Alpha", "2023-02-03", 1, 60.0),
        (1, "Alpha", "2023-02-05", 1, 41.0),
        (1, "Alpha", "2023-02-07", 1, 42.0),
        (2, None, "2022-12-31", 1, 99.0),
    ]


def test_query_scan_leaves_session_views_alone(spark, sample_dir):
    spark.range(3).createOrReplaceTempView("province")
    found = jobs.query_scan(spark, sample_dir)
    assert found.columns == ["province_id", "province_name", "poor_hours"]
    assert found.count() == spark.read.parquet(f"{sample_dir}/province.parquet").count()
    assert spark.table("province").count() == 3
    spark.catalog.dropTempView("province")
