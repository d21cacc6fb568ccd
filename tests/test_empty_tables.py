"""Jobs that write or publish tables work before anything has landed, and load whatever day lands later."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from airshed import jobs
from airshed.plans import pipeline
from airshed.schemas import API_RESPONSES
from airshed.sources.tables import read_table


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(data_root, "sf0.001", "*.parquet")):
        spark.read.parquet(path).limit(0).write.parquet(f"{folder}/{os.path.basename(path)}")
    return folder


@pytest.mark.parametrize("name", [
    "latest_reading_per_province", "streaming_monthly_rollup", "air_quality_alert_stream", "readings_history",
    "renumber_provinces", "complete_monthly_pm25", "people_exposed_by_age_group", "upsert_readings", "import_gazetteer_csv",
    "refresh_monthly_reports", "pollutant_percentiles_by_period", "locate_gazetteer_records",
])
def test_no_rows_give_no_rows(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).count() == 0


def test_a_run_without_readings_publishes_views(spark, empty_dir):
    assert jobs.publish_views(spark, empty_dir).count() == 5
    assert [r.status for r in jobs.full_elt_run(spark, empty_dir).collect()] == ["start", "success"]


def test_a_run_loads_readings_of_any_day(spark, warehouse, empty_dir):
    # a made-up payload
    hour = int((dt.datetime(2031, 7, 1) - dt.datetime(1970, 1, 1)).total_seconds())
    body = json.dumps({"list": [{"dt": hour, "main": {"aqi": 2}, "components": {"co": 3}}]})
    landed = spark.createDataFrame([(1, 1, 1.0, 1.0, "current", None, None, dt.datetime(2031, 7, 1), 200, body)], API_RESPONSES)
    raw = [read_table(spark, empty_dir, name) for name in ("gazetteer", "census_sheet")]
    pipeline.full_elt_run(warehouse, *raw, landed)
    assert [r.date_time for r in warehouse.read("air_pollution").collect()] == [dt.datetime(2031, 7, 1)]
    views = spark.sql(f"select count(*) from `{warehouse.database}`.`monthly_avg_pollutants_by_province`").first()
    assert views[0] == 1
