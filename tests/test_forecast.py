"""The forecast is no worse than repeating the previous month on held-out last months."""

from __future__ import annotations

import pytest

from airshed.plans import forecast, reports
from airshed.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdout_not_worse_than_previous_month(spark, data_root, folder):
    import os

    r = reports.monthly_province_rollup(read_table(spark, os.path.join(data_root, folder), "air_pollution"))
    row = forecast.holdout_errors(r).first()
    assert row.provinces > 0
    assert row.model_mae <= row.previous_month_mae + 1e-12
    assert 0.0 <= row.phi <= 1.0


def test_one_row_per_province_with_three_months(spark, sample_dir):
    from airshed import jobs

    out = jobs.next_month_aqi_forecast(spark, sample_dir)
    rows = out.collect()
    assert len({r.province_id for r in rows}) == len(rows) > 0
    assert all(1 <= r.month <= 12 for r in rows)


def test_mean_reverting_forecast_on_a_built_series(spark):
    from airshed.schemas import AIR_POLLUTION
    import datetime as dt

    # made-up readings: one province alternating around a mean of 3
    rows = []
    for i, x in enumerate([2, 4, 2, 4, 2, 4]):
        rows.append((1, x, None, None, None, None, None, None, None, None, dt.datetime(2023, 1 + i, 1), dt.datetime(2024, 1, 1)))
    r = reports.monthly_province_rollup(spark.createDataFrame(rows, AIR_POLLUTION))
    (out,) = forecast.next_month_aqi_forecast(r, model=forecast.MEAN_REVERTING).collect()
    assert (out.year, out.month) == (2023, 7)
    assert 3.0 <= out.forecast_air_quality_index <= 4.0
    (naive,) = forecast.next_month_aqi_forecast(r, model=forecast.PREVIOUS_MONTH).collect()
    assert naive.forecast_air_quality_index == 4.0
