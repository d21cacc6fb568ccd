"""Alerts, reading versions and completed months on payloads and readings made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from airshed import jobs
from airshed.plans import history
from airshed.plans.completion import complete_monthly_pm25
from airshed.schemas import AIR_POLLUTION, API_RESPONSES
from airshed.sources.tables import Warehouse, new_run_dir
from airshed.streaming import alerts

START = dt.datetime(2025, 3, 1)
EPOCH = dt.datetime(1970, 1, 1)


def payload(response_id, landed, readings, province=1):
    """A landed body with readings given as (hour, index, pm2_5)."""
    items = [
        {"dt": int((START - EPOCH).total_seconds()) + 3600 * h, "main": {"aqi": aqi}, "components": {"pm2_5": pm}}
        for h, aqi, pm in readings
    ]
    fetched = START + dt.timedelta(minutes=landed)
    return (response_id, province, 1.0, 2.0, "history", None, None, fetched, 200, json.dumps({"list": items}))


PAYLOADS = [
    payload(1, 0, [(0, 2, 1.0)]),
    payload(2, 10, [(1, 3, 1.0), (2, 4, 1.0)]),  # raises
    payload(3, 20, [(0, 1, 9.0), (1, 1, 9.0)]),  # late: only older hours
    payload(4, 30, [(2, 4, 2.0), (2, 2, 2.0)]),  # corrected twice, the last counts: clears
    payload(5, 40, [(3, None, 1.0)]),  # no index
    payload(6, 50, [(4, 5, 1.0), (3, 1, 1.0)]),  # raises
    payload(6, 50, [(4, 5, 1.0), (3, 1, 1.0)]),  # landed twice
    payload(7, 60, [(0, 5, 1.0)], province=2),  # raises at once
]


def landing_with(spark, folder, batches):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, API_RESPONSES).coalesce(1).write.mode("append").parquet(folder)
        yield n


def test_alerts_are_the_same_for_any_split_and_restart(spark):
    hour = [START + dt.timedelta(hours=h) for h in range(5)]
    expected = [(2, True, hour[2], 4), (4, False, hour[2], 2), (6, True, hour[4], 5), (7, True, hour[0], 5)]
    for size in (len(PAYLOADS), 3, 1):
        wh, folder = Warehouse(spark, new_run_dir(spark, "alerts")), new_run_dir(spark, "landing")
        batches = [PAYLOADS[i : i + size] for i in range(0, len(PAYLOADS), size)]
        # A stream of its own for each batch: all but the first start again from the checkpoint.
        for _ in landing_with(spark, folder, batches):
            alerts.air_quality_alert_stream(wh, folder, f"{wh.root}/_checkpoint").awaitTermination()
        found = alerts.read_alerts(wh).orderBy("response_id").collect()
        assert [(r.response_id, r.on_alert, r.date_time, r.air_quality_index) for r in found] == expected
        assert found[0].changed_at == START + dt.timedelta(minutes=10)


def test_versions_give_the_readings_of_any_time(spark, warehouse):
    rng = random.Random(1)
    rows = [payload(i, 5 * (i // 2), [(rng.randint(0, 3), rng.choice([None, 1, 2]), rng.choice([None, 1.0])) for _ in range(3)]) for i in range(60)]
    landed = {}
    for row in rows:
        for reading in json.loads(row[-1])["list"]:
            landed.setdefault(reading["dt"], []).append((row[7], reading["main"]["aqi"], reading["components"]["pm2_5"]))
    for part in (rows[:21], rows[21:40], rows[21:40], rows[40:]):
        history.extend_history(warehouse, spark.createDataFrame(part, API_RESPONSES))
    stored = history.read_history(warehouse)
    whole = history.readings_history(spark.createDataFrame(rows, API_RESPONSES))
    assert sorted(stored.collect(), key=str) == sorted(whole.collect(), key=str)
    for minutes in (-1, 0, 33, 70, 200):
        time = START + dt.timedelta(minutes=minutes)
        expected = {}
        for hour, values in landed.items():
            if known := [v for v in values if v[0] <= time]:
                expected[EPOCH + dt.timedelta(seconds=hour)] = known[-1][1:]
        found = history.readings_as_of(stored, time).collect()
        assert len(found) == len(expected)
        assert {r.date_time: (r.air_quality_index, r.pm2_5) for r in found} == expected


def readings(spark, means):
    """One reading for each (province, year, month, pm2_5)."""
    rows = [(p, None, *[None] * 5, pm, None, None, dt.datetime(y, m, 2), dt.datetime(y, m, 3)) for p, y, m, pm in means]
    return spark.createDataFrame(rows, AIR_POLLUTION)


def test_an_estimate_ignores_the_cells_own_readings(spark):
    rng = random.Random(2)
    means = [(p, 2023, m, 10.0 * p + 5 * m + rng.random()) for p in (1, 2, 3, 4) for m in range(1, 13) if rng.random() < 0.8]
    means += [(5, 2023, 4, 30.0), (6, 2023, 4, float("nan")), (7, 2020, 1, 3.0)]

    def estimate(rows):
        return {(r.province_id, r.year, r.month): r for r in complete_monthly_pm25(readings(spark, rows)).collect()}

    whole = estimate(means)
    assert len(whole) == 7 * 18 and all(0 <= r.estimated_pm2_5 < 200 for r in whole.values())
    assert whole[6, 2023, 4].observed_pm2_5 is None and whole[1, 2024, 6].observed_pm2_5 is None
    for cell in (means[0], means[20], (5, 2023, 4, 30.0)):
        rest = [m for m in means if m != cell]
        for changed in ([*rest, (*cell[:3], 987654.321)], [*rest, (*cell[:3], None)]):
            assert estimate(changed)[cell[:3]].estimated_pm2_5 == whole[cell[:3]].estimated_pm2_5
    assert {r.estimated_pm2_5 for r in estimate([(1, 2023, 1, 5.0)]).values()} == {0.0, 5.0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_the_provinces_own_average(spark, data_root, folder):
    rows = jobs.complete_monthly_pm25(spark, os.path.join(data_root, folder)).where("observed_pm2_5 is not null").toPandas()
    groups = rows.groupby("province_id")["observed_pm2_5"]
    rows["n"], rows["total"] = groups.transform("size"), groups.transform("sum")
    rows = rows[rows.n > 1]
    plain = (rows.observed_pm2_5 - (rows.total - rows.observed_pm2_5) / (rows.n - 1)).abs().mean()
    assert (rows.observed_pm2_5 - rows.estimated_pm2_5).abs().mean() < 0.7 * plain
