"""Monthly figures kept by differences, against a full count, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from airshed.plans import increments, loads, reports
from airshed.schemas import AIR_POLLUTION, API_RESPONSES
from compare import normalized

START = dt.datetime(2024, 1, 30)


def payload(number: int, province: int, hours: dict[int, tuple]) -> tuple:
    first = int((START - dt.datetime(1970, 1, 1)).total_seconds())
    elements = [{"dt": first + h * 3600, "main": {"aqi": aqi}, "components": {"co": co, "no": 0.1}} for h, (aqi, co) in hours.items()]
    landed = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=number)
    return (number, province, 1.0, 1.0, "history", None, None, landed, 200, json.dumps({"list": elements}))


@pytest.fixture()
def filled(spark, warehouse):
    stored = [(1, 5, 9.5, *[None] * 4, float("nan"), None, None, START, START), (3, 2, 1.0, *[None] * 7, START, START)]
    loads.import_tables(warehouse, {"air_pollution": spark.createDataFrame(stored, AIR_POLLUTION)})
    increments.count_figures(warehouse)
    return warehouse


def load(wh, *payloads):
    increments.load_readings(wh, wh.spark.createDataFrame(payloads, API_RESPONSES))
    return {(r.province_id, r.month): r for r in increments.read_monthly_reports(wh).collect()}


def assert_counted(wh):
    kept = increments.read_monthly_reports(wh).drop("inserted_hours", "corrected_hours")
    full = reports.monthly_province_rollup(wh.read("air_pollution"))
    assert kept.columns == full.columns
    assert normalized(map(tuple, kept.collect())) == normalized(map(tuple, full.collect()))


def test_corrections_move_the_highest_index_down_and_empty_totals(filled):
    got = load(filled, payload(1, 1, {0: (2, None), 1: (3, None), 48: (4, 7.0)}))
    january, february = got[1, 1], got[1, 2]
    assert (january.highest_air_quality_index, january.total_co, january.avg_co) == (3, None, None)
    assert (january.inserted_hours, january.corrected_hours) == (1, 1)
    assert (february.readings, february.total_co, february.inserted_hours) == (1, 7.0, 1)
    assert (got[3, 1].inserted_hours, got[3, 1].corrected_hours, got[3, 1].total_co) == (0, 0, 1.0)
    again = load(filled, payload(1, 1, {0: (2, None), 1: (3, None), 48: (4, 7.0)}))
    assert again[1, 1].inserted_hours == again[1, 1].corrected_hours == 0
    assert_counted(filled)


def test_any_loads_equal_a_full_count(filled):
    rng = random.Random(5)
    # A value that no sensor gives comes and goes with the others.
    payloads = [
        payload(i, rng.choice([1, 1, 2]), {rng.randrange(60): (rng.choice([1, 3, 5, None]), rng.choice([0.1, 1e20, None, 7.7])) for _ in range(20)})
        for i in range(1, 10)
    ]
    for at in range(0, 9, 3):
        load(filled, *payloads[at:at + 3])
        assert_counted(filled)


@pytest.mark.parametrize("step", ["upsert_facts", "replace_from_staged"])
def test_a_lost_load_is_finished_once(filled, monkeypatch, step):
    def lost(*args):
        raise RuntimeError("writer lost")

    one = payload(1, 1, {0: (1, 2.0), 5: (4, 3.0)})
    with monkeypatch.context() as m:
        m.setattr(increments, step, lost)
        with pytest.raises(RuntimeError, match="writer lost"):
            load(filled, one)
    got = load(filled, one)
    assert (got[1, 1].readings, got[1, 1].total_co) == (2, 5.0)
    assert_counted(filled)
