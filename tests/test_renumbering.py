"""New province ids for all stored tables at once, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.operators import upsert
from airshed.plans import loads, renumber
from airshed.schemas import AIR_POLLUTION, GAZETTEER, POPULATION, PROVINCE

HOUR, LOADED = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
TABLES = ("province", "population", "air_pollution", "air_pollution_set_aside", "population_set_aside")


def reading(province, hour, aqi, loaded=0):
    time = LOADED + dt.timedelta(hours=loaded)
    return (province, aqi, *[None] * 5, float("nan"), None, None, HOUR + dt.timedelta(hours=hour), time)


@pytest.fixture()
def filled(spark, warehouse):
    # Fresh ids: Beta 1, Alpha 2.  Stored: 1 and 3 are Alpha, 2 is Beta, 4 has no name, 5 no fresh row.
    stored = [(1, "Alpha", 1.0, 1.0), (2, " Beta\t", 2.0, 2.0), (3, "Alpha", 3.0, 3.0), (4, None, 4.0, 4.0), (5, "alpha", 5.0, 5.0)]
    facts = [reading(1, 0, 1), reading(3, 0, 3, loaded=1), reading(1, 1, 1), reading(3, 1, 3), reading(2, 0, 2),
             reading(4, 0, 4), reading(5, 800, 5), reading(9, 0, 9)]
    loads.import_tables(warehouse, {
        "province": spark.createDataFrame(stored, PROVINCE),
        "population": spark.createDataFrame([(3, 2020, 30.0), (1, 2020, 10.0), (2, 2020, 20.0), (9, 2020, 90.0)], POPULATION),
        "air_pollution": spark.createDataFrame(facts, AIR_POLLUTION),
    })
    lines = [(1, "T", "D", "Beta", "2", "2", None), (2, "T", "D", " Alpha", "1", "1", None)]
    return warehouse, spark.createDataFrame(lines, GAZETTEER)


def contents(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in TABLES if wh.exists(name)}


def test_all_tables_take_the_new_ids(filled):
    wh, gazetteer = filled
    renumber.renumber_provinces(wh, gazetteer)
    found = {(r.province_id, r.date_time.hour, r.air_quality_index) for r in wh.read("air_pollution").collect()}
    assert found == {(2, 0, 3), (2, 1, 1), (1, 0, 2)}
    assert {tuple(r) for r in wh.read("population").collect()} == {(2, 2020, 10.0), (1, 2020, 20.0)}
    assert {r.province_id for r in wh.read("air_pollution_set_aside").collect()} == {4, 5, 9}
    assert [r.province_id for r in wh.read("population_set_aside").collect()] == [9]
    before = contents(wh)
    renumber.renumber_provinces(wh, gazetteer)
    assert contents(wh) == before


@pytest.mark.parametrize("switched", [0, 1, 3])
def test_a_lost_run_leaves_no_table_renumbered_alone(spark, filled, monkeypatch, switched):
    wh, gazetteer = filled
    whole, done = upsert._overwrite_whole, []

    def stop_after(*args):
        if len(done) == switched:
            raise RuntimeError("lost")
        done.append(args)
        whole(*args)

    monkeypatch.setattr(upsert, "_overwrite_whole", stop_after)
    with pytest.raises(RuntimeError, match="lost"):
        renumber.renumber_provinces(wh, gazetteer)
    monkeypatch.setattr(upsert, "_overwrite_whole", whole)
    # Any writer, here of no reading at all, first finishes what the lost one began.
    loads.create_missing_tables(wh)
    finished = contents(wh)
    assert {r.province_id for r in wh.read("air_pollution").collect()} == {1, 2}
    renumber.renumber_provinces(wh, gazetteer)
    assert contents(wh) == finished
