"""Keyed writes: last landed value wins, untouched months stay, columns never swap."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import types as T

from airshed.operators import upsert
from airshed.operators.upsert import KeyViolation, append_facts, upsert_dimension, upsert_facts, write_partitioned_facts
from airshed.schemas import AIR_POLLUTION, DAILY, MONTHLY, POPULATION
from airshed.sources.tables import Warehouse, new_run_dir

T0 = dt.datetime(2023, 1, 5, 0)
T1 = dt.datetime(2023, 1, 6, 0)
T2 = dt.datetime(2023, 2, 1, 0)
LOAD = dt.datetime(2024, 1, 1)


def _facts(spark, rows):
    full = [(pid, 1, co, None, None, None, None, None, None, None, t, LOAD) for pid, t, co in rows]
    return spark.createDataFrame(full, AIR_POLLUTION)


def _batch(spark, rows):
    """Rows (province, time, co) in landing order."""
    full = [
        (pid, 1, co, None, None, None, None, None, None, None, t, LOAD, dt.datetime(2024, 1, 1, 0, i), 100 + i, 0)
        for i, (pid, t, co) in enumerate(rows)
    ]
    schema = T.StructType(
        AIR_POLLUTION.fields
        + [
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("response_id", T.LongType()),
            T.StructField("pos", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(full, schema)


def _state(wh):
    return sorted((r.province_id, r.date_time, r.co) for r in wh.read("air_pollution").collect())


@pytest.fixture(params=[MONTHLY, DAILY], ids=["monthly", "daily"])
def stored(request, spark):
    wh = Warehouse(spark, new_run_dir(spark, "test"), fact_partitions=request.param)
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    write_partitioned_facts(_facts(spark, [(1, T0, 1.0), (1, T1, 2.0), (1, T2, 3.0)]), wh.path("air_pollution"),
                            partitions=wh.fact_partitions)
    yield wh
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def _files(wh, ym):
    return sorted(glob.glob(os.path.join(wh.path("air_pollution").removeprefix("file:"), f"ym={ym}", "**", "*.parquet"), recursive=True))


def test_last_landed_value_wins_and_february_untouched(spark, stored):
    wh = stored
    feb_before = [(f, os.path.getmtime(f)) for f in _files(wh, 202302)]
    assert feb_before
    batch = _batch(spark, [(1, T1, 20.0), (1, T1, 21.0), (1, T0, None), (2, T0, 5.0)])
    touched = upsert_facts(spark, wh.path("air_pollution"), batch, f"{wh.root}/_staging/a", wh.fact_partitions)
    assert touched == [202301]
    assert _state(wh) == [(1, T0, None), (1, T1, 21.0), (1, T2, 3.0), (2, T0, 5.0)]
    assert [(f, os.path.getmtime(f)) for f in _files(wh, 202302)] == feb_before
    upsert_facts(spark, wh.path("air_pollution"), batch, f"{wh.root}/_staging/b", wh.fact_partitions)
    assert _state(wh) == [(1, T0, None), (1, T1, 21.0), (1, T2, 3.0), (2, T0, 5.0)]


def test_split_batches_give_the_same_table(spark, stored):
    wh = stored
    rows = [(1, T1, 20.0), (1, T1, 21.0), (1, T0, None), (2, T0, 5.0)]
    whole = _batch(spark, rows)
    late_first = whole.filter("response_id >= 102")
    early = whole.filter("response_id < 102")
    upsert_facts(spark, wh.path("air_pollution"), late_first, f"{wh.root}/_staging/c", wh.fact_partitions)
    upsert_facts(spark, wh.path("air_pollution"), early, f"{wh.root}/_staging/d", wh.fact_partitions)
    assert _state(wh) == [(1, T0, None), (1, T1, 21.0), (1, T2, 3.0), (2, T0, 5.0)]


def test_null_key_refuses_the_batch(spark, stored):
    wh = stored
    before = _state(wh)
    batch = _batch(spark, [(None, T0, 9.0)])
    with pytest.raises(KeyViolation):
        upsert_facts(spark, wh.path("air_pollution"), batch, f"{wh.root}/_staging/e", wh.fact_partitions)
    assert _state(wh) == before


def test_append_refuses_repeated_or_stored_keys(spark, stored):
    wh = stored
    before = _state(wh)
    with pytest.raises(KeyViolation):
        append_facts(spark, wh.path("air_pollution"), _facts(spark, [(5, T0, 1.0), (5, T0, 2.0)]), wh.fact_partitions)
    with pytest.raises(KeyViolation):
        append_facts(spark, wh.path("air_pollution"), _facts(spark, [(1, T0, 1.0)]), wh.fact_partitions)
    assert _state(wh) == before
    append_facts(spark, wh.path("air_pollution"), _facts(spark, [(7, T0, 1.0)]), wh.fact_partitions)
    assert (7, T0, 1.0) in _state(wh)


def test_dimension_upsert_keeps_column_order(spark, warehouse):
    path = warehouse.path("population")
    spark.createDataFrame([(1, 2021, 9.0)], POPULATION).write.parquet(path)
    batch = spark.createDataFrame([(2, 2022, 5.0, 3), (2, 2022, None, 7)], "province_id bigint, year int, num_population double, row_no bigint")
    upsert_dimension(spark, path, batch, ["year", "province_id"], POPULATION, f"{warehouse.root}/_staging/p", order=["row_no"])
    got = sorted(tuple(r) for r in warehouse.read("population").collect())
    assert got == [(1, 2021, 9.0), (2, 2022, None)]


def test_a_batch_without_landing_order_replaces_stored_hours(spark, warehouse):
    path = warehouse.path("air_pollution")
    write_partitioned_facts(_batch(spark, [(1, T0, 1.0), (2, T0, 5.0)]), path)
    upsert_facts(spark, path, _facts(spark, [(1, T0, 2.0)]), f"{warehouse.root}/_staging/plain")
    assert {r.province_id: r.co for r in warehouse.read("air_pollution").collect()} == {1: 2.0, 2: 5.0}


def test_a_writer_lost_midway_loses_no_row(spark, stored, monkeypatch):
    wh = stored
    path = wh.path("air_pollution")

    def lost(*_):
        # What a writer leaves that is lost after it removed the files of the partition it replaces.
        shutil.rmtree(f"{path.removeprefix('file:')}/ym=202301" + ("/d=5" if wh.fact_partitions == DAILY else ""))
        raise OSError("made-up loss of the writer")

    with monkeypatch.context() as broken:
        broken.setattr(upsert, "_overwrite", lost)
        with pytest.raises(OSError):
            upsert_facts(spark, path, _batch(spark, [(1, T0, 7.0)]), f"{wh.root}/_staging/f", wh.fact_partitions)
    assert (1, T0) not in [row[:2] for row in _state(wh)]
    upsert_facts(spark, path, _batch(spark, [(2, T2, 8.0)]), f"{wh.root}/_staging/g", wh.fact_partitions)
    assert _state(wh) == [(1, T0, 7.0), (1, T1, 2.0), (1, T2, 3.0), (2, T2, 8.0)]
