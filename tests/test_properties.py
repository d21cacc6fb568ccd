"""Properties of the keyed merge, checked on generated batches against a brute-force model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from airshed.operators.upsert import upsert_facts, write_partitioned_facts
from airshed.schemas import AIR_POLLUTION, MONTHLY
from airshed.sources.tables import Warehouse, new_run_dir

LOAD = dt.datetime(2024, 1, 1)
BASE = dt.datetime(2023, 1, 31, 20)
SCHEMA = T.StructType(
    AIR_POLLUTION.fields
    + [
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

reading = st.tuples(
    st.integers(1, 3),                                   # province
    st.integers(0, 8),                                   # hour offset (crosses a month end)
    st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),  # co
    st.integers(0, 5),                                   # landing minute
    st.integers(1, 4),                                   # response id
)


def _rows(readings):
    out = []
    for pos, (p, h, co, minute, rid) in enumerate(readings):
        out.append((p, 1, co, None, None, None, None, None, None, None, BASE + dt.timedelta(hours=h), LOAD,
                    dt.datetime(2024, 1, 1, 0, minute), rid, pos))
    return out


def _expected(stored, readings):
    table = {(p, BASE + dt.timedelta(hours=h)): (None, co) for p, h, co in stored}
    best = {}
    for pos, (p, h, co, minute, rid) in enumerate(readings):
        key = (p, BASE + dt.timedelta(hours=h))
        order = (minute, rid, pos)
        if key not in best or order > best[key][0]:
            best[key] = (order, co)
    for key, (_, co) in best.items():
        table[key] = (None, co)
    return sorted((k[0], k[1], v[1]) for k, v in table.items())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    stored=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 8), st.floats(0, 9, allow_nan=False)),
                    max_size=6, unique_by=lambda r: (r[0], r[1])),
    readings=st.lists(reading, min_size=1, max_size=12),
    split=st.integers(0, 12),
    reverse=st.booleans(),
)
def test_any_split_and_order_gives_the_last_landed_value(spark, stored, readings, split, reverse):
    wh = Warehouse(spark, new_run_dir(spark, "prop"), fact_partitions=MONTHLY)
    base = [(p, 1, co, None, None, None, None, None, None, None, BASE + dt.timedelta(hours=h), LOAD) for p, h, co in stored]
    write_partitioned_facts(spark.createDataFrame(base, AIR_POLLUTION), wh.path("air_pollution"))
    rows = _rows(readings)
    parts = [rows[:split], rows[split:]]
    if reverse:
        parts.reverse()
    for i, part in enumerate(parts):
        if part:
            upsert_facts(spark, wh.path("air_pollution"), spark.createDataFrame(part, SCHEMA), f"{wh.root}/_s{i}")
    # replaying the first part again changes nothing
    if parts[0]:
        upsert_facts(spark, wh.path("air_pollution"), spark.createDataFrame(parts[0], SCHEMA), f"{wh.root}/_r")
    got = sorted((r.province_id, r.date_time, r.co) for r in wh.read("air_pollution").collect())
    assert got == _expected(stored, readings)
