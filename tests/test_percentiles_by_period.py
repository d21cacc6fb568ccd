"""Percentiles from merged daily summaries against exact ranks."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from airshed import jobs
from airshed.plans import loads, summaries
from airshed.schemas import AIR_POLLUTION, POLLUTANTS
from airshed.sources.tables import read_table


def assert_ranks(row, values):
    values, n = sorted(values), len(values)
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        ranks = [i for i, x in enumerate(values, 1) if x == v]
        assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_given_periods_keep_the_bound(spark, odd_dir):
    values = defaultdict(list)
    for r in read_table(spark, odd_dir, "air_pollution").collect():
        for name, first, last in jobs.PERIODS:
            if first <= r.date_time.date() <= last:
                for p in POLLUTANTS:
                    if r[p] is not None and not math.isnan(r[p]):
                        values[name, r.province_id, p].append(r[p])
    got = {(r.period, r.province_id, r.pollutant): r for r in jobs.pollutant_percentiles_by_period(spark, odd_dir).collect()}
    assert got.keys() == values.keys()
    for key, row in got.items():
        assert_ranks(row, values[key])


def test_a_long_period_and_a_changed_day(spark, warehouse):
    # made-up readings: more values than a sketch keeps as they are
    rng, start = random.Random(1), dt.datetime(2020, 1, 1)
    rows = [(1, 1, rng.lognormvariate(3, 1), *[None] * 7, start + dt.timedelta(minutes=5 * i), start) for i in range(20000)]
    loads.import_tables(warehouse, {"air_pollution": spark.createDataFrame(rows, AIR_POLLUTION)})
    summaries.summarize_days(warehouse)
    period = [("all", dt.date(2020, 1, 1), dt.date(2020, 12, 31))]
    (row,) = summaries.pollutant_percentiles_by_period(summaries.read_summaries(warehouse), period).collect()
    assert_ranks(row, [r[2] for r in rows])
    rows = [(*r[:2], 1e6 if r[10].date() == dt.date(2020, 1, 2) else r[2], *r[3:]) for r in rows]
    loads.import_tables(warehouse, {"air_pollution": spark.createDataFrame(rows, AIR_POLLUTION)})
    summaries.summarize_days(warehouse, [dt.date(2020, 1, 2)])
    (row,) = summaries.pollutant_percentiles_by_period(summaries.read_summaries(warehouse), period).collect()
    assert_ranks(row, [r[2] for r in rows])
