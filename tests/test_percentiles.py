"""Approximate monthly percentiles against exact ranks computed in Python."""

from __future__ import annotations

import math
from collections import defaultdict

from airshed import jobs
from airshed.sources.tables import read_table


def test_percentiles_within_one_percent_of_rank(spark, odd_dir):
    got = {(r.province_id, r.year, r.month): r for r in jobs.pm25_percentiles_monthly(spark, odd_dir).collect()}
    values = defaultdict(list)
    for r in read_table(spark, odd_dir, "air_pollution").select("province_id", "date_time", "pm2_5").collect():
        if r.pm2_5 is not None and not math.isnan(r.pm2_5):
            values[(r.province_id, r.date_time.year, r.date_time.month)].append(r.pm2_5)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n, (key, q)
