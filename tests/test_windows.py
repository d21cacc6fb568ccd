"""Per-reading windows and gap finding against brute-force Python on hand-built series."""

from __future__ import annotations

import datetime as dt
import math
import random

from airshed.plans import quality
from airshed.schemas import AIR_POLLUTION

LOAD = dt.datetime(2024, 1, 1)


def _series(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for pid in (1, 2):
        t = dt.datetime(2023, 1, 30, 20)
        for _ in range(300):
            t += dt.timedelta(hours=rnd.choice([1, 1, 1, 2, 5, 30]))
            pm = rnd.choice([None, float("nan"), round(rnd.uniform(0, 80), 2)])
            rows.append((pid, 1, None, None, None, None, None, pm, None, None, t, LOAD))
    return spark.createDataFrame(rows, AIR_POLLUTION), rows


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_rolling_24h_matches_brute_force(spark):
    df, rows = _series(spark)
    got = {(r.province_id, r.date_time): (r.readings_24h, r.pm2_5_24h) for r in quality.rolling_24h_pm25(df).collect()}
    assert len(got) == len(rows)
    for pid, _, _, _, _, _, _, _, _, _, t, _ in rows:
        vals = [_clean(r[7]) for r in rows if r[0] == pid and t - dt.timedelta(hours=24) < r[10] <= t]
        vals = [v for v in vals if v is not None]
        n, mean = got[(pid, t)]
        assert n == len(vals)
        assert (mean is None and not vals) or abs(mean - sum(vals) / len(vals)) < 1e-9


def test_gaps_match_brute_force_across_months(spark):
    df, rows = _series(spark)
    got = sorted((r.province_id, r.gap_start, r.gap_end, r.missing_hours) for r in quality.reading_gaps(df, 24).collect())
    expected = []
    for pid in (1, 2):
        ts = sorted({r[10] for r in rows if r[0] == pid})
        for a, b in zip(ts, ts[1:]):
            missing = int((b - a).total_seconds() // 3600) - 1
            if missing >= 24:
                expected.append((pid, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1), missing))
    assert got == sorted(expected)
