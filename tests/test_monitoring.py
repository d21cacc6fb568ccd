"""Monitoring jobs on small tables with known answers."""

from __future__ import annotations

import datetime as dt

from airshed.plans import dimensions, quality
from airshed.schemas import AIR_POLLUTION, PROVINCE


def _readings(spark, rows):
    """Rows of (province, time, pm2_5)."""
    full = [(p, 1, None, None, None, None, None, pm, None, None, t, dt.datetime(2024, 1, 1)) for p, t, pm in rows]
    return spark.createDataFrame(full, AIR_POLLUTION)


def test_one_reading_far_above_its_month_is_a_spike(spark):
    hours = [dt.datetime(2023, 1, 1, h) for h in range(21)]
    rows = [(1, t, 101.0 if t.hour == 7 else 1.0) for t in hours]
    # The same value is no spike where it is usual, and a NaN does not count.
    rows += [(2, t, 101.0) for t in hours] + [(1, dt.datetime(2023, 1, 2), float("nan"))]
    found = quality.spike_readings(_readings(spark, rows)).collect()
    assert [(r.province_id, r.date_time, r.pm2_5) for r in found] == [(1, hours[7], 101.0)]


def test_coverage_counts_distinct_hours_of_the_span(spark):
    rows = [(1, dt.datetime(2023, 1, 31, h), 1.0) for h in (0, 1, 1, 2)] + [(1, dt.datetime(2023, 1, 30, 23), 1.0)]
    found = quality.hourly_coverage(_readings(spark, rows), dt.datetime(2023, 1, 31), dt.datetime(2023, 2, 2)).collect()
    assert {(r.month, r.observed_hours, r.expected_hours, r.coverage) for r in found} == {(1, 3, 24, 0.125), (2, 0, 24, 0.0)}


def test_province_keys_that_repeat_or_lack_a_name(spark):
    rows = [(1, "A", 1.0, 1.0), (1, "B", 2.0, 2.0), (3, None, 2.0, 2.0), (4, "B", 5.0, 5.0), (5, "C", 6.0, 6.0)]
    found = dimensions.province_key_integrity(spark.createDataFrame(rows, PROVINCE)).collect()
    assert {(r.province_id, r.province_name, r.issue) for r in found} == {
        (1, "A", "duplicate_id"),
        (1, "B", "duplicate_id"),
        (1, "B", "duplicate_point"),
        (1, "B", "duplicate_name"),
        (3, None, "duplicate_point"),
        (3, None, "null_name"),
        (4, "B", "duplicate_name"),
    }
