"""Request planning: epoch bounds by zone, current requests on today's runs, refused ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.plans import requests
from airshed.schemas import AIR_POLLUTION, PROVINCE


@pytest.fixture()
def province(spark):
    return spark.createDataFrame([(1, "Alpha", 13.0, 100.0), (2, "Beta", 14.0, 101.0), (9, "Iota", 1.0, 1.0)], PROVINCE)


def test_default_bounds_in_utc(province):
    rows = requests.request_windows(province, [1, 2, 7], today=dt.date(2025, 1, 1)).collect()
    assert sorted((r.province_id, r.endpoint, r.start_epoch, r.end_epoch) for r in rows) == [
        (1, "history", 1672531200, 1717372800), (2, "history", 1672531200, 1717372800)
    ]


def test_local_midnight_in_another_zone(province):
    (row,) = requests.request_windows(province, [1], today=dt.date(2025, 1, 1), zone="Asia/Bangkok").collect()
    assert row.start_epoch == 1672531200 - 7 * 3600


def test_today_adds_current_requests(province):
    rows = requests.request_windows(province, [1], end_date=dt.date(2024, 6, 3), today=dt.date(2024, 6, 3)).collect()
    assert sorted(r.endpoint for r in rows) == ["current", "history"]
    current = [r for r in rows if r.endpoint == "current"][0]
    assert current.start_epoch is None and current.end_epoch is None


def test_refused_ranges(province):
    with pytest.raises(ValueError):
        requests.request_windows(province, [1], end_date=dt.date(2030, 1, 1), today=dt.date(2025, 1, 1))
    with pytest.raises(ValueError):
        requests.request_windows(province, [1], start_date=dt.date(2024, 1, 2), end_date=dt.date(2024, 1, 1),
                                 today=dt.date(2025, 1, 1))


def test_stored_hours_do_not_depend_on_the_session_zone(spark):
    # The zone's clocks skip an hour on this day.
    day = dt.datetime(2023, 3, 12)
    rows = [(1, None, *[None] * 8, day + dt.timedelta(hours=h), day) for h in range(20)]
    readings = spark.createDataFrame(rows, AIR_POLLUTION)
    province = spark.createDataFrame([(1, "Alpha", 1.0, 2.0)], PROVINCE)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert requests.refetch_plan(readings, province, [1], day.date(), day.date() + dt.timedelta(days=1)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
