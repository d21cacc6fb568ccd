"""Payload validation and normalization on hand-built bodies, plus a brute-force check on the odd data."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airshed.plans import readings
from airshed.schemas import API_RESPONSES

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _responses(spark, rows):
    full = [
        (rid, pid, 13.0, 100.0, "history", None, None, T0 + dt.timedelta(minutes=rid), status, body)
        for rid, pid, status, body in rows
    ]
    return spark.createDataFrame(full, API_RESPONSES)


# Made-up payload bodies for the test, one per rejection rule plus loadable ones.
BODIES = [
    (1, 1, 200, '{"list":[{"dt":1675191600,"main":{"aqi":2},"components":{"co":3}}]}', None),
    (2, 1, 200, '{"list":[{"main":{"aqi":2}}]}', None),
    (3, 1, 200, '{"list":[]}', None),
    (4, 1, 200, "oops", "not_json"),
    (5, 1, 200, "{}", "no_list"),
    (6, 1, 200, '{"list":[{"dt":1,"components":{"co":"bad"}}]}', "bad_value"),
    (7, 1, 200, None, "not_json"),
    (8, 1, 502, "<html>bad gateway</html>", "http_error"),
    (9, 1, 200, '{"list":"x"}', "no_list"),
    (10, 1, 200, '{"list":[1,2]}', "bad_value"),
    (11, 1, 200, '{"list":[{"dt":1.5}]}', "bad_value"),
    (12, 1, 200, '[{"list":[]}]', "not_json"),
    (13, 1, 200, '{"list":[null]}', "bad_value"),
    (14, 1, 200, '{"list":[{"dt":1,"main":{"aqi":"2"}}]}', "bad_value"),
    (15, 1, 200, '{"list":[{"dt":7200,"main":{"aqi":9},"components":{"co":null,"extra":"x"}}],"coord":{}}', None),
]


def test_rejection_reasons(spark):
    df = _responses(spark, [b[:4] for b in BODIES])
    got = {r.response_id: r.reason for r in readings.validate_payloads(df).collect()}
    expected = {b[0]: b[4] for b in BODIES if b[4] is not None}
    assert got == expected


def test_normalized_rows(spark):
    df = _responses(spark, [b[:4] for b in BODIES])
    load = dt.datetime(2024, 6, 3, 12, 0, 0)
    rows = sorted(readings.normalize_readings(df, load).collect(), key=lambda r: r.date_time)
    assert len(rows) == 2
    first, second = rows
    assert first.date_time == dt.datetime(1970, 1, 1, 2, 0, 0)
    assert first.air_quality_index == 9 and first.co is None
    assert second.date_time == dt.datetime(2023, 1, 31, 19, 0, 0)
    assert second.air_quality_index == 2 and second.co == 3.0 and second.no is None
    assert second.created_at == load


@pytest.mark.parametrize("zone", ["UTC", "Asia/Bangkok", "America/New_York"])
def test_reading_time_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _responses(spark, [BODIES[0][:4]])
        (row,) = readings.normalize_readings(df, dt.datetime(2024, 1, 1)).collect()
        assert row.date_time == dt.datetime(2023, 1, 31, 19, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_landed_copies_count_once(spark):
    body = '{"list":[{"dt":3600,"main":{"aqi":1}},{"dt":7200,"main":{"aqi":2}}]}'
    df = _responses(spark, [(1, 1, 200, body), (1, 1, 200, body), (2, 1, 200, body)])
    assert readings.normalize_readings(df, T0).count() == 4


def _brute_reason(status, body):
    if status != 200:
        return "http_error"
    if body is None:
        return "not_json"
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    lst = obj.get("list")
    if not isinstance(lst, list):
        return "no_list"

    def is_int(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool))

    def is_num(v):
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    for e in lst:
        if not isinstance(e, dict):
            return "bad_value"
        if not is_int(e.get("dt")):
            return "bad_value"
        main = e.get("main")
        if main is not None and (not isinstance(main, dict) or not is_int(main.get("aqi"))):
            return "bad_value"
        comps = e.get("components")
        if comps is not None:
            if not isinstance(comps, dict):
                return "bad_value"
            for p in ("co", "no", "no2", "o3", "so2", "pm2_5", "nh3", "pm10"):
                if not is_num(comps.get(p)):
                    return "bad_value"
    return None


def test_reasons_match_brute_force_on_odd_data(spark, odd_dir):
    from airshed.sources.tables import read_table

    responses = read_table(spark, odd_dir, "api_responses")
    got = {r.response_id: r.reason for r in readings.validate_payloads(responses).collect()}
    expected = {}
    for r in responses.select("response_id", "http_status", "body").collect():
        reason = _brute_reason(r.http_status, r.body)
        if reason is not None:
            expected[r.response_id] = reason
    assert got == expected


def test_reading_zone_moves_the_month(spark):
    df = _responses(spark, [BODIES[0][:4]])
    (row,) = readings.normalize_readings(df, dt.datetime(2024, 1, 1), zone="Asia/Bangkok").collect()
    assert row.date_time == dt.datetime(2023, 2, 1, 2, 0, 0)


def test_only_single_valid_objects_load(spark):
    # Bodies damaged on purpose for the test.
    reading = '{"dt":1700000000,"main":{"aqi":2},"components":{"co":%s}}'
    good = '{"list":[' + reading % "1.5" + "]}"
    cases = {
        good: None,
        good + " ": None,
        "": "not_json",
        "  ": "not_json",
        "null": "not_json",
        good + " trailing": "not_json",
        good + good: "not_json",
        good + "," + good: "not_json",
        good + ',"x":1': "not_json",
        good.replace('"', "'"): "not_json",
        '{"list":[' + reading % "NaN" + "]}": "not_json",
        '{"list":[' + reading % '"NaN"' + "]}": "bad_value",
        '{"list":[' + reading % '"Infinity"' + "]}": "bad_value",
        good.replace("1700000000", "999999999999999"): "bad_value",
        '{"list":5}': "no_list",
        "{}": "no_list",
    }
    rows = [(i, 1, None, 200, body) for i, body in enumerate(cases)]
    landed = spark.createDataFrame(rows, "response_id long, province_id long, fetched_at timestamp_ntz, http_status int, body string")
    from airshed.plans.readings import stage_payloads, staged_readings, validate_payloads

    found = {r.response_id: r.reason for r in validate_payloads(landed).collect()}
    assert {body: found.get(i) for i, body in enumerate(cases)} == cases
    assert staged_readings(stage_payloads(landed)).count() == 2
