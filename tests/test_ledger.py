"""Run ledger: next run ids, appended events and outcomes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airshed.operators.upsert import KeyViolation
from airshed.plans import ledger, pipeline
from airshed.schemas import RUN_LOGS

T = dt.datetime(2024, 1, 1)


def _ledger(spark, rows):
    return spark.createDataFrame([(p, r, T + dt.timedelta(hours=i), s, None, None) for i, (p, r, s) in enumerate(rows)], RUN_LOGS)


def test_next_run_id(spark):
    empty = spark.createDataFrame([], RUN_LOGS)
    assert [tuple(r) for r in ledger.next_run_id(empty, ["a"]).collect()] == [("a", 1)]
    log = _ledger(spark, [("a", 1, "start"), ("a", 4, "fail"), ("b", 9, "start")])
    got = {r.pipeline_name: r.next_run_id for r in ledger.next_run_id(log, ["c"]).collect()}
    assert got == {"a": 5, "b": 10, "c": 1}


def test_outcomes(spark):
    log = _ledger(spark, [("a", 1, "start"), ("a", 1, "success"), ("a", 2, "start"), ("b", 1, "start"), ("b", 1, "fail")])
    got = {(r.pipeline_name, r.run_id): r.outcome for r in ledger.run_outcomes(log).collect()}
    assert got == {("a", 1): "success", ("a", 2): "unfinished", ("b", 1): "fail"}


def test_record_runs_numbers_consecutively_and_refuses_repeats(spark, warehouse):
    _ledger(spark, [("a", 3, "start")]).write.parquet(warehouse.path("run_logs"))
    runs = spark.createDataFrame(
        [("a", T + dt.timedelta(days=2), T + dt.timedelta(days=2, hours=1), "success", "ok"),
         ("a", T + dt.timedelta(days=1), T + dt.timedelta(days=1, hours=1), "fail", "boom"),
         ("new", T, T, "success", None)],
        "pipeline_name string, started_at timestamp_ntz, ended_at timestamp_ntz, outcome string, logs string",
    )
    out = pipeline.record_run_events(warehouse, runs)
    got = sorted((r.pipeline_name, r.run_id, r.status) for r in out.collect())
    assert got == [("a", 4, "fail"), ("a", 4, "start"), ("a", 5, "start"), ("a", 5, "success"),
                   ("new", 1, "start"), ("new", 1, "success")]
    with pytest.raises(KeyViolation):
        pipeline.append_ledger_rows(warehouse, out)


def test_config_is_stored_without_secrets():
    # made-up key value for the test
    text = ledger.redact_config({"api_key": "abc123", "nested": {"password": "x", "chunk_size": 1500}, "ids": [1, 2]})
    assert "abc123" not in text and "password" not in text and "1500" in text


def test_failed_run_records_fail_and_raises(spark, warehouse):
    from airshed.schemas import API_RESPONSES, GAZETTEER

    # made-up landed payload whose province id is missing, so the load must refuse it
    body = '{"list":[{"dt":1675191600,"main":{"aqi":2},"components":{"co":3}}]}'
    landed = spark.createDataFrame([(1, None, 1.0, 1.0, "current", None, None, T, 200, body)], API_RESPONSES)
    gazetteer = spark.createDataFrame([(1, "T1", "D1", "Alpha", "1.0", "2.0", None)], GAZETTEER)
    census = spark.createDataFrame([(1, "North", "Alpha Province", "Total", 5.0)],
                                   "row_no bigint, region string, province string, age_group string, y2022 double")
    with pytest.raises(KeyViolation):
        pipeline.full_elt_run(warehouse, gazetteer, census, landed, pipeline_name="nightly", province_ids=None)
    rows = sorted((r.run_id, r.status) for r in warehouse.read("run_logs").filter("pipeline_name = 'nightly'").collect())
    assert rows == [(1, "fail"), (1, "start")]
    fail = warehouse.read("run_logs").filter("status = 'fail'").first()
    assert "KeyViolation" in fail.logs and fail.config is not None


def test_run_loads_every_province(spark, warehouse):
    from airshed.schemas import API_RESPONSES, GAZETTEER

    # made-up landed payloads
    body = '{"list":[{"dt":1675191600,"main":{"aqi":2},"components":{"co":3}}]}'
    landed = spark.createDataFrame(
        [(i, i, 1.0, 1.0, "current", None, None, T, 200, body) for i in (1, 6, 70)], API_RESPONSES
    )
    gazetteer = spark.createDataFrame([(1, "T1", "D1", "Alpha", "1.0", "2.0", None)], GAZETTEER)
    census = spark.createDataFrame([(1, "North", "Alpha Province", "Total", 5.0)],
                                   "row_no bigint, region string, province string, age_group string, y2022 double")
    pipeline.full_elt_run(warehouse, gazetteer, census, landed)
    assert sorted(r.province_id for r in warehouse.read("air_pollution").collect()) == [1, 6, 70]


def test_secret_values_leave_config_text(spark):
    # Invented credentials.
    texts = ['{"api_key": "ab\\"c", "city": "x"}', '{"db":{"Password":12,"host":"h"},"tokens":["a","b"]}', None, "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "config string")
    from airshed.plans.ledger import redact_text

    assert [r[0] for r in rows.select(redact_text("config")).collect()] == [
        '{"api_key": null, "city": "x"}', '{"db":{"Password":null,"host":"h"},"tokens":null}', None, "{}",
    ]


def test_nested_secrets_are_removed():
    # made-up credentials for the test
    text = '{"credentials": {"a": {"b": [1, "}"]}, "pw": "hunter2"}, "note": "say \\"password\\": x", "P\\u0061ssword" : "é", "n": 1}'
    kept = ledger.without_secrets(text)
    assert json.loads(kept) == {"credentials": None, "note": 'say "password": x', "Password": None, "n": 1}
    assert ledger.without_secrets("password=hunter2") is None
