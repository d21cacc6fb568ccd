"""Physical plans: no Python in the report path, pruned scans, one shuffle for the monthly aggregate."""

from __future__ import annotations

from airshed import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sample_dir):
    for name in ("monthly_avg_pollutants_by_province", "monthly_rank_pollutants_by_provinces",
                 "exposure_pollutants_by_population", "air_quality_trend_next_month", "normalize_readings",
                 "rolling_24h_pm25", "validate_payloads"):
        plan = _plan(getattr(jobs, name)(spark, sample_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_regulation_report_reads_only_needed_columns(spark, sample_dir):
    df = jobs.monthly_regulation_by_province(spark, sample_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "air_pollution" in line and "ReadSchema" in line]
    assert scan, text
    assert "co:" not in scan[0] and "pm10" not in scan[0]


def test_dimension_join_is_broadcast_by_size(spark, sample_dir):
    plan = _plan(jobs.monthly_avg_pollutants_by_province(spark, sample_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_results_do_not_depend_on_session_zone(spark, sample_dir):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(map(repr, jobs.monthly_regulation_by_province(spark, sample_dir).collect()))
        b = sorted(map(repr, jobs.normalize_readings(spark, sample_dir).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        c = sorted(map(repr, jobs.monthly_regulation_by_province(spark, sample_dir).collect()))
        d = sorted(map(repr, jobs.normalize_readings(spark, sample_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == c
    assert b == d


def test_requests_and_coverage_do_not_depend_on_session_zone(spark, sample_dir):
    old = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append((
                sorted(map(repr, jobs.refetch_plan(spark, sample_dir).collect())),
                sorted(map(repr, jobs.hourly_coverage(spark, sample_dir).collect())),
                sorted(map(repr, jobs.request_windows(spark, sample_dir).collect())),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1]


def test_trailing_window_scans_the_readings_once(spark, sample_dir):
    plan = _plan(jobs.rolling_24h_pm25(spark, sample_dir))
    assert plan.count("FileScan parquet") == 1, plan


def test_payload_filters_stay_above_the_parse(spark, sample_dir):
    for name in ("validate_payloads", "normalize_readings", "reading_corrections", "late_arrivals", "key_violations"):
        plan = _plan(getattr(jobs, name)(spark, sample_dir))
        filters = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Filter")]
        assert not any("from_json" in line for line in filters), (name, filters)
