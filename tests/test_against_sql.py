"""Every deterministic job against an independent DuckDB statement of its result.

The statements live beside the jobs' code; here each job runs on Spark and
its rows are compared with DuckDB's over the same Parquet tables, on the
sample data and on the odd data (nulls, NaN, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from airshed import jobs
from airshed.plans import dimensions, history, increments, ledger, loads, quality, readings, renumber, reports, requests, spelling
from airshed.plans import pipeline
from airshed.streaming import alerts, ingest
from compare import assert_same_rows

CASES = {
    "monthly_avg_pollutants_by_province": reports.MONTHLY_AVG_POLLUTANTS_BY_PROVINCE_SQL,
    "monthly_regulation_by_province": reports.MONTHLY_REGULATION_BY_PROVINCE_SQL,
    "monthly_rank_pollutants_by_provinces": reports.MONTHLY_RANK_POLLUTANTS_BY_PROVINCES_SQL,
    "exposure_pollutants_by_population": reports.EXPOSURE_POLLUTANTS_BY_POPULATION_SQL,
    "air_quality_trend_next_month": reports.AIR_QUALITY_TREND_NEXT_MONTH_SQL,
    "monthly_province_rollup": reports.MONTHLY_PROVINCE_ROLLUP_SQL,
    "best_worst_month_by_province": reports.BEST_WORST_MONTH_BY_PROVINCE_SQL,
    "regulation_priority": reports.REGULATION_PRIORITY_SQL,
    "exposure_asof_census": reports.EXPOSURE_ASOF_CENSUS_SQL,
    "population_weighted_exposure": reports.POPULATION_WEIGHTED_EXPOSURE_SQL,
    "national_monthly_summary": reports.NATIONAL_MONTHLY_SUMMARY_SQL,
    "year_over_year_monthly": reports.YEAR_OVER_YEAR_MONTHLY_SQL,
    "gazetteer_scan": dimensions.GAZETTEER_SCAN_SQL,
    "province_dimension": dimensions.PROVINCE_DIMENSION_SQL,
    "province_centroids": dimensions.PROVINCE_CENTROIDS_SQL,
    "unpivot_census_years": dimensions.UNPIVOT_CENSUS_YEARS_SQL,
    "distinct_region_labels": dimensions.DISTINCT_REGION_LABELS_SQL,
    "population_table": dimensions.POPULATION_TABLE_SQL,
    "population_by_age_group": dimensions.POPULATION_BY_AGE_GROUP_SQL,
    "unmatched_census_names": dimensions.UNMATCHED_CENSUS_NAMES_SQL,
    "census_name_suggestions": spelling.CENSUS_NAME_SUGGESTIONS_SQL,
    "province_dimension_diff": dimensions.PROVINCE_DIMENSION_DIFF_SQL,
    "province_key_integrity": dimensions.PROVINCE_KEY_INTEGRITY_SQL,
    "population_checks": dimensions.POPULATION_CHECKS_SQL,
    "population_growth": dimensions.POPULATION_GROWTH_SQL,
    "table_counts": quality.TABLE_COUNTS_SQL,
    "ingest_freshness": quality.INGEST_FRESHNESS_SQL,
    "unknown_province_readings": quality.UNKNOWN_PROVINCE_READINGS_SQL,
    "daily_avg_by_province": quality.DAILY_AVG_BY_PROVINCE_SQL,
    "aqi_level_hours": quality.AQI_LEVEL_HOURS_SQL,
    "pm25_exceedance_hours": quality.PM25_EXCEEDANCE_HOURS_SQL,
    "rolling_24h_pm25": quality.ROLLING_24H_PM25_SQL,
    "spike_readings": quality.SPIKE_READINGS_SQL,
    "hourly_coverage": quality.HOURLY_COVERAGE_SQL,
    "reading_gaps": quality.READING_GAPS_SQL,
    "request_windows": requests.REQUEST_WINDOWS_SQL,
    "refetch_plan": requests.REFETCH_PLAN_SQL,
    "next_run_id": ledger.NEXT_RUN_ID_SQL,
    "run_outcomes": ledger.RUN_OUTCOMES_SQL,
    "validate_payloads": readings.VALIDATE_PAYLOADS_SQL,
    "dedupe_landed_payloads": readings.DEDUPE_LANDED_PAYLOADS_SQL,
    "normalize_readings": readings.NORMALIZE_READINGS_SQL,
    "key_violations": readings.KEY_VIOLATIONS_SQL,
    "late_arrivals": readings.LATE_ARRIVALS_SQL,
    "reading_corrections": readings.READING_CORRECTIONS_SQL,
    "renumber_provinces": renumber.RENUMBER_PROVINCES_SQL,
    "people_exposed_by_age_group": reports.PEOPLE_EXPOSED_BY_AGE_GROUP_SQL,
    "air_quality_alert_stream": alerts.AIR_QUALITY_ALERTS_SQL,
    "readings_history": history.READINGS_HISTORY_SQL,
    "latest_reading_per_province": readings.LATEST_READING_PER_PROVINCE_SQL,
    "upsert_readings": loads.UPSERT_READINGS_SQL,
    "refresh_monthly_reports": increments.REFRESH_MONTHLY_REPORTS_SQL,
    "append_readings": loads.APPEND_READINGS_SQL,
    "repair_nan_measures": loads.REPAIR_NAN_MEASURES_SQL,
    "partition_facts_by_month": loads.PARTITION_FACTS_BY_MONTH_SQL,
    "seed_dimensions": loads.SEED_DIMENSIONS_SQL,
    "overwrite_dimension": dimensions.PROVINCE_DIMENSION_SQL,
    "upsert_population": loads.UPSERT_POPULATION_SQL,
    "publish_views": loads.PUBLISH_VIEWS_SQL,
    "incremental_ingest": loads.UPSERT_READINGS_SQL,
    "streaming_monthly_rollup": ingest.STREAMING_MONTHLY_ROLLUP_SQL,
    "full_elt_run": pipeline.FULL_ELT_RUN_SQL,
    "quarantine_summary": readings.QUARANTINE_SUMMARY_SQL,
    "landing_reconciliation": readings.LANDING_RECONCILIATION_SQL,
    "payload_body_sizes": readings.PAYLOAD_BODY_SIZES_SQL,
    "daily_exposure_by_population": reports.DAILY_EXPOSURE_BY_POPULATION_SQL,
    "weekly_regulation_by_province": reports.WEEKLY_REGULATION_BY_PROVINCE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    import os

    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), CASES[name], path)
