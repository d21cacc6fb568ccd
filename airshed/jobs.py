"""Ready-to-run jobs: each reads the landed and stored tables of one data folder.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``air_pollution.parquet``, ``province.parquet``, ...), and
returns a DataFrame.  Jobs that write tables work in a fresh warehouse folder
under the session's checkpoint directory (``spark.checkpoint.dir``), seeded
from the stored tables of ``data_dir``, and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.columns import ntz_literal
from airshed.plans import completion, dimensions, history, increments, ledger, loads, quality, readings, renumber, reports, requests, spelling, summaries
from airshed.sources import files, workbook
from airshed.sources.tables import Warehouse, new_run_dir, read_table

STORED = ("air_pollution", "province", "population", "run_logs")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _rollup(spark, data_dir):
    return reports.monthly_province_rollup(_t(spark, data_dir, "air_pollution"))


def new_warehouse(spark: SparkSession, data_dir: str, tables=STORED, prefix: str = "warehouse") -> Warehouse:
    """A fresh warehouse under the checkpoint directory holding copies of the stored tables."""
    wh = Warehouse(spark, new_run_dir(spark, prefix))
    loads.import_tables(wh, {name: _t(spark, data_dir, name) for name in tables})
    return wh


# Reports -----------------------------------------------------------------

def monthly_avg_pollutants_by_province(spark, data_dir):
    """Monthly mean index and pollutants per province."""
    return reports.monthly_avg_pollutants_by_province(_rollup(spark, data_dir), _t(spark, data_dir, "province"))


def monthly_regulation_by_province(spark, data_dir):
    """Monthly mean, highest and lowest index per province."""
    return reports.monthly_regulation_by_province(_rollup(spark, data_dir), _t(spark, data_dir, "province"))


def monthly_rank_pollutants_by_provinces(spark, data_dir):
    """Monthly pollutant totals and the province's dense rank in the month."""
    return reports.monthly_rank_pollutants_by_provinces(_rollup(spark, data_dir), _t(spark, data_dir, "province"))


def exposure_pollutants_by_population(spark, data_dir):
    """Monthly mean pollutants per head of the latest census population."""
    return reports.exposure_pollutants_by_population(_rollup(spark, data_dir), _t(spark, data_dir, "population"))


def air_quality_trend_next_month(spark, data_dir):
    """Monthly mean index beside the previous observed month's."""
    return reports.air_quality_trend_next_month(_rollup(spark, data_dir), _t(spark, data_dir, "province"))


def monthly_province_rollup(spark, data_dir):
    """The shared monthly aggregate, written once to the warehouse and read back."""
    wh = Warehouse(spark, new_run_dir(spark, "rollup"))
    path = wh.path("monthly_province_rollup")
    _rollup(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def best_worst_month_by_province(spark, data_dir):
    """Calendar month (all years pooled) with the lowest and the highest mean index, per province."""
    return reports.best_worst_month_by_province(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"))


def regulation_priority(spark, data_dir):
    """Each month's provinces with the worst mean index, dense-ranked, top five ranks with ties."""
    return reports.regulation_priority(_rollup(spark, data_dir), _t(spark, data_dir, "province"))


def people_exposed_by_age_group(spark, data_dir, limit: float = 37.5):
    """People of each age group, and those in provinces whose monthly mean pm2_5 exceeds a limit."""
    tables = (_t(spark, data_dir, name) for name in ("air_pollution", "census_sheet", "province"))
    return reports.people_exposed_by_age_group(*tables, limit)


def exposure_asof_census(spark, data_dir):
    """Monthly mean pollutants per head of the latest census count not after the reading year."""
    return reports.exposure_asof_census(_rollup(spark, data_dir), _t(spark, data_dir, "population"))


def population_weighted_exposure(spark, data_dir):
    """National monthly pollutant means, province means weighted by latest census population."""
    stats = reports.monthly_stats(_t(spark, data_dir, "air_pollution"))
    return reports.population_weighted_exposure(stats, _t(spark, data_dir, "population"))


def national_monthly_summary(spark, data_dir):
    """Per month: provinces reporting, readings, overall mean index and the worst province."""
    stats = reports.monthly_stats(_t(spark, data_dir, "air_pollution"))
    return reports.national_monthly_summary(stats, _t(spark, data_dir, "province"))


def year_over_year_monthly(spark, data_dir):
    """Monthly mean index and pm2_5 beside the same month a year earlier."""
    return reports.year_over_year_monthly(_rollup(spark, data_dir))


# Readings from landed payloads --------------------------------------------

def _responses(spark, data_dir):
    return _t(spark, data_dir, "api_responses")


def normalize_readings(spark, data_dir, load_time: _dt.datetime | None = None):
    """Landed payloads flattened to reading rows (created_at = the run's load time).

    The payloads are parsed once, into a staging folder; those that cannot be
    loaded go to the quarantine with their reason.
    """
    responses = _responses(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "normalize"))
    staged = loads.stage_landed_payloads(wh, responses)
    return readings.normalized(staged, load_time or loads.default_load_time(responses))


def validate_payloads(spark, data_dir):
    """The quarantine: each landed payload that cannot be loaded, with the reason."""
    return readings.validate_payloads(_responses(spark, data_dir))


def dedupe_landed_payloads(spark, data_dir):
    """Landed payloads with copies of one response removed."""
    return readings.dedupe_landed_payloads(_responses(spark, data_dir))


def reading_corrections(spark, data_dir):
    """Hours whose landed readings disagree, with the first and last landed pm2_5."""
    return readings.reading_corrections(_responses(spark, data_dir))


def latest_reading_per_province(spark, data_dir):
    """Each province's latest reading, kept by a checkpointed stream over the landed payloads."""
    from airshed.streaming import ingest

    wh = Warehouse(spark, new_run_dir(spark, "latest"))
    ingest.latest_reading_stream(wh, _landing(data_dir), f"{wh.root}/_checkpoints/latest").awaitTermination()
    return ingest.read_latest_readings(wh)


def air_quality_alert_stream(spark, data_dir, level: int = 4, max_files_per_trigger: int | None = None):
    """Alerts raised and cleared per province by a stream over the landed payloads."""
    from airshed.streaming import alerts

    wh = Warehouse(spark, new_run_dir(spark, "alerts"))
    query = alerts.air_quality_alert_stream(wh, _landing(data_dir), f"{wh.root}/_checkpoints/alerts", level,
                                            max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return alerts.read_alerts(wh)


def readings_history(spark, data_dir):
    """Every landed version of each hourly reading, with the time it held, from a stored history."""
    wh = Warehouse(spark, new_run_dir(spark, "history"))
    history.extend_history(wh, _responses(spark, data_dir))
    return history.read_history(wh)


def late_arrivals(spark, data_dir):
    """How late readings land after their hour, per province and month."""
    return readings.late_arrivals(_responses(spark, data_dir))


def key_violations(spark, data_dir):
    """Reading keys that would repeat on a plain append of the landed readings."""
    return readings.key_violations(_t(spark, data_dir, "air_pollution"), _responses(spark, data_dir))


# Warehouse loads -----------------------------------------------------------

def upsert_readings(spark, data_dir, load_time: _dt.datetime | None = None):
    """Stored readings after merging all landed payloads (latest landed value per hour)."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    loads.upsert_readings(wh, _responses(spark, data_dir), load_time)
    return wh.read("air_pollution")


def refresh_monthly_reports(spark, data_dir, load_time: _dt.datetime | None = None):
    """Monthly report figures after merging all landed payloads, kept current from the changed hours alone."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    increments.count_figures(wh)
    increments.load_readings(wh, _responses(spark, data_dir), load_time)
    return increments.read_monthly_reports(wh)


def append_readings(spark, data_dir, load_time: _dt.datetime | None = None):
    """Readings after a checked append; on a key violation the table is returned unchanged."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    try:
        loads.append_readings(wh, _responses(spark, data_dir), load_time)
    except loads.KeyViolation:
        pass
    return wh.read("air_pollution")


def partition_facts_by_month(spark, data_dir):
    """The stored readings rewritten partitioned by month; rows per month."""
    wh = Warehouse(spark, new_run_dir(spark, "facts"))
    return loads.partition_facts_by_month(wh, _t(spark, data_dir, "air_pollution"))


def repair_nan_measures(spark, data_dir):
    """Stored readings with NaN pollutants turned into nulls, rewriting only affected months."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    loads.repair_nan_measures(wh)
    return wh.read("air_pollution")


def upsert_population(spark, data_dir):
    """Stored population after upserting the census totals."""
    wh = new_warehouse(spark, data_dir, tables=("province", "population"))
    loads.upsert_population(wh, _t(spark, data_dir, "census_sheet"))
    return wh.read("population")


def seed_dimensions(spark, data_dir):
    """Seeds province and population from raw files when their tables are empty; what was seeded."""
    wh = new_warehouse(spark, data_dir, tables=("province", "population"))
    return loads.seed_dimensions(wh, _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "census_sheet"))


def overwrite_dimension(spark, data_dir):
    """The province table dropped and rebuilt from the gazetteer."""
    wh = new_warehouse(spark, data_dir, tables=("province",))
    return loads.overwrite_dimension(wh, _t(spark, data_dir, "gazetteer"))


def renumber_provinces(spark, data_dir):
    """Stored readings after the province table is rebuilt and every table takes its new ids."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution", "province", "population"))
    renumber.renumber_provinces(wh, _t(spark, data_dir, "gazetteer"))
    return wh.read("air_pollution")


def publish_views(spark, data_dir):
    """Publish the report views over a fresh warehouse copy of the stored tables."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution", "province", "population"))
    loads.register_tables(wh)
    return loads.publish_views(spark, wh.database)


# Dimensions ----------------------------------------------------------------

def import_gazetteer_csv(spark, data_dir):
    """Records of all gazetteer exports by file and position.

    The files are parsed once, into a staging folder; those that cannot be used
    go to ``unusable_files`` beside it, with their reason, and records whose
    fields don't fit their header to ``irregular_records``.
    """
    wh = Warehouse(spark, new_run_dir(spark, "gazetteer-csv"))
    files.parse_gazetteer_files(_t(spark, data_dir, "gazetteer_files")).write.parquet(wh.path("parsed"))
    parsed = wh.read("parsed")
    unusable = parsed.filter("record_no is null").select("file_id", "reason")
    unusable.write.parquet(wh.path("unusable_files"))
    irregular = parsed.filter("record_no is not null and reason is not null").select("file_id", "record_no", "reason")
    irregular.write.parquet(wh.path("irregular_records"))
    return dimensions.gazetteer_scan(parsed.filter("record_no is not null"), key=("file_id", "record_no"))


def locate_gazetteer_records(spark, data_dir):
    """Each exported sub-district's province by its nearest gazetteer line, to fill missing names and spot misplaced records."""
    return dimensions.locate_gazetteer_records(import_gazetteer_csv(spark, data_dir), _t(spark, data_dir, "gazetteer"))


def read_census_workbook(spark, data_dir):
    """Census rows of all workbooks by file and sheet row.

    The workbooks are decoded once, into a staging folder; those that cannot be
    used go to ``unusable_files`` beside it, with their reason.
    """
    wh = Warehouse(spark, new_run_dir(spark, "workbooks"))
    books = _t(spark, data_dir, "census_workbooks").withColumnRenamed("file_id", "path")
    workbook.decode_workbooks(books).write.parquet(wh.path("decoded"))
    decoded, file_id = wh.read("decoded"), F.col("path").cast("bigint").alias("file_id")
    workbook.unusable_workbooks(decoded).select(file_id, "reason").write.parquet(wh.path("unusable_files"))
    rows = workbook.census_sheet_rows(decoded)
    return rows.select(file_id, *rows.columns[1:])


def province_dimension(spark, data_dir):
    """One row per province name with an id in order of first appearance and the first line's point."""
    return dimensions.province_dimension(_t(spark, data_dir, "gazetteer"))


def gazetteer_scan(spark, data_dir):
    """Gazetteer lines with missing-value tokens as null and coordinates as numbers."""
    return dimensions.gazetteer_scan(_t(spark, data_dir, "gazetteer"))


def province_centroids(spark, data_dir):
    """Mean point of each province's sub-district coordinates."""
    return dimensions.province_centroids(_t(spark, data_dir, "gazetteer"))


def population_table(spark, data_dir):
    """Yearly census totals by province id; rows whose name finds no id are also written to a report table."""
    built = dimensions.population_table(_t(spark, data_dir, "census_sheet"), _t(spark, data_dir, "province"))
    report = Warehouse(spark, new_run_dir(spark, "population")).path(loads.UNMATCHED_POPULATION)
    built.filter("province_id is null").write.mode("overwrite").parquet(report)
    return built


def unpivot_census_years(spark, data_dir):
    """Every census row reshaped to one row per year column, null cells kept."""
    return dimensions.unpivot_census_years(_t(spark, data_dir, "census_sheet"))


def distinct_region_labels(spark, data_dir):
    """Distinct region labels of the census sheet, null included."""
    return dimensions.distinct_region_labels(_t(spark, data_dir, "census_sheet"))


def unmatched_census_names(spark, data_dir):
    """Cleaned census province names that match no province."""
    return dimensions.unmatched_census_names(_t(spark, data_dir, "census_sheet"), _t(spark, data_dir, "province"))


def census_name_suggestions(spark, data_dir):
    """Stored names that census names without an id most likely misspell."""
    return spelling.census_name_suggestions(_t(spark, data_dir, "census_sheet"), _t(spark, data_dir, "province"))


def population_by_age_group(spark, data_dir):
    """Census population per province, age group and year, subtotals removed."""
    return dimensions.population_by_age_group(_t(spark, data_dir, "census_sheet"), _t(spark, data_dir, "province"))


def province_dimension_diff(spark, data_dir):
    """Stored provinces against a fresh gazetteer build: new, missing and moved."""
    return dimensions.province_dimension_diff(_t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "province"))


def province_key_integrity(spark, data_dir):
    """Stored province rows with repeated ids, points or names, or no name."""
    return dimensions.province_key_integrity(_t(spark, data_dir, "province"))


def population_checks(spark, data_dir):
    """Stored population rows with a null or negative count or an unknown province."""
    return dimensions.population_checks(_t(spark, data_dir, "population"), _t(spark, data_dir, "province"))


def population_growth(spark, data_dir):
    """Year-over-year change of each province's stored population."""
    return dimensions.population_growth(_t(spark, data_dir, "population"))


# Monitoring ----------------------------------------------------------------

def table_counts(spark, data_dir):
    """Row counts of the stored tables."""
    return quality.table_counts({name: _t(spark, data_dir, name) for name in STORED})


def ingest_freshness(spark, data_dir):
    """Latest reading hour and load time per province, provinces without readings included."""
    return quality.ingest_freshness(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"))


def unknown_province_readings(spark, data_dir):
    """Stored readings whose province has no province row, per province id."""
    return quality.unknown_province_readings(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"))


def daily_avg_by_province(spark, data_dir):
    """Daily mean index and pollutants per province."""
    return quality.daily_avg_by_province(_t(spark, data_dir, "air_pollution"))


def aqi_level_hours(spark, data_dir):
    """Hours at each index level per province and month."""
    return quality.aqi_level_hours(_t(spark, data_dir, "air_pollution"))


def pm25_exceedance_hours(spark, data_dir):
    """Hours per province and month with pm2_5 above 37.5."""
    return quality.pm25_exceedance_hours(_t(spark, data_dir, "air_pollution"))


def rolling_24h_pm25(spark, data_dir):
    """Trailing 24-hour mean pm2_5 at every stored reading."""
    return quality.rolling_24h_pm25(_t(spark, data_dir, "air_pollution"))


def spike_readings(spark, data_dir):
    """Readings whose pm2_5 lies more than four standard deviations above their province-month mean."""
    return quality.spike_readings(_t(spark, data_dir, "air_pollution"))


def pm25_percentiles_monthly(spark, data_dir):
    """Approximate median, 95th and 99th percentile of pm2_5 per province and month."""
    return quality.pm25_percentiles_monthly(_t(spark, data_dir, "air_pollution"))


PERIODS = (
    ("year 2023", _dt.date(2023, 1, 1), _dt.date(2023, 12, 31)),
    ("cool season", _dt.date(2023, 11, 15), _dt.date(2024, 2, 14)),
)


def pollutant_percentiles_by_period(spark, data_dir, periods=PERIODS):
    """Percentiles of every pollutant per province for given ranges of days, from daily summaries."""
    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    summaries.summarize_days(wh)
    return summaries.pollutant_percentiles_by_period(summaries.read_summaries(wh), periods)


def complete_monthly_pm25(spark, data_dir):
    """Observed and estimated mean pm2_5 for every province and month of the configured span."""
    return completion.complete_monthly_pm25(_t(spark, data_dir, "air_pollution"))


def hourly_coverage(spark, data_dir):
    """Share of hours with a stored reading per province and month of the configured span."""
    return quality.hourly_coverage(_t(spark, data_dir, "air_pollution"))


def reading_gaps(spark, data_dir):
    """Runs of 24 or more missing hours between a province's readings."""
    return quality.reading_gaps(_t(spark, data_dir, "air_pollution"))


def request_windows(spark, data_dir, today: _dt.date | None = None):
    """API requests (point and epoch bounds) for the configured provinces and date range."""
    return requests.request_windows(_t(spark, data_dir, "province"), today=today)


def refetch_plan(spark, data_dir):
    """Day windows of configured provinces with too few stored hours, as history requests."""
    return requests.refetch_plan(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"))


# Run ledger ----------------------------------------------------------------

def next_run_id(spark, data_dir, extra_names=()):
    """Next run number of every pipeline in the run ledger."""
    return ledger.next_run_id(_t(spark, data_dir, "run_logs"), extra_names)


def run_outcomes(spark, data_dir):
    """Outcome of every recorded run: success, fail or unfinished."""
    return ledger.run_outcomes(_t(spark, data_dir, "run_logs"))


POOR_HOURS = """
SELECT p.province_id, p.province_name, COUNT(a.date_time) AS poor_hours
FROM province p LEFT JOIN air_pollution a ON a.province_id = p.province_id AND a.air_quality_index >= 4
GROUP BY p.province_id, p.province_name
"""


def query_scan(spark, data_dir, statement: str = POOR_HOURS):
    """Result of a SELECT over the stored tables, by default each province's hours of poor air."""
    # A session of its own keeps the tables' names from hiding the caller's views.
    session = spark.newSession()
    for name in STORED:
        _t(session, data_dir, name).createOrReplaceTempView(name)
    return session.sql(statement)


def province_exceedance_streaks(spark, data_dir, limit: float = 37.5):
    """Runs of consecutive days whose mean pm2_5 exceeds a limit, per province."""
    return quality.province_exceedance_streaks(
        _t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"), limit
    )


# Streams ---------------------------------------------------------------------

def _landing(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/api_responses[.]parquet"


def incremental_ingest(spark, data_dir, max_files_per_trigger: int | None = None):
    """Readings after streaming every landed payload file into a copy of the stored readings."""
    from airshed.streaming import ingest

    wh = new_warehouse(spark, data_dir, tables=("air_pollution",))
    q = ingest.incremental_ingest(wh, _landing(data_dir), f"{wh.root}/_checkpoints/ingest",
                                  max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return wh.read("air_pollution")


def streaming_monthly_rollup(spark, data_dir, max_files_per_trigger: int | None = None):
    """Monthly per-province means kept current by a stream over the landed payloads."""
    from airshed.streaming import ingest

    wh = Warehouse(spark, new_run_dir(spark, "stream-rollup"))
    q = ingest.streaming_monthly_rollup(wh, _landing(data_dir), f"{wh.root}/_checkpoints/rollup",
                                        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return ingest.read_monthly_rollup(wh)


# Scheduled run -----------------------------------------------------------------

def full_elt_run(
    spark,
    data_dir,
    pipeline_name: str = "air_quality_elt",
    load_time: _dt.datetime | None = None,
    province_ids=None,
    start_date: _dt.date | None = None,
    end_date: _dt.date | None = None,
):
    """One scheduled run over a warehouse copy of the stored tables; returns its ledger rows.

    It loads all provinces and days, or only the given ones.
    """
    from airshed.plans import pipeline

    wh = new_warehouse(spark, data_dir)
    return pipeline.full_elt_run(
        wh,
        _t(spark, data_dir, "gazetteer"),
        _t(spark, data_dir, "census_sheet"),
        _responses(spark, data_dir),
        pipeline_name=pipeline_name,
        load_time=load_time,
        province_ids=province_ids,
        start_date=start_date,
        end_date=end_date,
    )


def next_month_aqi_forecast(spark, data_dir):
    """Forecast of each province's mean index for the month after its last observed month."""
    from airshed.plans import forecast

    return forecast.next_month_aqi_forecast(monthly_province_rollup(spark, data_dir))


# External database ---------------------------------------------------------------

# JDBC driver of the embedded database used when no URL is given.
EMBEDDED_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def load_to_database(spark, data_dir, url: str | None = None, properties: dict | None = None):
    """Stored readings inserted into a database table, then the latest landed readings upserted.

    Without ``url`` the target is an in-memory embedded database inside the
    Spark JVM, visible to this process only.  NaN measures are loaded as null.
    """
    import uuid

    from airshed.sources import jdbc

    url = url or f"jdbc:derby:memory:airshed_{uuid.uuid4().hex[:12]};create=true"
    props = dict(properties or EMBEDDED_DRIVER)
    table = "AIR_POLLUTION"
    stored = readings.repair_nan(_t(spark, data_dir, "air_pollution"))
    jdbc.load_to_database(stored, url, table, jdbc.INSERT, batch_size=1500, properties=props)
    staged = readings.staged_readings(readings.stage_payloads(_responses(spark, data_dir)))
    batch = staged.withColumn("created_at", ntz_literal(loads.default_load_time(_responses(spark, data_dir))))
    batch = readings.repair_nan(batch)
    cols = [c for c in stored.columns]
    jdbc.load_to_database(
        batch.select(*cols, "fetched_at", "response_id", "pos"), url, table, jdbc.UPSERT,
        keys=("province_id", "date_time"), order=("fetched_at", "response_id", "pos"),
        batch_size=1500, properties=props,
    )
    back = jdbc.read_table(
        spark, url, table, {**props, "preferTimestampNTZ": "true"}, "province_id", *jdbc.bounds(stored, "province_id")
    )
    from airshed.schemas import AIR_POLLUTION
    from airshed.sources.tables import conform

    return conform(back, AIR_POLLUTION)


def quarantine_summary(spark, data_dir):
    """Rejected payloads per endpoint, landing month and reason."""
    return readings.quarantine_summary(_responses(spark, data_dir))


def landing_reconciliation(spark, data_dir):
    """Hours stored against hours landed, per province and month."""
    return readings.landing_reconciliation(_t(spark, data_dir, "air_pollution"), _responses(spark, data_dir))


def payload_body_sizes(spark, data_dir):
    """Body sizes and readings per payload by endpoint and landing month."""
    return readings.payload_body_sizes(_responses(spark, data_dir))


def daily_exposure_by_population(spark, data_dir):
    """Daily mean pollutants per head of the latest census population."""
    return reports.daily_exposure_by_population(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "population"))


def weekly_regulation_by_province(spark, data_dir):
    """Weekly mean, highest and lowest index per province."""
    return reports.weekly_regulation_by_province(_t(spark, data_dir, "air_pollution"), _t(spark, data_dir, "province"))
