"""One scheduled warehouse run, recorded in the run ledger.

A run opens a ledger entry, creates missing tables, seeds empty dimensions,
loads landed payloads into the readings, refreshes the shared monthly rollup
for the months it touched, publishes the report views and
closes the entry with ``success``, or with ``fail`` and the error text, in
which case the error is raised again.
"""

from __future__ import annotations

import datetime as _dt
import traceback
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.upsert import KeyViolation, check_no_null_keys
from airshed.plans import ledger, loads
from airshed.schemas import RUN_LOGS, RUN_LOGS_KEY
from airshed.sources.tables import Warehouse, conform

LEDGER = "run_logs"


def append_ledger_rows(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append run events to the ledger, refusing any row whose key is already recorded."""
    spark = wh.spark
    rows = conform(rows, RUN_LOGS)
    check_no_null_keys(rows, RUN_LOGS_KEY, "run ledger")
    path = f"{wh.root}/_staging/ledger-{uuid.uuid4().hex[:12]}"
    rows.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    if wh.exists(LEDGER):
        clash = staged.join(wh.read(LEDGER), list(RUN_LOGS_KEY), "left_semi")
        if not clash.isEmpty():
            raise KeyViolation("run ledger: an event with this key is already recorded; nothing was written")
    staged.write.mode("append").parquet(wh.path(LEDGER))
    return staged


def record_run_events(wh: Warehouse, new_runs: DataFrame) -> DataFrame:
    """Append start and outcome rows for new runs; returns the appended rows.

    ``new_runs`` has ``pipeline_name, started_at, ended_at, outcome, logs``
    and optionally ``config`` (JSON text; values of secret-looking keys are removed).
    """
    if "config" not in new_runs.columns:
        new_runs = new_runs.withColumn("config", F.lit(None).cast("string"))
    new_runs = new_runs.withColumn("config", ledger.redact_text("config"))
    events = ledger.run_events(wh.read(LEDGER), new_runs)
    return append_ledger_rows(wh, events)


def _event(spark: SparkSession, name: str, run_id: int, ts: _dt.datetime, status: str, config: str | None,
           logs: str | None) -> DataFrame:
    return spark.createDataFrame([(name, run_id, ts, status, config, logs)], RUN_LOGS)


def full_elt_run(
    wh: Warehouse,
    gazetteer: DataFrame,
    census: DataFrame,
    landed: DataFrame,
    pipeline_name: str = "air_quality_elt",
    load_time: _dt.datetime | None = None,
    province_ids: Sequence[int] | None = None,
    start_date: _dt.date | None = None,
    end_date: _dt.date | None = None,
    config: Mapping | None = None,
    clock=None,
) -> DataFrame:
    """Run the whole load once and return the ledger rows it appended.

    ``landed`` are the payloads landed by the fetch for this run; with
    ``province_ids`` only those of these provinces are loaded, and with
    ``start_date`` or ``end_date`` only readings from or through that day.  ``config`` is stored without
    secret-looking keys.  ``clock`` gives event times (default: now, UTC).
    """
    spark = wh.spark
    clock = clock or (lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    settings = dict(config or {})
    settings.update(
        {
            "province_ids": list(province_ids) if province_ids is not None else None,
            "start_date": start_date and str(start_date),
            "end_date": end_date and str(end_date),
        }
    )
    config_text = ledger.redact_config(settings)
    if not wh.exists(LEDGER):
        wh.spark.createDataFrame([], RUN_LOGS).write.parquet(wh.path(LEDGER))
    run_id = ledger.next_run_id(wh.read(LEDGER).filter(F.col("pipeline_name") == pipeline_name), [pipeline_name]) \
        .filter(F.col("pipeline_name") == pipeline_name).first().next_run_id
    appended = [append_ledger_rows(wh, _event(spark, pipeline_name, run_id, clock(), ledger.START, config_text, "Run started"))]
    try:
        loads.create_missing_tables(wh)
        loads.seed_dimensions(wh, gazetteer, census)
        if province_ids is not None:
            landed = landed.filter(F.col("province_id").isin(list(province_ids)))
        months = loads.upsert_readings(wh, landed, load_time, between=(start_date, end_date))
        loads.refresh_rollup(wh, None if not wh.exists(loads.ROLLUP) else months)
        loads.register_tables(wh)
        loads.publish_views(spark, wh.database)
        message = f"Loaded readings into {len(months)} months"
        appended.append(append_ledger_rows(wh, _event(spark, pipeline_name, run_id, clock(), ledger.SUCCESS, config_text, message)))
    except Exception:
        appended.append(
            append_ledger_rows(wh, _event(spark, pipeline_name, run_id, clock(), ledger.FAIL, config_text,
                                          traceback.format_exc()))
        )
        raise
    out = appended[0]
    for a in appended[1:]:
        out = out.unionByName(a)
    return out.select("pipeline_name", "run_id", "status")


# Statement stating the ledger rows of one successful run of a pipeline (DuckDB dialect).
FULL_ELT_RUN_SQL = """
with n as (select coalesce(max(run_id), 0) + 1 as run_id from run_logs where pipeline_name = 'air_quality_elt')
select 'air_quality_elt' as pipeline_name, run_id, 'start' as status from n
union all select 'air_quality_elt', run_id, 'success' from n
"""
