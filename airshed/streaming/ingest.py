"""Structured Streaming jobs over landed payload files.

Payloads land as Parquet files in a landing folder.  The streams read that
folder with a file source and apply each micro-batch with ``foreachBatch`` to
tables in a :class:`~airshed.sources.tables.Warehouse`.  The tables are the
only state: no watermark is used, so nothing is dropped for lateness, and the
stream's checkpoint records which files were applied.

Every micro-batch write is idempotent and order-insensitive: readings carry
their landing order and the merge keeps the last-landed value per hour, so a
replayed micro-batch leaves the tables unchanged, and any split of the
landings into micro-batches ends in the same tables.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.columns import ntz_literal
from airshed.operators.ordering import last_by
from airshed.operators.upsert import finish_replacement, replace_from_staged, upsert_facts
from airshed.plans import loads, readings
from airshed.schemas import API_RESPONSES, AQI
from airshed.sources.tables import Warehouse

MONTHLY_ROLLUP = "streaming_monthly_rollup"
LATEST_READING = "latest_reading_per_province"

ROLLUP_STORAGE = f"province_id bigint, year int, month int, readings bigint, avg_{AQI} double, avg_pm2_5 double, ym int"
LATEST_STORAGE = (
    f"province_id bigint, date_time timestamp_ntz, {AQI} int, pm2_5 double, pm10 double, "
    "fetched_at timestamp_ntz, response_id bigint, pos int"
)


def landed_payload_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of payload rows (declared schema, no inference)."""
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def _batch_load_time(batch: DataFrame, fixed: _dt.datetime | None) -> _dt.datetime:
    return fixed or loads.default_load_time(batch)


def _load_id(checkpoint_path: str, batch_id: int) -> str:
    """Name of a micro-batch, the same when the stream replays it."""
    return f"{hashlib.sha256(checkpoint_path.encode()).hexdigest()[:12]}-{batch_id}"


def apply_payload_batch(
    wh: Warehouse, batch: DataFrame, load_time: _dt.datetime | None = None, load_id: str | None = None
) -> list[int]:
    """Upsert one micro-batch of landed payloads into the readings; returns the months touched."""
    if batch.isEmpty():
        return []
    staged = loads.stage_landed_payloads(wh, batch, load_id)
    lt = _batch_load_time(batch, load_time)
    readings_ = staged.filter(F.col("reason").isNull()).withColumn("created_at", ntz_literal(lt))
    months = upsert_facts(wh.spark, wh.path(loads.FACTS), readings_, loads._staging(wh, "stream"), wh.fact_partitions)
    loads.refresh_published(wh, loads.FACTS)
    return months


def _create_if_missing(wh: Warehouse, name: str, schema: str, partitions: tuple[str, ...] = ()) -> None:
    """An empty table, so that readers find one before the first payload has landed."""
    finish_replacement(wh.spark, wh.path(name))
    if not wh.exists(name):
        wh.spark.createDataFrame([], schema).write.partitionBy(*partitions).parquet(wh.path(name))


def _start(stream: DataFrame, handler: Callable, checkpoint_path: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def incremental_ingest(
    wh: Warehouse,
    landing_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    load_time: _dt.datetime | None = None,
) -> StreamingQuery:
    """Keep the readings table current from landed payloads.

    Each micro-batch is normalized and upserted (latest landed value per
    hour; ``created_at`` = the micro-batch's load time).  ``trigger``
    defaults to ``availableNow``; a scheduled refresh passes
    ``{"processingTime": "30 minutes"}``.
    """
    loads.create_missing_tables(wh)
    stream = landed_payload_stream(wh.spark, landing_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_payload_batch(wh, batch, load_time, _load_id(checkpoint_path, batch_id))

    return _start(stream, handle, checkpoint_path, trigger)


def refresh_monthly_rollup(wh: Warehouse, months: list[int]) -> None:
    """Recompute the streaming monthly rollup for the given months from the stored readings."""
    if not months:
        return
    facts = wh.read_partitioned(loads.FACTS).filter(F.col("ym").isin(months))
    rollup = facts.groupBy(
        "province_id",
        F.year("date_time").cast("int").alias("year"),
        F.month("date_time").cast("int").alias("month"),
        "ym",
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(AQI).alias(f"avg_{AQI}"),
        F.avg(F.when(~F.isnan("pm2_5"), F.col("pm2_5"))).alias("avg_pm2_5"),
    )
    (
        rollup.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ym")
        .parquet(wh.path(MONTHLY_ROLLUP))
    )


def streaming_monthly_rollup(
    wh: Warehouse,
    landing_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep monthly per-province means current as payloads land.

    Each micro-batch upserts the latest value per hour into the warehouse's
    hourly table (corrections replace earlier values) and then recomputes
    only the months it touched, replacing those rollup partitions.
    """
    loads.create_missing_tables(wh)
    _create_if_missing(wh, MONTHLY_ROLLUP, ROLLUP_STORAGE, ("ym",))
    stream = landed_payload_stream(wh.spark, landing_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = apply_payload_batch(wh, batch, load_id=_load_id(checkpoint_path, batch_id))
        refresh_monthly_rollup(wh, months)

    return _start(stream, handle, checkpoint_path, trigger)


def read_monthly_rollup(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(ROLLUP_STORAGE).parquet(wh.path(MONTHLY_ROLLUP)).drop("ym")


def merge_latest_readings(wh: Warehouse, batch: DataFrame) -> None:
    """Fold one micro-batch into the one-row-per-province table of latest readings.

    The table holds one row per province, so the merge reads and rewrites a
    small table; ties on the hour go to the last landed reading.  Landed
    copies collapse in the last-by, so no de-duplication pass is needed.
    """
    staged = readings.stage_payloads(batch).filter(F.col("reason").isNull())
    cols = ["province_id", "date_time", AQI, "pm2_5", "pm10", "fetched_at", "response_id", "pos"]
    candidates = staged.select(*cols)
    path = wh.path(LATEST_READING)
    _create_if_missing(wh, LATEST_READING, LATEST_STORAGE)
    candidates = candidates.unionByName(wh.spark.read.schema(LATEST_STORAGE).parquet(path).select(*cols))
    latest = last_by(candidates, ["province_id"], ["date_time", "fetched_at", "response_id", "pos"])
    tmp = loads._staging(wh, "latest")
    latest.write.mode("overwrite").parquet(tmp)
    replace_from_staged(wh.spark, tmp, path)


def latest_reading_stream(
    wh: Warehouse,
    landing_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain each province's latest reading as payloads land."""
    _create_if_missing(wh, LATEST_READING, LATEST_STORAGE)
    stream = landed_payload_stream(wh.spark, landing_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_latest_readings(wh, batch)

    return _start(stream, handle, checkpoint_path, trigger)


def read_latest_readings(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(LATEST_STORAGE).parquet(wh.path(LATEST_READING)).select(
        "province_id", "date_time", AQI, "pm2_5", "pm10", "fetched_at"
    )


# Statement stating the streamed monthly rollup over all landed payloads
# (DuckDB dialect): per hour only the last landed reading counts.
STREAMING_MONTHLY_ROLLUP_SQL = f"""
with n as (select * from ({readings.LANDED_READINGS_SQL}) x),
w as (
  select *, row_number() over (partition by province_id, date_time
                               order by fetched_at desc, response_id desc, pos desc) as rn
  from n
)
select province_id, cast(extract(year from date_time) as int) as year, cast(extract(month from date_time) as int) as month,
       count(*) as readings, avg(air_quality_index) as avg_air_quality_index,
       avg(case when isnan(pm2_5) then null else pm2_5 end) as avg_pm2_5
from w where rn = 1 group by 1, 2, 3
"""
