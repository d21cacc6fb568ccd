"""Streams over landing folders split into many files: any split and any restart give the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed.plans import loads
from airshed.schemas import DAILY, MONTHLY
from airshed.sources.tables import Warehouse, new_run_dir, read_table
from airshed.streaming import ingest
from compare import normalized


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    """The odd payloads re-landed as eight files, later landings in earlier files."""
    responses = read_table(spark, odd_dir, "api_responses")
    path = new_run_dir(spark, "landing")
    bucket = (F.hash("response_id") % 8 + 8) % 8
    responses.withColumn("b", bucket).repartition(8, "b").drop("b").write.parquet(path)
    return path, responses


def _facts(wh):
    cols = [c for c in wh.read("air_pollution").columns if c != "created_at"]
    return wh.read("air_pollution").select(cols)


@pytest.mark.parametrize("layout", [MONTHLY, DAILY], ids=["monthly", "daily"])
def test_micro_batches_equal_one_batch(spark, odd_dir, landing, layout):
    path, responses = landing
    streamed = Warehouse(spark, new_run_dir(spark, "s"), fact_partitions=layout)
    loads.import_tables(streamed, {"air_pollution": read_table(spark, odd_dir, "air_pollution")})
    q = ingest.incremental_ingest(streamed, path, f"{streamed.root}/_cp", max_files_per_trigger=1)
    q.awaitTermination()
    batch = Warehouse(spark, new_run_dir(spark, "b"))
    loads.import_tables(batch, {"air_pollution": read_table(spark, odd_dir, "air_pollution")})
    loads.upsert_readings(batch, responses)
    a, b = _facts(streamed), _facts(batch)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_and_replay_leave_the_table_unchanged(spark, landing):
    path, responses = landing
    wh = Warehouse(spark, new_run_dir(spark, "r"))
    cp = f"{wh.root}/_cp"
    q = ingest.streaming_monthly_rollup(wh, path, cp, max_files_per_trigger=3)
    q.awaitTermination()
    first = normalized(map(tuple, ingest.read_monthly_rollup(wh).collect()))
    # restart from the checkpoint: nothing new, nothing applied twice
    ingest.streaming_monthly_rollup(wh, path, cp).awaitTermination()
    assert normalized(map(tuple, ingest.read_monthly_rollup(wh).collect())) == first
    # replaying every landing again (a lost checkpoint) changes nothing either
    ingest.streaming_monthly_rollup(wh, path, f"{wh.root}/_cp2").awaitTermination()
    assert normalized(map(tuple, ingest.read_monthly_rollup(wh).collect())) == first


def test_latest_reading_stream_equals_batch(spark, landing):
    from airshed.plans import readings

    path, responses = landing
    wh = Warehouse(spark, new_run_dir(spark, "l"))
    ingest.latest_reading_stream(wh, path, f"{wh.root}/_cp", max_files_per_trigger=2).awaitTermination()
    streamed = sorted(map(tuple, ingest.read_latest_readings(wh).collect()))
    batch = readings.latest_reading_per_province(readings.staged_readings(readings.stage_payloads(responses)))
    assert streamed == sorted(map(tuple, batch.collect()))


def test_a_replayed_batch_adds_no_rejects(spark, landing):
    path, responses = landing
    wh = Warehouse(spark, new_run_dir(spark, "q"))
    loads.create_missing_tables(wh)
    counts = []
    for _ in range(2):
        ingest.apply_payload_batch(wh, responses, load_id="stream-0")
        counts.append(spark.read.parquet(wh.path(loads.QUARANTINE)).count())
    assert counts[0] == counts[1] > 0
