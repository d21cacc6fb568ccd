"""The run ledger: one row per run event (``start``, ``success``, ``fail``) of each pipeline."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.schemas import RUN_LOGS

START, SUCCESS, FAIL = "start", "success", "fail"

# Config keys whose values never reach the ledger.
SECRET_KEY_PARTS = ("key", "secret", "password", "token", "credential")

NEW_RUNS = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("logs", T.StringType()),
        T.StructField("config", T.StringType()),
    ]
)


_STRING = re.compile(r'"(?:[^"\\]|\\.)*"')
_COLON = re.compile(r"\s*:\s*")


def _is_secret(key: str) -> bool:
    return any(part in key.lower() for part in SECRET_KEY_PARTS)


def without_secrets(config: str | None) -> str | None:
    """JSON text with null for every value of a secret-looking key, at any depth; otherwise as written.

    Of text that is no JSON nothing is kept, since nobody can tell what it holds.
    """
    if config is None:
        return None
    try:
        json.loads(config)
    except ValueError:
        return None
    kept, at, done = [], 0, 0
    while string := _STRING.search(config, at):
        at = string.end()
        # In JSON only keys have a colon behind them.
        if (colon := _COLON.match(config, at)) and _is_secret(json.loads(string[0], strict=False)):
            _, at = json.JSONDecoder().raw_decode(config, colon.end())
            kept += [config[done : colon.end()], "null"]
            done = at
    return "".join([*kept, config[done:]])


def redact_text(config: str) -> Column:
    """The column's JSON text, see :func:`without_secrets`."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(without_secrets).astype(object)

    return redacted(config)


def redact_config(config: Mapping | None) -> str | None:
    """Config as JSON text with secret-looking keys removed (at any depth)."""
    if config is None:
        return None

    def clean(v):
        if isinstance(v, Mapping):
            return {k: clean(x) for k, x in v.items() if not _is_secret(str(k))}
        if isinstance(v, (list, tuple)):
            return [clean(x) for x in v]
        return v

    return json.dumps(clean(config), sort_keys=True, default=str)


def next_run_id(run_logs: DataFrame, extra_names: Iterable[str] = (), spark: SparkSession | None = None) -> DataFrame:
    """Next run number per pipeline: one more than its largest recorded run id, else 1.

    Names are compared exactly.  ``extra_names`` adds pipelines that may have
    no rows yet.
    """
    last = run_logs.groupBy("pipeline_name").agg(F.max("run_id").alias("last_id"))
    names = run_logs.select("pipeline_name").distinct()
    extra = list(extra_names)
    if extra:
        spark = spark or run_logs.sparkSession
        names = names.unionByName(spark.createDataFrame([(n,) for n in extra], "pipeline_name string")).distinct()
    j = names.join(last, "pipeline_name", "left")
    return j.select("pipeline_name", (F.coalesce("last_id", F.lit(0)) + 1).cast("bigint").alias("next_run_id"))


def run_events(run_logs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Ledger rows for new runs: a ``start`` row and an outcome row per run.

    Runs of one pipeline get consecutive ids after its last recorded id, in
    ``started_at`` order.
    """
    w = Window.partitionBy("pipeline_name").orderBy("started_at", "ended_at", "outcome")
    # A pipeline without recorded runs starts at 1.
    runs = new_runs.join(next_run_id(run_logs), "pipeline_name", "left").withColumn(
        "run_id", (F.coalesce("next_run_id", F.lit(1)) + F.row_number().over(w) - 1).cast("bigint")
    )
    start = runs.select(
        "pipeline_name", "run_id", F.col("started_at").alias("timestamp"), F.lit(START).alias("status"),
        "config", F.lit(None).cast("string").alias("logs"),
    )
    end = runs.filter(F.col("outcome").isNotNull()).select(
        "pipeline_name", "run_id", F.col("ended_at").alias("timestamp"), F.col("outcome").alias("status"),
        "config", "logs",
    )
    return start.unionByName(end).select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOGS.fields])


def run_outcomes(run_logs: DataFrame) -> DataFrame:
    """Outcome of every recorded run: success, fail or unfinished, with start and end times."""
    is_start = F.col("status") == START
    per = run_logs.groupBy("pipeline_name", "run_id").agg(
        F.min(F.when(is_start, F.col("timestamp"))).alias("started_at"),
        F.max(F.when(~is_start, F.struct("timestamp", "status"))).alias("last"),
    )
    return per.select(
        "pipeline_name",
        "run_id",
        "started_at",
        F.col("last.timestamp").alias("finished_at"),
        F.coalesce(F.col("last.status"), F.lit("unfinished")).alias("outcome"),
    )


# Statements stating the ledger views (DuckDB dialect).
NEXT_RUN_ID_SQL = """
select pipeline_name, max(run_id) + 1 as next_run_id from run_logs group by pipeline_name
"""

RUN_OUTCOMES_SQL = """
with k as (select distinct pipeline_name, run_id from run_logs),
s as (select pipeline_name, run_id, min(timestamp) as started_at from run_logs where status = 'start' group by 1, 2),
e as (
  select pipeline_name, run_id, timestamp, status,
         row_number() over (partition by pipeline_name, run_id order by timestamp desc, status desc) as rn
  from run_logs where status <> 'start'
)
select k.pipeline_name, k.run_id, s.started_at, e.timestamp as finished_at, coalesce(e.status, 'unfinished') as outcome
from k left join s using (pipeline_name, run_id)
left join e on e.pipeline_name = k.pipeline_name and e.run_id = k.run_id and e.rn = 1
"""
