"""Reading landed and stored tables, and the warehouse the jobs write to.

Landed inputs and published snapshots are single Parquet datasets named
``<name>.parquet`` inside a data folder.  Tables the jobs maintain live in a
:class:`Warehouse`: one Parquet folder per table, the readings partitioned by
month (``ym``) so that upserts rewrite only the months they touch and reports
prune by month.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.schemas import API_RESPONSES, DECLARED, FACT_STORAGE, GAZETTEER, MONTHLY

_RAW = {"api_responses": API_RESPONSES, "gazetteer": GAZETTEER}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, in order, each cast to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_of(name: str) -> T.StructType | None:
    if name in DECLARED:
        return DECLARED[name][0]
    return _RAW.get(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, conformed to its declared schema when it has one.

    Casts to the stored type are no-ops, so column pruning and filter pushdown
    still reach the Parquet scan.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schema_of(name)
    return conform(df, schema) if schema is not None else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``);
    jobs never fall back to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job outputs and checkpoints"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables maintained by the jobs, one Parquet folder per table under ``root``.

    ``fact_partitions`` is the readings' layout: ``MONTHLY`` (``ym``) or
    ``DAILY`` (``ym``, ``d``); daily suits large tables, where an upsert then
    rewrites single days.  ``database`` is the catalog database that publishes
    the tables, by default one that belongs to ``root``, so every process finds it.
    """

    PARTITIONED = {"air_pollution"}

    def __init__(self, spark: SparkSession, root: str, fact_partitions=MONTHLY, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_partitions = tuple(fact_partitions)
        self.database = database or f"airshed_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (an existing table may hold no rows)."""
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except Exception as err:  # only a missing or empty folder is expected
            text = str(err)
            if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
                return False
            if "UNABLE_TO_INFER_SCHEMA" in text:
                return True
            raise

    def _reader(self, name: str):
        reader = self.spark.read
        if name in self.PARTITIONED:
            reader = reader.schema(FACT_STORAGE)
        return reader

    def read(self, name: str) -> DataFrame:
        df = self._reader(name).parquet(self.path(name))
        schema = schema_of(name)
        return conform(df, schema) if schema is not None else df

    def read_partitioned(self, name: str) -> DataFrame:
        """The stored rows with the partition column kept, for partition-pruned reads."""
        return self._reader(name).parquet(self.path(name))
