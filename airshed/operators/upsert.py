"""Keyed writes on Parquet tables: append with key checks, upsert, overwrite.

Parquet has no primary keys and no ``MERGE``, so the sinks enforce keys
themselves:

* The readings table is partitioned by month (``ym``), or by month and day
  of month (``ym``, ``d``) for large tables.  An upsert reads only the
  partitions its batch touches, merges them with the batch, stages the result
  in the run folder and then overwrites exactly those partitions (dynamic
  partition overwrite); with daily partitions a late reading costs one day's
  rewrite, not a month's.  Staging first means a task retry never re-reads a
  partition that is being replaced.
* Every stored reading carries its landing order (``landed_at``,
  ``landed_response_id``, ``landed_pos``; hidden from readers).  The merge
  keeps, per key, the reading that landed last, and on an exact tie keeps the
  stored row.  The merge is therefore idempotent and independent of how
  landings are split into batches or replayed.
* Small unpartitioned dimensions are merged into a staged copy and then
  replace the table.
* While staged rows replace stored ones, a note beside the table names them.  A
  writer lost midway leaves the note, and the next writer finishes the
  replacement from the staged rows before it does anything else.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.functions.columns import ym_of
from airshed.schemas import AIR_POLLUTION, AIR_POLLUTION_KEY, DAILY, FACT_LANDING_COLUMNS, FACT_STORAGE, MONTHLY
from airshed.sources.tables import conform

LANDING_COLUMNS = FACT_LANDING_COLUMNS


class KeyViolation(ValueError):
    """A write would store a null or repeated key; nothing was written."""


def null_key_condition(keys: Sequence[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(null_key_condition(keys))


def check_no_null_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    if not null_key_rows(df, keys).isEmpty():
        raise KeyViolation(f"{what}: null key in ({', '.join(keys)}); nothing was written")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def to_fact_storage(readings: DataFrame) -> DataFrame:
    """Readings in storage layout: fact columns, landing order (null if unknown) and ``ym``."""
    cols = set(readings.columns)
    landing = {
        "landed_at": F.col("fetched_at") if "fetched_at" in cols else F.lit(None),
        "landed_response_id": F.col("response_id") if "response_id" in cols else F.lit(None),
        "landed_pos": F.col("pos") if "pos" in cols else F.lit(None),
    }
    for name in LANDING_COLUMNS:
        if name in cols:
            landing[name] = F.col(name)
    out = readings.select(
        *[F.col(f.name) for f in AIR_POLLUTION.fields],
        *[landing[n].alias(n) for n in LANDING_COLUMNS],
        ym_of("date_time").alias("ym"),
        F.dayofmonth("date_time").cast("int").alias("d"),
    )
    return conform(out, FACT_STORAGE)


def partition_key(partitions=MONTHLY):
    """One integer per partition: ``ym`` for monthly, ``yyyymmdd`` for daily layouts."""
    if tuple(partitions) == DAILY:
        return F.col("ym") * 100 + F.col("d")
    if tuple(partitions) == MONTHLY:
        return F.col("ym")
    raise ValueError(f"unknown partition layout {partitions!r}")


def _note_path(target_path: str) -> str:
    root, name = target_path.rstrip("/").rsplit("/", 1)
    return f"{root}/_replacing/{name}"


def _overwrite(spark: SparkSession, staged_path: str, target_path: str, partitions: Sequence[str]) -> None:
    writer = spark.read.parquet(staged_path).write.mode("overwrite")
    if partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
    writer.parquet(target_path)


def replace_from_staged(
    spark: SparkSession, staged_path: str, target_path: str, partitions: Sequence[str] = ()
) -> None:
    """Replace a table by staged rows; with ``partitions`` only the partitions that these rows hold.

    Losing the writer at any point loses no row: :func:`finish_replacement`
    repeats the replacement as long as its note stands.
    """
    note = spark.range(0, 1, 1, 1).select(
        F.lit(staged_path).alias("staged_path"), F.lit(",".join(partitions)).alias("partitions")
    )
    note.write.mode("overwrite").parquet(_note_path(target_path))
    _overwrite(spark, staged_path, target_path, partitions)
    note.limit(0).write.mode("overwrite").parquet(_note_path(target_path))


def read_notes(spark: SparkSession, path: str, schema: str) -> list:
    """Notes of writes begun and not finished; none where no note was ever left."""
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


_TOGETHER = "target_path string, staged_path string, columns string, partitions string"


def replace_together(spark: SparkSession, staged: dict[str, tuple[str, T.StructType, Sequence[str]]]) -> None:
    """Replace several whole tables of one warehouse by staged ones, ``{target: (staged, schema, partitions)}``.

    Either none of them is replaced or all are: one note names them all before
    the first is touched, and should the writer be lost, the next writer of any
    table in the warehouse finishes the rest first.
    """
    note = spark.createDataFrame([(t, s, schema.json(), ",".join(p)) for t, (s, schema, p) in staged.items()], _TOGETHER).coalesce(1)
    path = _note_path(f"{next(iter(staged)).rsplit('/', 1)[0]}/_together")
    note.write.mode("overwrite").parquet(path)
    _finish_together(spark, path)


def _finish_together(spark: SparkSession, note_path: str) -> None:
    notes = read_notes(spark, note_path, _TOGETHER)
    for note in notes:
        # A staged table without rows may have no file that tells its columns.
        rows = spark.read.schema(T.StructType.fromJson(json.loads(note.columns))).parquet(note.staged_path)
        _overwrite_whole(rows, note.target_path, [p for p in note.partitions.split(",") if p])
    if notes:
        spark.createDataFrame([], _TOGETHER).write.mode("overwrite").parquet(note_path)


def _overwrite_whole(rows: DataFrame, target_path: str, partitions: Sequence[str]) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(target_path)


def finish_replacement(spark: SparkSession, target_path: str) -> None:
    """Finish the table's replacement by a writer that was lost midway, if there is one."""
    _finish_together(spark, _note_path(f"{target_path.rstrip('/').rsplit('/', 1)[0]}/_together"))
    for note in read_notes(spark, _note_path(target_path), "staged_path string, partitions string"):
        replace_from_staged(spark, note.staged_path, target_path, [p for p in note.partitions.split(",") if p])


def _clustered(stored: DataFrame) -> DataFrame:
    """Rows range-partitioned by (month, province, hour) before a month-partitioned write.

    Each task then writes one contiguous key range, so a month gets few files
    and no month is written by one task alone, however large it is.
    """
    return stored.repartitionByRange("ym", "d", "province_id", "date_time").sortWithinPartitions(
        "ym", "d", "province_id", "date_time"
    )


def write_partitioned_facts(readings: DataFrame, path: str, mode: str = "overwrite", partitions=MONTHLY) -> None:
    """Write readings partitioned by ``partitions``, clustered by month, day, province and hour."""
    finish_replacement(readings.sparkSession, path)
    _clustered(to_fact_storage(readings)).write.mode(mode).partitionBy(*partitions).parquet(path)


def touched_partitions(batch: DataFrame, partitions=MONTHLY) -> list[int]:
    """Partition keys a batch touches; refuses the batch (raises) when any reading key is null.

    One pass over the batch answers both questions; the result has one entry
    per month or day, however large the batch.
    """
    per = batch.groupBy(partition_key(partitions).alias("part")).agg(
        F.count(F.when(null_key_condition(AIR_POLLUTION_KEY), 1)).alias("nulls")
    ).collect()
    if any(r.nulls for r in per) or any(r.part is None for r in per):
        raise KeyViolation("readings: null key in (province_id, date_time); nothing was written")
    return sorted(r.part for r in per)


def _months(parts: list[int], partitions) -> list[int]:
    return sorted({p // 100 for p in parts}) if tuple(partitions) == DAILY else list(parts)


def landing_order():
    """What decides between a stored reading and those of a batch (``_new`` = 1) for the same hour; the greatest stays."""
    # A batch without a landing order is the latest there is.
    unordered = (F.col("_new") == 1) & F.col(LANDING_COLUMNS[0]).isNull()
    return F.struct(unordered, *[F.col(c) for c in LANDING_COLUMNS], F.col("_new"))


def upsert_facts(
    spark: SparkSession, target_path: str, batch: DataFrame, staging_path: str, partitions=MONTHLY
) -> list[int]:
    """Merge readings into the month-partitioned readings table.

    ``batch`` holds fact columns and, when known, the landing order
    (``fetched_at``, ``response_id``, ``pos``); it may repeat keys.  The batch
    and the stored rows of the touched months meet in one aggregation keyed
    by (province, hour): the last landed value wins; against a stored row of the
    same landing, or when the batch has no landing order, the batch wins.  A null key refuses the whole batch before anything is
    written.  Returns the months touched.
    """
    finish_replacement(spark, target_path)
    batch = to_fact_storage(batch)
    parts = touched_partitions(batch, partitions)
    if not parts:
        return []
    target = spark.read.schema(FACT_STORAGE).parquet(target_path).filter(partition_key(partitions).isin(parts))
    both = target.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
    values = [c for c in FACT_STORAGE.fieldNames() if c not in AIR_POLLUTION_KEY]
    merged = both.groupBy(*AIR_POLLUTION_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), landing_order()).alias("_row")
    )
    merged = merged.select(*AIR_POLLUTION_KEY, *[F.col(f"_row.{c}").alias(c) for c in values])
    merged_path = f"{staging_path}/merged"
    _clustered(conform(merged, FACT_STORAGE)).write.mode("overwrite").partitionBy(*partitions).parquet(merged_path)
    replace_from_staged(spark, merged_path, target_path, partitions)
    return _months(parts, partitions)


def append_facts(spark: SparkSession, target_path: str, batch: DataFrame, partitions=MONTHLY) -> None:
    """Append readings only when no key is null, repeated in the batch or already stored.

    Only the stored partitions that the batch touches are searched for its keys.
    """
    finish_replacement(spark, target_path)
    batch = to_fact_storage(batch)
    parts = touched_partitions(batch, partitions)
    if not parts:
        return
    if not repeated_keys(batch, AIR_POLLUTION_KEY).isEmpty():
        raise KeyViolation("readings append: a key repeats within the batch; nothing was written")
    stored = spark.read.schema(FACT_STORAGE).parquet(target_path).filter(partition_key(partitions).isin(parts))
    stored = stored.select(*AIR_POLLUTION_KEY, *partitions)
    clash = batch.select(*AIR_POLLUTION_KEY, *partitions).join(stored, [*AIR_POLLUTION_KEY, *partitions], "left_semi")
    if not clash.isEmpty():
        raise KeyViolation("readings append: a key is already stored; nothing was written")
    _clustered(batch).write.mode("append").partitionBy(*partitions).parquet(target_path)


def upsert_dimension(
    spark: SparkSession,
    target_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    schema: T.StructType,
    staging_path: str,
    order: Sequence[str] | None = None,
) -> None:
    """Upsert into a small unpartitioned table: batch rows replace stored rows with the same key.

    Within the batch the row with the greatest ``order`` wins a repeated key.
    Every non-key column is replaced, nulls included.  The result is staged
    and then replaces the table, columns in declared order.
    """
    finish_replacement(spark, target_path)
    check_no_null_keys(batch, keys, "dimension upsert")
    if order:
        values = [c for c in batch.columns if c not in keys]
        batch = batch.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order])).alias("_r")
        ).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
    batch = conform(batch, schema)
    stored = conform(spark.read.parquet(target_path), schema)
    kept = stored.join(batch.select(*keys), list(keys), "left_anti")
    merged = conform(kept.unionByName(batch), schema)
    merged.write.mode("overwrite").parquet(staging_path)
    replace_from_staged(spark, staging_path, target_path)


def replace_table(spark: SparkSession, df: DataFrame, target_path: str, schema: T.StructType, staging_path: str) -> None:
    """Drop and recreate a table with exactly the rows of ``df`` (staged first)."""
    conform(df, schema).write.mode("overwrite").parquet(staging_path)
    replace_from_staged(spark, staging_path, target_path)
