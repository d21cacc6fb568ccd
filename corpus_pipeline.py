"""From raw documents to training batches.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of the documents; the last returns sequences and their batches.
``run`` applies all of them to the documents of a data folder.  Between stages
the rows are written to the shared checkpoint folder, so a stage reads what its
predecessor kept without computing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import free_name, staged
from airshed.llm.exact_dedup import find_copies
from airshed.llm.jobs import LEAST_QUALITY
from airshed.llm.mixing import mix_sources
from airshed.llm.packing import pack
from airshed.llm.quality import score_quality, train_quality
from airshed.llm.simhash import near_duplicates
from airshed.sources.tables import read_table


def _with_key(docs: DataFrame) -> tuple[DataFrame, tuple[str, str]]:
    """The documents with two hashes of their whole rows, and the hashes' names.

    They tell rows apart in every later job without a copy of the texts.  Only
    rows that are the same in all columns share them.
    """
    names = free_name(docs, "row_hash"), free_name(docs, "row_check")
    columns = docs.columns
    return docs.withColumns({names[0]: F.xxhash64(*columns), names[1]: F.hash(*columns)}), names


def _take(docs: DataFrame, key: tuple[str, str], copies: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says for its key; equal rows share their copies."""
    number, times = free_name(docs, "number"), free_name(docs, "times")
    wanted = copies.groupBy(*key).agg(F.sum("copies").cast("int").alias(times)).where(F.col(times) > 0)
    first = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    rows = docs.join(wanted, list(key)).withColumn(number, first).where(F.col(number) == 1)
    return rows.withColumn(number, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(number, times, *key)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones among them, rejects."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return score_quality(docs, model, into=score).where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows, key = _with_key(docs)
    kept = find_copies(rows, carry=key).where("kept")
    return _take(rows, key, kept.select(*key, F.lit(1).alias("copies"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows, key = _with_key(docs)
    kept = near_duplicates(rows, carry=key).where("kept")
    return _take(rows, key, kept.select(*key, F.lit(1).alias("copies"))).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source nears its target words."""
    rows, key = _with_key(docs)
    return _take(rows, key, mix_sources(rows, carry=key)).select(*docs.columns)


def make_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into sequences and put these into batches with little padding."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", make_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
