"""Exact duplicates: counting quotient filters find repeated fingerprints, the texts themselves settle them.

Each partition turns the fingerprints of its texts into a counting quotient
filter.  The high bits of a fingerprint (its quotient) name a run, the low bits
(its remainder) are kept sorted inside the run with a count each, so a filter
holds its fingerprints without loss and two filters merge run by run.  Only
texts whose fingerprint counts more than one are compared byte by byte; the
others never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import SPACE, free_name, staged, text_of

RUNS = "quotient long, remainders array<long>, counts array<long>"
# The map of repeated fingerprints that filters texts before they move has
# MAP_ROWS rows of 2**15 bits: 4 MB at most, whatever the size of the corpus.
MAP_ROWS = 1024


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text, f"[{SPACE}]+", " ")


def _runs(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """Rows of a filter from its entries, sorted by quotient and remainder."""
    at = np.flatnonzero(np.diff(quotients, prepend=-1))
    return pd.DataFrame(
        {
            "quotient": quotients[at],
            "remainders": np.split(remainders, at[1:]) if at.size else [],
            "counts": np.split(counts, at[1:]) if at.size else [],
        }
    )


def _build_filter(quotient_bits: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints = [batch["fingerprint"].to_numpy(np.int64) for batch in batches]
        if prints:
            values, counts = np.unique(np.concatenate(prints).view(np.uint64), return_counts=True)
            shift = np.uint64(64 - quotient_bits)
            low = (np.uint64(1) << shift) - np.uint64(1)
            yield _runs((values >> shift).astype(np.int64), (values & low).astype(np.int64), counts)

    return build


def _merge_runs(quotient_bits: int):
    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        """The repeated fingerprints of one quotient, from its sorted runs in all filters."""
        remainders, where = np.unique(np.concatenate(list(runs["remainders"])), return_inverse=True)
        counts = np.zeros(remainders.size, np.int64)
        np.add.at(counts, where, np.concatenate(list(runs["counts"])))
        high = np.uint64(runs["quotient"].iloc[0]) << np.uint64(64 - quotient_bits)
        prints = (remainders[counts > 1].astype(np.uint64) | high).view(np.int64)
        return pd.DataFrame({"fingerprint": prints, "copies": counts[counts > 1]})

    return merge


def repeated_fingerprints(prints: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """``fingerprint`` and ``copies`` of every 64-bit ``fingerprint`` that occurs more than once.

    There are ``2**quotient_bits`` runs, by default about four per shuffle
    partition; one run of all filters is merged at a time, so size the shuffle
    partitions to the corpus as for any other job.
    """
    spark = prints.sparkSession
    if quotient_bits is None:
        quotient_bits = 2 + int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    filters = prints.select("fingerprint").mapInPandas(_build_filter(quotient_bits), RUNS)
    return filters.groupBy("quotient").applyInPandas(_merge_runs(quotient_bits), "fingerprint long, copies long")


def _in_map(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """The texts whose fingerprint may be among the repeated ones; no repeated one is missed."""
    slot = F.col("fingerprint").bitwiseAND(MAP_ROWS - 1)
    bit = F.shiftrightunsigned("fingerprint", 40).bitwiseAND(2**15 - 1)
    bits = repeated.groupBy(slot.alias("slot")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1") == 1
    return (
        texts.withColumns({"slot": slot, "bit": bit})
        .join(F.broadcast(bits), "slot")
        .withColumn("byte", byte)
        .where(is_set)
        .drop("slot", "bit", "bits", "byte")
    )


def find_copies(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: which document of the same text stays.

    Texts are the same when they are identical after every run of ASCII white
    space is replaced by one space; a null text is the empty text.  Columns:
    the id column, ``keep_id`` (the smallest id among the text's documents),
    ``group_size``, ``kept``, ``text_sha256`` (of the text with its white space
    replaced) and the ``carry`` columns, which must have other names.

    Exactly one row of each text is kept.  Of rows that repeat an id and a text
    the first read is kept; null ids count as the largest.
    """
    row = free_name(docs, "row")
    plain = normalised(text_of(text_col))
    prints = staged(
        docs.select(
            F.monotonically_increasing_id().alias(row),
            F.col(id_col).alias("id"),
            *carry,
            F.xxhash64(plain).alias("fingerprint"),
            F.unhex(F.sha2(plain, 256)).alias("digest"),
        ),
        "fingerprints",
    )
    repeated = staged(repeated_fingerprints(prints), "repeated")
    texts = docs.select(F.col(id_col).alias("id"), plain.alias("plain")).withColumn("fingerprint", F.xxhash64("plain"))
    # Grouping by the text itself compares all its bytes; copies combine
    # before the shuffle, so a text with very many copies moves once per task.
    groups = staged(
        _in_map(texts, repeated)
        .groupBy("plain")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("plain", 256)).alias("digest"), "keep_id", "group_size"),
        "copies",
    )
    # Keyed by text and id together, so that a text with very many copies is spread out.
    rows = prints.groupBy("digest", "id").agg(F.min(row).alias("keep_row")).alias("rows")
    same = (F.col("rows.digest") == F.col("groups.digest")) & F.col("rows.id").eqNullSafe(F.col("keep_id"))
    kept = groups.alias("groups").join(rows, same).select("groups.*", "keep_row")
    return prints.join(kept, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(row) == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *carry,
    )
