"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.sources.tables import new_run_dir

# ASCII white space, the only characters that separate words here.
SPACE = r"\x20\x09-\x0D"


def text_of(column: str) -> Column:
    """The column as text, null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(rf"[^{SPACE}]++")).cast("long")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs survive lost executors without computing
    the rows again, and values such as row numbers stay as written.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def in_parts(texts: list, most: int = 1 << 22) -> Iterator[list]:
    """Consecutive texts of about ``most`` characters together, a longer one alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def is_held_out(id_col: str) -> Column:
    """Whether a document belongs to the fifth that no model learns from, drawn by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, text_col: str, id_col: str) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents outside the held-out fifth, chosen by a hash of their ids.

    Labels other than 0 and 1 do not count; of several labels for one id the largest does.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~is_held_out(id_col))
    chosen = known.groupBy(F.col(id_col).alias("labelled")).agg(F.max(label).cast("int").alias("label"))
    chosen = staged(chosen.orderBy(F.xxhash64(F.col("labelled").cast("string")), "labelled").limit(most), "training")
    texts = docs.select(F.col(id_col).alias("labelled"), text_of(text_col).alias("text"))
    return texts.join(chosen, "labelled").select("text", "label")
