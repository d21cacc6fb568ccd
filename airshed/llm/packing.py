"""Packing texts into training batches with little padding.

Texts are cut into sequences of at most ``longest`` tokens.  A global histogram
of sequence lengths decides the length buckets: dynamic programming finds the
boundaries with the least padding.  Inside a bucket all sequences are padded to
its boundary, and batches take as many as a budget of tokens allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airshed.llm.common import SPACE, free_name, staged, text_of
from airshed.llm.token_counts import cut_by_tokens, default_model

# Batches are numbered inside shares of a bucket of at least this many batches.
SHARE = 64
# Lengths whose buckets are tried together.
STEP = 256


def length_buckets(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length buckets with the least total padding.

    ``histogram[n]`` is the number of sequences of length ``n``.
    """
    lengths = np.flatnonzero(histogram)
    lengths = lengths[lengths > 0]
    if not lengths.size:
        return []
    count = np.concatenate([[0], np.cumsum(histogram[lengths], dtype=float)])
    # Padded size of the best division of the first i lengths; what the tokens
    # themselves take is the same for every division.
    best = np.concatenate([[0.0], np.full(lengths.size, np.inf)])
    cuts = []
    for _ in range(min(buckets, lengths.size)):
        # A last bucket over lengths j..i-1 pads each of them to length i-1.  Some
        # lengths at a time, so that memory grows with their number, not its square.
        cut, least = np.zeros(lengths.size, dtype=int), np.empty(lengths.size)
        for at in range(0, lengths.size, STEP):
            end = min(at + STEP, lengths.size)
            cost = best[None, :end] + (count[at + 1 : end + 1, None] - count[None, :end]) * lengths[at:end, None]
            cost[np.triu_indices(end - at, at + 1, end)] = np.inf
            cut[at:end], least[at:end] = cost.argmin(axis=1), cost.min(axis=1)
        cuts.append(cut)
        best = np.concatenate([[0.0], least])
    ends, i = [], lengths.size
    for cut in reversed(cuts):
        ends.append(int(lengths[i - 1]))
        i = int(cut[i - 1])
        if i == 0:
            break
    return ends[::-1]


def sequences(docs: DataFrame, text_col: str = "text", longest: int = 2048, model_path: str | None = None) -> DataFrame:
    """Replace each row by its text's sequences of at most ``longest`` tokens.

    Adds ``piece`` (from 0) and ``length`` (tokens under the vocabulary file
    ``model_path``, by default :func:`default_model`).  The pieces of a text, one
    after another, are the text.  Sequences of white space alone have length 0; a
    null text, an empty one and one of white space alone give one of them.
    """
    cut, found = free_name(docs, "cut"), free_name(docs, "found")
    # Texts of white space alone stay whole.
    text = text_of(text_col)
    blank = ~F.regexp_like(text, F.lit(f"[^{SPACE}]"))
    rows = docs.withColumn(cut, cut_by_tokens(F.when(blank, "").otherwise(text), model_path or default_model(), longest))

    def piece(p: Column) -> Column:
        part = F.when(F.size(f"{cut}.sizes") == 1, text).otherwise(F.substring(text, p["starts"] + 1, p["sizes"]))
        return F.struct(part.alias("text"), p["tokens"].alias("length"))

    pieces = F.transform(F.arrays_zip(f"{cut}.starts", f"{cut}.sizes", f"{cut}.tokens"), piece)
    kept = [c for c in docs.columns if c != text_col]
    rows = rows.select(*kept, F.posexplode(pieces).alias("piece", found))
    part = F.col(found)["text"]
    length = F.when(F.regexp_like(part, F.lit(f"[^{SPACE}]")), F.col(found)["length"]).otherwise(0)
    return rows.select(*kept, part.alias(text_col), "piece", length.alias("length"))


def pack(
    docs: DataFrame,
    text_col: str = "text",
    longest: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65536,
    keep_text: bool = True,
    model_path: str | None = None,
) -> DataFrame:
    """Sequences of all texts with the batch each belongs to.

    Keeps the columns of ``docs``, with the text cut by :func:`sequences` (or
    without it), and adds ``piece``, ``length``, ``bucket`` (the length its
    batch is padded to) and ``batch`` (an id such as ``512-3-17``).  In every
    batch the number of sequences times the bucket's length is at most
    ``batch_tokens``.

    Sequences without words need no batch: their ``bucket`` and ``batch`` are
    null.  Repeated rows are packed like any others, and an empty table gives an
    empty result.  Columns of ``docs`` named like the added ones are replaced.
    """
    if batch_tokens < longest:
        raise ValueError("a batch must hold at least one sequence of the longest length")
    rows = sequences(docs.drop("piece", "length", "bucket", "batch"), text_col, longest, model_path)
    rows = staged(rows if keep_text else rows.drop(text_col), "sequences")
    histogram = np.zeros(longest + 1, np.int64)
    for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    ends = np.array(length_buckets(histogram, buckets), np.int64)
    lengths = np.arange(1, ends[-1] + 1 if ends.size else 1)
    bucket = ends[np.searchsorted(ends, lengths)]
    held = np.bincount(bucket, histogram[lengths], longest + 1)[bucket]
    room = batch_tokens // bucket
    # Sequences are dealt to shares of their bucket by chance, so that no task
    # numbers a whole bucket; only a share's last batch may not be full.
    shares = np.maximum(1, held // (SHARE * room)).astype(np.int64)
    share, per_batch, of, deal = (free_name(rows, n) for n in ("share", "room", "of", "deal"))
    table = docs.sparkSession.createDataFrame(
        pa.table({of: lengths, "bucket": bucket.astype(np.int32), per_batch: room, share: shares})
    )
    placed = (
        rows.withColumn(deal, F.xxhash64(F.monotonically_increasing_id()))
        .join(table, F.col("length") == F.col(of), "left")
        .withColumn(share, F.coalesce(F.pmod(deal, share), deal))
    )
    place = F.row_number().over(Window.partitionBy("bucket", share).orderBy(deal)) - 1
    batch = F.concat_ws("-", "bucket", share, F.floor(place / F.col(per_batch)))
    return placed.withColumn("batch", F.when(F.col("bucket").isNotNull(), batch)).select(
        *rows.columns, "bucket", "batch"
    )
