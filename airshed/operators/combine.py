"""Stacking batches of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column missing from a frame is null there."""
    if not frames:
        raise ValueError("no frames to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
