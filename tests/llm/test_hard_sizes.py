"""Operators on sizes that would cost too much if rows, words or lengths were all kept or copied."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from airshed.llm import packing, vector_search
from airshed.llm.token_counts import WordCounts, default_model


def test_vectors_are_copied_only_where_they_matter(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    rng = np.random.default_rng(2)
    centres = np.eye(20) * 40
    rows = [(i, np.floor(256 * (centres[i % 20] + rng.normal(size=20) / 20)).tolist(), i % 4 < 2) for i in range(1200)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, is_query boolean")
    data, asked = vector_search.deal(table, 5)
    groups = asked.select("group").distinct().count()
    copies = data.select("vec_id", "group").distinct().count()
    assert groups >= 10 and copies < len(rows) * groups / 4
    got = vector_search.top_matches(table.withColumn("vector", F.transform("vector", lambda x: x / 256)), F.col("vec_id") % 4 < 2, vector_col="vector")
    x = np.array([v for _, v, _ in rows])
    want = []
    for q in (i for i in range(1200) if i % 4 < 2):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(1200), -score)) if i != q][:5]
        want += [(q, n + 1, i, int(score[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want


def test_long_words_are_not_kept():
    with open(default_model(), "rb") as file:
        counts = WordCounts(file.read())
    texts = [chr(0x4E00 + i % 2000) * 2000 + f" short{i % 3}" for i in range(500)]
    assert counts.count(texts) == [len(ids) for ids in counts.tokenizer.encode(texts)]
    assert len(counts) <= counts.whole + 3


def test_boundaries_over_many_lengths(monkeypatch):
    histogram = np.random.default_rng(3).integers(0, 50, 600)
    at_once = packing.length_buckets(histogram, 8)
    monkeypatch.setattr(packing, "STEP", 7)
    assert packing.length_buckets(histogram, 8) == at_once
    monkeypatch.undo()
    ends = packing.length_buckets(np.ones(32769), 2)
    assert ends[-1] == 32768 and abs(ends[0] - 16384) <= 1
