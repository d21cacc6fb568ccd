"""Mixing, packing, search and token counts on small rows made up for the test, and the pipeline over them."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from airshed.llm import vector_search
from airshed.llm.mixing import mix_sources, source_targets
from airshed.llm.packing import length_buckets, pack
from airshed.llm.token_counts import WordCounts, count_tokens, default_model
from airshed.llm.vector_search import top_matches


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "a", "a", "b", "c", None]), "en", i) for i in range(900)]
    rows += [(None, None, "a", None, None), (5, "  \n ", "b", "en", 1), (5, "  \n ", "b", "en", 1), (6, "v " * 5000, "a", "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long")


def test_targets_are_shared_again_above_the_cap():
    # Shares of 300: 150, 50, 100; b may hold 40, and the 10 left go to a and c as 3 to 2.
    assert source_targets({"a": 100, "b": 20, "c": 80}) == {"a": 156.0, "b": 40.0, "c": 104.0}
    assert source_targets({None: 5, "a": 0}) == {"a": 0.0, None: 7.5}
    assert source_targets({}) == {}


def test_mix_nears_every_target(docs):
    rows = mix_sources(docs, carry=("doc_id", "source")).collect()
    assert len(rows) == docs.count()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert target == pytest.approx(source_targets(dict(size)))
    assert all(abs(taken[s] - target[s]) <= 0.005 * target[s] for s in target)
    again = mix_sources(docs.repartition(5), carry=("doc_id", "source")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_base_rates_tilt_the_mix(docs):
    weighted = docs.withColumn("wish", F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0))
    rates = {(r.doc_id % 2, r.target, r.rate) for r in mix_sources(weighted, base="wish").where("doc_id is not null").collect()}
    for _, same in itertools.groupby(sorted(rates, key=lambda r: r[1]), key=lambda r: r[1]):
        by_parity = {p: rate for p, _, rate in same}
        assert by_parity[0] == pytest.approx(min(2.0, 4 * by_parity[1]))


def test_buckets_have_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(60):
        counts, most = rng.integers(0, 5, 9), int(rng.integers(1, 5))
        lengths = [n for n in range(1, 9) if counts[n]]
        if not lengths:
            assert length_buckets(counts, most) == []
            continue

        def padded(ends, counts=counts, lengths=lengths):
            return sum(counts[n] * min(e for e in ends if e >= n) for n in lengths)

        choices = (c for r in range(most) for c in itertools.combinations(lengths[:-1], r))
        ends = length_buckets(counts, most)
        assert len(ends) <= most and padded(ends) == min(padded((*c, lengths[-1])) for c in choices)


def test_batches_hold_every_token_within_the_budget(docs):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rows = pack(docs, longest=32, buckets=4, batch_tokens=256).collect()
    texts, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == (len(tokenizer.encode(r.text)) if r.text.split() else 0) <= 32
        texts[r.doc_id].append((r.piece, r.text))
        if r.length:
            batches[r.batch].append(r)
        else:
            assert r.batch is None and r.bucket is None
    for same in batches.values():
        assert len({r.bucket for r in same}) == 1 and same[0].bucket * len(same) <= 256
        assert max(r.length for r in same) <= same[0].bucket
    whole = {r.doc_id: r.text or "" for r in docs.where("doc_id is null or doc_id != 5 and doc_id != 6").collect()}
    assert {i: "".join(t for _, t in sorted(texts[i])) for i in whole} == whole


def test_texts_are_cut_by_tokens():
    path = default_model()
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counts = WordCounts(file.read())
    rng = random.Random(6)
    bits = [" ", "  ", "a", "the ", "\n", "internationally ", "é", "▁", "日本", "😀", ". ", "x9" * 40, " " * 30, "word "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 60))) for _ in range(600)]
    texts += ["", "日本語" * 3000, "qz7" * 5000, " " * 500, "a\n" * 2000, "word " * 3000]
    for separable in (True, False):
        counts.separable = separable
        for text, pieces in zip(texts, counts.cut(texts, 24), strict=True):
            ends = list(itertools.accumulate((size for size, _ in pieces), initial=0))
            assert ends[-1] == len(text)
            parts = [text[a:b] for a, b in itertools.pairwise(ends)]
            assert [n for _, n in pieces] == [len(ids) for ids in tokenizer.encode(parts)] and max(n for _, n in pieces) <= 24
            assert len(pieces) <= 1 + len(tokenizer.encode(text)) / 8


@pytest.mark.parametrize("block", [4096, 16])
def test_search_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=6).tolist(), i) for i in range(150)]
    rows += [(200 + i, rows[3][1], 0) for i in range(40)]  # ties
    odd = [(300, None, 0), (301, [1.0, None], 0), (302, [float("nan")] * 6, 0), (303, [float("inf")] * 6, 0), (None, [1.0], 0)]
    short = [(400, [3.0, 1.0], 0), (401, [], 0)]
    table = spark.createDataFrame(rows + odd + short + rows[:2], "vec_id long, embedding array<double>, score int")
    whole = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for i, v, _ in rows + short}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_matches(table, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)


def test_few_vectors(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_matches(two.limit(0), F.col("vec_id") == 0).count() == 0


def test_token_counts_match_the_tokenizer():
    path = default_model()
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counts = WordCounts(file.read())
    assert counts.separable and counts.whole > 10_000
    rng = random.Random(4)
    bits = [" ", "  ", "a", "the", "\n", "\t", "<s>", "é", "▁", "日本", "\x00", ";", "12", "😀", ". ", "}\r", "́", "ing"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 9))) for _ in range(4000)]
    assert counts.count(texts) == [len(ids) for ids in tokenizer.encode(texts)]


def test_token_counts_of_a_table(docs):
    rows = count_tokens(docs, default_model(), into="size").collect()
    assert len(rows) == docs.count()
    assert {r.size for r in rows if not r.text} == {0} and all(r.size > 0 for r in rows if r.text)


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    import corpus_pipeline

    data_dir = os.path.join(tmp_path, "data")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{data_dir}/labels.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, data_dir)
        assert rows.columns == docs.columns
    assert corpus_pipeline.run(spark, data_dir).where("batch is not null").count() > 0
    docs.limit(0).write.parquet(f"{data_dir}/none/documents.parquet")
    spark.read.parquet(f"{data_dir}/labels.parquet").write.parquet(f"{data_dir}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{data_dir}/none").count() == 0
