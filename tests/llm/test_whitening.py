"""Whitening against NumPy on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import whitening
from airshed.llm.whitening import whiten


@pytest.mark.parametrize("slab", [1 << 22, 2048])
def test_whitening_matches_numpy(spark, monkeypatch, slab):
    monkeypatch.setattr(whitening, "SLAB_ROWS", slab)
    rng = np.random.default_rng(5)
    made = np.floor(rng.normal(size=(2500, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int).tolist()
    rows = [(i, v, "x", i) for i, v in enumerate(made)] + [(9000 + i, made[3], None, 1) for i in range(700)]
    odd = [(-1, None, "x", 0), (-2, [1, None, 2, 3, 4, 5], "x", 0), (-3, [], "x", 0), (-4, [1, 2], "x", 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, whitened string, row long")
    found = {r.vec_id: r for r in whiten(df, "v").collect()}
    assert set(found) == {r[0] for r in rows}

    fit = np.unique(np.array(made), axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (np.array([r[1] for r in rows]) - fit.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[r[0]].whitened for r in rows])
    signs = np.sign((expected * got).sum(0))
    assert np.abs(got * signs - expected).max() < 1e-9
    one = found[0]
    assert one.fitted == len(fit) and one.sums == fit.sum(0).tolist() and one.identity_error < 1e-9
    assert one.explained == pytest.approx((values[::-1][:4] / values.sum()).tolist())


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [1.5, 2.0]), (2, [1.5, 2.0]), (3, [float("nan"), 1.0])], "id long, embedding array<double>")
    assert [(r.id, r.whitened, r.fitted) for r in whiten(df).orderBy("id").collect()] == [(1, [], 1), (2, [], 1)]
    line = spark.createDataFrame([(1, [1.0, 1.0]), (2, [3.0, 3.0])], "id long, embedding array<double>")
    assert sorted(abs(r.whitened[0]) for r in whiten(line).collect()) == pytest.approx([1, 1])
    assert all(len(r.whitened) == 1 for r in whiten(line).collect())
    assert whiten(df.where(F.lit(False))).count() == 0
