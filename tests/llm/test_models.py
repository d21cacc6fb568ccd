"""Quality and toxicity models by their accuracy on texts they did not learn from, and by brute force."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from airshed.llm import quality, toxicity
from airshed.llm.common import is_held_out
from airshed.llm.quality import describe, marginals, score_quality, train_quality
from airshed.llm.toxicity import score_toxicity, train_toxicity

WORDS = "river stone walked under green window morning letter garden quiet painted bread across seven winter road".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: some with a line of symbols, some with one rude sentence."""
    rng = np.random.default_rng(3)
    docs, labels = [], []
    for i in range(600):
        lines = [" ".join(rng.choice(WORDS, 12)).capitalize() + "." for _ in range(4)]
        good, toxic = int(i % 4 > 0), int(i % 5 == 0)
        if not good:
            lines[1:3] = ["$$$ ".join(rng.choice(WORDS, 30)).upper()] * 2
        if toxic:
            lines[2] += f" You {rng.choice(['dolt', 'doltish', 'nitwit'])} {rng.choice(WORDS)}."
        docs.append((i, "\n".join(lines), "x"))
        labels.append((i, good, toxic))
    docs += [(None, None, "x"), (700, "", "x"), (701, "word " * 60_000, "x"), (0, docs[0][1], "x")]
    labels += [(None, 1, 1), (3, None, None), (9999, 1, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def held_out(scored, labels, label, score):
    rows = scored.where(is_held_out("doc_id")).join(labels.where(f"{label} is not null"), "doc_id").collect()
    assert len(rows) > 80
    return [(r[label], r[score]) for r in rows]


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    scored = score_quality(docs, train_quality(docs, labels), into="quality_score")
    assert scored.count() == docs.count() and scored.where("quality_score between 0 and 1").count() == docs.count()
    found = held_out(scored, labels, "quality", "quality_score")
    assert np.mean([(s >= 0.3) == bool(y) for y, s in found]) > 0.97


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    scored = score_toxicity(docs, train_toxicity(docs, labels)).select("doc_id", "text", "toxicity.*")
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    found = held_out(scored, labels, "toxic", "score")
    assert np.mean([(s >= 0.5) == bool(y) for y, s in found]) > 0.97
    offending = [r.text[s.first : s.last] for r in scored.where("score > 0.5").collect() for s in r.sentences]
    assert offending and all("You dolt" in s or "You nitwit" in s for s in offending)


def test_models_without_examples(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    assert score_quality(docs, train_quality(docs, none)).where("score between 0 and 1").count() == docs.count()
    assert score_toxicity(docs, train_toxicity(docs, none)).where("toxicity.score = 0").count() == docs.count()


def test_marginals_match_enumeration():
    rng = np.random.default_rng(5)
    lines = describe([b"a\nb\nc\nd", b"one", b"x\ny"])
    score, follow = rng.normal(size=7), rng.normal(size=(2, 2))
    good, pairs = marginals(score, follow, lines)
    expected, expected_pairs = np.zeros(7), np.zeros((2, 2))
    for first, count in zip(lines.first, lines.count):
        total, one, two = 0.0, np.zeros(count), np.zeros((2, 2))
        for states in product((0, 1), repeat=count):
            weight = np.exp(sum(score[first + i] * s for i, s in enumerate(states)) + sum(follow[a, b] for a, b in zip(states, states[1:])))
            total += weight
            one += weight * np.array(states)
            for a, b in zip(states, states[1:]):
                two[a, b] += weight
        expected[first : first + count] = one / total
        expected_pairs += two / total
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_model_modules_name_their_bounds():
    assert quality.train_quality.__defaults__[-1] == 6_000 and toxicity.train_toxicity.__defaults__[-1] == 10_000
