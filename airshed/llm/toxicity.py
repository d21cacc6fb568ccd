"""Toxic texts, and the sentences that make them so, learned from labels of whole texts.

This is multiple-instance learning: a text is toxic if at least one of its
sentences is.  Sentence probabilities combine by noisy-or,
``p(text) = 1 - product(1 - p(sentence))``, and the model is trained through
that combination, so it also says which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import staged, text_of, training_texts

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
STEMS = (4, 5, 6)
REMEMBERED = 1 << 20


def signs_of(word: str) -> list[str]:
    """A word and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def _count_signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other texts of a partition hold each sign."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            signs = {s for w in set(WORD.findall(text.lower())) for s in signs_of(w)}
            counts[label].update(signs)
    signs = list(counts[0].keys() | counts[1].keys())
    if signs:
        yield pd.DataFrame({"sign": signs, "other": [counts[0][s] for s in signs], "toxic": [counts[1][s] for s in signs]})


def telling_signs(texts: DataFrame, most: int = 2048, certainty: float = 3.0) -> list[str]:
    """Signs that toxic texts hold more often, by log-odds of at least ``certainty`` standard errors."""
    size = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = texts.mapInPandas(_count_signs, "sign string, other long, toxic long")
    counts = counts.groupBy("sign").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    odds = F.lit(0.0)
    for column, label, side in (("toxic", 1, 1), ("other", 0, -1)):
        odds += side * F.log((F.col(column) + 0.5) / (size.get(label, 0) - F.col(column) + 0.5))
    certain = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    best = counts.withColumn("certain", certain).where(F.col("certain") >= certainty)
    return [r["sign"] for r in best.orderBy(F.desc("certain"), "sign").limit(most).collect()]


@dataclass
class ToxicityModel:
    """Weight of each sign, and a sentence's log-odds before any sign."""

    weights: dict[str, float]
    offset: float


class Judge:
    """Scores texts with a model; remembers the weight of words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def weight(self, word: str) -> float | None:
        """Sum over the word's signs, None if none of them counts."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = [self.model.weights[s] for s in signs_of(word) if s in self.model.weights]
            self.known[word] = sum(found) if found else None
        return self.known[word]

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence with a sign that counts."""
        known = self.known
        words = set(WORD.findall(text.lower()))
        if not any((known[w] if w in known else self.weight(w)) is not None for w in words):
            return []
        found = []
        for sentence in SENTENCE.finditer(text):
            weights = [v for w in set(WORD.findall(sentence[0].lower())) if (v := self.weight(w)) is not None]
            if weights:
                odds = max(-30.0, min(30.0, self.model.offset + sum(weights)))
                found.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-odds)))))
        return found


def _bags(signs: list[str]):
    """The signs of each sentence of the training texts, as numbers; -1 ends a sentence."""
    number = {s: i for i, s in enumerate(signs)}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                row = []
                for sentence in SENTENCE.findall(text):
                    words = set(WORD.findall(sentence.lower()))
                    found = [number[s] for w in words for s in signs_of(w) if s in number]
                    row += [*found, -1] if found else []
                rows.append(row)
            yield pd.DataFrame({"label": batch["label"], "bag": rows})

    return bags


def fit(bags: list[np.ndarray], label: np.ndarray, signs: list[str], steps: int = 300) -> ToxicityModel:
    """Raise the likelihood of the texts' labels under noisy-or, by gradient ascent."""
    flat = np.concatenate([*bags, np.empty(0, int)]).astype(int)
    text = np.repeat(np.arange(label.size), [len(b) for b in bags])
    sentence = np.cumsum(flat == -1) - (flat == -1)
    ends, word = flat == -1, flat >= 0
    owner, of, sign = text[ends], sentence[word], flat[word]
    x = np.concatenate([np.full(len(signs), 0.5), [-2.0]])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for i in range(1, steps + 1):
        odds = np.clip(x[-1] + np.bincount(of, x[sign], owner.size), -30, 30)
        p = 1 / (1 + np.exp(-odds))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), label.size))
        # Each sentence of a toxic text answers for it by how much it may have caused it.
        pull = np.where(label == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[owner] * p
        slope = np.append(np.bincount(sign, pull[of], len(signs)), pull.sum()) / max(label.size, 1) - 1e-4 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return ToxicityModel(dict(zip(signs, x[:-1].tolist(), strict=True)), float(x[-1]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", most: int = 10_000
) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents outside the held-out fifth.

    ``labels`` has the id column and ``toxic`` (0 or 1).  Only the telling signs
    of each sentence reach the driver.  Without toxic examples no text is toxic.
    """
    texts = staged(training_texts(docs, labels, "toxic", most, text_col, id_col), "texts")
    signs = telling_signs(texts)
    found = texts.mapInPandas(_bags(signs), "label int, bag array<int>").toPandas()
    return fit(list(found["bag"]), found["label"].to_numpy(int), signs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity", least: float = 0.5
) -> DataFrame:
    """Add a struct with each whole text's ``score`` (0 to 1) and the ``sentences`` that offend.

    A sentence has ``first`` and ``last`` (code points, end exclusive) and its
    own ``score``, at least ``least``.  A text without any telling word, such as
    a null or empty one, scores 0.  Every row stays, repeated ones too; a
    column already named ``into`` is replaced.
    """
    kind = "struct<score:double,sentences:array<struct<first:int,last:int,score:double>>>"

    @F.pandas_udf(kind)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = Judge(model)
        for texts in batches:
            found = [judge.sentences(t) for t in texts]
            score = [1 - float(np.prod([1 - p for *_, p in f])) for f in found]
            offend = [[{"first": a, "last": b, "score": p} for a, b, p in f if p >= least] for f in found]
            yield pd.DataFrame({"score": score, "sentences": offend})

    return docs.withColumn(into, judged(text_of(text_col)))
