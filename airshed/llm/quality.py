"""Text quality from a linear-chain conditional random field over the lines of a text.

Every line is good or bad.  What speaks for either are the line's own looks
(case, symbols, repetition) and those of its neighbours, and good lines tend to
follow good ones.  A text's quality is the share of its characters that stand
in good lines, by the lines' marginal probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import in_parts, text_of, training_texts

OWN = 12
FEATURES = 1 + 3 * OWN
_CLASSES = 7  # other, upper case, lower case, digit, white space, symbol, stroke or exclamation mark


def _byte_classes() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for code in range(256):
        c = chr(code)
        if code >= 128 or "a" <= c <= "z":
            kinds[code] = 2
        elif "A" <= c <= "Z":
            kinds[code] = 1
        elif c.isdigit():
            kinds[code] = 3
        elif c.isspace():
            kinds[code] = 4
        elif c in "#$%&*+/<=>@\\^_`{}~[]":
            kinds[code] = 5
        elif c in "|!":
            kinds[code] = 6
    return kinds


BYTE_CLASSES = _byte_classes()


@dataclass
class Lines:
    """Lines of several texts, one after another."""

    features: np.ndarray
    size: np.ndarray  # bytes and one for the line's end
    first: np.ndarray  # number of each text's first line
    count: np.ndarray  # lines of each text


def describe(texts: list[bytes]) -> Lines:
    """Features of every line; an empty text is one empty line."""
    split = [t.split(b"\n") for t in texts]
    count = np.array([len(s) for s in split])
    first = np.cumsum(count) - count
    size = np.array([len(line) + 1 for lines in split for line in lines])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    number = np.repeat(np.arange(size.size), size)
    kinds = np.bincount(number * _CLASSES + BYTE_CLASSES[data], minlength=size.size * _CLASSES)
    _, upper, lower, digit, _, symbol, stroke = kinds.reshape(-1, _CLASSES).T
    words = np.zeros((size.size, 3))
    at = 0
    for lines in split:
        seen = set()
        for line in lines:
            parts = line.split()
            words[at] = len(parts), len(set(parts)), line in seen
            if parts:
                seen.add(line)
            at += 1
    n, distinct, again = words.T
    letters, some = np.maximum(upper + lower, 1), np.maximum(n, 1)
    own = np.stack(
        [
            np.log1p(size) / 5,
            upper / letters,
            upper > 0.6 * letters,
            digit / size,
            np.minimum(1, 10 * symbol / size),
            np.minimum(1, 10 * stroke / size),
            1 - distinct / some,
            (n >= 8) & (distinct < 0.5 * n),
            again,
            np.minimum(size / some / 20, 2),
            n <= 2,
            n == 0,
        ],
        axis=1,
    ).astype(float)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + count - 1] = 0
    return Lines(np.hstack([np.ones((size.size, 1)), own, before, after]), size, first, count)


def marginals(score: np.ndarray, follow: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``score`` is each line's log-odds of being good, ``follow[i, j]`` the log
    weight of state j after state i.  Returns each line's probability of being
    good and the expected number of times each state follows each.
    """

    def norm(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=-1, keepdims=True)

    good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    own = np.stack([1 - good, good], axis=1) + 1e-12
    step = np.exp(follow)
    ahead, behind = own.copy(), np.ones_like(own)
    order = np.argsort(-lines.count, kind="stable")
    first, count = lines.first[order], lines.count[order]
    # Texts with a line at position t come first in this order.
    having = np.searchsorted(-count, -np.arange(count[0] + 1), side="left")
    ahead[first] = norm(own[first])
    for t in range(1, count[0]):
        at = first[: having[t]] + t
        ahead[at] = norm(own[at] * (ahead[at - 1] @ step))
    pairs = np.zeros((2, 2))
    for t in range(count[0] - 1, 0, -1):
        at = first[: having[t]] + t
        reach = own[at] * behind[at]
        both = ahead[at - 1][:, :, None] * step * reach[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[at - 1] = norm(reach @ step.T)
    return norm(ahead * behind)[:, 1], pairs


@dataclass
class QualityModel:
    """Weights of the line features and of successions, and how a text's good share becomes a score."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float
    offset: float

    def good_lines(self, lines: Lines) -> np.ndarray:
        return marginals(lines.features @ self.weights, self.follow, lines)[0]

    def share(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of good lines of each text."""
        good = self.good_lines(lines) * lines.size
        return np.add.reduceat(good, lines.first) / np.add.reduceat(lines.size, lines.first)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.share(describe(texts)) + self.offset)))


def _climb(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam on a function that returns the gradient of what is to be made large."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def fit(lines: Lines, label: np.ndarray, rounds: int = 3, steps: int = 80) -> QualityModel:
    """Learn from labels of whole texts.

    All lines of a good text are good.  Those of a bad one start as bad; each
    round then takes them as the field sees them, with the worst kept bad.
    """
    if len(set(label.tolist())) < 2:
        # Nothing to tell apart: every text gets the label there is, or an even chance.
        return QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, {0: -4.0, 1: 4.0}.get(*set(label.tolist()) or [-1], 0.0))
    text = np.repeat(np.arange(label.size), lines.count)
    truth = label[text].astype(float)
    inner = np.ones(text.size, bool)
    inner[lines.first] = False
    at = np.flatnonzero(inner)
    values = np.zeros(FEATURES + 4)
    for _ in range(rounds):
        state = (truth > 0.5).astype(int)
        seen = np.bincount(2 * state[at - 1] + state[at], minlength=4)

        def gradient(x: np.ndarray, state=state, seen=seen) -> np.ndarray:
            good, pairs = marginals(lines.features @ x[:FEATURES], x[FEATURES:].reshape(2, 2), lines)
            slope = np.concatenate([lines.features.T @ (state - good), seen - pairs.ravel()])
            return slope / text.size - 1e-4 * x

        values = _climb(gradient, values, steps)
        model = QualityModel(values[:FEATURES], values[FEATURES:].reshape(2, 2), 1.0, 0.0)
        good = model.good_lines(lines)
        worst = np.minimum.reduceat(good, lines.first)[text]
        truth = np.where(label[text] == 1, 1.0, np.where(good <= worst, 0.0, good))
    share = model.share(lines)

    def fit_score(x: np.ndarray) -> np.ndarray:
        off = label - 1 / (1 + np.exp(-(x[0] * share + x[1])))
        return np.array([(off * share).mean(), off.mean()]) - 1e-4 * x

    model.slope, model.offset = _climb(fit_score, np.array([4.0, -2.0]), 400)
    return model


def train_quality(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", most: int = 6_000
) -> QualityModel:
    """Fit on at most ``most`` labelled documents outside the held-out fifth.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad).  Executors
    describe the lines; their features come to the driver.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(list(zip(batch["text"], batch["label"], strict=True)), 256):
                lines = describe([bytes(t) for t, _ in part])
                ends = lines.first + lines.count
                yield pd.DataFrame(
                    {
                        "label": [y for _, y in part],
                        "own": [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(lines.first, ends, strict=True)],
                        "size": [lines.size[a:b].astype(np.int64).tobytes() for a, b in zip(lines.first, ends, strict=True)],
                    }
                )

    texts = training_texts(docs, labels, "quality", most, text_col, id_col)
    found = (
        texts.select(F.col("text").cast("binary").alias("text"), "label")
        .mapInPandas(features, "label int, own binary, size binary")
        .toPandas()
    )
    size = [np.frombuffer(s, np.int64) for s in found["size"]]
    own = np.frombuffer(b"".join(found["own"]), np.float32).reshape(-1, FEATURES).astype(float)
    count = np.array([s.size for s in size], int)
    lines = Lines(own, np.concatenate([*size, np.empty(0, np.int64)]), np.cumsum(count) - count, count)
    return fit(lines, found["label"].to_numpy(int))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """Add each whole text's quality from 0 to 1.

    Null and empty texts score as one empty line.  Every row stays, repeated
    ones too; a column already named ``into`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.score([bytes(t) for t in part]) for part in in_parts(list(texts))] or [[]]))

    return docs.withColumn(into, scored(text_of(text_col).cast("binary")))
