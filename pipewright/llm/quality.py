"""A text-quality classifier learnt from trusted good texts and unlabelled ones.

Only positives are trusted.  The risk of calling text bad is estimated as the
risk over unlabelled text minus the share that the positives in it account
for, and is not allowed below zero, where a flexible model would only be
fitting noise (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many positives, and as many unlabelled texts, are used to fit the model.
SAMPLE = 10_000
FOLDS = 5
THRESHOLD = 0.3
_BINS = 12
#: Half the logarithm of 40: with 95% certainty, a share measured on n rows is off by less than the root of this over n.
_DOUBT = 1.85
_LEAST_PRIOR = 0.01
_SYMBOLS = re.compile(rb"[!-/:-@\[-`{-~]{2,}")

FEATURES = (
    "symbol_runs", "symbols", "capitals", "digits", "bars", "distinct_words", "repeated_words", "mean_word",
    "sentence_ends", "line_words", "distinct_halves", "words",
)


def features(text: str) -> list[float]:
    """Shares and averages that describe how a text is written, none of which names a topic."""
    data = text.encode()
    if not data.strip():
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    words = data.split()
    n, total = len(words), len(data)
    distinct = len(set(words))
    first, second = set(words[:n // 2]), set(words[n // 2:])
    letters = max(1, capitals + small)
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return [
        len(_SYMBOLS.findall(data)) / n, symbols / total, capitals / letters, counts[48:58].sum() / total,
        counts[124] / n, distinct / n ** 0.8, sum(a == b for a, b in zip(words, words[1:])) / n, total / n,
        (counts[46] + counts[63]) / n, n / (1 + counts[10]), len(first & second) / max(1, min(len(first), len(second))),
        float(np.log1p(n)),
    ]


@dataclass(frozen=True)
class Model:
    """A linear model over binned features."""

    edges: np.ndarray
    weights: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return _binned(rows, self.edges) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column per feature and bin edge: one where the feature exceeds the edge; then a constant."""
    steps = (rows[:, :, None] > edges[None]).reshape(len(rows), -1)
    return np.hstack([steps, np.ones((len(rows), 1))]).astype(np.float64)


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Minimise the non-negative unbiased risk with logistic loss.

    ``prior`` is the share of good text among the unlabelled.  When the
    estimated risk of bad text drops below zero, the step climbs back instead.
    """
    rows = np.vstack([positives, unlabelled])
    edges = np.quantile(rows, np.linspace(0, 1, _BINS + 2)[1:-1], axis=0).T
    good, mixed = _binned(positives, edges), _binned(unlabelled, edges)
    weights = np.zeros(good.shape[1])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def as_good(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))

    for step in range(1, rounds + 1):
        p, u = as_good(good), as_good(mixed)
        bad_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        bad_slope = mixed.T @ u / len(u) - prior * (good.T @ p) / len(p)
        good_slope = prior * (good.T @ (p - 1)) / len(p)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Model(edges, weights)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among the unlabelled, estimated without any labelled bad text.

    A first model, fitted to every other row, ranks the remaining ones.  Above
    any score, the unlabelled texts hold at least their share of the good
    ones, so that share is at most the ratio of both groups' parts above it.
    The tightest such bound is taken where it is also certain: chance may
    shift either part by an amount that shrinks with the root of the rows.
    """
    ranker = fit(positives[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(ranker.margins(x[1::2] if len(x) > 1 else x)) for x in (positives, unlabelled))
    cuts = np.unique(good)
    of_good, of_mixed = (1 - np.searchsorted(x, cuts) / len(x) for x in (good, mixed))
    doubt = np.sqrt(_DOUBT / len(good)) + np.sqrt(_DOUBT / len(mixed))
    best = np.argmin((of_mixed + doubt) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], _LEAST_PRIOR, 1 - _LEAST_PRIOR))


def held_out(doc_id: Column) -> Column:
    """True for the fold whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def _features(texts: pa.Array) -> pa.Array:
    return pa.array((features(t.as_py()) for t in texts), pa.list_(pa.float64()))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Fit on up to ``sample`` trusted positives and as many unlabelled texts.

    ``labels`` has ``doc_id, quality``; only rows outside the held-out fold
    count, and of those only the good ones.  The class prior is estimated from
    the same texts.  Returns ``None`` if there is no positive or no unlabelled
    text to learn from.
    """
    order = F.xxhash64("doc_id")
    positives = labels.where("quality = 1 AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).orderBy(order).limit(
        sample).select("doc_id", F.lit(True).alias("good"))
    others = docs.select("doc_id").where("doc_id IS NOT NULL").where(~held_out(F.col("doc_id"))).orderBy(order).limit(sample)
    chosen = positives.union(others.select("doc_id", F.lit(False)))  # at most 2 * sample small rows
    vectors = F.arrow_udf(_features, "array<double>")(F.coalesce("text", F.lit("")))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("good", vectors.alias("x")).toPandas()
    )
    good = rows["good"].to_numpy(bool)
    if good.all() or not good.any():
        return None
    x = np.stack(rows["x"].to_numpy())
    return fit(x[good], x[~good], estimate_prior(x[good], x[~good]))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; higher scores mean better text.

    Null counts as empty; empty texts are scored like any other.  Without a
    model every text scores 1, so nothing is rejected for lack of labels.
    """
    def scores(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.scores(np.array([features(t.as_py()) for t in texts])), pa.float64())

    score = F.lit(1.0) if model is None else F.arrow_udf(scores, "double")(F.coalesce("text", F.lit("")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    def keep(texts: pa.Array) -> pa.Array:
        return pa.array([bool(s >= THRESHOLD) for s in model.scores(np.array([features(t.as_py()) for t in texts]))]
                        if len(texts) else [], pa.bool_())

    return docs if model is None else docs.where(F.arrow_udf(keep, "boolean")(F.coalesce(docs["text"], F.lit(""))))
