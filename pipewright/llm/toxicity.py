"""A toxicity classifier: boosted trees over a few dense features, with calibrated scores.

The features say how densely a text uses words of an abusive lexicon, how
close those stand to the reader being addressed, and how much it shouts,
punctuates and disguises its words.  The lexicon is learnt: word beginnings
that labelled toxic texts use far more often than others, which also catches
inflected forms.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewright.llm.common import staged
from pipewright.llm.quality import held_out

#: At most so many labelled texts are used, two fifths each for lexicon and trees, the rest for calibration.
SAMPLE = 15_000
#: Word beginnings kept in the lexicon, at most.
LEXICON = 4_000
THRESHOLD = 0.5
_PREFIXES = (4, 5, 6, 7, 8)
_LEAST_TEXTS = 5
_LEAST_ODDS = 2.5
_NEAR = 6

#: Words that address the reader, in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie ihnen tu toi te ton ta tes vous votre vos "
    "tú ti tuyo usted ustedes vosotros voi vostro tuo tua você vocês teu".split())
#: Characters that stand in for letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

_WORD = re.compile(r"[^\s.,;:?\"()\[\]{}<>]+")
_MIXED = re.compile(r"[^\W\d_][\d@$!*|][^\W\d_]")


def stems(word: str) -> set[str]:
    """The word and its beginnings, by which lexicon entries are looked up."""
    return {word, *(word[:n] + "-" for n in _PREFIXES if len(word) > n)}


def words_of(text: str) -> list[str]:
    return _WORD.findall(text)


@dataclass(frozen=True)
class Lexicon:
    """Odds by which an entry is more frequent in toxic texts."""

    odds: dict[str, float]

    @functools.cached_property
    def weight(self):
        @functools.lru_cache(1 << 17)
        def weight(word: str) -> float:
            plain = word.lower()
            best = max((self.odds.get(s, 0.0) for s in stems(plain.strip("!*'-_#%&$"))), default=0.0)
            if not best and _MIXED.search(plain):
                best = max((self.odds.get(s, 0.0) for s in stems(plain.translate(DISGUISES))), default=0.0)
            return best
        return weight

    def features(self, text: str) -> list[float]:
        words = words_of(text)
        n = max(1, len(words))
        weight = self.weight
        hits = [(i, w) for i, word in enumerate(words) if (w := weight(word))]
        near = sum(any(x.lower() in SECOND_PERSON for x in words[max(0, i - _NEAR):i + _NEAR + 1]) for i, _ in hits)
        strong = [w for _, w in hits if w >= _LEAST_ODDS + 1]
        size = max(1, len(text))
        return [
            math.log1p(len(hits)), len(hits) / n, max((w for _, w in hits), default=0.0), math.log1p(sum(w for _, w in hits)),
            math.log1p(len({words[i].lower() for i, _ in hits})), len(strong) / n, math.log1p(len(strong)), near / n,
            sum(map(str.isupper, words)) / n, (text.count("!") + text.count("?")) / size,
            len(_MIXED.findall(text)) / n, math.log1p(len(words)),
        ]


def learn_lexicon(sample: DataFrame, entries: int = LEXICON) -> Lexicon:
    """Entries whose share of toxic texts exceeds their share of others, from ``text, toxic``."""
    def entries_of(texts: pa.Array) -> pa.Array:
        found = ({s for w in set(words_of(t.as_py().lower())) for s in stems(w.strip("!*'-_#%&$"))} for t in texts)
        return pa.array(map(list, found), pa.list_(pa.string()))

    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    seen = sample.select("toxic", F.explode(F.arrow_udf(entries_of, "array<string>")("text")).alias("entry"))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (other + 1))
    best = (
        seen.groupBy("entry").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
        .where(F.col("bad") >= _LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") >= _LEAST_ODDS)
        .orderBy(F.desc("odds"), "entry").limit(entries)
    )
    return Lexicon({r.entry: r.odds for r in best.collect()})


@dataclass(frozen=True)
class Model:
    lexicon: Lexicon
    trees: GBTClassificationModel
    #: Isotonic curve: raw scores and the share of toxic texts at each.
    raw: np.ndarray
    share: np.ndarray


def isotonic(raw: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step curve closest to the labels, as points to interpolate between."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, number of rows, lowest and highest raw score
    for x, y in zip(raw[order], toxic[order]):
        blocks.append([y, 1.0, x, x])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]):
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2], last[3]]
    points = [(x, b[0] / b[1]) for b in blocks for x in sorted({b[2], b[3]})]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn lexicon, trees and calibration from up to ``sample`` labelled texts.

    ``labels`` has ``doc_id, toxic``; the held-out fold is never used.  The
    three parts of the model see separate texts.  Returns ``None`` if the
    labels hold only one class.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(sample).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(5))), "labelled")
    lexicon = learn_lexicon(rows.where("part < 2"))

    vectors = F.arrow_udf(_vectors(lexicon), "array<double>")("text")
    known_rows = staged(rows.where("part >= 2").select("part", "toxic", vectors.alias("x")).coalesce(2), "toxicity-features")
    known_rows = known_rows.withColumn("features", array_to_vector("x")).withColumn("label", F.col("toxic").cast("double"))
    fitting, checking = known_rows.where("part < 4"), known_rows.where("part = 4")
    if fitting.select("toxic").distinct().count() < 2 or checking.isEmpty():
        return None
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, maxBins=32).fit(fitting)
    judged = trees.transform(checking).select(vector_to_array("rawPrediction")[1].alias("raw"), "label").toPandas()
    raw, share = isotonic(judged["raw"].to_numpy(), judged["label"].to_numpy())
    return Model(lexicon, trees, raw, share)


def _vectors(lexicon: Lexicon):
    odds = lexicon.odds

    def vectors(texts: pa.Array) -> pa.Array:
        known = _lexicon(frozenset(odds.items()))
        return pa.array((known.features(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return vectors


@functools.lru_cache(2)
def _lexicon(odds: frozenset) -> Lexicon:
    return Lexicon(dict(odds))


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; higher scores mean likelier toxic.

    Null counts as empty; empty texts are scored like any other.  Without a
    model (no labels of both classes) every text scores 0.
    """
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        scored = marked.withColumn("score", F.lit(0.0))
    else:
        vectors = F.arrow_udf(_vectors(model.lexicon), "array<double>")("text")
        raw = model.trees.transform(marked.select("doc_id", "held_out", array_to_vector(vectors).alias("features")))
        points, share = model.raw, model.share

        def calibrated(scores: pa.Array) -> pa.Array:
            x = scores.to_numpy(zero_copy_only=False)
            # a small slope keeps the order of texts that the curve puts level
            return pa.array(np.clip(0.999 * np.interp(x, points, share) + 0.001 / (1 + np.exp(-x)), 0, 1))

        scored = raw.withColumn("score", F.arrow_udf(calibrated, "double")(vector_to_array("rawPrediction")[1]))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
