"""Quality and toxicity models: held-out accuracy on the sample tables, and odd input."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipewright.llm import quality, toxicity
from pipewright.llm.common import documents, labels


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def accuracy(scored, known, column):
    return scored.where("held_out").join(known, "doc_id").agg(F.avg((F.col("predicted") == F.col(column)).cast("int"))).first()[0]


def test_quality(spark, tables, docs, no_docs):
    known = labels(spark, tables)
    model = quality.train(documents(spark, tables), known)
    assert accuracy(quality.score_quality(documents(spark, tables), model), known, "quality") > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.score_quality(no_docs, model).count() == 0
    assert quality.train(no_docs, known) is None and quality.train(docs, known.limit(0)) is None
    assert quality.good_documents(docs, None).count() == docs.count()


def test_quality_needs_no_labelled_bad_texts(spark, tables):
    known = labels(spark, tables)
    model = quality.train(documents(spark, tables), known.where("quality = 1"))
    assert accuracy(quality.score_quality(documents(spark, tables), model), known, "quality") > 0.97


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_share_of_good_texts(share):
    # made-up features: good and bad rows differ by two standard deviations in three of five columns
    rng = np.random.default_rng(4)
    rows = lambda n, shift: rng.normal(size=(n, 5)) + shift * np.array([1, 1, 1, 0, 0])
    n = 4000
    mixed = rng.permutation(np.vstack([rows(round(share * n), 2), rows(n - round(share * n), 0)]))
    assert abs(quality.estimate_prior(rows(n, 2), mixed) - share) < 0.08


def test_toxicity(spark, tables, docs, no_docs):
    known = labels(spark, tables)
    model = toxicity.train(documents(spark, tables), known)
    assert accuracy(toxicity.score_toxicity(documents(spark, tables), model), known, "toxic") > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    assert toxicity.train(docs, known.limit(0)) is None
