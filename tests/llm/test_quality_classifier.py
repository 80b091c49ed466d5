"""Test the additive model on data with known ground truth, and the quality classifier on synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starlayer.llm.additive_model import BoostingConfig, fit_additive_model
from starlayer.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from starlayer.llm.text_features import FEATURES, extract_text_features
from starlayer.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, column

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def holdout_accuracy(model):
        return ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert holdout_accuracy(pairwise_model) > 0.95
    assert (
        holdout_accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_learns_calibrated_probabilities_for_non_monotonic_feature():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(-3, 3, 20_000), np.ones(20_000)])
    true_probs = np.where(abs(features[:, 0]) < 1, 0.9, 0.2)
    model = fit_additive_model(features, (rng.random(20_000) < true_probs).astype(int))
    assert abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_features_are_computed_over_full_text():
    actual = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["a b a b a LONG", None])).T,
            strict=True,
        )
    )
    expected = {
        "upper_case_share": 4 / 14,
        "word_count": 6,
        "mean_word_length": 1.5,
        "short_word_share": 5 / 6,
        "distinct_word_share": 3 / 6,
        "top_word_share": 3 / 6,
        "distinct_trigram_share": 3 / 4,
        "top_trigram_share": 2 / 4,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in actual.values())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        (prose if doc_id % 4 else junk)(rng, rng.randint(30, 300))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def labels():
    return [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)),
        (0, 0),
        (301, None),
        (None, 1),
        (9999, 0),
    ]


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return fit_quality_model(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        sample_rows=200,
    )


def test_drops_unlabelled_junk_and_preserves_other_rows(spark, texts, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (399, texts[399]), (None, texts[1])])
    )
    assert row_multiset(drop_low_quality(docs_df, model)) == row_multiset(
        docs_df.filter("doc_id % 4 > 0 OR doc_id IS NULL")
    )


def test_model_is_independent_of_row_order(spark, texts, labels, model):
    docs_df = documents(spark, list(enumerate(texts))[::-1]).repartition(2)
    refitted_model = fit_quality_model(
        docs_df,
        create_small_dataframe(spark, labels[::-1], LABELS_SCHEMA),
        sample_rows=200,
    )
    assert all(
        np.array_equal(refitted_model.tables[term], table)
        for term, table in model.tables.items()
    )


def test_edge_case_scores_are_valid_probabilities(spark, model):
    scores = column(
        documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
            quality_score(spark, model).alias("score")
        ),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_empty_training_set_scores_one_half(spark, labels):
    model = fit_quality_model(
        documents(spark, []), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert (
        documents(spark, [(1, "text")]).select(quality_score(spark, model)).first()[0]
        == 0.5
    )
