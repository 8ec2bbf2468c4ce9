"""Tests for the positive-unlabelled quality classifier, evaluated on held-out texts and labels."""

import numpy as np
import pytest

from shelfcast.llm import plans
from shelfcast.llm.corpus import load_corpus_table
from shelfcast.llm.quality import (
    QualitySettings,
    fit_positive_unlabelled,
    fit_quality_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_df, to_sorted_rows


def make_document_text(doc_id):
    """Generate synthetic text, deliberately corrupted for three in every ten document IDs."""
    words = prose(doc_id).split()
    corrupted_texts = [
        " ### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 60),
    ]
    return corrupted_texts[doc_id % 10] if doc_id % 10 < 3 else prose(doc_id)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    unlabelled = rng.normal(size=(6000, 3)) + np.outer(~is_positive, [4, -2, 0])
    model = fit_positive_unlabelled(
        rng.normal(size=(2000, 3)), unlabelled, QualitySettings()
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((unlabelled @ model.weights + model.bias > 0) == is_positive) > 0.96


def test_minority_positive_cluster_is_classified_as_positive():
    rng = np.random.default_rng(0)

    def sample_features(num_majority, num_minority, num_negative):
        centres = np.repeat(
            [[0, 0], [9, 3], [6, 0]], [num_majority, num_minority, num_negative], axis=0
        )
        return centres + rng.normal(scale=0.2, size=centres.shape)

    model = fit_positive_unlabelled(
        sample_features(1950, 50, 0), sample_features(3900, 100, 800), QualitySettings()
    )
    assert (sample_features(20, 20, 20) @ model.weights + model.bias > 0).tolist() == [
        1
    ] * 40 + [0] * 20


def test_classifies_unseen_texts_regardless_of_partitioning_and_edge_case_rows(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(300)] + list(
        enumerate(EDGE_CASE_TEXTS, start=300)
    )
    docs_df = documents(spark, [*rows, rows[4], (None, make_document_text(0))])
    positives_df = create_df(
        spark, "doc_id bigint", zip([*range(4, 300, 5), 4, None, -1])
    )
    settings = QualitySettings(sample_rows=250)
    model = fit_quality_model(docs_df, positives_df, settings)

    held_out_df = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    predictions = to_sorted_rows(
        held_out_df.select("doc_id", model.score("text") >= plans.QUALITY_CUTOFF)
    )
    assert predictions == [(doc_id, doc_id % 10 >= 3) for doc_id in range(1000, 1100)]
    scores = dict(to_sorted_rows(docs_df.select("doc_id", model.score("text"))))
    assert scores[300] == scores[301] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        fit_quality_model(docs_df.coalesce(1), positives_df, settings).weights
        == model.weights
    ).all()


def test_returns_neutral_score_without_positive_examples(spark):
    docs_df = documents(spark, [(1, make_document_text(1))])
    assert to_sorted_rows(
        docs_df.select(fit_quality_model(docs_df, docs_df.limit(0)).score("text"))
    ) == [(0.5,)]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, tables):
    labels_df = load_corpus_table(spark, tables, "labels")
    held_out_df = (
        plans.quality_scores(spark, tables).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.98 and positive_rate_by_label[0] <= 0.1
