"""Tests for language identification on synthetic languages mixed in known proportions."""

import numpy as np
import pytest

from shelfcast.llm import plans
from shelfcast.llm.corpus import load_corpus_table
from shelfcast.llm.language import LanguageSettings, fit_language_model, fit_proportions
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, documents, prose

SYLLABLES_BY_LANGUAGE = {
    "north": SYLLABLES,
    "south": "ción ña que rro lla es os ía gui zo".split(),
    "west": "sch ung keit pf ü tz ei ach öl lich".split(),
    "east": "жи ло на ски ов пре да ще ту ря".split(),
}


def generate_text(language, seed, num_words=100):
    return prose(seed, num_words, SYLLABLES_BY_LANGUAGE[language])


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (doc_id, generate_text(lang, doc_id), lang)
        for doc_id in range(20)
        for lang in SYLLABLES_BY_LANGUAGE
    ]
    edge_case_rows = [
        rows[0],
        (None, None, "north"),
        (1, generate_text("east", 1), None),
    ]
    return documents(spark, rows + edge_case_rows, "lang string")


@pytest.fixture(scope="module")
def predict(spark, examples):
    model = fit_language_model(examples)

    def predict_languages(texts):
        predictions_df = documents(spark, enumerate(texts)).select(
            "doc_id", model.predict("text")
        )
        return [prediction for _, prediction in sorted(predictions_df.collect())]

    return predict_languages


def test_fitted_proportions_maximise_likelihood():
    likelihood = np.random.default_rng(0).random((2, 90)) ** np.array([[1], [1.5]])
    proportions = fit_proportions(likelihood, np.array([50, 40]), 1e-8)
    grid = np.linspace(0, 1, 1001)[:, None]
    for proportion, (likelihood_a, likelihood_b) in zip(
        proportions[0], np.split(likelihood, [50], axis=1)
    ):
        expected = grid[
            np.log(grid * likelihood_a + (1 - grid) * likelihood_b)
            .sum(axis=1)
            .argmax(),
            0,
        ]
        assert proportion == pytest.approx(expected, abs=0.002)


def test_predicts_languages_and_proportions(predict):
    mixtures = [{lang: 100} for lang in SYLLABLES_BY_LANGUAGE]
    mixtures += [{"south": 30, "north": 70}, {"east": 20, "south": 30, "west": 50}]
    texts = [
        " ".join(
            generate_text(lang, 50, num_words) for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    for mixture, prediction in zip(mixtures, predict(texts), strict=True):
        assert prediction.lang == max(mixture, key=mixture.get)
        assert prediction.shares == pytest.approx(
            {k: v / 100 for k, v in mixture.items()}, abs=0.04
        )
        assert prediction.score == pytest.approx(
            max(prediction.shares.values()), abs=1e-3
        )


def test_prediction_ignores_single_foreign_word_and_case(predict):
    predictions = predict(
        [generate_text("north", 60) + " жило", generate_text("east", 60).upper()]
    )
    assert [prediction.shares for prediction in predictions] == [
        {"north": 1},
        {"east": 1},
    ]


def test_only_texts_without_letters_are_undetermined(predict):
    predictions = predict([*EDGE_CASE_TEXTS, "🍞", "柚子"])
    assert [
        i for i, prediction in enumerate(predictions) if prediction.lang == "und"
    ] == [0, 1, 2, 4, 7]
    assert all(
        0 <= prediction.score <= (prediction.lang in SYLLABLES_BY_LANGUAGE)
        for prediction in predictions
    )


def test_empty_training_set_predicts_undetermined(examples):
    model = fit_language_model(examples.limit(0))
    assert examples.select(model.predict("text")["lang"]).distinct().collect() == [
        ("und",)
    ]


def test_too_many_languages_raises(examples):
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_model(examples, LanguageSettings(max_languages=3))


def test_accuracy_on_held_out_documents(spark, tables):
    docs_df = load_corpus_table(spark, tables, "documents")
    held_out_df = (
        plans.document_languages(spark, tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
