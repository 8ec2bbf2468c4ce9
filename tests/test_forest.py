"""Tests for random forest training, scoring, evaluation, persistence and promotion."""

import json
import random
from itertools import product

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, when

from shelfcast.columns import MODEL_INPUTS
from shelfcast.jobs import training
from shelfcast.jobs.scoring import write_predictions
from shelfcast.learning import model_store
from shelfcast.learning.datasets import (
    repartition_deterministically,
    build_input_assembler,
)
from shelfcast.learning.forest import Condition, Forest, Leaf
from shelfcast.learning.search import run_random_search
from shelfcast.learning.training import (
    GrownTrees,
    fit_forest,
    fit_model,
    resolve_max_features,
)
from shelfcast.operators.metrics import evaluate
from shelfcast.operators.sampling import stratified_split, with_folds
from shelfcast.operators.scoring import predict
from shelfcast.settings import ForestSettings, SearchSettings, SplitSettings
from shelfcast.sources.journal import CommitLog
from shelfcast.sources.range_contract import read_contract
from shelfcast.sources.schemas import LAUNCH_HISTORY
from tests.forests import make_random_forest, compute_reference_score
from tests.support import (
    Stopped,
    assert_rows,
    create_df,
    create_input_df,
    to_sorted_rows,
    stop,
)

ALWAYS_NEGATIVE_FOREST = Forest(((Leaf((), 0.0),),))


def make_synthetic_launches(count):
    """Yield launches where units sold predict the label. Waste is noise, with zeros and outliers."""
    rng = random.Random(2)
    for launch_id in range(count):
        label = int(launch_id % 9 == 0)
        units = [rng.gauss(2600 if label else 1000, 500) for _ in range(4)]
        waste = [rng.choice([0.0, -5.0, 1e6, rng.uniform(200, 400)]) for _ in range(4)]
        yield {
            "launch_id": launch_id,
            "sales_success": label,
            **dict(zip(MODEL_INPUTS, units + waste)),
        }


@pytest.fixture(scope="module")
def launches(spark):
    return repartition_deterministically(
        create_input_df(spark, LAUNCH_HISTORY, make_synthetic_launches(900)),
        "launch_id",
    )


@pytest.fixture(scope="module")
def split_launches(launches):
    return stratified_split(launches, "launch_id", SplitSettings())


@pytest.mark.parametrize(
    ("cells", "accuracy", "roc_auc"),
    [
        ({(1, 1): 2, (0, 1): 1, (0, 0): 14}, 16 / 17, 29 / 30),
        ({(1, 0): 2, (0, 0): 15}, 15 / 17, 0.5),
        ({(0, 0): 3, (0, 1): 1}, 0.75, None),
    ],
)
def test_evaluate_computes_accuracy_and_roc_auc(spark, cells, accuracy, roc_auc):
    rows = [cell for cell, count in cells.items() for _ in range(count)]
    result = evaluate(
        create_df(spark, "sales_success int, prediction int", rows)
    ).first()
    assert (result.accuracy, result.roc_auc) == pytest.approx((accuracy, roc_auc))


def test_predict_handles_unordered_and_duplicate_leaf_conditions(spark):
    wide = Condition(1, True, 5.0)
    tall = Condition(2, True, 7.0)
    narrow = wide._replace(above=False)
    short = tall._replace(above=False)
    tree = (
        Leaf((tall, wide), 1.0),
        Leaf((narrow,), 0.0),
        Leaf((short, wide, short), 0.5),
    )
    forest = Forest((tree, (Leaf((), 0.5),)), ("width", "height"))
    df = create_df(
        spark, "width double, height double", [(5.0, 9.0), (6.0, 7.0), (6.0, 8.0)]
    )
    assert [row[2:] for row in to_sorted_rows(predict(df, forest))] == [
        (0.25, 0),
        (0.5, 0),
        (0.75, 1),
    ]


def test_extracted_forest_matches_mllib_scores_and_feature_importances(launches):
    model = fit_model(launches, ForestSettings(num_trees=20, max_depth=5))
    trees = GrownTrees.of(model, MODEL_INPUTS)
    scored_df = model.transform(build_input_assembler(MODEL_INPUTS).transform(launches))
    abs_error = F.abs(vector_to_array("probability")[1] - trees.forest().score())
    assert scored_df.agg(F.max(abs_error)).first()[0] < 1e-12
    importances = [row["importance"] for row in trees.input_importance()]
    assert importances == pytest.approx(model.featureImportances.toArray())


def test_trial_fold_accuracy_matches_independent_fit(split_launches):
    search_settings = SearchSettings(
        num_trees=(2, 6), max_features=("1",), trials=4, folds=2
    )
    folds_df = with_folds(
        split_launches, "launch_id", search_settings.folds, search_settings.seed
    )
    train_df = training.prepare_training_data(folds_df, "launch_id")
    result = run_random_search(train_df, search_settings)
    for trial, fold in product(result.trials, range(search_settings.folds)):
        forest = fit_forest(train_df.filter(col("fold") != fold), trial.settings)
        metrics = evaluate(
            predict(train_df.filter(col("fold") == fold), forest)
        ).first()
        assert trial.fold_accuracy[fold] == metrics.accuracy
    assert result.forest == fit_forest(train_df, result.best.settings)


def test_reloaded_deep_forest_matches_mllib_scores(spark, launches, tmp_path):
    noisy_df = launches.withColumn("sales_success", pmod(F.hash("launch_id"), lit(2)))
    model = fit_model(
        noisy_df, ForestSettings(num_trees=100, max_depth=8, success_weight=1)
    )
    model_store.save_forest(
        spark, GrownTrees.of(model, MODEL_INPUTS).forest(), str(tmp_path)
    )
    forest = model_store.load_forest(spark, str(tmp_path))
    scored_df = model.transform(build_input_assembler(MODEL_INPUTS).transform(launches))
    abs_error = F.abs(vector_to_array("probability")[1] - forest.score())
    assert scored_df.agg(F.max(abs_error)).first()[0] < 1e-12


def test_reloaded_large_forest_matches_reference_scores(spark, tmp_path):
    model_store.save_forest(
        spark, make_random_forest(100, 8, ("a", "b")), str(tmp_path)
    )
    forest = model_store.load_forest(spark, str(tmp_path))
    assert sum(map(len, forest.trees)) == 25_600
    points = [(0.0, 1.0), (0.3, 0.3), (0.55, 2.0)]
    df = create_df(spark, "a double, b double", [*points, (None, 1.0)]).repartition(2)
    expected = [(*point, compute_reference_score(forest, point)) for point in points]
    assert_rows(predict(df, forest).drop("prediction"), [*expected, (None, 1.0, None)])


def test_max_features_rounds_sqrt_down_and_caps_at_feature_count():
    assert [resolve_max_features(choice, 8) for choice in ("1", "2", "sqrt", "20")] == [
        1,
        2,
        2,
        8,
    ]


def test_model_is_independent_of_partitioning_row_order_and_test_split(split_launches):
    def fit(df):
        return fit_forest(
            training.prepare_training_data(df, "launch_id"), ForestSettings()
        )

    masked_features = {
        name: when(col("split") == "train", col(name)) for name in MODEL_INPUTS
    }
    perturbed_df = (
        split_launches.withColumns(masked_features)
        .repartition(3)
        .orderBy(desc("launch_id"))
    )
    assert fit(split_launches) == fit(perturbed_df)


def test_saved_model_and_metrics_match_training_results(
    spark, split_launches, tmp_path
):
    search_settings = SearchSettings(trials=3, folds=2)
    results_df = training.train_and_measure(
        split_launches,
        "launch_id",
        search_settings,
        f"{tmp_path}/model",
        f"{tmp_path}/metrics.json",
    )
    test_metrics = results_df.filter("split = 'test'").first()
    assert test_metrics.roc_auc > 0.9
    saved_metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert saved_metrics == {
        "accuracy": test_metrics.accuracy,
        "roc_auc": test_metrics.roc_auc,
    }
    predictions_df = predict(
        split_launches, model_store.load_forest(spark, f"{tmp_path}/model")
    )
    assert to_sorted_rows(evaluate(predictions_df, "split")) == [
        row[:-3] for row in to_sorted_rows(results_df)
    ]


def test_save_forest_replaces_existing_model_atomically(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    condition = Condition(2, True, 0.1 + 0.2)
    new_forest = Forest(
        ((Leaf((condition,), 1 / 3), Leaf((condition._replace(above=False),), 0.0)),),
        ("a", "b"),
    )
    model_store.save_forest(spark, ALWAYS_NEGATIVE_FOREST, path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CommitLog, "publish", stop)
        model_store.save_forest(spark, new_forest, path)
    assert model_store.load_forest(spark, path) == ALWAYS_NEGATIVE_FOREST
    model_store.save_forest(spark, new_forest, path)
    assert model_store.load_forest(spark, path) == new_forest
    with pytest.raises(KeyError, match="no model named 'candidate'"):
        model_store.load_forest(spark, path, "candidate")


def test_retrained_model_is_promoted_only_if_strictly_better(
    spark, split_launches, tmp_path
):
    live_path = f"{tmp_path}/live"
    model_store.save_forest(spark, ALWAYS_NEGATIVE_FOREST, live_path)

    def retrain_and_get_published():
        results_df = training.retrain_and_promote(
            split_launches,
            "launch_id",
            ForestSettings(),
            live_path,
            f"{tmp_path}/retrained",
        )
        return to_sorted_rows(results_df.filter("published").select("model_name"))

    assert retrain_and_get_published() == [("retrained",)]
    contract = read_contract(
        spark,
        model_store.get_artifact_path(spark, live_path, model_store.CONTRACT_FILE),
    )
    assert tuple(contract.ranges) == MODEL_INPUTS
    assert retrain_and_get_published() == [("live",)]


def test_write_predictions_fails_on_null_prediction(launches, tmp_path):
    null_feature_df = launches.withColumn(
        MODEL_INPUTS[0], when(col("launch_id") != 7, 1.0)
    )
    with pytest.raises(Exception, match="Unexpected Result for launch_id 7"):
        write_predictions(
            null_feature_df, "launch_id", ALWAYS_NEGATIVE_FOREST, str(tmp_path)
        )
