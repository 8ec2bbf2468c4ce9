"""End-to-end tests from raw tables to a saved model, with failures, restarts and changed inputs."""

import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from shelfcast.columns import input_columns, request_name
from shelfcast.jobs import training
from shelfcast.jobs.stages import STAGE_NAMES, StagePaths, Stages
from shelfcast.learning.model_store import CONTRACT_FILE, load_forest, get_artifact_path
from shelfcast.operators.scoring import predict
from shelfcast.plans import features_sql
from shelfcast.plans.profiles import derive_range_contract
from shelfcast.plans.training import (
    run_all_stages,
    split_keyless_feature_file,
    split_train_test,
    train_and_serve_own_model,
)
from shelfcast.settings import SearchSettings, SplitSettings
from shelfcast.sources.feature_csv import read_feature_csv, write_feature_csv
from shelfcast.sources.schemas import ADJUSTMENTS, EXPORT_FIELDS, MOVEMENT
from shelfcast.sources.tables import table_path
from tests import bakery
from tests.support import (
    Stopped,
    append_input_file,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
)

FAST_SEARCH_SETTINGS = SearchSettings(trials=2, folds=2)


def test_resumed_run_matches_uninterrupted_run(spark, tables, tmp_path, monkeypatch):
    source_paths = table_path(tables, MOVEMENT), table_path(tables, ADJUSTMENTS)
    pipeline = Stages(
        spark,
        StagePaths.under(str(tmp_path), *source_paths),
        search=FAST_SEARCH_SETTINGS,
    )

    def fail_on_test_split_write(df, path):
        if path == pipeline.paths.test:
            raise Stopped
        write_feature_csv(df, path)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(training, "write_feature_csv", fail_on_test_split_write)
        pipeline.run_all()
    assert Path(pipeline.paths.features, "_SUCCESS").exists()
    assert not Path(pipeline.paths.train, "_SUCCESS").exists()
    with pytest.raises(RuntimeError, match="split was stopped"):
        pipeline.run("train")

    assert [name for name in STAGE_NAMES if pipeline.run(name)] == ["split", "train"]
    assert to_sorted_rows(pipeline.run_all()) == to_sorted_rows(
        run_all_stages(spark, tables, search=FAST_SEARCH_SETTINGS)
    )
    assert load_forest(spark, pipeline.paths.model).trees
    assert not any(pipeline.run(name) for name in STAGE_NAMES)

    reseeded_pipeline = replace(pipeline, split=SplitSettings(seed=1))
    assert [name for name in STAGE_NAMES if reseeded_pipeline.run(name)] == [
        "split",
        "train",
    ]


def test_stage_reruns_when_input_or_output_changes(spark, bakery_tables, tmp_path):
    def write_export(source, rows):
        headers = {field.column: field.header for field in EXPORT_FIELDS[source]}
        export_pdf = pd.DataFrame(rows, dtype=object).rename(columns=headers)
        export_pdf.to_csv(tmp_path / f"{source}.csv", index=False)
        return f"{tmp_path}/{source}.csv"

    source_paths = write_export(MOVEMENT, bakery.SALES), write_export(
        ADJUSTMENTS, bakery.WASTE[:2]
    )
    pipeline = Stages(
        spark, StagePaths.under(f"{tmp_path}/out", *source_paths), source_format="csv"
    )
    assert pipeline.run("snapshot") and not pipeline.run("snapshot")
    write_export(ADJUSTMENTS, bakery.WASTE)
    assert pipeline.run("snapshot") and pipeline.run("features")
    write_feature_csv(spark.range(1), pipeline.paths.features)
    assert pipeline.run("features")
    assert_same_rows(
        read_feature_csv(spark, pipeline.paths.features),
        run_sql(bakery_tables, features_sql.LAUNCH_FEATURES),
    )


def test_features_stage_fails_when_sales_have_no_new_items(spark, tmp_path):
    append_input_file(tmp_path, MOVEMENT, bakery.SALES[:2])
    append_input_file(tmp_path, ADJUSTMENTS, bakery.WASTE)
    with pytest.raises(ValueError, match="no new item"):
        run_all_stages(spark, str(tmp_path))


def test_six_week_model_scores_requests_with_its_own_contract(spark, tables, tmp_path):
    options = {"search": FAST_SEARCH_SETTINGS, "output_dir": str(tmp_path)}
    responses_df = train_and_serve_own_model(spark, tables, **options)
    train_test_df = training.read_train_test(
        spark, f"{tmp_path}/train", f"{tmp_path}/test"
    )
    predictions_pdf = predict(
        train_test_df, load_forest(spark, f"{tmp_path}/model")
    ).toPandas()
    features_pdf = predictions_pdf[list(input_columns(6))].rename(columns=request_name)
    bounds = features_pdf[predictions_pdf.split == "train"].agg(["min", "max"])
    contract_path = Path(get_artifact_path(spark, f"{tmp_path}/model", CONTRACT_FILE))
    assert json.loads(contract_path.read_text()) == bounds.to_dict()

    truncated_pdf = features_pdf.astype(int)
    out_of_range_mask = (truncated_pdf < bounds.loc["min"]) | (
        truncated_pdf > bounds.loc["max"]
    )
    rejected_mask = out_of_range_mask.any(axis=1)
    expected = [
        (item.item_description, item.sales_success, item.split)
        + (
            ("not_in_range", failed_column, None, None)
            if is_rejected
            else ("ok", None, *item[-2:])
        )
        for item, is_rejected, failed_column in zip(
            predictions_pdf.itertuples(),
            rejected_mask,
            out_of_range_mask.idxmax(axis=1),
        )
    ]
    assert 0 < rejected_mask.mean() < 0.5
    assert to_sorted_rows(responses_df) == sorted(expected)
    derived_contract_df = derive_range_contract(
        spark, tables, features_csv=f"{tmp_path}/train"
    )
    assert ("quantity_sold_week6", *bounds["QuantitySold_Week6"]) in to_sorted_rows(
        derived_contract_df
    )


def test_keyless_file_split_is_order_independent_and_preserves_headers(spark, tmp_path):
    features_pdf = pd.DataFrame({"QuantitySold_Week1": [0, 0, 0.1, 2, 3] * 13})
    features_pdf["SalesSuccess"] = [0] * 58 + [1] * 7

    def run_split(input_pdf):
        input_pdf.to_csv(tmp_path / "features.csv", index=False)
        split_df = split_keyless_feature_file(
            spark, str(tmp_path), output_dir=f"{tmp_path}/out"
        )
        train_file = next(tmp_path.glob("out/train/*.csv"))
        assert list(pd.read_csv(train_file)) == list(input_pdf)
        return to_sorted_rows(
            split_df.select("quantity_sold_week1", "sales_success", "split")
        )

    rows = run_split(features_pdf)
    assert [row[:2] for row in rows] == sorted(features_pdf.itertuples(index=False))
    assert [sum(row[1:] == (label, "train") for row in rows) for label in (0, 1)] == [
        43,
        5,
    ]
    assert run_split(features_pdf.iloc[::-1, ::-1]) == rows
    renamed_df = split_train_test(
        spark, str(tmp_path), features_csv=f"{tmp_path}/features.csv"
    )
    assert to_sorted_rows(renamed_df.groupBy("split").count()) == [
        ("test", 17),
        ("train", 48),
    ]
    with pytest.raises(ValueError, match="lacks the label column"):
        run_split(features_pdf.drop(columns="SalesSuccess"))
    with pytest.raises(ValueError, match="label 1 has only one row"):
        run_split(features_pdf[:59])
