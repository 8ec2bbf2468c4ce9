"""Plans for monitoring saved models and scoring requests to decide when to retrain."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import CATEGORY, ITEM, required_week_count
from shelfcast.learning.model_store import LIVE, METRICS_FILE
from shelfcast.operators import metrics, monitoring
from shelfcast.operators.features import build_unlabelled_features
from shelfcast.operators.labels import aggregate_max_labels, label_launches
from shelfcast.operators.profiling import infer_range_contract
from shelfcast.operators.scoring import predict
from shelfcast.plans import inputs
from shelfcast.settings import FeatureSettings
from shelfcast.sources import files
from shelfcast.sources.scratch import materialize, resolve_output_folder
from shelfcast.sources.tables import create_small_dataframe

MODEL_NAME_COLUMN = "model_name"


def _score_history(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    """Score every historical launch with every saved forest.

    One placeholder row per forest keeps each model in the output even if the history is empty.
    """
    forests = inputs.forests(spark, data_dir, model_path)
    scored_df = metrics.predict_with_forests(
        inputs.load_history(spark, data_dir), forests, MODEL_NAME_COLUMN
    )
    placeholder_df = create_small_dataframe(
        spark,
        [{MODEL_NAME_COLUMN: name} for name in forests],
        f"{MODEL_NAME_COLUMN} string",
    )
    return scored_df.unionByName(placeholder_df, allowMissingColumns=True)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each saved forest on the launch history and write its metrics as JSON."""
    metrics_df = materialize(
        metrics.evaluate(_score_history(spark, data_dir, model_path), MODEL_NAME_COLUMN)
    )
    metrics_by_model = {
        row[MODEL_NAME_COLUMN]: metrics.extract_metrics(row)
        for row in sorted(metrics_df.collect())
    }
    files.write_json(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/model_{METRICS_FILE}",
        metrics_by_model,
    )
    return metrics_df.drop("row_count", "positives")


def forest_leaf_report(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Report the readable rule, launch count and success rate for each leaf of the live forest."""
    forest = inputs.forest(spark, data_dir, model_path)
    return metrics.compute_leaf_outcomes(inputs.load_history(spark, data_dir), forest)


def score_cutoff_curve(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Compute precision, recall and false positive rate at each score cutoff, per forest."""
    return metrics.compute_cutoff_curve(
        _score_history(spark, data_dir, model_path), MODEL_NAME_COLUMN
    )


def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each saved forest's accuracy and ROC AUC.

    The intervals help distinguish real improvements from sampling noise.
    """
    metrics_df = metrics.evaluate(
        _score_history(spark, data_dir, model_path), MODEL_NAME_COLUMN
    )
    return metrics.compute_bootstrap_intervals(metrics_df, resamples, seed)


def evaluate_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: FeatureSettings = FeatureSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """Evaluate the live forest against the current season's labels, per category."""
    sales_df = inputs.load_weekly_sales(spark, data_dir, settings)
    waste_df = inputs.load_weekly_waste(spark, data_dir)
    labels_df = aggregate_max_labels(
        label_launches(sales_df, settings.percentile), [ITEM, CATEGORY]
    )
    forest = inputs.forest(spark, data_dir, model_path)
    predictions_df = predict(
        build_unlabelled_features(
            sales_df, waste_df, required_week_count(forest.inputs)
        ),
        forest,
    )
    return metrics.evaluate(predictions_df.join(labels_df, ITEM), CATEGORY).drop(
        "row_count", "positives"
    )


def request_rejection_report(
    spark: SparkSession, data_dir: str, *, contract_path: str | None = None
) -> DataFrame:
    """Count rejected requests by day, channel, reason and field."""
    contract = inputs.load_contract(spark, contract_path)
    return monitoring.count_daily_rejections(
        inputs.load_requests(spark, data_dir), contract
    )


def compare_range_contracts(
    spark: SparkSession, data_dir: str, *, contract_path: str | None = None
) -> DataFrame:
    """Compare logged requests' statuses under the current contract and the training ranges."""
    proposed_contract = infer_range_contract(inputs.load_history(spark, data_dir))
    requests_df = inputs.load_requests(spark, data_dir)
    current_contract = inputs.load_contract(spark, contract_path)
    return monitoring.compare_contracts(
        requests_df, current_contract, proposed_contract
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift (PSI) of request values from the training data, per model input."""
    return monitoring.compute_input_drift(
        inputs.load_requests(spark, data_dir), inputs.load_history(spark, data_dir)
    )


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    candidate: str = "candidate",
    model_path: str | None = None,
    contract_path: str | None = None,
) -> DataFrame:
    """Replay accepted requests through the live and candidate forests and compare predictions."""
    forests = inputs.forests(spark, data_dir, model_path)
    requests_df = inputs.load_requests(spark, data_dir)
    contract = inputs.load_contract(spark, contract_path)
    return monitoring.compute_model_agreement(
        requests_df, forests[LIVE], forests[candidate], contract
    )
