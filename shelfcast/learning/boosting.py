"""Gradient-boosted trees, used as a challenger model to the random forest."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import MODEL_INPUTS
from shelfcast.learning.datasets import build_input_assembler, build_weighted_examples
from shelfcast.learning.forest import classify
from shelfcast.settings import BoostingSettings


def fit_boosted_trees(
    train_df: DataFrame,
    settings: BoostingSettings,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> PipelineModel:
    """Fit class-weighted boosted trees and return a pipeline that includes the vector assembler."""
    classifier = GBTClassifier(
        maxIter=settings.boosting_rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInfoGain=settings.min_gain,
        weightCol="weight",
        seed=settings.seed,
    )
    gbt_model = classifier.fit(
        build_weighted_examples(train_df, inputs, settings.success_weight)
    )
    return PipelineModel([build_input_assembler(inputs), gbt_model])


def predict_boosted(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``score`` and ``prediction`` columns to the feature table."""
    return (
        model.transform(features)
        .select(*features.columns, vector_to_array("probability")[1].alias("score"))
        .withColumn("prediction", classify(col("score")))
    )
