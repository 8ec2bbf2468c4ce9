"""Exact Shapley values for a forest's input features, computed against a full background dataset.

A score is a sum over leaves, so its Shapley values can be computed per leaf. For a given leaf, a row
is fully described by a bitmask of the features that fail the leaf's conditions. Both tables are
aggregated by bitmask, which avoids a cross join between items and background rows.
See Lundberg et al., Nature Machine Intelligence 2 (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    count,
    element_at,
    get,
    getbit,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfcast.functions.combine import constant
from shelfcast.functions.numbers import total
from shelfcast.learning.forest import Forest
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize

MAX_INPUTS = 63


def _leaf_failure_masks(
    df: DataFrame, forest: Forest, *passthrough_cols: str
) -> DataFrame:
    """Return one row per input row and leaf.

    ``worth`` is the leaf's contribution to the score, and ``failed`` is a bitmask of the features
    that fail the leaf's conditions.
    """
    leaves = [
        {
            "worth": leaf.success_share / len(forest.trees),
            "steps": [
                {"bit": 1 << (c.input_no - 1), **c._asdict()} for c in leaf.conditions
            ],
        }
        for tree in forest.trees
        for leaf in tree
    ]
    condition_type = (
        "struct<bit: bigint, input_no: int, above: boolean, threshold: double>"
    )
    leaf_array = constant(
        leaves, f"array<struct<worth: double, steps: array<{condition_type}>>>"
    )

    def update_mask(mask: Column, condition: Column) -> Column:
        is_above = element_at("values", condition["input_no"]) > condition["threshold"]
        return when(is_above == condition["above"], mask).otherwise(
            mask.bitwiseOR(condition["bit"])
        )

    values = array(*forest.inputs).alias("values")
    failure_mask = aggregate("leaf.steps", lit(0).cast("bigint"), update_mask).alias(
        "failed"
    )
    exploded = df.select(*passthrough_cols, values).select(
        "*", posexplode(leaf_array).alias("leaf_no", "leaf")
    )
    return exploded.select(*passthrough_cols, "leaf_no", "leaf.worth", failure_mask)


def _shapley_weight(num_required: Column, num_excluded: Column) -> Column:
    """Return the Shapley weight of one required feature.

    This is the fraction of permutations in which it comes after all other required features and
    before all excluded ones.
    """
    indices = F.slice(sequence(lit(0), num_excluded), 2, num_excluded)
    return aggregate(
        indices, 1 / num_required, lambda acc, i: acc * i / (num_required + i)
    )


def compute_shapley_values(
    items: DataFrame, key: str, background: DataFrame, forest: Forest
) -> DataFrame:
    """Return one row per item and feature, with its ``contribution`` to ``score - base_score``.

    ``base_score`` is the mean score of the background dataset. If the background is empty,
    ``base_score`` and ``contribution`` are null.
    """
    if len(forest.inputs) > MAX_INPUTS:
        raise ValueError(
            f"a forest of more than {MAX_INPUTS} inputs cannot be explained"
        )
    items = materialize(items.select(key, *forest.inputs))
    row_count = background.count()
    background_masks = materialize(
        _leaf_failure_masks(background, forest)
        .groupBy("leaf_no", col("failed").alias("usually_failed"))
        .agg((count("*") / max(row_count, 1) * F.max("worth")).alias("weight"))
    )
    base_score = (
        background_masks.filter(col("usually_failed") == 0)
        .agg(F.sum("weight"))
        .first()[0]
    )

    # A coalition reaches the leaf if it includes every feature on which the background row fails
    # and excludes every feature on which the item fails.
    required = col("usually_failed")
    excluded = col("failed")
    gain = when(
        required != 0, _shapley_weight(bit_count(required), bit_count(excluded))
    )
    loss = when(
        excluded != 0, _shapley_weight(bit_count(excluded), bit_count(required))
    )
    effect_cols = [f"effect_{i}" for i in range(len(forest.inputs))]
    effects = [
        when(getbit(required, lit(i)) == 1, col("gain")).when(
            getbit(excluded, lit(i)) == 1, -col("loss")
        )
        for i in range(len(effect_cols))
    ]
    item_masks = _leaf_failure_masks(items, forest, key).drop("worth")
    effects_by_mask = (
        item_masks.groupBy("leaf_no", "failed")
        .count()
        .join(background_masks, "leaf_no")
        .filter(required.bitwiseAND(excluded) == 0)
        .withColumns({"gain": gain * col("weight"), "loss": loss * col("weight")})
        .groupBy("leaf_no", "failed", "count")
        .agg(*[F.sum(effect).alias(name) for name, effect in zip(effect_cols, effects)])
    )
    effects_by_item = (
        join_lookup(item_masks, effects_by_mask, ["leaf_no", "failed"], "count")
        .groupBy(key)
        .agg(array(*map(total, effect_cols)).alias("effects"))
    )
    exploded_inputs = posexplode(array(*forest.inputs)).alias("place", "input_value")
    scored = items.join(effects_by_item, key, "left").withColumn(
        "score", forest.score()
    )
    return scored.select(key, "score", "effects", exploded_inputs).select(
        key,
        (col("place") + 1).alias("input_no"),
        "input_value",
        "score",
        lit(base_score).cast("double").alias("base_score"),
        get("effects", "place").alias("contribution"),
    )
