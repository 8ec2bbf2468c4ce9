"""Data quality audits of the raw data: records dropped by cohort filters, and false launches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    month,
    struct,
    weekday,
    when,
    year,
)

from shelfcast.columns import CATEGORY, ITEM, LABEL, WEEK
from shelfcast.functions.combine import first_match
from shelfcast.functions.dates import utc_date
from shelfcast.functions.key_filter import split_candidate_duplicates
from shelfcast.functions.numbers import total
from shelfcast.functions.text import fold_spelling
from shelfcast.operators import cohort, weekly
from shelfcast.operators.components import connected_components
from shelfcast.operators.lookup import join_lookup
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import materialize


def build_filter_funnel(movement: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Count the records, items and units remaining after each filter from raw to weekly sales."""
    stages = {
        "all": lit(True),
        "dated": col(WEEK).isNotNull(),
        "named": col(ITEM).isNotNull(),
        **cohort.build_cohort_filters(settings),
        "classified": cohort.has_full_hierarchy(),
    }
    stages_passed = first_match(
        ((~condition, i) for i, condition in enumerate(stages.values())), len(stages)
    )
    item_weeks = cohort.with_history_start(
        weekly.aggregate_item_weeks(cohort.with_sale_dates(movement))
    )
    stage_numbers = range(1, len(stages) + 1)
    item_totals = (
        cohort.with_lifespan(item_weeks)
        .withColumn("passed", stages_passed)
        .groupBy(ITEM)
        .agg(
            *[
                F.sum(when(col("passed") >= stage_no, col(measure))).alias(
                    f"{measure}_{stage_no}"
                )
                for stage_no in stage_numbers
                for measure in ("record_count", "quantity_sold")
            ]
        )
    )
    stage_summaries = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            total(f"record_count_{stage_no}").alias("row_count"),
            count(when(col(f"record_count_{stage_no}") > 0, col(ITEM))).alias(
                "item_count"
            ),
            total(f"quantity_sold_{stage_no}").alias("quantity_sold"),
        )
        for stage_no, stage in zip(stage_numbers, stages)
    ]
    return item_totals.agg(array(*stage_summaries).alias("stages")).select(
        inline("stages")
    )


def summarize_delivery_quality(movement: DataFrame) -> DataFrame:
    """Count the records failing each quality check per delivery date. A record can fail several.

    Only candidate duplicates, identified by hash, are shuffled for a full-row comparison.
    """
    candidate_duplicates, unique_rows = split_candidate_duplicates(
        movement, movement.columns
    )
    candidate_counts = candidate_duplicates.groupBy(*movement.columns).agg(
        count("*").alias("copies")
    )
    row_counts = candidate_counts.unionByName(unique_rows.withColumn("copies", lit(1)))
    delivery_date = utc_date(col("delivered_at"))
    sale_date = col("sale_date")
    failure_conditions = {
        "bad_time": sale_date.isNull(),
        "no_item": col(ITEM).isNull(),
        "no_hierarchy": ~cohort.has_full_hierarchy(),
        "no_quantity": col("quantity_sold").isNull(),
        "negative_quantity": col("quantity_sold") < 0,
        "late_rows": datediff(delivery_date, sale_date) > 1,
        "wrong_calendar": (col("day_of_week") != weekday(sale_date))
        | (col("sale_month") != month(sale_date))
        | (col("sale_year") != year(sale_date)),
    }
    return (
        cohort.with_sale_dates(row_counts)
        .groupBy(delivery_date.alias("delivery_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            *[
                total(when(condition, col("copies"))).alias(name)
                for name, condition in failure_conditions.items()
            ],
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )


def find_unmatched_waste(
    movement: DataFrame, adjustments: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return weekly waste with no matching weekly sales row, with the first applicable reason."""
    item_weeks = cohort.with_history_start(
        weekly.aggregate_item_weeks(cohort.get_valid_sales(movement))
    )
    lifespans = item_weeks.groupBy(ITEM, "history_start").agg(
        F.min("first_sold").alias("first_date"), F.max("last_sold").alias("last_date")
    )
    cohort_name = cohort.classify_cohort(settings.min_months)
    reason = (
        when(col("first_date").isNull(), "never_sold")
        .when(cohort_name != "new", cohort_name)
        .when(~cohort.is_after_launch_week(), "launch_or_earlier")
        .when(cohort.is_excluded_week(settings.excluded_weeks), "excluded_week")
        .otherwise("no_sales")
    )
    return (
        weekly.aggregate_weekly_waste(adjustments)
        .join(weekly.keep_new_item_weeks(item_weeks, settings), [ITEM, WEEK], "anti")
        .join(lifespans, ITEM, "left")
        .select(ITEM, WEEK, "adjustment_amount", reason.alias("reason"))
    )


def find_hierarchy_conflicts(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Find items in multiple hierarchies, flagging conflicting labels and out-of-order weeks."""
    multi_hierarchy_items = (
        labels.groupBy(ITEM)
        .agg(
            count("*").alias("hierarchy_count"),
            count_distinct(CATEGORY).alias("category_count"),
            (F.min(LABEL) != F.max(LABEL)).alias("labels_differ"),
        )
        .filter(col("hierarchy_count") > 1)
    )
    is_out_of_order = col(WEEK) < lag(WEEK).over(weekly.selling_week_window())
    week_conflicts = (
        sales.withColumn("steps_back", coalesce(is_out_of_order, lit(False)))
        .groupBy(ITEM, WEEK)
        .agg(count("*").alias("hierarchies"), bool_or("steps_back").alias("steps_back"))
        .groupBy(ITEM)
        .agg(
            count_if(col("hierarchies") > 1).alias("shared_weeks"),
            bool_or("steps_back").alias("out_of_order"),
        )
    )
    return multi_hierarchy_items.join(week_conflicts, ITEM)


def find_spelling_variants(lifespans: DataFrame) -> DataFrame:
    """Find items whose normalized description matches that of an item sold earlier."""
    items = materialize(
        lifespans.select(
            ITEM, "first_date", "cohort", fold_spelling(col(ITEM)).alias("folded")
        )
    )
    originals = (
        items.groupBy("folded")
        .agg(
            F.min(struct("first_date", ITEM)).alias("original"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    original = col("original")
    return (
        join_lookup(items, originals, ["folded"], "spellings")
        .filter(col("first_date") > original["first_date"])
        .select(
            ITEM,
            "first_date",
            "cohort",
            original[ITEM].alias("original_description"),
            original["first_date"].alias("original_first_date"),
        )
    )


def group_linked_products(movement: DataFrame, min_months: int) -> DataFrame:
    """Group items into products using connected components over shared item numbers.

    The graph's nodes are item numbers: an item with several numbers adds an edge from each to its
    minimum. This keeps the many single-number items out of the graph and avoids a pairwise
    self-join of items that share a number.
    """
    item_number_spans = materialize(
        cohort.aggregate_sale_spans(
            cohort.get_valid_sales(movement), [ITEM, "item_number"]
        )
    )
    item_number_aggs = [F.min("item_number").alias("node"), count("*").alias("numbers")]
    items = cohort.with_cohort(
        cohort.merge_spans(item_number_spans, [ITEM], *item_number_aggs), min_months
    )
    multi_number_items = items.filter(col("numbers") > 1).select(
        ITEM, "node", "numbers"
    )
    edges = join_lookup(
        item_number_spans.dropna(subset="item_number"),
        multi_number_items,
        [ITEM],
        "numbers",
    )
    roots = connected_components(edges.select("item_number", "node"))

    node_item_counts = items.groupBy("node").agg(count("*").alias("sharers"))
    product_items = materialize(
        join_lookup(
            items, roots.join(node_item_counts, "node"), ["node"], "sharers", "left"
        ).select(
            ITEM, "first_date", "cohort", coalesce("root", "node").alias("product")
        )
    )
    products = (
        product_items.groupBy("product")
        .agg(
            F.min(ITEM).alias("description"),
            count("*").alias("size"),
            F.min("first_date").alias("earliest"),
        )
        .filter(col("product").isNotNull() & (col("size") > 1))
    )
    product_first_date = coalesce("earliest", "first_date")
    return join_lookup(product_items, products, ["product"], "size", "left").select(
        ITEM,
        coalesce("description", ITEM).alias("product_description"),
        coalesce("size", lit(1)).alias("product_size"),
        product_first_date.alias("product_first_date"),
        ((col("cohort") == "new") & (product_first_date < col("first_date"))).alias(
            "false_launch"
        ),
    )
