"""Identify new items and select the sales used for their features and labels.

A *span* aggregates a group of an item's sales records, such as one week's, to ``first_sold``,
``last_sold`` and ``record_count``. Spans are mergeable and contain everything the cohort filters
need, so most jobs scan the raw records only once.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfcast.columns import HIERARCHY, ITEM, LAUNCH_KEY, STORE, WEEK
from shelfcast.functions.combine import all_of, with_pushdown_barrier
from shelfcast.functions.dates import maturity_date, parse_dayfirst_date, week_start
from shelfcast.functions.numbers import nan_to_null
from shelfcast.operators.lookup import join_lookup
from shelfcast.settings import FeatureSettings
from shelfcast.sources.scratch import materialize

# Columns retained from raw sales records. The weight and source calendar columns are unused.
TRANSACTION_COLUMNS = (
    "movement_id",
    "item_number",
    *LAUNCH_KEY,
    STORE,
    "quantity_sold",
    "on_promotion",
)


class History(NamedTuple):
    """The range of sale dates observed so far across all items."""

    start: date | None = None
    end: date | None = None

    def extended(self, *dates: date | None) -> "History":
        """Return the range extended to include the given dates, ignoring None."""
        known_dates = [day for day in (*self, *dates) if day]
        return History(min(known_dates), max(known_dates)) if known_dates else self


def with_sale_dates(movement: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``week_date`` (null if unparseable) and set NaN quantities to null."""
    sale_date = with_pushdown_barrier(parse_dayfirst_date(col("sold_at")))
    return movement.withColumn("sale_date", sale_date).withColumns(
        {
            WEEK: week_start(col("sale_date")),
            "quantity_sold": nan_to_null("quantity_sold"),
        }
    )


def is_valid_sale() -> Column:
    """Check for a non-null item and a parseable timestamp, both required for item-level metrics."""
    return col(ITEM).isNotNull() & col(WEEK).isNotNull()


def get_valid_sales(movement: DataFrame) -> DataFrame:
    """Add date columns and keep the records with a non-null item and a parseable timestamp."""
    return with_sale_dates(movement).filter(is_valid_sale())


def aggregate_sale_spans(
    sales: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate dated sales to ``first_sold``, ``last_sold`` and ``record_count`` per key."""
    return sales.groupBy(*keys).agg(
        F.min("sale_date").alias("first_sold"),
        F.max("sale_date").alias("last_sold"),
        count("*").alias("record_count"),
        *extra_aggs,
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of `aggregate_sale_spans` to one row per key."""
    return spans.groupBy(*keys).agg(
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        F.sum("record_count").alias("record_count"),
        *extra_aggs,
    )


def history_start_date() -> Column:
    """Aggregate spans to ``history_start``, the earliest sale date of any non-null item."""
    return F.min(when(col(ITEM).isNotNull(), col("first_sold"))).alias("history_start")


def with_history_start(spans: DataFrame) -> DataFrame:
    """Add ``history_start``, materializing the spans so the raw sales are scanned only once."""
    spans = materialize(spans)
    (start_date,) = spans.agg(history_start_date()).first()
    return spans.withColumn("history_start", lit(start_date).cast("date"))


def with_lifespan(spans: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add each item's ``first_date`` and ``last_date`` to its weekly spans.

    The window runs over weekly aggregates rather than raw records, so high-volume items do not
    cause partition skew.
    """
    item_window = Window.partitionBy(*partition_cols, ITEM)
    return spans.withColumns(
        {
            "first_date": F.min("first_sold").over(item_window),
            "last_date": F.max("last_sold").over(item_window),
        }
    )


def is_new_launch() -> Column:
    """Check whether the item was first sold after the start of the sales history."""
    return col("first_date") > col("history_start")


def has_min_history(min_months: int) -> Column:
    """Check whether the item's last sale is more than ``min_months`` months after its first."""
    return col("last_date") > maturity_date(col("first_date"), min_months)


def is_after_launch_week() -> Column:
    """Check whether the week starts after the first sale. The launch week is usually partial."""
    return col(WEEK) > col("first_date")


def is_excluded_week(excluded_weeks: Sequence[date]) -> Column:
    """Check whether the week is excluded as atypical."""
    return col(WEEK).isin(list(excluded_weeks))


def has_full_hierarchy() -> Column:
    """Check that family, category and class are all non-null."""
    return all_of(col(name).isNotNull() for name in HIERARCHY)


def build_cohort_filters(settings: FeatureSettings) -> dict[str, Column]:
    """Return the named filters, in order, that a dated sale must pass to be a new-item sale."""
    return {
        "launched": is_new_launch(),
        "matured": has_min_history(settings.min_months),
        "after_launch_week": is_after_launch_week(),
        "outside_excluded_week": ~is_excluded_week(settings.excluded_weeks),
    }


def classify_cohort(min_months: int) -> Column:
    """Classify an item as ``established``, ``new`` or ``too_short`` (insufficient history)."""
    return (
        when(~is_new_launch(), "established")
        .when(has_min_history(min_months), "new")
        .otherwise("too_short")
    )


def with_cohort(item_spans: DataFrame, min_months: int) -> DataFrame:
    """Convert item-level spans to lifespans and add ``maturity_date`` and ``cohort``."""
    return (
        with_history_start(item_spans)
        .withColumnsRenamed({"first_sold": "first_date", "last_sold": "last_date"})
        .withColumn("maturity_date", maturity_date(col("first_date"), min_months))
        .withColumn("cohort", classify_cohort(min_months))
    )


def compute_item_lifespans(movement: DataFrame, min_months: int) -> DataFrame:
    """Return one row per item with its first and last sale dates, record count and cohort."""
    return with_cohort(
        aggregate_sale_spans(get_valid_sales(movement), [ITEM]), min_months
    )


def filter_new_item_sales(movement: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return the sales that pass every filter in `build_cohort_filters`, with item lifespans."""
    new_items = (
        compute_item_lifespans(movement, settings.min_months)
        .filter(col("cohort") == "new")
        .select(ITEM, "first_date", "last_date", "record_count")
    )
    sales = get_valid_sales(movement).filter(~is_excluded_week(settings.excluded_weeks))
    return (
        join_lookup(sales, new_items, [ITEM], "record_count")
        .filter(is_after_launch_week())
        .select(*TRANSACTION_COLUMNS, "sale_date", WEEK, "first_date", "last_date")
    )
