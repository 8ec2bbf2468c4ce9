"""Streaming jobs that detect new items and score them once their first weeks are complete.

Whether an item is new depends on the earliest sale of any item, so one late record can affect
other items. Per-key state cannot express that, so these jobs maintain a `MaterializedItemView`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit, when

from shelfcast.columns import ITEM, LAUNCH_KEY, MEASURES, WEEK, required_week_count
from shelfcast.functions.dates import maturity_date, week_start
from shelfcast.functions.numbers import total
from shelfcast.jobs.item_view import MaterializedItemView
from shelfcast.learning.forest import Forest
from shelfcast.operators import cohort, features, weekly
from shelfcast.operators.cohort import History
from shelfcast.operators.scoring import predict
from shelfcast.settings import FeatureSettings
from shelfcast.streaming.base import StreamJob


class _NewItemsView(MaterializedItemView):
    """View of new items, with one span per item and sale date and its earliest delivery time."""

    def __init__(self, spark: SparkSession, path: str, min_months: int) -> None:
        super().__init__(spark, path, rules=min_months)
        self.min_months = min_months

    def combine(self, spans_df: DataFrame) -> DataFrame:
        first_delivery = F.min("delivered_at").alias("delivered_at")
        return cohort.merge_spans(spans_df, [ITEM, "sale_date"], first_delivery)

    def derive(self, spans_df: DataFrame) -> DataFrame:
        delivery_window = Window.partitionBy(ITEM).orderBy("delivered_at")
        maturity_cutoff = maturity_date(
            F.min("sale_date").over(delivery_window), self.min_months
        )
        return (
            spans_df.withColumn(
                "matured", F.max("sale_date").over(delivery_window) > maturity_cutoff
            )
            .groupBy(ITEM, "history_start")
            .agg(
                F.min("sale_date").alias("first_date"),
                F.max("sale_date").alias("last_date"),
                F.min("delivered_at").alias("first_seen_at"),
                F.min(when(col("matured"), col("delivered_at"))).alias("matured_at"),
            )
            .filter(cohort.classify_cohort(self.min_months) == "new")
            .drop("history_start")
        )


class _LaunchScoresView(MaterializedItemView):
    """View of scores, with one span per item, hierarchy and week. Waste has a null hierarchy."""

    def __init__(
        self, spark: SparkSession, path: str, forest: Forest, settings: FeatureSettings
    ) -> None:
        super().__init__(spark, path, rules=(forest, settings))
        self.forest = forest
        self.settings = settings

    def combine(self, spans_df: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in MEASURES]
        return cohort.merge_spans(spans_df, [*LAUNCH_KEY, WEEK], *sums)

    def affected(self, previous: History, current: History) -> list[Column]:
        """Also match items sold in a week that has just ended, as they may now be ready to score."""
        conditions = super().affected(previous, current)
        if previous.end:
            monday = previous.end - timedelta(days=previous.end.weekday())
            if current.end >= monday + timedelta(weeks=1):
                conditions.append(col(WEEK) == monday)
        return conditions

    def derive(self, spans_df: DataFrame) -> DataFrame:
        num_weeks = required_week_count(self.forest.inputs)
        waste_df = spans_df.groupBy(ITEM, WEEK).agg(
            F.sum("adjustment_amount").alias("adjustment_amount")
        )
        sales_df = cohort.with_lifespan(spans_df.drop("adjustment_amount"))
        sales_df = sales_df.filter(weekly.is_new_item_week(self.settings))
        features_df = features.pivot_weeks(
            features.select_first_weeks(sales_df, waste_df, num_weeks),
            num_weeks,
            count_if(col(WEEK) < week_start(col("history_end"))).alias("weeks_over"),
            date_add(F.max(WEEK), 7).alias("ready_date"),
        )
        ready_df = features_df.filter(col("weeks_over") == num_weeks)
        return predict(ready_df, self.forest).select(
            ITEM, "ready_date", "score", "prediction"
        )


class _ViewJob(StreamJob):
    def _start_view(self, view: MaterializedItemView, df: DataFrame) -> None:
        """Apply each micro-batch of dated rows to the view exactly once."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            if view.progress is None or batch_id > view.progress:
                view.apply(view.combine(batch_df), progress=batch_id)

        sale_date = col("sale_date")
        span_columns = {
            "first_sold": sale_date,
            "last_sold": sale_date,
            "record_count": lit(1),
        }
        self._start("items", df.withColumns(span_columns), apply_batch)

    def items(self) -> DataFrame:
        """Return the current row for each qualifying item."""
        return self._table("items", [ITEM]).read()


class NewItemTracker(_ViewJob):
    """Maintains a table of new items, with when each was first seen and when it matured."""

    def start(
        self, movement_df: DataFrame, settings: FeatureSettings = FeatureSettings()
    ) -> None:
        """Start the job on a stream of raw sales."""
        sales_df = cohort.get_valid_sales(movement_df).select(
            ITEM, "sale_date", "delivered_at"
        )
        self._start_view(
            _NewItemsView(self.spark, f"{self.folder}/items", settings.min_months),
            sales_df,
        )


class LaunchScorer(_ViewJob):
    """Scores each new item after its first sales weeks, and rescores it when late data arrives."""

    def start(
        self,
        movement_df: DataFrame,
        adjustments_df: DataFrame,
        forest: Forest,
        settings: FeatureSettings = FeatureSettings(),
    ) -> None:
        """Start the job on streams of raw sales and raw adjustments."""
        sales_df = cohort.get_valid_sales(movement_df).select(
            *weekly.WEEKLY_SALES_COLUMNS, "sale_date"
        )
        waste_df = weekly.get_valid_adjustments(adjustments_df).select(
            ITEM, WEEK, "adjustment_amount"
        )
        view = _LaunchScoresView(self.spark, f"{self.folder}/items", forest, settings)
        self._start_view(view, sales_df.unionByName(waste_df, allowMissingColumns=True))
