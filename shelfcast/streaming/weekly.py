"""Streaming weekly aggregates of sales and waste.

Records can arrive months late and must still update their week, so these streams set no watermark.
State size is one row per item and week, regardless of the number of records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, when

from shelfcast.columns import ITEM, LAUNCH_KEY, WEEK
from shelfcast.functions.dates import build_utc_timestamp
from shelfcast.functions.numbers import total
from shelfcast.operators import cohort, weekly
from shelfcast.streaming.base import StreamJob

# Stores have until the Thursday after a week ends to report its waste.
ALLOWED_LATENESS_DAYS = 10


class WeeklySalesAggregator(StreamJob):
    """Aggregates record counts, units and promotions by item, hierarchy and week."""

    KEYS = (*LAUNCH_KEY, WEEK)

    def start(self, movement: DataFrame) -> None:
        """Start the streaming query over raw sales."""
        weekly_df = weekly.aggregate_item_weeks(
            cohort.get_valid_sales(movement).filter(cohort.has_full_hierarchy())
        )
        self._start_upserts(
            "weeks", weekly_df.drop("first_sold", "last_sold"), self.KEYS
        )

    def weeks(self) -> DataFrame:
        """Return the current weekly totals."""
        return self._table("weeks", self.KEYS).read()


class SalesWithWasteAggregator(StreamJob):
    """Aggregates units sold and waste by item and week.

    The two streams are unioned and then aggregated. A stream-stream join would have to keep every
    record in state, since either side can arrive arbitrarily late.
    """

    KEYS = (ITEM, WEEK)

    def start(self, movement: DataFrame, adjustments: DataFrame) -> None:
        """Start the streaming query over raw sales and raw adjustments."""
        sales_df = (
            cohort.get_valid_sales(movement)
            .select(*self.KEYS, "quantity_sold")
            .fillna(0)
        )
        waste_df = weekly.get_valid_adjustments(adjustments).select(
            *self.KEYS, "adjustment_amount"
        )
        # Missing values are filled with 0 before the union, so a sum is null only if its stream has no rows for the key.
        weekly_df = (
            sales_df.unionByName(waste_df.fillna(0), allowMissingColumns=True)
            .groupBy(*self.KEYS)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("quantity_sold", "adjustment_amount")
                ]
            )
            .filter(col("quantity_sold").isNotNull())
        )
        self._start_upserts("weeks", weekly_df, self.KEYS)

    def weeks(self) -> DataFrame:
        """Return the current totals for weeks that have sales."""
        return self._table("weeks", self.KEYS).read()


class WeeklyWasteAggregator(StreamJob):
    """Aggregates waste by item and week, with separate totals for on-time and late records.

    Lateness is derived from ``delivered_at`` rather than a watermark, so replaying the input in any
    order gives the same results.
    """

    KEYS = (ITEM, WEEK)

    def start(self, adjustments: DataFrame) -> None:
        """Start the streaming queries over raw adjustments."""
        valid_df = weekly.get_valid_adjustments(adjustments)
        is_late = col("delivered_at") >= _lateness_cutoff()
        agg_exprs = []
        for prefix, condition in (("on_time", ~is_late), ("late", is_late)):
            agg_exprs.append(count_if(condition).alias(f"{prefix}_count"))
            agg_exprs.append(
                total(when(condition, col("adjustment_amount"))).alias(
                    f"{prefix}_amount"
                )
            )
        weekly_df = valid_df.groupBy(*self.KEYS).agg(
            *agg_exprs, F.max("delivered_at").alias("last_delivery")
        )
        self._start_upserts("weeks", weekly_df, self.KEYS)
        self._start_appends("late_rows", valid_df.filter(is_late))

    def weeks(self) -> DataFrame:
        """Return the totals for all weeks, including those still open."""
        return self._table("weeks", self.KEYS).read().drop("last_delivery")

    def closed_weeks(self) -> DataFrame:
        """Return the totals for weeks that were closed as of the latest delivery."""
        weekly_df = self._table("weeks", self.KEYS).read()
        latest_delivery = weekly_df.agg(F.max("last_delivery")).scalar()
        return weekly_df.filter(_lateness_cutoff() <= latest_delivery).drop(
            "last_delivery"
        )

    def late_rows(self) -> DataFrame:
        """Return the adjustments that arrived after their week closed."""
        return self._appended("late_rows")


def _lateness_cutoff() -> Column:
    return build_utc_timestamp(date_add(WEEK, ALLOWED_LATENESS_DAYS))
