"""Jobs that incrementally update the weekly sales and feature tables from new deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, lit, unix_micros

from shelfcast.columns import ITEM
from shelfcast.functions.combine import constant
from shelfcast.functions.dates import utc_date, build_utc_timestamp
from shelfcast.jobs.item_view import MaterializedItemView
from shelfcast.operators import cohort, weekly
from shelfcast.operators.features import diff_features
from shelfcast.settings import FeatureSettings
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import write_snapshot


class WeeklySalesTable(MaterializedItemView):
    """Weekly sales and running totals for new items, updated incrementally with each load."""

    def __init__(
        self, spark: SparkSession, path: str, settings: FeatureSettings
    ) -> None:
        super().__init__(spark, path, rules=settings)
        self.settings = settings

    def combine(self, spans_df: DataFrame) -> DataFrame:
        return weekly.merge_item_weeks(spans_df)

    def derive(self, spans_df: DataFrame) -> DataFrame:
        return weekly.with_cumulative_sales(
            weekly.keep_new_item_weeks(spans_df, self.settings)
        )

    @property
    def applied_loads(self) -> list[str]:
        """The names of the loads already applied to the table."""
        return list(self._loads)

    @property
    def _loads(self) -> dict[str, dict[str, int]]:
        """Per-month state: count of loaded ``rows`` and ``latest`` delivery time in microseconds."""
        return self.progress or {}

    def apply_load(self, load_name: str, movement_df: DataFrame) -> None:
        """Apply a load of raw sales. No-op if a load with this name has already been applied."""
        if load_name not in self._loads:
            self.apply(
                weekly.aggregate_item_weeks(cohort.get_valid_sales(movement_df)),
                self._loads | {load_name: {}},
            )

    def apply_monthly_loads(self, movement_df: DataFrame) -> None:
        """Apply the deliveries that are not yet loaded, month by month. A month may be incomplete.

        All pending months are aggregated in one pass, then applied and committed one at a time. If
        the row count of already loaded deliveries has changed, this fails without modifying the table.
        """
        delivered_micros = unix_micros("delivered_at")
        loads_df = movement_df.withColumn(
            "month", date_format(utc_date(col("delivered_at")), "y-MM")
        )
        watermarks = {
            month: load_state["latest"]
            for month, load_state in self._loads.items()
            if load_state
        }
        is_loaded = (
            delivered_micros
            <= constant(watermarks, "map<string, bigint>")[col("month")]
        )
        monthly_stats_df = loads_df.groupBy("month").agg(
            count_if(is_loaded), count("*"), F.max(delivered_micros)
        )
        pending_loads = {}
        for month, loaded_count, total_count, latest_micros in sorted(
            monthly_stats_df.collect()
        ):
            if loaded_count != self._loads.get(month, {}).get("rows", 0):
                raise ValueError(
                    f"deliveries of {month} changed after loading; rebuild the table"
                )
            if total_count > loaded_count:
                pending_loads[month] = {"rows": total_count, "latest": latest_micros}
        if pending_loads:
            # A simple bound on the column is pushed down to the scan, which skips earlier months.
            lower_bound = build_utc_timestamp(
                lit(f"{min(pending_loads)}-01").cast("date")
            )
            loads_df = loads_df.filter(
                (col("delivered_at") >= lower_bound) & ~is_loaded.eqNullSafe(True)
            )
            spans_df = materialize(
                weekly.aggregate_item_weeks(cohort.get_valid_sales(loads_df), ["month"])
            )
            for month, load_state in pending_loads.items():
                month_spans_df = spans_df.filter(col("month") == month).drop("month")
                self.apply(month_spans_df, self._loads | {month: load_state})
        elif not self.table.exists:
            self.apply_load("empty", movement_df)


class PublishedFeatures:
    """A feature table that is refreshed in place, with a change log for every refresh."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, [ITEM])

    def refresh(self, features_df: DataFrame) -> DataFrame:
        """Sync the table to ``features_df``, writing only changed rows, and return the change log.

        The log and the changes are committed atomically, so an interrupted refresh publishes neither.
        """
        current_df = self.read() if self.table.exists else features_df.limit(0)
        log_dir = self.table.journal.new_folder()
        change_log_df = write_snapshot(
            diff_features(current_df, features_df), self.table.journal.locate(log_dir)
        )
        change_type = col("change_type")
        self.table.merge(
            change_log_df.filter(change_type.isin("insert", "update")).select(
                features_df.columns
            ),
            delete=change_log_df.filter(change_type == "delete"),
            note={"change_log": log_dir},
        )
        return change_log_df

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self.table.read()
