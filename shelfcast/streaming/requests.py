"""Streaming jobs that score requests and monitor request health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shelfcast.learning.forest import Forest
from shelfcast.operators.scoring import RESPONSE_COLUMNS, score_requests
from shelfcast.operators.validation import OK, OUT_OF_RANGE
from shelfcast.session import get_parallelism
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.range_contract import RangeContract
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.base import StreamJob, deduplicate_stream

HEALTH_WINDOW = "6 hours"
HEALTH_SLIDE = "1 hour"


class RequestScorer(StreamJob):
    """Writes one response per request from either channel, even for late or duplicate requests."""

    def start(
        self, requests_df: DataFrame, forest: Forest, contract: RangeContract
    ) -> None:
        """Start the job on a stream of requests."""
        responses_df = score_requests(
            _repartition_requests(requests_df), forest, contract
        )
        responses_df = responses_df.select("request_id", "channel", *RESPONSE_COLUMNS)
        self._start_appends("answers", deduplicate_stream(responses_df, ["request_id"]))

    def answers(self) -> DataFrame:
        """Return the responses written so far."""
        return self._appended("answers")


class RequestHealthMonitor(StreamJob):
    """Counts requests, rejections and predicted successes over sliding windows."""

    KEYS = ("window_start",)

    def start(
        self, requests_df: DataFrame, forest: Forest, contract: RangeContract
    ) -> None:
        """Start the job on a stream of requests."""
        status = col("status")
        metric_conditions = {
            "request_count": lit(True),
            "rejected_count": status != OK,
            "out_of_range_count": status == OUT_OF_RANGE,
            "success_count": col("prediction") == 1,
        }
        flags_df = score_requests(
            _repartition_requests(requests_df), forest, contract
        ).select(
            "request_id",
            "received_at",
            *[flag.alias(name) for name, flag in metric_conditions.items()]
        )
        table = self._table("windows", self.KEYS)
        self._start(
            "windows",
            deduplicate_stream(flags_df, ["request_id"]),
            lambda batch_df, batch_id: _upsert_window_counts(
                table, batch_df, batch_id, list(metric_conditions)
            ),
        )

    def windows(self) -> DataFrame:
        """Return the current counts for every window with at least one request."""
        out_of_range_share = col("out_of_range_count") / col("request_count")
        return (
            self._table("windows", self.KEYS)
            .read()
            .withColumn("out_of_range_share", out_of_range_share)
        )


def _repartition_requests(requests_df: DataFrame) -> DataFrame:
    """Repartition a batch, often a single file, as shuffling is cheaper than parsing in one task."""
    return requests_df.repartition(get_parallelism(requests_df.sparkSession))


def _upsert_window_counts(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, flag_cols: list[str]
) -> None:
    window = F.window("received_at", HEALTH_WINDOW, HEALTH_SLIDE)
    # A replayed batch is skipped below, but must still be computed so the stream commits its state.
    counts_df = materialize(
        batch_df.groupBy(window)
        .agg(*[count_if(name).alias(name) for name in flag_cols])
        .select(col("window.start").alias("window_start"), *flag_cols)
    )
    if batch_id <= table.note.get("batch_id", -1):
        return
    if table.exists:
        combined_df = table.read(only=counts_df).unionByName(counts_df)
        counts_df = combined_df.groupBy(table.keys).agg(
            *[F.sum(name).alias(name) for name in flag_cols]
        )
    table.merge(counts_df, note={"batch_id": batch_id})
