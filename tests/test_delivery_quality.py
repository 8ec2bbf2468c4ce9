"""Tests that the delivery audit counts duplicates exactly without shuffling unique records."""

from shelfcast.operators.audits import summarize_delivery_quality
from shelfcast.sources.schemas import MOVEMENT
from tests.bakery import make_sale
from tests.support import create_input_df, to_sorted_rows
from tests.work import measured, measure_shuffle_bytes, create_incompressible_sales_df


def test_shuffles_only_candidate_duplicates(spark):
    sales_df = create_incompressible_sales_df(spark, 20_000).union(
        create_incompressible_sales_df(spark, 50)
    )
    with measured(spark) as metrics:
        counts = to_sorted_rows(
            summarize_delivery_quality(sales_df).select("row_count", "repeated_rows")
        )
    assert counts == [(20_050, 50)]
    assert metrics.shuffled_bytes < measure_shuffle_bytes(sales_df) / 4


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Spark's hash functions skip nulls, so the first two records collide.
    sales = [make_sale(None, "RYE", 1, sale_month=3), make_sale(None, "RYE", 1, hrs=3)]
    sales += [
        make_sale(None, "RYE", quantity)
        for quantity in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    report_df = summarize_delivery_quality(create_input_df(spark, MOVEMENT, sales))
    assert to_sorted_rows(report_df.select("row_count", "repeated_rows")) == [(7, 2)]
