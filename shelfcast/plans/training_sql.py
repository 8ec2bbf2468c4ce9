"""DuckDB reference queries for the non-randomized results of `shelfcast.plans.training`."""

from shelfcast.columns import MODEL_INPUTS

WEIGHTED_INPUTS = f"""
SELECT launch_id, [{", ".join(MODEL_INPUTS)}] AS inputs, sales_success AS label,
       if(sales_success = 1, 8.3, 1.0)::DOUBLE AS weight
FROM launch_history"""
