"""DuckDB SQL equivalents of the plans in `shelfcast.plans.monitoring`."""

from shelfcast.columns import MODEL_INPUTS
from shelfcast.plans.features_sql import FEATURE_CTES
from shelfcast.plans.profiles_sql import UNPIVOT_CTE, OBSERVED_RANGES
from shelfcast.plans.scoring_sql import (
    INPUT_LIST,
    REQUEST_CTES,
    CTES_AFTER_BOUNDS,
    forest_score_sql,
)

_SCORED_HISTORY_CTE = f"""
scored AS (
    SELECT model_name, sales_success, {forest_score_sql("launch.model_name", INPUT_LIST)} AS score
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM model_leaves)) AS model_name
          FROM launch_history) AS launch)"""

_CONFUSION_COUNTS = """
    count(*) FILTER (called AND sales_success = 1) AS tp,
    count(*) FILTER (called AND sales_success = 0) AS fp,
    count(*) FILTER (NOT called AND sales_success = 0) AS tn,
    count(*) FILTER (NOT called AND sales_success = 1) AS fn"""

_METRICS = f"""{_CONFUSION_COUNTS},
    (tp + tn) / count(*) AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc"""

MODEL_METRICS = f"""
WITH {_SCORED_HISTORY_CTE}
SELECT model_name, {_METRICS} FROM (SELECT *, score > 0.5 AS called FROM scored) GROUP BY model_name
"""

LEAF_OUTCOMES = f"""
WITH leaves AS (
    SELECT (dense_rank() OVER (ORDER BY tree_no))::INT AS tree_no,
           (row_number() OVER (PARTITION BY tree_no ORDER BY leaf_id))::INT AS leaf_no,
           array_to_string([{list(MODEL_INPUTS)}[step.input_no] || if(step.above, ' > ', ' <= ')
                            || step.threshold FOR step IN conditions], ' and ') AS rule,
           success_share, conditions
    FROM model_leaves WHERE model_name = 'live')
SELECT leaves.* EXCLUDE (conditions), count(launch_id) AS launch_count,
       avg(sales_success) AS success_rate
FROM leaves LEFT JOIN launch_history ON len([step FOR step IN conditions
    IF ({INPUT_LIST}[step.input_no] > step.threshold) <> step.above]) = 0
GROUP BY ALL"""

CUTOFF_CURVE = f"""
WITH {_SCORED_HISTORY_CTE},
calls AS (
    SELECT *, score - cutoff_pct / 100 > 1e-12 AS called
    FROM (SELECT *, unnest(range(101))::INT AS cutoff_pct FROM scored))
SELECT model_name, cutoff_pct, {_CONFUSION_COUNTS},
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM calls GROUP BY model_name, cutoff_pct"""

CATEGORY_METRICS = f"""
WITH {FEATURE_CTES},
calls AS (
    SELECT item_description, {forest_score_sql("'live'", INPUT_LIST)} > 0.5 AS called FROM features),
outcomes AS (
    SELECT item_description, category_name, max(sales_success) AS sales_success
    FROM launch_labels GROUP BY ALL)
SELECT category_name, {_METRICS}
FROM calls JOIN outcomes USING (item_description) GROUP BY category_name"""

DAILY_REJECTIONS = f"""
WITH {REQUEST_CTES},
days AS (
    SELECT *, received_time::DATE AS received_date,
           count(*) OVER (PARTITION BY received_time::DATE, channel) AS request_count
    FROM checked)
SELECT received_date, channel, status, coalesce(failed_column, '') AS failed_column,
       count(*) AS rejected_count, request_count, count(*) / request_count AS rejected_share
FROM days WHERE status <> 'ok'
GROUP BY received_date, channel, status, days.failed_column, request_count"""

CONTRACT_CHANGE = f"""
WITH {REQUEST_CTES},
observed AS (
    SELECT input_no, field_name, min_value AS low, max_value AS high
    FROM bounds JOIN ({OBSERVED_RANGES}) USING (column_name)),
proposed AS (WITH bounds AS (FROM observed), {CTES_AFTER_BOUNDS} SELECT * FROM checked)
SELECT checked.channel, checked.status AS current_status, proposed.status AS proposed_status,
       count(*) AS request_count
FROM checked JOIN proposed USING (request_id) GROUP BY ALL"""

INPUT_DRIFT = f"""
WITH {REQUEST_CTES}, {UNPIVOT_CTE},
sorted AS (
    SELECT field_name, list_sort(list(x)) AS trained
    FROM input_cells JOIN bounds USING (column_name) GROUP BY ALL),
deciles AS (
    SELECT *, [trained[(k * len(trained) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
weeks AS (
    SELECT date_trunc('week', received_time)::DATE AS week_date, field_name,
           list(field_value) AS requested
    FROM fields JOIN requests USING (request_id) WHERE field_value IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT week_date, field_name, unnest(range(10)) AS bin,
           [len([cut FOR cut IN cuts IF cut < x]) FOR x IN requested] AS request_bins,
           [len([cut FOR cut IN cuts IF cut < x]) FOR x IN trained] AS training_bins
    FROM weeks JOIN deciles USING (field_name)),
shares AS (
    SELECT week_date, field_name, len(request_bins) AS value_count,
           (len([b FOR b IN request_bins IF b = bin]) + 0.5) / (len(request_bins) + 5) AS r,
           (len([b FOR b IN training_bins IF b = bin]) + 0.5) / (len(training_bins) + 5) AS t
    FROM bins)
SELECT week_date, field_name, value_count, sum((r - t) * ln(r / t)) AS psi FROM shares GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH {REQUEST_CTES},
scored AS (
    SELECT *, {forest_score_sql("'live'", "inputs")} AS live,
           {forest_score_sql("'candidate'", "inputs")} AS candidate
    FROM accepted)
SELECT received_time::DATE AS received_date, channel, count(*) AS request_count,
       count(*) FILTER (live > 0.5 AND candidate > 0.5) AS both_count,
       count(*) FILTER (live > 0.5 AND candidate <= 0.5) AS live_only,
       count(*) FILTER (live <= 0.5 AND candidate > 0.5) AS candidate_only,
       count(*) FILTER (live <= 0.5 AND candidate <= 0.5) AS neither_count,
       avg(abs(live - candidate)) AS mean_score_gap
FROM scored GROUP BY ALL"""
