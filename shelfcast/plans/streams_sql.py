"""DuckDB reference queries for `shelfcast.plans.streams` outputs after all input is processed."""

from shelfcast.plans.features_sql import (
    DELIVERY_TIME,
    FEATURE_CTES,
    LAUNCH_KEYS,
    SALES_CTES,
)
from shelfcast.plans.loading_sql import export_lines_sql
from shelfcast.plans.scoring_sql import INPUT_LIST, REQUEST_CTES, forest_score_sql
from shelfcast.sources.schemas import ADJUSTMENTS, MOVEMENT

FILE_LEDGER = f"""
WITH data_lines AS (
    SELECT file_name, good, quantity_sold AS amount FROM ({export_lines_sql(MOVEMENT)})
    UNION ALL
    SELECT file_name, good, adjustment_amount FROM ({export_lines_sql(ADJUSTMENTS)}))
SELECT file_name, source_name, count(*) FILTER (good) AS loaded_lines,
       count(*) FILTER (NOT good) AS bad_lines,
       coalesce(sum(amount) FILTER (good), 0) AS loaded_amount
FROM export_files LEFT JOIN data_lines USING (file_name)
WHERE source_name IN ('{MOVEMENT}', '{ADJUSTMENTS}') GROUP BY ALL"""

DISTINCT_RECORDS = """
SELECT DISTINCT * EXCLUDE (delivered_at)
       REPLACE (CASE WHEN NOT isnan(quantity_sold) THEN quantity_sold END AS quantity_sold,
                CASE WHEN NOT isnan(weight_sold) THEN weight_sold END AS weight_sold)
FROM item_movement"""

ALL_WEEKLY_SALES = f"""
WITH {SALES_CTES}
SELECT {LAUNCH_KEYS}, week_date, count(*) AS record_count,
       coalesce(sum(quantity_sold), 0) AS quantity_sold,
       coalesce(sum(on_promotion), 0)::BIGINT AS on_promotion
FROM sales WHERE family_name || category_name || class_name IS NOT NULL GROUP BY ALL"""

WASTE_BY_LATENESS = f"""
WITH {FEATURE_CTES}
SELECT item_description, week_date,
       count(*) FILTER (on_time) AS on_time_count, sum(if(on_time, amount, 0)) AS on_time_amount,
       count(*) FILTER (NOT on_time) AS late_count, sum(if(on_time, 0, amount)) AS late_amount
FROM (SELECT *, {DELIVERY_TIME} < week_date + 10 AS on_time FROM waste_rows) GROUP BY ALL"""

SALES_WITH_WASTE = f"""
WITH {FEATURE_CTES}
SELECT item_description, week_date, coalesce(sum(quantity_sold), 0) AS quantity_sold,
       adjustment_amount
FROM sales LEFT JOIN waste USING (item_description, week_date) GROUP BY ALL"""

NEW_ITEM_ARRIVALS = f"""
WITH {SALES_CTES},
days AS (SELECT DISTINCT item_description, sale_date, delivered_at FROM sales),
moments AS (
    SELECT item_description, moment,
           max(sale_date) > min(sale_date) + INTERVAL 1 MONTH AS matured
    FROM (SELECT DISTINCT item_description, delivered_at AS moment FROM days)
         JOIN days USING (item_description)
    WHERE delivered_at <= moment GROUP BY ALL)
SELECT item_description, first_date, last_date, min(moment) AS first_seen_at,
       min(moment) FILTER (matured) AS matured_at
FROM lifespans JOIN moments USING (item_description) WHERE cohort = 'new' GROUP BY ALL"""

READY_LAUNCH_SCORES = f"""
WITH {FEATURE_CTES},
ready AS (
    SELECT item_description, max(week_date) + 7 AS ready_date FROM master
    WHERE week_no <= 4 AND week_date < (SELECT max(week_date) FROM sales)
    GROUP BY ALL HAVING count(*) = 4)
SELECT *, (score > 0.5)::INT AS prediction
FROM (SELECT ready.*, {forest_score_sql("'live'", INPUT_LIST)} AS score
      FROM ready JOIN features USING (item_description))"""

REQUEST_ANSWERS = f"""
WITH {REQUEST_CTES}
SELECT request_id, channel, status, failed_column, prediction, response FROM answers"""

REQUEST_HEALTH = f"""
WITH {REQUEST_CTES}
SELECT date_trunc('hour', received_time) - to_hours(hours_back) AS window_start,
       count(*) AS request_count, count(*) FILTER (status <> 'ok') AS rejected_count,
       count(*) FILTER (status = 'not_in_range') AS out_of_range_count,
       count(*) FILTER (prediction = 1) AS success_count,
       out_of_range_count / request_count AS out_of_range_share
FROM (SELECT *, unnest(range(6)) AS hours_back FROM answers) GROUP BY window_start"""
