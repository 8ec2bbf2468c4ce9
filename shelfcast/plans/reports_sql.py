"""DuckDB SQL equivalents of the plans in `shelfcast.plans.reports`."""

from shelfcast.plans.features_sql import (
    DELIVERY_TIME,
    FEATURE_CTES,
    ITEM_SUCCESS_LABELS,
    LAUNCH_KEYS,
    SALES_CTES,
    build_sales_ctes,
)

CATEGORY_THRESHOLDS = f"""
WITH {SALES_CTES}
SELECT category_name, count(*) AS launch_count, sum(sales_success)::BIGINT AS success_count,
       threshold, (row_number() OVER (ORDER BY count(*) DESC, category_name))::INT AS size_rank
FROM launch_labels GROUP BY category_name, threshold"""

PERCENTILE_SWEEP = f"""
WITH {SALES_CTES},
sorted AS (
    SELECT category_name, list_sort(list(average_sales)) AS averages, count(*) AS launch_count
    FROM totals GROUP BY ALL),
places AS (
    SELECT *, success_percentile * (launch_count - 1) AS place,
           averages[place // 100 + 1] AS low, averages[(place + 99) // 100 + 1] AS high
    FROM (SELECT *, unnest([50, 75, 80, 90, 95, 99]) AS success_percentile FROM sorted))
SELECT category_name, success_percentile, launch_count,
       low + (high - low) * (place % 100) / 100 AS threshold,
       count(*) AS success_count, sum(total_quantity) AS success_quantity
FROM places JOIN totals USING (category_name) WHERE average_sales >= high GROUP BY ALL"""

_AS_OF_MONTH_ENDS = f"""
    SELECT * FROM (SELECT DISTINCT last_day({DELIVERY_TIME}) AS scope FROM item_movement)
    JOIN item_movement ON {DELIVERY_TIME}::DATE <= scope"""
MONTH_END_LABELS = f"""
WITH {build_sales_ctes(_AS_OF_MONTH_ENDS)},
items AS (
    SELECT scope AS as_of_date, item_description, sum(weeks_count)::BIGINT AS weeks_count,
           max(sales_success) AS sales_success
    FROM launch_labels GROUP BY ALL)
SELECT * FROM items LEFT JOIN (
    SELECT item_description, sales_success AS final_success FROM items
    WHERE as_of_date = (SELECT max(scope) FROM dated)) USING (item_description)"""

_BY_STORE = (
    "SELECT org_unit_number AS scope, * FROM item_movement WHERE scope IS NOT NULL"
)
STORE_LABELS = f"""
WITH chain AS ({ITEM_SUCCESS_LABELS}), {build_sales_ctes(_BY_STORE)}
SELECT scope AS org_unit_number, store.* EXCLUDE (scope, total_quantity),
       chain.sales_success AS chain_success
FROM launch_labels AS store LEFT JOIN chain USING ({LAUNCH_KEYS})"""

TOP_LAUNCHES = f"""
WITH {SALES_CTES}
SELECT category_name,
       (row_number() OVER (PARTITION BY category_name
            ORDER BY average_sales DESC, item_description, family_name, class_name))::INT
           AS sales_rank,
       item_description, family_name, class_name, average_sales, sales_success,
       total_quantity / nullif(sum(total_quantity) OVER (PARTITION BY category_name), 0)
           AS quantity_share
FROM launch_labels QUALIFY sales_rank <= 10"""

HIERARCHY_ROLLUP = f"""
WITH {SALES_CTES},
rolled AS (
    SELECT (3 - bit_count(grouping(family_name, category_name, class_name)))::INT AS depth,
           family_name, category_name, class_name,
           count(DISTINCT item_description) AS item_count,
           count(DISTINCT item_description) FILTER (sales_success = 1) AS success_count,
           success_count / item_count AS success_rate, sum(total_quantity) AS total_quantity
    FROM launch_labels GROUP BY ROLLUP (family_name, category_name, class_name))
SELECT * REPLACE (coalesce(family_name, '(all)') AS family_name,
                  coalesce(category_name, '(all)') AS category_name,
                  coalesce(class_name, '(all)') AS class_name)
FROM rolled WHERE item_count > 0"""

LAUNCH_SURVIVAL = f"""
WITH {SALES_CTES},
ages AS (
    SELECT *, unnest(range(((SELECT max(last_date) FROM lifespans) - first_date) // 7 + 1))::INT
                  AS age_weeks
    FROM lifespans WHERE cohort <> 'established')
SELECT date_trunc('month', first_date)::DATE AS launch_month, age_weeks, count(*) AS observed_count,
       count(*) FILTER (first_date + 7 * age_weeks <= last_date) AS surviving_count,
       surviving_count / observed_count AS survival_rate
FROM ages GROUP BY launch_month, age_weeks"""

LAUNCH_CURVES = f"""
WITH {FEATURE_CTES}
SELECT category_name, sales_success, week_no, count(*) AS item_count,
       avg(quantity_sold) AS mean_quantity, median(quantity_sold) AS median_quantity,
       avg(cumulative_quantity) AS mean_cumulative_quantity,
       avg(coalesce(adjustment_amount, 0)) AS mean_adjustment
FROM master JOIN launch_labels USING ({LAUNCH_KEYS}) GROUP BY ALL"""

CALENDAR_WEEK_SERIES = f"""
WITH {FEATURE_CTES},
sold AS (SELECT item_description, week_date, sum(quantity_sold) AS units FROM weekly GROUP BY ALL),
steps AS (
    SELECT item_description, min(week_date) AS earliest,
           unnest(range((max(week_date) - min(week_date)) // 7 + 1))::INT AS step
    FROM sold GROUP BY item_description),
calendar AS (
    SELECT item_description, earliest + 7 * step AS week_date, step + 1 AS calendar_week
    FROM steps WHERE week_date <> '2020-04-27')
SELECT calendar.*, units IS NOT NULL AS has_sales, coalesce(units, 0) AS quantity_sold,
       coalesce(adjustment_amount, 0) AS adjustment_amount,
       avg(coalesce(units, 0)) OVER (PARTITION BY item_description ORDER BY week_date
                                     ROWS 3 PRECEDING) AS moving_quantity
FROM calendar LEFT JOIN sold USING (item_description, week_date)
              LEFT JOIN waste USING (item_description, week_date)"""

CATEGORY_WASTE_RATIO = f"""
WITH {FEATURE_CTES},
items AS (
    SELECT category_name, week_date, item_description, sum(quantity_sold) AS units,
           coalesce(max(adjustment_amount), 0) AS wasted
    FROM master GROUP BY ALL)
SELECT category_name, week_date, count(*) AS item_count, sum(units) AS quantity_sold,
       sum(wasted) AS adjustment_amount,
       CASE WHEN sum(units) > 0 THEN sum(wasted) / sum(units) END AS waste_ratio
FROM items GROUP BY ALL"""

PROMOTION_LIFT = f"""
WITH {SALES_CTES},
lifts AS (
    SELECT {LAUNCH_KEYS}, avg(quantity_sold) FILTER (on_promotion <= 0) AS plain,
           CASE WHEN plain > 0 THEN avg(quantity_sold) FILTER (on_promotion > 0) / plain END AS lift
    FROM weekly GROUP BY {LAUNCH_KEYS})
SELECT category_name, count(*) AS launch_count, count(lift) AS comparable_count,
       avg(lift) AS mean_lift, median(lift) AS median_lift
FROM lifts GROUP BY ALL"""
