"""DuckDB reference queries for `shelfcast.plans.audits`."""

from shelfcast.plans.features_sql import (
    DELIVERY_TIME,
    FEATURE_CTES,
    SALES_CTES,
    SELLING_WEEK_WINDOW,
)

DELIVERY_QUALITY = f"""
WITH {SALES_CTES},
different AS (
    SELECT {DELIVERY_TIME}::DATE AS delivery_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM item_movement) GROUP BY ALL)
SELECT delivery_date, count(*) AS row_count,
       count(*) FILTER (sale_date IS NULL) AS bad_time,
       count(*) FILTER (item_description IS NULL) AS no_item,
       count(*) FILTER (family_name || category_name || class_name IS NULL) AS no_hierarchy,
       count(*) FILTER (quantity_sold IS NULL) AS no_quantity,
       count(*) FILTER (quantity_sold < 0) AS negative_quantity,
       count(*) FILTER (delivery_date - sale_date > 1) AS late_rows,
       count(*) FILTER (day_of_week <> isodow(sale_date) - 1 OR sale_month <> month(sale_date)
                        OR sale_year <> year(sale_date)) AS wrong_calendar,
       count(*) - max(distinct_rows) AS repeated_rows
FROM dated JOIN different ON delivery_date = {DELIVERY_TIME}::DATE GROUP BY delivery_date"""

COHORT_FUNNEL = f"""
WITH {SALES_CTES},
stages AS (
    SELECT unnest(range(1, 9))::INT AS stage_no,
           unnest(['all', 'dated', 'named', 'launched', 'matured', 'after_launch_week',
                   'outside_excluded_week', 'classified']) AS stage),
reached AS (
    SELECT item_description, quantity_sold,
           CASE WHEN sale_date IS NULL THEN 1 WHEN item_description IS NULL THEN 2
                WHEN cohort = 'established' THEN 3 WHEN cohort = 'too_short' THEN 4
                WHEN week_date <= first_date THEN 5 WHEN week_date = '2020-04-27' THEN 6
                WHEN family_name || category_name || class_name IS NULL THEN 7
                ELSE 8 END AS last_stage
    FROM dated LEFT JOIN lifespans USING (item_description))
SELECT stage_no, stage, count(last_stage) AS row_count,
       count(DISTINCT item_description) AS item_count,
       coalesce(sum(quantity_sold), 0) AS quantity_sold
FROM stages LEFT JOIN reached ON last_stage >= stage_no GROUP BY ALL"""

UNMATCHED_WASTE = f"""
WITH {FEATURE_CTES}
SELECT item_description, week_date, adjustment_amount,
       CASE WHEN cohort IS NULL THEN 'never_sold' WHEN cohort <> 'new' THEN cohort
            WHEN week_date <= first_date THEN 'launch_or_earlier'
            WHEN week_date = '2020-04-27' THEN 'excluded_week' ELSE 'no_sales' END AS reason
FROM waste ANTI JOIN weekly USING (item_description, week_date)
           LEFT JOIN lifespans USING (item_description)"""

HIERARCHY_CONFLICTS = f"""
WITH {SALES_CTES},
items AS (
    SELECT item_description, count(*) AS hierarchy_count,
           count(DISTINCT category_name) AS category_count,
           count(DISTINCT sales_success) = 2 AS labels_differ
    FROM launch_labels GROUP BY ALL HAVING count(*) >= 2),
ordered AS (
    SELECT *, lag(week_date) OVER ({SELLING_WEEK_WINDOW}) AS week_before,
           count(*) OVER (PARTITION BY item_description, week_date) AS in_week
    FROM weekly)
SELECT items.*, count(DISTINCT week_date) FILTER (in_week > 1) AS shared_weeks,
       count(*) FILTER (week_date < week_before) > 0 AS out_of_order
FROM items JOIN ordered USING (item_description) GROUP BY ALL"""

LATER_SPELLINGS = f"""
WITH {SALES_CTES}
SELECT item_description, first_date, cohort,
       first(item_description) OVER spellings AS original_description,
       first(first_date) OVER spellings AS original_first_date
FROM lifespans
WINDOW spellings AS (
    PARTITION BY trim(regexp_replace(lower(nfc_normalize(item_description)), ' +', ' ', 'g'), ' ')
    ORDER BY first_date, item_description)
QUALIFY first_date > original_first_date"""

LINKED_PRODUCTS = f"""
WITH RECURSIVE {SALES_CTES},
uses AS (SELECT DISTINCT item_description, item_number FROM sales),
reach(item_description, relative) AS (
    SELECT item_description, item_description FROM lifespans
    UNION
    SELECT reach.item_description, other.item_description
    FROM reach JOIN uses ON uses.item_description = reach.relative
               JOIN uses AS other USING (item_number))
SELECT item.item_description, min(kin.item_description) AS product_description,
       count(*) AS product_size, min(kin.first_date) AS product_first_date,
       item.cohort = 'new' AND min(kin.first_date) < item.first_date AS false_launch
FROM lifespans AS item JOIN reach USING (item_description)
     JOIN lifespans AS kin ON kin.item_description = reach.relative
GROUP BY item.item_description, item.cohort, item.first_date"""
