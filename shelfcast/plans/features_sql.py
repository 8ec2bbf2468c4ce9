"""Row-level DuckDB SQL equivalents of the plans in `shelfcast.plans.features`."""

from shelfcast.columns import MEASURES, week_columns

LAUNCH_KEYS = "item_description, family_name, category_name, class_name"
SELLING_WEEK_WINDOW = "PARTITION BY item_description ORDER BY family_name, category_name, class_name, week_date"
DELIVERY_TIME = "make_timestamp(epoch_us(delivered_at))"


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, trying day-first formats first."""
    pattern = r"(\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d{4}-\d\d-\d\d)( \d\d?:\d\d(:[0-5]\d)?)?"
    formats = [
        date_format + time_format
        for date_format in ("%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y-%m-%d")
        for time_format in (" %H:%M", " %H:%M:%S", "")
    ]
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '{pattern}')
        THEN try_strptime(trim({column}, ' '), {formats}) END"""


def build_sales_ctes(
    source_query: str = "SELECT 0 AS scope, * FROM item_movement",
    months: int = 1,
    excluded: str = "'2020-04-27'",
    percentile: int = 90,
) -> str:
    """Build the CTEs that derive launch labels from raw sales, separately for each ``scope``."""
    return f"""
dated AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(quantity_sold) THEN quantity_sold END AS quantity_sold),
           {parse_timestamp_sql("sold_at")} AS sold_time,
           sold_time::DATE AS sale_date,
           date_trunc('week', sale_date)::DATE AS week_date
    FROM ({source_query})),
sales AS (SELECT * FROM dated WHERE item_description IS NOT NULL AND sale_date IS NOT NULL),
spans AS (
    SELECT scope, item_description, min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM sales GROUP BY ALL),
lifespans AS (
    SELECT *, min(first_date) OVER (PARTITION BY scope) AS history_start,
           (first_date + INTERVAL {months} MONTH)::DATE AS maturity_date,
           CASE WHEN first_date = history_start THEN 'established'
                WHEN last_date > maturity_date THEN 'new' ELSE 'too_short' END AS cohort
    FROM spans),
new_sales AS (
    SELECT * FROM sales JOIN lifespans USING (scope, item_description)
    WHERE cohort = 'new' AND week_date > first_date AND week_date NOT IN ({excluded})),
weekly AS (
    SELECT scope, {LAUNCH_KEYS}, week_date,
           coalesce(sum(quantity_sold), 0) AS quantity_sold,
           coalesce(sum(on_promotion), 0)::BIGINT AS on_promotion
    FROM new_sales
    WHERE family_name IS NOT NULL AND category_name IS NOT NULL AND class_name IS NOT NULL
    GROUP BY ALL),
totals AS (
    SELECT scope, {LAUNCH_KEYS}, sum(quantity_sold) AS total_quantity, count(*) AS weeks_count,
           sum(quantity_sold) / count(*) AS average_sales
    FROM weekly GROUP BY ALL),
categories AS (
    SELECT scope, category_name, quantile_cont(average_sales, {percentile / 100}) AS threshold,
           list_sort(list(average_sales))[({percentile} * (count(*) - 1) + 99) // 100 + 1] AS bar
    FROM totals GROUP BY ALL),
launch_labels AS (
    SELECT totals.*, threshold, (average_sales >= bar)::INT AS sales_success
    FROM totals JOIN categories USING (scope, category_name))"""


WASTE_CTES = f"""
waste_rows AS (
    SELECT item_description, delivered_at,
           date_trunc('week', {parse_timestamp_sql("adjusted_at")})::DATE AS week_date,
           CASE WHEN NOT isnan(adjustment_amount) THEN adjustment_amount ELSE 0 END AS amount
    FROM adjustment_details
    WHERE item_description IS NOT NULL AND adjustment_amount IS DISTINCT FROM 0
      AND week_date IS NOT NULL),
waste AS (
    SELECT item_description, week_date, sum(amount) AS adjustment_amount,
           sum(sum(amount)) OVER (PARTITION BY item_description ORDER BY week_date)
               AS cumulative_adjustment
    FROM waste_rows GROUP BY item_description, week_date)"""


def build_feature_ctes(sales_ctes: str = build_sales_ctes(), weeks: int = 4) -> str:
    """Build the CTEs that derive the feature table from raw sales and waste."""
    pivot_columns = ", ".join(
        f"coalesce(max({measure}) FILTER (week_no = {week_no}), 0)::DOUBLE AS {measure}_week{week_no}"
        for measure in MEASURES
        for week_no in range(1, weeks + 1)
    )
    return f"""{sales_ctes}, {WASTE_CTES},
master AS (
    SELECT weekly.* EXCLUDE (scope), sum(quantity_sold) OVER selling AS cumulative_quantity,
           adjustment_amount, cumulative_adjustment, (row_number() OVER selling)::INT AS week_no
    FROM weekly LEFT JOIN waste USING (item_description, week_date)
    WINDOW selling AS ({SELLING_WEEK_WINDOW})),
features AS (
    SELECT item_description, {pivot_columns}, max(sales_success) AS sales_success
    FROM master JOIN launch_labels USING ({LAUNCH_KEYS}) GROUP BY item_description)"""


SALES_CTES = build_sales_ctes()
FEATURE_CTES = build_feature_ctes()

ITEM_LIFESPANS = f"WITH {SALES_CTES} SELECT * EXCLUDE (scope) FROM lifespans"

NEW_ITEM_MOVEMENT = f"""
WITH {SALES_CTES}
SELECT movement_id, item_number, {LAUNCH_KEYS}, org_unit_number, quantity_sold, on_promotion,
       sale_date, week_date, first_date, last_date
FROM new_sales"""

WEEKLY_SALES = f"""
WITH {SALES_CTES}
SELECT * EXCLUDE (scope), sum(quantity_sold) OVER ({SELLING_WEEK_WINDOW}) AS cumulative_quantity
FROM weekly"""

WEEKLY_WASTE = (
    f"WITH {WASTE_CTES} SELECT * FROM waste ORDER BY item_description, week_date"
)

WEEKLY_MASTER = (
    f"WITH {FEATURE_CTES} SELECT *, 'Week' || week_no AS sale_week FROM master"
)

FIRST_SELLING_WEEKS = f"""
WITH {FEATURE_CTES}
SELECT item_description, week_no, week_date, family_name, category_name, class_name,
       quantity_sold, on_promotion, adjustment_amount
FROM master WHERE week_no <= 4"""

ITEM_SUCCESS_LABELS = f"WITH {SALES_CTES} SELECT * EXCLUDE (scope) FROM launch_labels"

LAUNCH_FEATURES = f"WITH {FEATURE_CTES} SELECT * FROM features"

_EIGHT_WEEK_SALES_CTES = build_sales_ctes(
    months=2, excluded="'2019-12-23', '2020-04-27'", percentile=80
)
EIGHT_WEEK_FEATURES = (
    f"WITH {build_feature_ctes(_EIGHT_WEEK_SALES_CTES, weeks=8)} SELECT * FROM features"
)

_FEATURES_CHANGED_PREDICATE = " OR ".join(
    f"abs(later.{name} - earlier.{name}) > 0.000001" for name in week_columns(4)
)
FEATURE_CHANGES = f"""
WITH early_sales AS (SELECT * FROM item_movement WHERE {DELIVERY_TIME} < '2020-04-01'),
early_waste AS (SELECT * FROM adjustment_details WHERE {DELIVERY_TIME} < '2020-04-01'),
earlier AS (
    WITH item_movement AS (FROM early_sales), adjustment_details AS (FROM early_waste),
    {FEATURE_CTES} SELECT * FROM features),
later AS ({LAUNCH_FEATURES})
SELECT item_description,
       CASE WHEN earlier.sales_success IS NULL THEN 'insert'
            WHEN later.sales_success IS NULL THEN 'delete'
            WHEN later.sales_success <> earlier.sales_success OR {_FEATURES_CHANGED_PREDICATE} THEN 'update'
            ELSE 'unchanged' END AS change_type,
       earlier.sales_success AS old_success, later.* EXCLUDE (item_description)
FROM later FULL JOIN earlier USING (item_description)"""
