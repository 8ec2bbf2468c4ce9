"""DuckDB SQL equivalents of the plans in `shelfcast.plans.profiles`."""

UNPIVOT_CTE = """
cells AS (
    UNPIVOT (SELECT * EXCLUDE (item_description) REPLACE (sales_success::DOUBLE AS sales_success),
                    sales_success AS label FROM launch_history)
    ON COLUMNS(* EXCLUDE (launch_id, label)) INTO NAME column_name VALUE x),
input_cells AS (
    SELECT * FROM cells WHERE column_name LIKE 'quantity%' OR column_name LIKE 'adjustment%')"""

FEATURE_PROFILE = f"""
WITH {UNPIVOT_CTE}
SELECT column_name, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY ALL"""

OBSERVED_RANGES = f"""
WITH {UNPIVOT_CTE}
SELECT column_name, min(x) AS min_value, max(x) AS max_value FROM cells GROUP BY ALL"""

RANGE_COVERAGE = f"""
WITH {UNPIVOT_CTE},
checked AS (
    SELECT *, if(column_name LIKE 'quantity%', 300, 200)::DOUBLE AS min_allowed,
           if(column_name LIKE 'quantity%', 6000, 500)::DOUBLE AS max_allowed,
           trunc(x) NOT BETWEEN min_allowed AND max_allowed AS outside
    FROM input_cells),
counted AS (SELECT *, count_if(outside) OVER (PARTITION BY launch_id) AS reasons FROM checked)
SELECT column_name, min_allowed, max_allowed, min(x) AS min_seen, max(x) AS max_seen,
       count(*) FILTER (trunc(x) < min_allowed) AS below_count,
       count(*) FILTER (trunc(x) > max_allowed) AS above_count,
       count(*) FILTER (outside AND label = 1) AS refused_successes,
       count(*) FILTER (outside AND reasons = 1) AS only_reason_count
FROM counted GROUP BY ALL"""

FEATURE_SIGNALS = f"""
WITH {UNPIVOT_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name ORDER BY x)
              + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS mid_rank
    FROM cells WHERE column_name <> 'sales_success')
SELECT column_name, avg(x) FILTER (label = 1) AS mean_success,
       avg(x) FILTER (label = 0) AS mean_failure,
       CASE WHEN NOT isnan(corr(x, label)) THEN corr(x, label) END AS correlation,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS ranking_auc
FROM ranked GROUP BY ALL"""

BEST_CUTS = f"""
WITH {UNPIVOT_CTE},
sides AS (
    SELECT DISTINCT column_name, x AS cut_value,
           count(*) OVER below AS below_count, (sum(label) OVER below)::BIGINT AS below_successes,
           count(*) OVER whole - below_count AS above_count,
           (sum(label) OVER whole)::BIGINT - below_successes AS above_successes
    FROM input_cells
    WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY x)),
weighed AS (
    SELECT *, below_count + 7.3::DOUBLE * below_successes AS low,
           above_count + 7.3::DOUBLE * above_successes AS high,
           8.3 * below_successes / low AS p, 8.3 * above_successes / high AS q,
           (low * 2 * p * (1 - p) + high * 2 * q * (1 - q)) / (low + high) AS impurity
    FROM sides WHERE above_count > 0
    QUALIFY impurity <= min(impurity) OVER (PARTITION BY column_name) + 1e-12)
SELECT column_name, cut_value, impurity, below_count, below_successes, above_count, above_successes
FROM weighed QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY cut_value) = 1"""
