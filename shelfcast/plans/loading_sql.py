"""DuckDB SQL equivalents of the plans in `shelfcast.plans.loading`."""

from shelfcast.plans.features_sql import LAUNCH_KEYS, SALES_CTES
from shelfcast.sources.schemas import (
    ADJUSTMENTS,
    EXPORT_FIELDS,
    MOVEMENT,
    get_source_columns,
)


def export_lines_sql(source: str) -> str:
    """Return SQL that parses the data lines of a source's CSV exports.

    Each row has the file name, delivery time, typed columns and a ``good`` validity flag.
    """
    text_exprs = []
    cast_exprs = []
    validity_checks = ["len(fields) = len(header)"]
    for header, column, data_type, is_flag in EXPORT_FIELDS[source]:
        field_expr = f"fields[list_position(header, '{header}')]"
        text_expr = f"CASE WHEN {field_expr} NOT IN ('', 'NA', 'NaN', 'NULL') THEN {field_expr} END"
        if is_flag:
            text_expr = f"CASE lower({field_expr}) WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE {text_expr} END"
        text_exprs.append(f"{text_expr} AS {column}_text")
        type_patterns = {
            "string": "(?s).*",
            "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        }
        cast_exprs.append(
            f"CASE WHEN regexp_full_match({column}_text, '{type_patterns.get(data_type, '[+-]?[0-9]+')}')"
            f" THEN try_cast({column}_text AS {data_type}) END AS {column}"
        )
        validity_checks.append(f"({column}_text IS NULL OR {column} IS NOT NULL)")
    return f"""
WITH lines AS (
    SELECT file_name, delivered_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS parts
          FROM export_files WHERE source_name = '{source}')),
split AS (
    SELECT *, [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines WHERE line <> ''),
headed AS (
    SELECT *, first(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header FROM split)
SELECT file_name, delivered_at, {", ".join(cast_exprs)}, {" AND ".join(validity_checks)} AS good
FROM (SELECT *, {", ".join(text_exprs)} FROM headed WHERE line_no > 1)"""


MOVEMENT_RECORDS = f"""
SELECT * EXCLUDE (delivered_at, good) FROM ({export_lines_sql(MOVEMENT)}) WHERE good"""

ADJUSTMENT_RECORDS = f"""
SELECT * EXCLUDE (delivered_at, good) FROM ({export_lines_sql(ADJUSTMENTS)}) WHERE good"""

DATED_MOVEMENT = f"""
WITH {SALES_CTES}
SELECT movement_id, item_number, {LAUNCH_KEYS}, org_unit_number, quantity_sold, on_promotion,
       sold_time, sale_date, week_date
FROM dated WHERE sold_time IS NOT NULL"""

SALE_DATE_INDEX = f"""
WITH {SALES_CTES}
SELECT sale_date, count(*) AS row_count, min(place) AS first_position, max(place) AS last_position
FROM (SELECT sale_date, row_number() OVER (ORDER BY sale_date) AS place FROM sales)
GROUP BY sale_date"""

_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in get_source_columns(MOVEMENT)
)
LATEST_MOVEMENT = f"""
WITH versions AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(quantity_sold) THEN quantity_sold END AS quantity_sold,
                      CASE WHEN NOT isnan(weight_sold) THEN weight_sold END AS weight_sold)
    FROM item_movement
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_name, good) FROM ({export_lines_sql(MOVEMENT)}) WHERE good)
SELECT * FROM versions WHERE movement_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movement_id ORDER BY delivered_at DESC, {_TIEBREAK_ORDER}) = 1"""
