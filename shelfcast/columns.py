"""Column names shared by tables, models and scoring requests."""

import re
from collections.abc import Sequence

ITEM = "item_description"
CATEGORY = "category_name"
HIERARCHY = ("family_name", CATEGORY, "class_name")
STORE = "org_unit_number"
WEEK = "week_date"
LABEL = "sales_success"
LAUNCH_ID = "launch_id"
LABEL_HEADER = "SalesSuccess"

# A launch is an item within one product hierarchy. Labels are assigned at this grain.
LAUNCH_KEY = (ITEM, *HIERARCHY)

MEASURES = ("quantity_sold", "on_promotion", "adjustment_amount")
MODEL_MEASURES = ("quantity_sold", "adjustment_amount")


def week_column(measure: str, week_no: int) -> str:
    """Return the feature column name for a measure in an item's ``week_no``-th selling week."""
    return f"{measure}_week{week_no}"


def week_columns(weeks: int, measures: Sequence[str] = MEASURES) -> tuple[str, ...]:
    """Return the feature column names for the first ``weeks`` selling weeks, grouped by measure."""
    return tuple(
        week_column(measure, week_no)
        for measure in measures
        for week_no in range(1, weeks + 1)
    )


def input_columns(weeks: int) -> tuple[str, ...]:
    """Return the model input columns. Promotions are reported but are not a model input."""
    return week_columns(weeks, MODEL_MEASURES)


MODEL_INPUTS = input_columns(4)


def is_week_column(name: str) -> bool:
    """Return whether a name matches the `week_column` naming pattern."""
    return re.fullmatch(r"[a-z_]+_week\d+", name) is not None


def required_week_count(columns: Sequence[str]) -> int:
    """Return the number of selling weeks needed to populate these feature columns."""
    return max(int(name.rpartition("_week")[2]) for name in columns)


def request_name(name: str) -> str:
    """Convert a feature or label column name to request format, e.g. ``QuantitySold_Week1``.

    Other names are returned unchanged.
    """
    if not is_week_column(name):
        return LABEL_HEADER if name == LABEL else name
    measure, week = name.rsplit("_", 1)
    return f"{measure.title().replace('_', '')}_{week.title()}"


def column_name(header: str) -> str:
    """Convert a request field name to its column name. Inverse of `request_name`."""
    name = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header).lower()
    return name if request_name(name) == header else header
