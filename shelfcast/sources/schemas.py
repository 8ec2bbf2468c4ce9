"""Declared schemas of the input tables, and the layout of the stores' CSV exports."""

from typing import NamedTuple

from shelfcast.columns import ITEM, LABEL, LAUNCH_ID, week_columns

MOVEMENT = "item_movement"
ADJUSTMENTS = "adjustment_details"
EXPORT_FILES = "export_files"
LAUNCH_HISTORY = "launch_history"
REQUESTS = "score_requests"
MODEL_LEAVES = "model_leaves"


class ExportField(NamedTuple):
    """Maps a CSV export header to its target column and data type."""

    header: str
    column: str
    type: str
    is_flag: bool = False


# Field mappings for the stores' sales and stock adjustment exports.
EXPORT_FIELDS = {
    MOVEMENT: (
        ExportField("ID", "movement_id", "bigint"),
        ExportField("Timestamp", "sold_at", "string"),
        ExportField("ItemNumber", "item_number", "bigint"),
        ExportField("ItemDescription", "item_description", "string"),
        ExportField("FamilyName", "family_name", "string"),
        ExportField("CategoryName", "category_name", "string"),
        ExportField("ClassName", "class_name", "string"),
        ExportField("OrgUnitNumber", "org_unit_number", "bigint"),
        ExportField("QuantitySold", "quantity_sold", "double"),
        ExportField("WeightSold", "weight_sold", "double"),
        ExportField("OnPromotion", "on_promotion", "int", is_flag=True),
        ExportField("dayofweek", "day_of_week", "int"),
        ExportField("month", "sale_month", "int"),
        ExportField("year", "sale_year", "int"),
        ExportField("hrs", "hrs", "int"),
    ),
    ADJUSTMENTS: (
        ExportField("ItemDescription", "item_description", "string"),
        ExportField("TimeStamp", "adjusted_at", "string"),
        ExportField("AdjustmentAmount", "adjustment_amount", "double"),
    ),
}

# Each source's raw timestamp column, and the amount column used to reconcile loads with the sender.
TIME_COLUMNS = {MOVEMENT: "sold_at", ADJUSTMENTS: "adjusted_at"}
AMOUNT_COLUMNS = {MOVEMENT: "quantity_sold", ADJUSTMENTS: "adjustment_amount"}


def get_source_columns(source: str) -> dict[str, str]:
    """Return the column names and types that a store exports for a source."""
    return {field.column: field.type for field in EXPORT_FIELDS[source]}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TABLE_COLUMNS = {
    MOVEMENT: {**get_source_columns(MOVEMENT), "delivered_at": "timestamp"},
    ADJUSTMENTS: {**get_source_columns(ADJUSTMENTS), "delivered_at": "timestamp"},
    EXPORT_FILES: {
        "file_name": "string",
        "source_name": "string",
        "delivered_at": "timestamp",
        "csv_text": "string",
    },
    LAUNCH_HISTORY: {
        LAUNCH_ID: "bigint",
        ITEM: "string",
        **dict.fromkeys(week_columns(4), "double"),
        LABEL: "int",
    },
    REQUESTS: {
        "request_id": "bigint",
        "received_at": "timestamp",
        "channel": "string",
        "payload": "string",
    },
    MODEL_LEAVES: {
        "leaf_id": "bigint",
        "model_name": "string",
        "tree_no": "int",
        "conditions": "array<struct<input_no:int,above:boolean,threshold:double>>",
        "success_share": "double",
    },
}
