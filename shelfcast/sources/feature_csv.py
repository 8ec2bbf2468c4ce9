"""Read and write the feature, train and test tables as CSV with a header."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, replace

from shelfcast.columns import ITEM, LABEL, LAUNCH_ID, column_name, is_week_column
from shelfcast.functions.combine import quoted

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is set to a different string.
_NULL_SENTINEL = "\N{SYMBOL FOR NULL} no value \N{SYMBOL FOR NULL}"
_KEY_TYPES = {LAUNCH_ID: "bigint", ITEM: "string", LABEL: "int"}
# Escape line breaks in strings so that each record is one line and files stay splittable.
_ESCAPE_CHAR = "\N{SYMBOL FOR ESCAPE}"
_ESCAPE_SEQUENCES = {
    _ESCAPE_CHAR: f"{_ESCAPE_CHAR}e",
    "\n": f"{_ESCAPE_CHAR}n",
    "\r": f"{_ESCAPE_CHAR}r",
}


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {
        name: F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    for old, new in replacements:
        string_cols = {
            name: replace(col, lit(old), lit(new)) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table, escaping strings so they round-trip through `read_feature_csv`."""
    _replace_in_string_columns(df, _ESCAPE_SEQUENCES.items()).write.mode(
        "overwrite"
    ).options(**_CSV_OPTIONS).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files that share a header into string columns named by that header.

    A record with too few or too many fields raises an error. Set ``multi_line`` for external
    files with line breaks inside quoted fields. Each such file is read by a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )
    return reader.csv(path, nullValue=_NULL_SENTINEL, mode="FAILFAST")


def read_feature_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV table with typed columns, mapping headers like ``SalesSuccess`` to column names.

    The ID, item, label and week columns have fixed types, so an item named ``007`` stays a
    string. Any other column is cast to double if all of its values are numeric.
    """
    raw_df = read_csv_text(spark, path, multi_line)
    raw_df = raw_df.toDF(*map(column_name, raw_df.columns))
    dtypes = {
        name: "double" if is_week_column(name) else _KEY_TYPES.get(name)
        for name in raw_df.columns
    }
    dtypes |= _infer_types(
        raw_df, [name for name, dtype in dtypes.items() if dtype is None]
    )
    return unescape_line_breaks(
        raw_df.select(
            [F.col(quoted(name)).cast(dtype) for name, dtype in dtypes.items()]
        )
    )


def unescape_line_breaks(df: DataFrame) -> DataFrame:
    """Restore the line breaks that `write_feature_csv` escaped."""
    return _replace_in_string_columns(
        df, [(escaped, char) for char, escaped in reversed(_ESCAPE_SEQUENCES.items())]
    )


def _infer_types(raw_df: DataFrame, names: list[str]) -> dict[str, str]:
    if not names:
        return {}
    cols = [F.col(quoted(name)) for name in names]
    numeric_flags = raw_df.select(
        [count(col) == count(col.try_cast("double")) for col in cols]
    ).first()
    return {
        name: "double" if is_numeric else "string"
        for name, is_numeric in zip(names, numeric_flags)
    }
