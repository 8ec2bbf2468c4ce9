"""Expressions for splitting CSV lines into fields and parsing them as typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN", "NULL")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Spark's ``from_csv`` needs the field count up front, but the count varies between files.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(fields, unquote)
    )


def replace_null_markers(fields: Column) -> Column:
    """Replace fields that match `NULL_MARKERS` with null."""
    return transform(fields, lambda field: when(~field.isin(*NULL_MARKERS), field))


def parse_field(text: Column, data_type: str, is_flag: bool = False) -> Column:
    """Parse a field as a Spark type, or return null if it is invalid.

    Flags also accept case-insensitive true and false. This is stricter than a cast, which would
    accept padding, ``Infinity`` and ``1d``.
    """
    if data_type == "string":
        return text
    value = when(
        text.rlike(_DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN),
        text.try_cast(data_type),
    )
    if is_flag:
        value = value.when(lower(text) == "true", 1).when(lower(text) == "false", 0)
    return value
