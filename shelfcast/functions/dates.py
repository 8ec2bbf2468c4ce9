"""Day-first timestamp parsing and date arithmetic, independent of the session time zone."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}|\d\d?-\d\d?-{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_TIMESTAMP_PATTERN = rf"\A *(?:{_DATE_PATTERN})(?: {_TIME_PATTERN})? *\z"
_COMMON_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/[12]\d\d\d (?:[01]\d|2[0-3]):[0-5]\d\z"


class TimeFormat(NamedTuple):
    """A fallback timestamp format: a Java regex and the replacement that normalizes it."""

    pattern: str
    replacement: str


ISO_WITH_T = TimeFormat(r"\A *(\d{4}-\d\d-\d\d)T(?=\d)", "$1 ")
TWO_DIGIT_YEAR = TimeFormat(r"\A *(\d\d?/\d\d?)/(\d\d)(?!\d)", "$1/20$2")
FALLBACK_FORMATS = (ISO_WITH_T, TWO_DIGIT_YEAR)


def normalize_time_format(column: str, formats: Sequence[TimeFormat]) -> Column:
    """Rewrite timestamp strings that match any of ``formats`` into a parseable format."""
    text = col(column)
    for pattern, replacement in formats:
        text = regexp_replace(text, pattern, replacement)
    return text


def _split_date_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    middle = substring_index(substring_index(text, separator, 2), separator, -1)
    return (
        substring_index(text, separator, 1),
        middle,
        substring_index(text, separator, -1),
    )


def _try_date(year: Column, month: Column, day: Column) -> Column:
    return concat_ws("-", year, month, day).try_cast("date")


def parse_dayfirst_date(text: Column) -> Column:
    """Parse the date from a store's timestamp string, or return null if it is unparseable.

    Accepts ``d/m/yyyy``, ``d-m-yyyy`` and ``yyyy-mm-dd``, each with an optional ``h:mm`` or
    ``h:mm:ss``. A slash-separated date that is invalid day-first falls back to month-first.

    This runs on every raw row. A regex match plus a cast is cheaper than trying each format in
    turn, and the usual point-of-sale format ``dd/mm/yyyy hh:mm`` has a fixed-width fast path.
    """
    fixed_width_date = _try_date(
        text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    date_text = substring_index(trim(text), " ", 1)
    first, second, year = _split_date_parts(date_text, "/")
    slash_date = coalesce(
        _try_date(year, second, first), _try_date(year, first, second)
    )
    dash_date = coalesce(
        date_text.try_cast("date"), _try_date(*_split_date_parts(date_text, "-")[::-1])
    )
    return coalesce(
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), fixed_width_date),
        when(
            text.rlike(_TIMESTAMP_PATTERN),
            when(text.contains("/"), slash_date).otherwise(dash_date),
        ),
    )


def parse_dayfirst(text: Column, date: Column | None = None) -> Column:
    """Parse a string as a UTC timestamp. Pass ``date`` to reuse an already parsed date."""
    time_text = when(
        text.contains(":"), substring_index(trim(text), " ", -1)
    ).otherwise("0:00")
    with_seconds = when(length(time_text) > 5, time_text).otherwise(
        concat(time_text, lit(":00"))
    )
    hour, minute, second = (
        part.try_cast("int") for part in _split_date_parts(with_seconds, ":")
    )
    seconds = (hour.cast("long") * 60 + minute) * 60 + second
    return build_utc_timestamp(
        parse_dayfirst_date(text) if date is None else date, seconds
    )


def build_utc_timestamp(date: Column, seconds: Column | int = 0) -> Column:
    """Return the timestamp ``seconds`` after midnight UTC on ``date``."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY + seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def maturity_date(first_sale_date: Column, months: int) -> Column:
    """Add calendar months to the first sale date, clamping to the end of the resulting month."""
    return add_months(first_sale_date, months)
