"""Tests for the date, numeric and text column functions."""

import math
import random
import re
from datetime import date, datetime

from pyspark.sql.functions import array

from shelfcast.functions import dates, numbers
from shelfcast.functions.text import fold_spelling
from tests.support import apply_column_function, parse_utc

TIMESTAMP_CASES = {
    "03/02/2020 10:15": datetime(2020, 2, 3, 10, 15),
    "3/2/2020 9:05:07": datetime(2020, 2, 3, 9, 5, 7),
    "02/13/2020 23:59": datetime(2020, 2, 13, 23, 59),
    "  29-2-2020  ": datetime(2020, 2, 29),
    "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
    "02-13-2020": None,
    "29/02/2019 10:00": None,
    "01/01/2020 24:00": None,
    "01/01/2020 10:60": None,
    "01/01/2020  10:00": None,
    "01/01/2020\n": None,
    "01/01/20": None,
    "01/01/0000": None,
    "01/01-2020": None,
    "2020-3-8": None,
    "2020-03-08T10:00": None,
    "43891.5": None,
    "": None,
    None: None,
}


def parse_slowly(text):
    pattern = r"(\d\d?([/-])\d\d?\2\d{4}|\d{4}-\d\d-\d\d)( \d\d?:\d\d(:[0-5]\d)?)?"
    if not re.fullmatch(pattern, text.strip(" ")):
        return None
    for date_format in ("%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y-%m-%d"):
        for time_format in ("", " %H:%M", " %H:%M:%S"):
            try:
                return datetime.strptime(text.strip(" "), date_format + time_format)
            except ValueError:
                pass
    return None


def parse_timestamps(spark, texts):
    timestamps = apply_column_function(spark, dates.parse_dayfirst, texts, "string")
    return [ts and ts.replace(tzinfo=None) for ts in timestamps]


def test_timestamps_are_parsed_day_first_as_utc(spark):
    assert parse_timestamps(spark, TIMESTAMP_CASES) == list(TIMESTAMP_CASES.values())


def test_timestamp_parsing_matches_strptime_on_fuzzed_input(spark):
    rng = random.Random(1)
    texts = []
    # Generate synthetic, deliberately corrupted timestamps by replacing or deleting one character.
    for text in rng.choices(
        [text for text, ts in TIMESTAMP_CASES.items() if ts], k=5000
    ):
        pos = rng.randrange(len(text))
        texts.append(text[:pos] + rng.choice([*"0123456789/-: ", ""]) + text[pos + 1 :])
    assert parse_timestamps(spark, texts) == list(map(parse_slowly, texts))


def test_weeks_start_on_monday(spark):
    days = [date(2020, 1, 5), date(2020, 1, 6), date(2020, 1, 12)]
    mondays = [date(2019, 12, 30), date(2020, 1, 6), date(2020, 1, 6)]
    assert apply_column_function(spark, dates.week_start, days, "date") == mondays


def test_timestamps_are_converted_to_dates_in_utc(spark):
    timestamps = [
        parse_utc("2020-03-01 00:00"),
        parse_utc("2020-02-29 23:59:59"),
        parse_utc("1969-12-31 23:00"),
    ]
    assert apply_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_truncation_handles_negative_large_and_infinite_values(spark):
    values = [6000.9, -0.5, -7.9, 1e24, math.inf]
    assert apply_column_function(spark, numbers.cut_toward_zero, values, "double") == [
        6000,
        0,
        -7,
        *values[3:],
    ]


def test_bounds_apply_to_integer_part(spark):
    values = [step / 4 for step in range(-20, 21)] + [1e24, -1e24]
    bounds = [(1, 3), (0, 0), (-3, -1), (-2.5, 2.5), (0.5, 0.75), (-1e24, 1e24)]

    def check_bounds(column):
        return array(
            *[numbers.integer_part_between(column, low, high) for low, high in bounds]
        )

    expected = [
        [low <= math.trunc(value) <= high for low, high in bounds] for value in values
    ]
    assert apply_column_function(spark, check_bounds, values, "double") == expected


def test_fold_spelling_normalizes_unicode_case_and_spaces_but_keeps_accents(spark):
    texts = [
        "  CRÈME   Loaf ",
        "cre\N{COMBINING GRAVE ACCENT}me loaf",
        "CREME\tLOAF",
        None,
    ]
    expected = ["crème loaf", "crème loaf", "creme\tloaf", None]
    assert apply_column_function(spark, fold_spelling, texts, "string") == expected
