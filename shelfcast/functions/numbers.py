"""Numeric expressions with the null and NaN handling shared by all reports."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that sums ignore it."""
    return nanvl(number, lit(None).cast("double"))


def nan_to_null_all_columns(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def cut_toward_zero(number: Column) -> Column:
    """Truncate a double toward zero. Unlike a cast to an integer type, this cannot overflow."""
    return nanvl(number - number % 1, number)


def integer_part_below(number: Column, bound: float) -> Column:
    """Evaluate ``cut_toward_zero(number) < bound`` with a single comparison."""
    ceil_bound = float(math.ceil(bound))
    return number < ceil_bound if ceil_bound > 0 else number - ceil_bound <= -1


def integer_part_above(number: Column, bound: float) -> Column:
    """Evaluate ``cut_toward_zero(number) > bound`` with a single comparison."""
    floor_bound = float(math.floor(bound))
    return number > floor_bound if floor_bound < 0 else number - floor_bound >= 1


def integer_part_between(number: Column, low: float, high: float) -> Column:
    """Check whether a number, truncated toward zero, is within the inclusive bounds."""
    return ~(integer_part_below(number, low) | integer_part_above(number, high))
