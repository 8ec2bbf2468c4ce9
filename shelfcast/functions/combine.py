"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    (condition, value), *rest = cases
    case_expr = reduce(lambda acc, case: acc.when(*case), rest, when(condition, value))
    return case_expr.otherwise(otherwise)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that downstream filters reuse its value.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same
    text once per reference. Spark cannot inline a generator's output.
    """
    return explode(array(expr))


def constant(value: object, data_type: str) -> Column:
    """Encode a nested Python value as one literal, so the query plan does not grow with its size."""
    return from_json(lit(json.dumps(value)), data_type)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
