"""Helpers for building input tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import TABLE_COLUMNS, to_ddl
from shelfcast.sources.tables import create_small_dataframe


def get_data_dir(name: str) -> str:
    """Return the path of a generated dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_COLUMNS[table_name])))
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    return create_small_dataframe(spark, list(rows), to_ddl(TABLE_COLUMNS[table_name]))


def apply_column_function(
    spark: SparkSession,
    func: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"no int, value {data_type}", enumerate(values)).repartition(
        2
    )
    results = df.select("no", func(col("value")).alias("result")).toArrow()
    return results.sort_by("no")["result"].to_pylist()


def largest_task(rows: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*args: object, **kwargs: object) -> None:
    raise Stopped


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with the input tables in data_dir registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    def round_if_float(value: object) -> object:
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return tuple(
        (value is None, 0 if value is None else round_if_float(value)) for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding."""
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert_rows(actual, to_sorted_rows(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and float rounding."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
