"""Readers for the CSV files exported by stores.

Column order varies between files, but Spark's CSV reader maps columns by position. Files are
therefore read as text, and each line is parsed against its own file's header. Large files are
still split across tasks.

*Lines with headers* have the columns ``file_name``, ``header`` and ``line``. Header lines and empty
lines are retained with a null ``line``, so files without records still appear in the output.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    array_repeat,
    col,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    replace,
    rtrim,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.combine import with_pushdown_barrier, first_match
from shelfcast.functions.csv_fields import (
    replace_null_markers,
    parse_field,
    split_csv_line,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.schemas import EXPORT_FIELDS, get_source_columns

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINES_PER_CHUNK = 10_000


def _parse_header(line: Column) -> Column:
    return split_csv_line(ltrim(line, lit(BYTE_ORDER_MARK)))


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text lines from a file, directory or glob, along with their source file metadata."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return reader.text(path).select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        col("value").alias("line"),
    )


def attach_headers(lines_df: DataFrame) -> DataFrame:
    """Add each file's header to the `read_lines` output without persisting or shuffling the lines."""
    headers_df = (
        lines_df.filter(col("file_block_start") == 0)
        .withColumn("id", monotonically_increasing_id())
        .groupBy("file_path", "file_size")
        .agg(min_by("line", "id").alias("first_line"))
        .withColumn("header", _parse_header(col("first_line")))
    )
    joined_df = join_lookup(
        lines_df.drop("file_size"), headers_df, ["file_path"], "file_size"
    )
    joined_df = joined_df.drop("file_size", "file_block_start")
    # Line numbers are unavailable, so treat one matching line as the header and the rest as records.
    matches_header = col("line") == col("first_line")
    header_duplicates = array_repeat("line", col("count").cast("int") - 1)
    header_lines_df = (
        joined_df.filter(matches_header)
        .groupBy(joined_df.columns)
        .count()
        .withColumn("line", explode(array_prepend(header_duplicates, "")))
        .drop("count")
    )
    result_df = (
        joined_df.filter(~matches_header)
        .unionByName(header_lines_df)
        .drop("file_path", "first_line")
    )
    return result_df.withColumn("line", nullif("line", lit("")))


def explode_archived_files(archive_df: DataFrame) -> DataFrame:
    """Explode whole files in ``csv_text`` into lines with headers, repartitioned in chunks."""
    lines = split("csv_text", "\r?\n")
    first_line = rtrim(substring_index("csv_text", "\n", 1), lit("\r"))
    return (
        archive_df.withColumn("header", _parse_header(first_line))
        .select("*", posexplode(lines).alias("line_no", "line"))
        .repartition("file_name", floor(col("line_no") / LINES_PER_CHUNK))
        .withColumn("line", when(col("line_no") > 0, nullif("line", lit(""))))
        .drop("csv_text", "line_no")
    )


def parse_lines(lines_df: DataFrame, source: str) -> DataFrame:
    """Parse lines with headers into the source's typed columns.

    Unknown columns are ignored and missing columns are null. Invalid lines have a ``reason`` and
    retain their raw text in ``line``. Both are null for valid records. Header lines and empty lines
    have a ``reason`` and a null ``line``.
    """
    fields, header = col("fields"), col("header")
    typed_cols = []
    error_checks = [
        (isnull("line"), "no record"),
        (fields.isNull() | header.isNull(), "broken quotes"),
        (size(fields) < size(header), "too few fields"),
        (size(fields) > size(header), "too many fields"),
    ]
    raw_cols = {}
    for field in EXPORT_FIELDS[source]:
        raw_col_name = f"{field.column}_text"
        raw_cols[raw_col_name] = get(
            fields, array_position(header, field.header).cast("int") - 1
        )
        typed_cols.append(
            parse_field(col(raw_col_name), field.type, field.is_flag).alias(
                field.column
            )
        )
        if field.type != "string":
            parse_failed = isnotnull(raw_col_name) & isnull(field.column)
            error_checks.append((parse_failed, f"bad number in {field.header}"))
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("header", "line")
    ]
    return (
        lines_df.withColumn(
            "fields",
            with_pushdown_barrier(replace_null_markers(split_csv_line(col("line")))),
        )
        .withColumns(raw_cols)
        .select("*", *typed_cols)
        .select(
            *passthrough_cols,
            *get_source_columns(source),
            "line",
            first_match(error_checks).alias("reason"),
        )
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records from the `parse_lines` output."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, raw text and reason for each invalid line in the `parse_lines` output."""
    return parsed_df.filter(col("line").isNotNull()).select(
        "file_name", "line", "reason"
    )
