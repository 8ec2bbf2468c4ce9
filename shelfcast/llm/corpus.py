"""Corpus table schemas, plus column expressions and helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.combine import constant
from shelfcast.sources.tables import read_validated_parquet, table_path

TABLE_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
HOLDOUT_FOLDS = 5


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table. Embeddings keep their stored precision."""
    path = table_path(data_dir, name)
    if name == "embeddings":
        return spark.read.parquet(path).select(*TABLE_COLUMNS[name])
    return read_validated_parquet(spark, path, TABLE_COLUMNS[name])


def is_held_out() -> Column:
    """Return whether the row is in the 20% held out from training. False for a null ``doc_id``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS
    return fold.eqNullSafe(0)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(*content_cols: str) -> Column:
    """Build a document key from the id and a content hash.

    The key distinguishes documents with duplicate or null ids, and sorts by id with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64(*content_cols).alias("content"),
    )


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Deduplicate by key, returning ``key`` and ``row``.

    ``row`` is a struct of all input columns, which prevents column name collisions in joins.
    """
    return df.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(["key"])


def bisect_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the bounds that are <= ``value`` by binary search. Bounds must be ascending."""
    bounds_array = constant(list(bounds), "array<bigint>")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(constant(steps, "array<int>"), lit(0), advance)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor))
