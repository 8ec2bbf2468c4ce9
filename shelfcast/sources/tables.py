"""Schema-validated Parquet reads, snapshot writes, and small DataFrames from Python values."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.schemas import TABLE_COLUMNS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_validated_parquet(
    spark: SparkSession, path: str, columns: dict[str, str]
) -> DataFrame:
    """Read the declared columns of a Parquet table.

    Fails fast on a missing column or an incompatible type, rather than hours
    into a job.
    """
    df = spark.read.parquet(path)
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    df = df.select(*columns)
    return (
        df if dict(df.dtypes) == columns else df.to(StructType.fromDDL(to_ddl(columns)))
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data folder."""
    return read_validated_parquet(
        spark, table_path(data_dir, name), TABLE_COLUMNS[name]
    )


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
