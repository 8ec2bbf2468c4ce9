"""Helpers for small JSON files and file listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders created by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files under a path or a Spark-style glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, *, replace: bool = True
) -> None:
    """Write a JSON document atomically by writing a temporary file and renaming it.

    With ``replace=False`` the write fails if the file exists.
    """
    text = json.dumps(document, indent=2, allow_nan=False) + "\n"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


def hash_file_listing(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash each file's path, size and modification time, without reading its contents."""
    listing_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, digest = listing_df.agg(count("*"), bit_xor(file_hash)).first()
    return f"{file_count}:{digest}"
