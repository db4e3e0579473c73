"""File system metadata for a table's files, obtained without opening them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_metadata_columns() -> list[Column]:
    """Return columns for a row's source ``file``, its ``file_size`` and its ``modified`` time in epoch milliseconds."""
    path, size, mtime = (
        F.col(f"_metadata.file_{name}")
        for name in ("path", "size", "modification_time")
    )
    return [
        path.alias("file"),
        size.alias("file_size"),
        F.unix_millis(mtime).alias("modified"),
    ]


def modified_since(timestamp_ms: int) -> Column:
    """Match rows of files modified at or after ``timestamp_ms``. Spark prunes older files without opening them."""
    return F.col("_metadata.file_modification_time") >= F.timestamp_millis(
        F.lit(timestamp_ms)
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the data files in ``paths`` with their ``file_metadata_columns``."""
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).select(
        file_metadata_columns()
    )


def listing_digest(spark: SparkSession, *paths: str) -> int:
    """Return a hash that changes when a file at or below ``paths`` is added, rewritten or removed."""
    return (
        list_files(spark, *paths)
        .agg(F.bit_xor(F.xxhash64("file", "file_size", "modified")))
        .first()[0]
        or 0
    )
