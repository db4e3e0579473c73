"""Lossless CSV: UTF-8, a header, RFC 4180 quoting, an empty field for null and ``""`` for the empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable. Capping rows per file keeps reads parallel.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV dataset with an explicit schema. The read fails if a header or value does not match it."""
    # Spark's default null marker is the empty string, which would also parse "" as null. No field matches this random
    # marker, so only unquoted empty fields become null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=null_marker,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.schema(schema).csv(path)
