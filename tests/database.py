"""An in-memory Derby database embedded in Spark's JVM, so tests need no database server."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hfc_analytics.functions.values import finite_or_null
from hfc_analytics.schemas import SourceTable
from tests.support import create_df


def make_database(
    spark: SparkSession, rows_by_table: Mapping[SourceTable, Iterable[Sequence]]
) -> str:
    """Create a database with the given rows and return its JDBC URL. NaN and infinities are stored as null."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for table, rows in rows_by_table.items():
        string_columns = [
            name for name, dtype in table.columns.items() if dtype == "string"
        ]
        finite_doubles = {
            name: finite_or_null(name)
            for name, dtype in table.columns.items()
            if dtype == "double"
        }
        # Spark cannot insert a null into a Derby VARCHAR, so write a sentinel and replace it afterwards.
        filled_strings = {
            name: F.when(F.isnull(name), "(null)").otherwise(F.col(name))
            for name in string_columns
        }
        writer = (
            create_df(spark, table, rows)
            .withColumns(finite_doubles | filled_strings)
            .coalesce(1)
            .write
        )
        column_types = ", ".join(f"{name} VARCHAR(4000)" for name in string_columns)
        writer.option("createTableColumnTypes", column_types).jdbc(
            f"{url};create=true", table.name
        )
        assignments = ", ".join(
            f""""{name}" = NULLIF("{name}", '(null)')""" for name in string_columns
        )
        execute(spark, url, f"UPDATE {table.name} SET {assignments}")
    return url


def execute(spark: SparkSession, url: str, statement: str) -> None:
    """Run one SQL statement in the database."""
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().execute(statement)
