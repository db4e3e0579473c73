"""Read source tables from a relational database over JDBC."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.periods import DAY, DayRange, TimeLike, as_date
from hfc_analytics.schemas import SourceTable
from hfc_analytics.sources.dialects import get_dialect

# Reads are hash-partitioned on all of these columns that the table has, so even a single CMTS is read in parallel.
_PARTITION_COLUMNS = ("cmts_id", "cable_mac", "channel_name", "cm_mac", "macaddr")


@dataclass(frozen=True)
class Database:
    """Connection settings for the telemetry database.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Tables are looked up by their upper-case
    names unless overridden in ``table_names``. Each table is read over up to ``max_connections`` parallel connections.
    Capacity aggregations are pushed down to the database unless ``summarizes`` is false, in which case Spark runs them.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 8
    summarizes: bool = True

    def read(self, spark: SparkSession, table: SourceTable) -> DataFrame:
        """Read a schema-validated table, hash-partitioned across connections. Planning the partitions reads no rows.

        Later column selections and filters on time or numeric columns are pushed down to the database, so even a single
        day is read in parallel.
        """
        return StoredTable(spark, self, table).read(self.max_connections)

    def read_dates(
        self,
        spark: SparkSession,
        table: SourceTable,
        first_day: TimeLike,
        last_day: TimeLike,
    ) -> DataFrame:
        """Read a fact table from ``first_day`` through ``last_day``, pushing the date filter down to the database.

        Each connection reads its own date range. Any spare connections are used to hash-partition days as in ``read``.
        """
        column = table.time_column
        day_range = DayRange(as_date(first_day), as_date(last_day))
        num_days = (day_range.last - day_range.first).days + 1
        num_ranges = min(self.max_connections, num_days)
        boundary_dates = [
            day_range.first + DAY * (num_days * i // num_ranges)
            for i in range(num_ranges + 1)
        ]
        bounds = [F.lit(day).cast(table.columns[column]) for day in boundary_dates]
        df = StoredTable(spark, self, table).read(self.max_connections // num_ranges)
        time_col = F.col(column)
        return reduce(
            DataFrame.union,
            (
                df.filter((time_col >= low) & (time_col < high))
                for low, high in pairwise(bounds)
            ),
        )


class StoredTable:
    """A source table in a specific database. Raises ``SchemaError`` if a column is missing or of the wrong type."""

    def __init__(
        self, spark: SparkSession, database: Database, table: SourceTable
    ) -> None:
        self._spark = spark
        self.database = database
        self.table = table
        self.name = database.table_names.get(table.name, table.name.upper())
        self.dialect = get_dialect(database.url)
        df = self._open(self.name)
        table.conform(df)
        self._fields = {
            struct_field.name.lower(): struct_field for struct_field in df.schema
        }

    def __getitem__(self, column: str) -> str:
        """Return the quoted SQL identifier of a declared column."""
        return self.dialect.quoted(self._fields[column].name)

    def read(self, num_partitions: int) -> DataFrame:
        """Read the declared columns over up to ``num_partitions`` connections."""
        keys = (column for column in _PARTITION_COLUMNS if column in self.table.columns)
        df = self.table.conform(
            self._open(self.name, self.splits(keys, num_partitions))
        )
        # The no-op concat blocks predicate pushdown on strings, so comparisons never use the database's collation.
        return df.withColumns(
            {
                name: F.concat(name, F.lit(""))
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )

    def splits(self, keys: Iterable[str], num_partitions: int) -> list[str]:
        """Return predicates that hash-partition the table on the given string columns, skipping LOB columns."""
        hash_keys = [
            key
            for key in keys
            if not self._fields[key].metadata.get("jdbcClientType", "").endswith("LOB")
        ]
        return self.dialect.hash_splits(
            [self[key] for key in hash_keys], num_partitions
        )

    def query(self, sql: str) -> DataFrame:
        """Push an entire query down to the database and return its result."""
        return self._open(f"({sql}) answer")

    def newest(self, upper_bound: date | None = None) -> date | datetime | None:
        """Query the database for a fact table's latest date or timestamp, at or before ``upper_bound`` if given."""
        column = self.table.time_column
        where_clause = (
            f" WHERE {self[column]} <= {self.dialect.literal(upper_bound)}"
            if upper_bound
            else ""
        )
        result = self.query(
            f"SELECT MAX({self[column]}) AS newest FROM {self.name}{where_clause}"
        )
        return result.select(result[0].cast(self.table.columns[column])).first()[0]

    def _open(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.database.options,
        }
        return self._spark.read.jdbc(
            self.database.url, relation, predicates=predicates, properties=options
        )
