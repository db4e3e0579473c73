"""Per-key summary records built from daily rows: first and last day seen, number of days seen, and latest state."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.day_sets import (
    DAY_SET_TYPE,
    day_set,
    day_set_size,
    day_set_union,
)

_DAY_SET_COLUMN = "day_set"


@dataclass(frozen=True)
class RecordMergeSpec:
    """The schema, aggregation and merge logic for one record type.

    ``keys`` are non-null string columns. ``latest`` maps the columns that hold the last day's values to their types.
    Each record also stores its set of days, which makes merging order-independent and idempotent.
    """

    keys: Sequence[str]
    first_day: str
    last_day: str
    day_count: str
    latest: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The DDL schema of a stored record."""
        columns = {
            **dict.fromkeys(self.keys, "string"),
            self.first_day: "date",
            self.last_day: "date",
            self.day_count: "bigint",
            **self.latest,
            _DAY_SET_COLUMN: DAY_SET_TYPE,
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def summarize(self, daily: DataFrame) -> DataFrame:
        """Build records from at most one row per key and ``ptime``. The ``latest`` columns may also be added later."""
        records = daily.groupBy(*self.keys).agg(
            F.min("ptime").alias(self.first_day),
            F.max("ptime").alias(self.last_day),
            *(
                F.max_by(name, "ptime").alias(name)
                for name in self.latest
                if name in daily.columns
            ),
            F.collect_set("ptime").alias(_DAY_SET_COLUMN),
        )
        return records.withColumn(_DAY_SET_COLUMN, day_set(F.col(_DAY_SET_COLUMN)))

    def combine(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge records by key, keeping values from the later last day. Ties go to ``incoming``, as a correction."""

        def get_column_pair(name: str) -> tuple[Column, Column]:
            return F.col(f"stored.{name}"), F.col(f"incoming.{name}")

        stored_day, incoming_day = get_column_pair(self.last_day)

        def get_latest_value(name: str) -> Column:
            stored_value, incoming_value = get_column_pair(name)
            return F.when(
                incoming_day.isNull() | (stored_day > incoming_day), stored_value
            ).otherwise(incoming_value)

        merged_days = day_set_union(*get_column_pair(_DAY_SET_COLUMN))
        joined = stored.alias("stored").join(
            incoming.alias("incoming"), list(self.keys), "full"
        )
        return joined.select(
            *self.keys,
            F.least(*get_column_pair(self.first_day)).alias(self.first_day),
            F.greatest(stored_day, incoming_day).alias(self.last_day),
            day_set_size(merged_days).alias(self.day_count),
            *(get_latest_value(name).alias(name) for name in self.latest),
            merged_days.alias(_DAY_SET_COLUMN),
        )

    def without_bookkeeping(self, stored: DataFrame) -> DataFrame:
        """Drop the internal day set column from stored records."""
        return stored.drop(_DAY_SET_COLUMN)
