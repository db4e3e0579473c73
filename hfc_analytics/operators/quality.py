"""Data quality profiling of the source tables: invalid values within a table and orphaned keys between tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.schemas import (
    ATTRIBUTES,
    CHANNEL_KEYS,
    MODEM_DAY_KEYS,
    NODE_MAP,
    PROFILES,
    STATUS,
    UP_CHANNELS,
    SourceTable,
)
from hfc_analytics.session import materialize

_PERCENTAGE_COLUMNS = {"scqam_utilization", "ms_utilization", "cer_max", "ccer_max"}
_LOOKUP_TABLE_NAMES = [
    table.name for table in (STATUS, PROFILES, ATTRIBUTES, UP_CHANNELS, NODE_MAP)
]


def _build_quality_checks(column: str, data_type: str) -> dict[str, str]:
    """Return the SQL predicate for each quality metric of a column, or ``false`` if the metric does not apply."""
    out_of_range = f"{column} < 0" if data_type == "bigint" else "false"
    if column in _PERCENTAGE_COLUMNS:
        out_of_range = f"NOT isnan({column}) AND {column} NOT BETWEEN 0 AND 100"
    return {
        "null_count": f"{column} IS NULL",
        "blank_count": f"trim({column}) = ''" if data_type == "string" else "false",
        "nan_count": f"isnan({column})" if data_type == "double" else "false",
        "out_of_range_count": out_of_range,
    }


def profile_columns(rows: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per column with its invalid value counts and the table's row and duplicate counts, in one scan."""

    def build_profile_sql(column: str, data_type: str) -> str:
        check_exprs = {
            metric: f"if({predicate}, copies, 0)"
            for metric, predicate in _build_quality_checks(column, data_type).items()
        }
        metric_exprs = {
            "row_count": "copies",
            "repeated_rows": "copies - 1",
            **check_exprs,
        }
        totals_sql = ", ".join(
            f"coalesce(sum({expr}), 0) AS {metric}"
            for metric, expr in metric_exprs.items()
        )
        return f"struct('{table.name}' AS table_name, '{column}' AS column_name, {totals_sql})"

    profiles = F.array(
        *(
            F.expr(build_profile_sql(column, data_type))
            for column, data_type in table.columns.items()
        )
    )
    distinct_rows = rows.groupBy(*table.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.agg(profiles.alias("profiles")).select(F.inline("profiles"))


class LookupTables(NamedTuple):
    """The lookup tables that the jobs join readings to."""

    status: DataFrame
    profiles: DataFrame
    attributes: DataFrame
    up_channels: DataFrame
    node_map: DataFrame


def _add_orphan_counts(
    rows: DataFrame, join_keys: Sequence[str], lookups: Mapping[SourceTable, DataFrame]
) -> DataFrame:
    """Add a column named after each lookup table: ``readings`` if ``join_keys`` have no match there, otherwise zero."""
    lookup_keys = (
        lookup_df.select(*join_keys, F.lit(table.name).alias("found_in"))
        for table, lookup_df in lookups.items()
    )
    zero_if_matched = (
        F.min(F.when(F.col("found_in") == table.name, 0)).alias(table.name)
        for table in lookups
    )
    joined = join_skewed_lookup(
        rows,
        reduce(DataFrame.union, lookup_keys).groupBy(*join_keys).agg(*zero_if_matched),
        join_keys,
        "left",
    )
    return joined.withColumns(
        {table.name: F.coalesce(table.name, "readings") for table in lookups}
    )


def _roll_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_columns = [
        name for name in ("readings", *_LOOKUP_TABLE_NAMES) if name in rows.columns
    ]
    return rows.groupBy("cmts_id", *keys).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def count_orphans(readings: DataFrame, lookups: LookupTables) -> DataFrame:
    """Count the unmatched raw readings and the affected modems for each CMTS and lookup table.

    The readings are scanned once and aggregated over two grouping sets: modem and day, and modem and channel. Only
    these aggregates are joined to the lookup tables, then rolled up by modem and by CMTS.
    """
    modem_keys = ["cmts_id", "cm_mac"]
    grouped = readings.groupingSets(
        [[*modem_keys, "ptime"], [*modem_keys, "channel_name"]],
        *modem_keys,
        "ptime",
        "channel_name",
    )
    counts = materialize(
        grouped.agg(
            (F.grouping("ptime") == 0).alias("by_day"), F.count("*").alias("readings")
        )
    )
    by_day = _add_orphan_counts(
        counts.filter("by_day"),
        MODEM_DAY_KEYS,
        {STATUS: lookups.status, PROFILES: lookups.profiles},
    )
    by_channel = _add_orphan_counts(
        counts.filter("NOT by_day"),
        CHANNEL_KEYS,
        {UP_CHANNELS: lookups.up_channels, NODE_MAP: lookups.node_map},
    )
    by_modem = _roll_up(
        by_day.unionByName(by_channel.drop("readings"), allowMissingColumns=True),
        ["cm_mac"],
    )
    by_modem = _add_orphan_counts(
        by_modem,
        ["cm_mac"],
        {ATTRIBUTES: lookups.attributes.withColumnRenamed("macaddr", "cm_mac")},
    )
    orphan_metrics = (
        F.struct(
            F.lit(name).alias("lookup_table"),
            F.sum("readings").alias("readings"),
            F.sum(name).alias("orphan_readings"),
            F.count_if(all_not_null("cm_mac") & (F.col(name) > 0)).alias(
                "orphan_modems"
            ),
        )
        for name in _LOOKUP_TABLE_NAMES
    )
    return (
        by_modem.groupBy("cmts_id")
        .agg(F.array(*orphan_metrics).alias("findings"))
        .select("cmts_id", F.inline("findings"))
    )
