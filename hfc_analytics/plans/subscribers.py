"""Subscriber jobs: modem inventory, locations, speed tiers and churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import modem_census, modem_history
from hfc_analytics.operators.records import RecordMergeSpec
from hfc_analytics.operators.time_slices import filter_by_day_ranges
from hfc_analytics.periods import DayRange, TimeLike
from hfc_analytics.schemas import ATTRIBUTES, PROFILES, READINGS
from hfc_analytics.session import resolve_output_folder
from hfc_analytics.sinks.merge_table import MergeTable
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable, write_parquet
from hfc_analytics.sources.tables import Source, read_table, read_tables

MODEM_RECORDS = RecordMergeSpec(
    keys=["cm_mac"],
    first_day="first_seen",
    last_day="last_seen",
    day_count="days_seen",
    latest={
        "cmts_id": "string",
        "cmts_count": "bigint",
        "bw_down": "bigint",
        "bw_up": "bigint",
        "base_capability": "string",
    },
)


def modem_registry_merge(
    spark: SparkSession,
    source: Source,
    *,
    loads: Sequence[DayRange] = (DayRange(),),
    output: str | None = None,
) -> DataFrame:
    """Upsert each modem's activity dates, latest location, speeds and capability into ``output/modem_registry``.

    Modems that no longer appear in the source are retained. Loads may overlap, repeat or arrive out of order, and a
    failed load leaves the registry unchanged. Returns the registry.
    """
    profiles, attributes = read_tables(spark, source, PROFILES, ATTRIBUTES)
    capabilities = modem_history.get_modem_capabilities(attributes)
    table = MergeTable(
        spark,
        f"{resolve_output_folder(spark, output)}/modem_registry",
        MODEM_RECORDS.schema,
    )
    for day_range in loads:
        updates = MODEM_RECORDS.summarize(
            modem_history.summarize_daily_subscriptions(
                filter_by_day_ranges(profiles, day_range)
            )
        )
        table.merge(updates.join(capabilities, "cm_mac", "left"), MODEM_RECORDS.combine)
    return MODEM_RECORDS.without_bookkeeping(table.read())


def modem_location_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rebuild ``output/modem_locations``, which tracks each modem's MAC domain as validity intervals (SCD Type 2)."""
    intervals = modem_history.build_location_intervals(
        read_table(spark, source, PROFILES)
    )
    return write_parquet(
        intervals, f"{resolve_output_folder(spark, output)}/modem_locations"
    )


def modem_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count modems gained and lost per CMTS and day, distinguishing new installs from moved or returning modems."""
    return modem_history.compute_churn(read_table(spark, source, PROFILES))


def speed_tier_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect every upgrade and downgrade of a modem's provisioned downstream speed."""
    return modem_history.detect_speed_changes(read_table(spark, source, PROFILES))


def distinct_modems_approx(
    spark: SparkSession,
    source: Source,
    *,
    first_day: TimeLike | None = None,
    last_day: TimeLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate daily and seven-day active modems per CMTS and for the network, typically to within 2%.

    Readings in the date range (all dates by default) are aggregated into the table ``output/modem_sketches``. The
    estimates use all stored sketches, so a daily run only has to read that day's readings.
    """
    day_range = DayRange.of(first_day, last_day)
    sketches = modem_census.build_daily_sketches(
        filter_by_day_ranges(read_table(spark, source, READINGS), day_range)
    )
    table = DayPartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/modem_sketches",
        modem_census.SKETCH_SCHEMA,
        "ptime",
    )
    table.replace_days(sketches, [day for day in table.days() if day in day_range])
    return modem_census.estimate_active_modems(table.read())


def frequent_macs_approx(
    spark: SparkSession, source: Source, *, min_share: float = 0.02
) -> DataFrame:
    """Find heavy-hitter MAC addresses per CMTS across all readings, which can indicate mass cloning."""
    return modem_census.find_frequent_macs(
        read_table(spark, source, READINGS), min_share
    )
