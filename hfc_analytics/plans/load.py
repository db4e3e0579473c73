"""Reports on utilization patterns over time and across the network."""

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import load_patterns
from hfc_analytics.operators.utilization import union_directions, hourly_peaks
from hfc_analytics.rules import CONGESTION_THRESHOLD
from hfc_analytics.schemas import DOWN_SAMPLES, UP_SAMPLES, UPSTREAM_SERIES_KEYS
from hfc_analytics.sources.tables import Source, read_table, read_tables


def hourly_peak_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the full upstream and downstream sample history to one peak per series and clock hour."""
    samples = union_directions(*read_tables(spark, source, UP_SAMPLES, DOWN_SAMPLES))
    return hourly_peaks(samples, ["direction", *UPSTREAM_SERIES_KEYS])


def busy_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each MAC domain's busiest hour, quietest hour and 95th percentile load for weekdays and weekends."""
    return load_patterns.compute_busy_hours(read_table(spark, source, DOWN_SAMPLES))


def utilization_rollup(
    spark: SparkSession, source: Source, *, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Roll up daily load in each direction to CMTS, hub and network level, with a week-over-week comparison."""
    return load_patterns.roll_up(
        *read_tables(spark, source, UP_SAMPLES, DOWN_SAMPLES), threshold
    )


def utilization_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of all utilization samples, per hub and for the network."""
    return load_patterns.estimate_percentiles(
        *read_tables(spark, source, UP_SAMPLES, DOWN_SAMPLES)
    )


def saturation_trend(
    spark: SparkSession, source: Source, *, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Fit a linear trend to each service group's daily peak load and forecast the days until congestion."""
    return load_patterns.forecast_days_to_threshold(
        read_table(spark, source, UP_SAMPLES), threshold
    )


def utilization_anomalies(
    spark: SparkSession, source: Source, *, max_deviation: float = 6.0
) -> DataFrame:
    """Flag hourly downstream peaks that are outliers against the MAC domain's baseline for that time of day."""
    return load_patterns.detect_anomalous_hours(
        read_table(spark, source, DOWN_SAMPLES), max_deviation
    )


def sample_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps of 30 minutes or more in each MAC domain's samples, which cause weekly metrics to be understated."""
    return load_patterns.find_sample_gaps(read_table(spark, source, DOWN_SAMPLES))
