"""The text hand-off of downstream samples: ``hub_id,cmts_id,cable_mac,scqam_utilization,start_time``, unquoted."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import (
    to_calendar_date,
    tumbling_window_start,
    whole_seconds,
)
from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.rules import POLL_WINDOW
from hfc_analytics.schemas import DOWN_SAMPLES, FEED_LINES, MAC_DOMAIN_KEYS
from hfc_analytics.session import materialize

SAMPLE_KEY = [*MAC_DOMAIN_KEYS, "start_time"]
REJECTED_SCHEMA = f"{FEED_LINES.ddl}, reason string"
TYPED_SCHEMA = f"line_id bigint, received_at timestamp_ntz, {DOWN_SAMPLES.ddl}"
VERSION_SCHEMA = (
    "cmts_id string, cable_mac string, start_time timestamp_ntz, hub_id string, scqam_utilization double, "
    "received_at timestamp_ntz, line_id bigint, first_received_at timestamp_ntz"
)

_HEADER = ",".join(DOWN_SAMPLES.columns).upper()
_OPTIONAL_DECIMAL_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_TIMESTAMP_LENGTH = len("2024-01-30 23:45:00")


def _line_matches(number_pattern: str) -> Column:
    """Check that a line has three text fields, a fourth matching ``number_pattern``, and a valid timestamp."""
    is_well_formed = F.col("raw_line").rlike(
        rf"\A(?:[^,]*+,){{3}}{number_pattern},{_TIMESTAMP_PATTERN}\z"
    )
    event_time = F.substring(
        "raw_line", -_TIMESTAMP_LENGTH, _TIMESTAMP_LENGTH
    ).try_cast("timestamp_ntz")
    return all_not_null("raw_line") & is_well_formed & event_time.isNotNull()


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into five typed columns. Empty fields become null."""
    split_lines = lines.filter(_line_matches(_OPTIONAL_DECIMAL_PATTERN)).withColumn(
        "fields", F.split("raw_line", ",")
    )
    typed_columns = (
        F.nullif(F.col("fields")[position], F.lit("")).try_cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(DOWN_SAMPLES.columns.items())
    )
    return split_lines.select(*lines.columns, *typed_columns)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, each with the first rejection ``reason`` that applies."""
    line = F.col("raw_line")
    reason = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(line == _HEADER, "header")
        .when(F.size(F.split(line, ",")) != len(DOWN_SAMPLES.columns), "field_count")
        .when(~_line_matches("[^,]*+"), "bad_time")
        .otherwise("bad_number")
    )
    return lines.filter(~_line_matches(_OPTIONAL_DECIMAL_PATTERN)).withColumn(
        "reason", reason
    )


def get_missing_key_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines that lack the MAC domain key needed to identify a sample, in the rejected-line schema."""
    return (
        parse_valid_lines(lines)
        .filter(~all_not_null(*MAC_DOMAIN_KEYS))
        .select(*lines.columns, F.lit("no_key").alias("reason"))
    )


def extract_sample_versions(lines: DataFrame) -> DataFrame:
    """Convert each valid line with a MAC domain key into one version of a sample."""
    keyed = parse_valid_lines(lines).filter(all_not_null(*MAC_DOMAIN_KEYS))
    return keyed.drop("raw_line").withColumn("first_received_at", F.col("received_at"))


def get_latest_versions(*versions: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the most recently received version of each and its earliest arrival time."""
    latest_version = F.max(
        F.struct("received_at", "line_id", "hub_id", "scqam_utilization")
    )
    per_sample = reduce(DataFrame.unionByName, versions).groupBy(*SAMPLE_KEY)
    merged = per_sample.agg(
        latest_version.alias("winner"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return merged.select(*SAMPLE_KEY, "winner.*", "first_received_at")


def compute_lateness(
    parsed_lines: DataFrame, poll_window: timedelta = POLL_WINDOW
) -> DataFrame:
    """Compute arrival delays and the number of late lines per CMTS and sample date.

    A line is late if a previously received line from any CMTS has an event time more than ``poll_window`` newer.
    """
    arrivals = materialize(
        parsed_lines.groupBy("received_at", "cmts_id", "start_time").count()
    )
    is_late = F.col("start_time") + F.lit(poll_window) < F.col("newest_before")
    delay = whole_seconds(F.col("received_at") - F.col("start_time"))
    line_count = F.col("count")
    return (
        join_skewed_lookup(
            arrivals, _compute_prior_max_event_time(arrivals), ["received_at"]
        )
        .groupBy("cmts_id", to_calendar_date("start_time").alias("sample_date"))
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(is_late, line_count).otherwise(0)).alias("behind_count"),
            (F.sum(delay.cast("double") * line_count) / F.sum(line_count)).alias(
                "mean_delay_seconds"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def _compute_prior_max_event_time(arrivals: DataFrame) -> DataFrame:
    """For each ``received_at``, return the maximum event time among lines received strictly earlier.

    The running maximum is computed in two stages: within each minute, and across per-minute aggregates.
    """
    per_arrival = arrivals.groupBy("received_at").agg(
        F.max("start_time").alias("newest")
    )
    per_arrival = per_arrival.withColumn(
        "minute", tumbling_window_start("received_at", timedelta(minutes=1))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_minutes_max = F.max(F.max("newest")).over(
        Window.orderBy("minute").rowsBetween(*preceding_frame)
    )
    within_minute_max = F.max("newest").over(
        Window.partitionBy("minute")
        .orderBy("received_at")
        .rowsBetween(*preceding_frame)
    )
    per_minute = per_arrival.groupBy("minute").agg(prior_minutes_max.alias("carried"))
    prior_max_event_time = F.greatest("carried", within_minute_max).alias(
        "newest_before"
    )
    return per_arrival.join(per_minute, "minute").select(
        "received_at", prior_max_event_time
    )
