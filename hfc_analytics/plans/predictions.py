"""Machine learning jobs that train on the telemetry."""

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import HOUR, timestamp_ntz_literal
from hfc_analytics.models import failure_risk, load_shapes
from hfc_analytics.models.load_forecast import forecast_peaks
from hfc_analytics.operators.modems import classify_readings
from hfc_analytics.operators.time_slices import filter_by_day_ranges
from hfc_analytics.operators.utilization import filter_finite_samples, hourly_peaks
from hfc_analytics.periods import DayRange, TimeLike, as_date, as_datetime
from hfc_analytics.plans import defaults
from hfc_analytics.schemas import (
    DOWN_SAMPLES,
    MAC_DOMAIN_KEYS,
    READINGS,
    STATUS,
    UP_SAMPLES,
)
from hfc_analytics.session import checkpoint, resolve_output_folder, run_concurrently
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.parquet_tables import write_parquet
from hfc_analytics.sources.tables import Source, read_table, read_tables

log = logging.getLogger(__name__)

# Default holdout period: the failure model is evaluated on this much of the most recent data.
_HELD_OUT = timedelta(days=5)


def _load_modem_features(
    spark: SparkSession, source: Source, days: DayRange
) -> DataFrame:
    readings, status = (
        filter_by_day_ranges(df, days)
        for df in read_tables(spark, source, READINGS, STATUS)
    )
    return failure_risk.modem_features(classify_readings(readings, status))


def modem_failure_prediction(
    spark: SparkSession,
    source: Source,
    *,
    last_training_day: TimeLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a model to predict which modems turn Critical the next day, so crews can act before a node's score drops.

    The model is trained only on data through ``last_training_day`` and saved to ``output/failure_model``. That day and
    all later days are scored, and evaluation metrics are written to ``failure_model_quality`` (CSV). Returns the risk
    scores and actual outcomes for those days.
    """
    if last_training_day is None:
        last_training_day = (
            defaults.require_latest_time(spark, source, READINGS) - _HELD_OUT
        )
    split_date = as_date(last_training_day)
    output_folder = resolve_output_folder(spark, output)
    features = checkpoint(_load_modem_features(spark, source, DayRange()))
    model = failure_risk.train(features, split_date)
    predictions = failure_risk.score(
        model, filter_by_day_ranges(features, DayRange(first=split_date))
    )

    def report_metrics() -> None:
        metrics = write_csv(
            failure_risk.quality(predictions), f"{output_folder}/failure_model_quality"
        ).first()
        log.info("Failure model on the days from %s: %s", split_date, metrics.asDict())

    run_concurrently(
        spark,
        report_metrics,
        lambda: model.write().overwrite().save(f"{output_folder}/failure_model"),
    )
    return predictions


def modem_failure_scores(
    spark: SparkSession, source: Source, *, model: str, first_day: TimeLike
) -> DataFrame:
    """Score the days from ``first_day`` onward with a saved failure model, reading only the required history."""
    start = as_date(first_day)
    features = _load_modem_features(
        spark, source, DayRange(first=start - timedelta(days=failure_risk.HISTORY_DAYS))
    )
    return failure_risk.score(
        PipelineModel.load(model), filter_by_day_ranges(features, DayRange(first=start))
    )


def utilization_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: TimeLike | None = None,
    hours: int = 168,
) -> DataFrame:
    """Forecast each MAC domain's hourly downstream peaks from ``start``, joined with actuals where available.

    The forecast uses only samples before ``start``, which defaults to the hour after the latest sample.
    """
    if start is None:
        start = (
            defaults.require_latest_time(spark, source, DOWN_SAMPLES).replace(
                minute=0, second=0, microsecond=0
            )
            + HOUR
        )
    start = as_datetime(start)
    if hours < 1 or start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError("A forecast starts on the hour and covers at least one")
    samples = filter_finite_samples(
        read_table(spark, source, DOWN_SAMPLES), MAC_DOMAIN_KEYS
    )
    is_past = F.col("start_time") < timestamp_ntz_literal(start)
    holdout = samples.filter(
        ~is_past
        & (F.col("start_time") < timestamp_ntz_literal(start + timedelta(hours=hours)))
    )
    join_keys = [*MAC_DOMAIN_KEYS, "hour_start"]
    actuals = hourly_peaks(holdout, MAC_DOMAIN_KEYS).select(
        *join_keys, F.col("peak_util").alias("actual_peak")
    )
    return forecast_peaks(
        hourly_peaks(samples.filter(is_past), MAC_DOMAIN_KEYS), start, hours
    ).join(actuals, join_keys, "left")


def load_shape_clusters(
    spark: SparkSession, source: Source, *, clusters: int = 4, output: str | None = None
) -> DataFrame:
    """Cluster service groups by daily load shape, to plan maintenance and separate residential from business usage.

    Cluster centroids are written to ``output/load_shape_centres``. Returns each group's cluster assignment.
    """
    shapes = checkpoint(
        load_shapes.compute_daily_shapes(read_table(spark, source, UP_SAMPLES))
    )
    clustered = load_shapes.cluster_shapes(shapes, clusters)
    centroids = write_parquet(
        load_shapes.compute_centroids(clustered),
        f"{resolve_output_folder(spark, output)}/load_shape_centres",
    )
    return load_shapes.describe_members(clustered, centroids)
