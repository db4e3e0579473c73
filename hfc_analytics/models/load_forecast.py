"""Forecast hourly peak utilization per MAC domain as a seasonal baseline plus a linear trend.

The baseline is the median peak for each hour, computed separately for weekdays and weekends. The trend is fitted to
the daily median residuals. Medians make the forecast robust to bursts and outages. Every step is an aggregation or a
window function within one domain, so all domains are fitted in parallel.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import (
    HOUR,
    to_calendar_date,
    is_weekend,
    timestamp_ntz_literal,
)
from hfc_analytics.functions.values import clamp
from hfc_analytics.schemas import MAC_DOMAIN_KEYS

# Ridge penalty, in squared days: it halves the slope with one week of history and has little effect with three.
_TREND_DAMPING = 30.0


def _calendar_features() -> dict[str, Column]:
    return {
        "hour": F.hour("hour_start"),
        "weekend": is_weekend("hour_start"),
        "day": F.unix_date(to_calendar_date("hour_start")),
    }


def forecast_peaks(
    history: DataFrame, start: datetime, horizon_hours: int
) -> DataFrame:
    """Predict ``forecast_peak`` (0 to 100) for each domain and hour from ``start``, given hourly peaks in ``history``.

    An hour with no history for its day type (weekday or weekend) falls back to the other day type's baseline, then to
    the domain's overall baseline.
    """
    slot_window = Window.partitionBy(*MAC_DOMAIN_KEYS, "hour", "weekend")
    # Repartition by domain once so that the windows and aggregations below need no further shuffle.
    with_baseline = (
        history.repartition(*MAC_DOMAIN_KEYS)
        .withColumns(
            {**_calendar_features(), "peak_util": clamp(F.col("peak_util"), 0.0, 100.0)}
        )
        .withColumns(
            {
                "level": F.median("peak_util").over(slot_window),
                "level_day": F.avg("day").over(slot_window),
            }
        )
    )
    daily_stats = with_baseline.groupBy(*MAC_DOMAIN_KEYS, "day").agg(
        F.avg(F.col("day") - F.col("level_day")).alias("offset"),
        F.median(F.col("peak_util") - F.col("level")).alias("departure"),
        F.collect_list(
            F.struct(_slot_key(F.col("weekend")), F.struct("level", "level_day"))
        ).alias("slots"),
        F.avg("level").alias("level"),
    )
    models = daily_stats.groupBy(*MAC_DOMAIN_KEYS).agg(
        (
            F.sum(F.col("offset") * F.col("departure"))
            / (F.sum(F.pow("offset", 2)) + _TREND_DAMPING)
        ).alias("slope"),
        F.map_from_entries(F.array_distinct(F.flatten(F.collect_set("slots")))).alias(
            "usual_day"
        ),
        F.struct(F.avg("level").alias("level"), F.avg("day").alias("level_day")).alias(
            "overall"
        ),
    )

    future = models.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1)))
    )
    future = future.withColumn(
        "hour_start", timestamp_ntz_literal(start) + F.col("step") * F.lit(HOUR)
    ).withColumns(_calendar_features())
    baseline_by_slot = F.col("usual_day")
    weekend = F.col("weekend")
    baseline = F.coalesce(
        baseline_by_slot[_slot_key(weekend)],
        baseline_by_slot[_slot_key(~weekend)],
        "overall",
    )
    forecast = baseline["level"] + F.col("slope") * (
        F.col("day") - baseline["level_day"]
    )
    return future.select(
        *MAC_DOMAIN_KEYS,
        "hour_start",
        clamp(forecast, 0.0, 100.0).alias("forecast_peak")
    )


def _slot_key(weekend: Column) -> Column:
    """Return the baseline lookup key: 0 to 23 for weekday hours, 24 to 47 for weekend hours."""
    return F.col("hour") + 24 * weekend.cast("int")
