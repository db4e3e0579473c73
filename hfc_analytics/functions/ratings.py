"""Health categories for readings and modems, encoded as integer severities so that the worst is the maximum."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hfc_analytics.functions.values import code_to_name
from hfc_analytics.rules import FULL_SERVICE, HealthRules

# Ordered from best to worst.
CATEGORIES = ("Good", "Offline", "Warning", "Critical")
GOOD, OFFLINE, WARNING, CRITICAL = range(len(CATEGORIES))


def category_name(severity_col: str) -> Column:
    """Map a severity column to its category name."""
    return code_to_name(F.col(severity_col), CATEGORIES)


def count_categories(severity: Column, *levels: int) -> list[Column]:
    """Return one count aggregate per severity level, aliased by category, e.g. ``good`` or ``critical``."""
    return [
        F.count_if(severity == level).alias(CATEGORIES[level].lower())
        for level in levels
    ]


def reading_severity(rules: HealthRules) -> Column:
    """Classify a reading by its error ratios, which must not be NaN. A null ratio never exceeds a threshold."""
    cer, ccer = F.col("cer_max"), F.col("ccer_max")
    return (
        F.when((cer > rules.critical_cer) | (ccer > rules.critical_ccer), CRITICAL)
        .when((cer > rules.warning_cer) | (ccer > rules.warning_ccer), WARNING)
        .otherwise(GOOD)
    )


def in_partial_service() -> Column:
    """Return whether a reading reports anything other than full service on all channels. Null counts as partial."""
    return ~F.col("partial_service").eqNullSafe(FULL_SERVICE)


def modem_severity(rules: HealthRules) -> Column:
    """Classify a modem's daily health from its aggregated readings and one status row."""
    return (
        F.when(F.col("online_count") == 0, OFFLINE)
        .when(
            (F.col("reset_counts") > rules.max_daily_resets)
            | F.col("in_partial_service"),
            CRITICAL,
        )
        .otherwise(F.col("worst_reading"))
    )
