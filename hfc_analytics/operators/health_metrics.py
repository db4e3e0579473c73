"""Input and output row counts for each step of the health job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.operators.modems import is_valid_modem
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import CHANNEL_KEYS, MODEM_DAY_KEYS


def compute_run_metrics(
    address_days: DataFrame, node_map: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the output of ``modems.build_address_days`` into one row of counts for each day with readings."""
    # A MAC address appears once per status row, so count its address-level metrics only on the first.
    numbered = address_days.withColumn(
        "is_first",
        F.row_number().over(Window.partitionBy(*MODEM_DAY_KEYS).orderBy("cmts_id"))
        == 1,
    )
    has_status = F.col("has_status")
    is_valid = is_valid_modem(rules)
    is_primary_row = F.col("is_first") | ~has_status
    is_cloned = all_not_null("cm_mac", "row_count") & ~is_valid
    counts = {
        "raw_rows": _total("stored_rows", is_primary_row),
        "distinct_rows": _total("row_count", is_primary_row),
        "cloned_macs": F.count_if(is_primary_row & is_cloned),
        "kept_rows": _total("row_count", is_primary_row & ~is_cloned),
        "kept_modems": F.count_if(is_primary_row & is_valid),
        "status_rows": F.count_if(has_status),
        "status_modems": F.count_if(
            is_primary_row & has_status & all_not_null("cm_mac")
        ),
        "classified_rows": F.count_if(is_valid),
        "rows_without_online_count": F.count_if(
            is_valid & F.col("online_count").isNull()
        ),
    }
    per_channel = numbered.groupBy("ptime", *CHANNEL_KEYS).agg(
        *(count.alias(name) for name, count in counts.items())
    )

    channels = node_map.groupBy(*CHANNEL_KEYS).agg(
        F.bool_or(F.col("fiber_node").isNull()).alias("has_null_node")
    )
    missing_node_count = _total(
        "classified_rows", F.coalesce("has_null_node", F.lit(True))
    )
    per_day = join_null_safe(per_channel, channels, CHANNEL_KEYS, "left").groupBy(
        "ptime"
    )
    totals = per_day.agg(
        *(F.sum(name).alias(name) for name in counts),
        missing_node_count.alias("rows_without_node")
    )
    return totals.filter(all_not_null("raw_rows")).fillna(0)


def _total(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)))
