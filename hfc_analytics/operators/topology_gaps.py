"""Inference of the service group and fiber node for channels that are in use but missing from the mappings.

A modem's channels nearly always belong to one group and feed one node, so the missing values are inferred by majority
vote: each modem on an unmapped channel votes for the mappings of its co-occurring channels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.ranking import top_n_per_group
from hfc_analytics.schemas import CHANNEL_KEYS, MODEM_DAY_KEYS
from hfc_analytics.session import materialize

SERVICE_GROUP_GAP = "service_group"
FIBER_NODE_GAP = "fiber_node"

_GAP_KEYS = [*CHANNEL_KEYS, "gap"]
_PROPOSAL_COLUMNS = ["cable_mac", "sg_id", "fiber_node"]


def propose_repairs(
    trusted_readings: DataFrame, up_channels: DataFrame, node_map: DataFrame
) -> DataFrame:
    """Return each active channel's ``gap``, its ``modems`` count, and the proposal with the most ``votes``.

    Ties go to the smallest proposal. A proposal is ``accepted`` if it beats the runner-up and has votes from more than
    half of the modems. Mapping rows with nulls are ignored, and proposals are not used to infer other proposals.
    """
    group_mappings, node_mappings = (
        mappings.dropna().distinct().withColumn("gap", F.lit(gap_type))
        for mappings, gap_type in (
            (up_channels, SERVICE_GROUP_GAP),
            (node_map, FIBER_NODE_GAP),
        )
    )
    known_mappings = group_mappings.unionByName(node_mappings, allowMissingColumns=True)

    # A trusted address uses only a few channels per day, and mostly the same ones every day.
    per_modem_day = trusted_readings.filter(all_not_null(*CHANNEL_KEYS)).groupBy(
        *MODEM_DAY_KEYS, "cmts_id"
    )
    channel_sets = (
        per_modem_day.agg(F.sort_array(F.collect_set("channel_name")).alias("channels"))
        .drop("ptime")
        .distinct()
    )
    modem_channels = materialize(channel_sets).withColumn(
        "channel_name", F.explode("channels")
    )
    gap_types = F.explode(F.lit([SERVICE_GROUP_GAP, FIBER_NODE_GAP]))
    gaps = materialize(
        modem_channels.select(*CHANNEL_KEYS)
        .distinct()
        .withColumn("gap", gap_types)
        .join(known_mappings, _GAP_KEYS, "left_anti")
    )

    affected_modems = join_skewed_lookup(modem_channels, gaps, CHANNEL_KEYS)
    cooccurring_channels = affected_modems.select(
        *_GAP_KEYS, "cm_mac", F.explode("channels").alias("other")
    )
    votes = join_skewed_lookup(
        cooccurring_channels,
        known_mappings.withColumnRenamed("channel_name", "other"),
        ["cmts_id", "other", "gap"],
    )
    vote_counts = votes.groupBy(*_GAP_KEYS, *_PROPOSAL_COLUMNS).agg(
        F.count_distinct("cm_mac").alias("votes")
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    top_candidates = top_n_per_group(
        vote_counts, _GAP_KEYS, [F.desc("votes"), *_PROPOSAL_COLUMNS], 2
    ).groupBy(*_GAP_KEYS)
    best_candidate_exprs = (
        get_value_at_rank(1, column).alias(column)
        for column in (*_PROPOSAL_COLUMNS, "votes")
    )
    best_candidates = top_candidates.agg(
        *best_candidate_exprs, get_value_at_rank(2, "votes").alias("rival_votes")
    )
    modem_counts = affected_modems.groupBy(*_GAP_KEYS).agg(
        F.count_distinct("cm_mac").alias("modems")
    )
    proposals = modem_counts.join(best_candidates, _GAP_KEYS, "left").fillna(
        0, ["votes", "rival_votes"]
    )
    return proposals.withColumn(
        "accepted", F.expr("votes > rival_votes AND 2 * votes > modems")
    )


def apply_repairs(
    mappings: DataFrame, proposals: DataFrame, gap_type: str
) -> DataFrame:
    """Append the accepted proposals for ``gap_type`` to ``mappings``, flagging the new rows as ``inferred``."""
    inferred_mappings = proposals.filter(
        F.col("accepted") & (F.col("gap") == gap_type)
    ).select(*mappings.columns)
    return mappings.withColumn("inferred", F.lit(False)).union(
        inferred_mappings.withColumn("inferred", F.lit(True))
    )
