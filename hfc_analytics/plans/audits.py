"""Data quality and network topology audits. They report issues and propose fixes without modifying source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.operators import quality, topology, topology_gaps
from hfc_analytics.operators.readings import by_cmts, get_trusted_readings
from hfc_analytics.schemas import (
    ATTRIBUTES,
    DATABASE_TABLES,
    NODE_KEYS,
    NODE_MAP,
    PLANT_MAP,
    PROFILES,
    READINGS,
    STATUS,
    UP_CHANNELS,
)
from hfc_analytics.session import materialize, resolve_output_folder
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.parquet_tables import write_parquet
from hfc_analytics.sources.tables import (
    Source,
    read_table,
    read_tables,
    size_tasks_for_tables,
)


def source_validation(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Validate all database tables before a run, and profile each column's missing, blank and out-of-range values.

    A missing or mistyped column raises ``SchemaError``. The profile is written to ``output/source_profile`` as CSV.
    """
    profiles = map(
        quality.profile_columns,
        read_tables(spark, source, *DATABASE_TABLES),
        DATABASE_TABLES,
    )
    with size_tasks_for_tables(spark, source, *DATABASE_TABLES):
        return write_csv(
            reduce(DataFrame.union, profiles),
            f"{resolve_output_folder(spark, output)}/source_profile",
        )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the readings with no matching join key, per CMTS and lookup table."""
    readings, *lookups = read_tables(
        spark, source, READINGS, STATUS, PROFILES, ATTRIBUTES, UP_CHANNELS, NODE_MAP
    )
    with size_tasks_for_tables(spark, source, READINGS, STATUS, PROFILES):
        return materialize(
            quality.count_orphans(readings, quality.LookupTables(*lookups))
        )


def node_consistency_audit(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Find node names that appear on more than one CMTS and write them to ``output/inconsistent_nodes`` as CSV."""
    report = topology.inconsistent_nodes(read_table(spark, source, NODE_MAP))
    return write_csv(
        report, f"{resolve_output_folder(spark, output)}/inconsistent_nodes"
    )


def node_channel_sets(spark: SparkSession, source: Source) -> DataFrame:
    """List the upstream channels that serve each fiber node on each CMTS."""
    channel_sets = topology.build_channel_sets(read_table(spark, source, NODE_MAP))
    return channel_sets.select(
        *NODE_KEYS,
        F.array_join("channels", ",").alias("channels"),
        F.size("channels").cast("bigint").alias("channel_count"),
    )


def node_map_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile channel-to-node links between the node map (health jobs) and the plant map (capacity jobs)."""
    return topology.reconcile_maps(*read_tables(spark, source, NODE_MAP, PLANT_MAP))


def shared_plant_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of nodes that share upstream channels, since noise spreads across a component."""
    return topology.find_plant_segments(read_table(spark, source, NODE_MAP))


def node_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace retired node names through renames and splits to current names, since stale names appear in reports."""
    return topology.trace_lineage(read_table(spark, source, PLANT_MAP))


def topology_gap_repair(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Infer missing service groups and fiber nodes for active channels, so that jobs no longer drop their modems.

    Writes copies of the channel configuration and the node map to ``output/repaired_topology``, with accepted proposals
    added and marked ``inferred``. Other jobs can use that folder as an overlay. Returns the best proposal for each gap.
    """
    readings, up_channels, node_map = read_tables(
        spark, source, READINGS, UP_CHANNELS, NODE_MAP
    )
    folder = f"{resolve_output_folder(spark, output)}/repaired_topology"
    with size_tasks_for_tables(spark, source, READINGS):
        proposals = topology_gaps.propose_repairs(
            get_trusted_readings(readings, deal=by_cmts), up_channels, node_map
        )
        proposals = write_parquet(proposals, f"{folder}/proposals")
    for table, df, gap_type in (
        (UP_CHANNELS, up_channels, topology_gaps.SERVICE_GROUP_GAP),
        (NODE_MAP, node_map, topology_gaps.FIBER_NODE_GAP),
    ):
        write_parquet(
            topology_gaps.apply_repairs(df, proposals, gap_type),
            f"{folder}/{table.name}.parquet",
        )
    return proposals
