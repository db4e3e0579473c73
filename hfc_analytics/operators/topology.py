"""Operators on the two channel-to-node mappings: from the CMTS (``node_map``) and from plant records (``plant_map``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import to_calendar_date, timestamp_ntz_literal
from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.graphs import connected_components, find_shortest_paths
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.time_slices import newest
from hfc_analytics.schemas import CHANNEL_KEYS, NODE_KEYS
from hfc_analytics.session import checkpoint

_LINK_KEYS = [*CHANNEL_KEYS, "fiber_node"]
_UPDATE_TIME_COLUMN = "last_update_time"

# Maximum number of simultaneous successors on a channel that get a direct edge from each predecessor.
_MAX_DIRECT_SUCCESSORS = 8


def get_upstream_links(plant_map: DataFrame) -> DataFrame:
    """Return all upstream links in the plant records, including historical ones."""
    return plant_map.filter(F.col("direction") == "UP").drop("direction")


def get_current_links(plant_map: DataFrame) -> DataFrame:
    """Return the upstream links confirmed by the latest refresh across both directions."""
    latest_refresh = newest(plant_map, _UPDATE_TIME_COLUMN)
    latest_links = plant_map.filter(
        F.col(_UPDATE_TIME_COLUMN) == timestamp_ntz_literal(latest_refresh)
        if latest_refresh
        else F.lit(False)
    )
    return get_upstream_links(latest_links).select(
        "cmts_id", F.col("channel_name").alias("ref_chan"), "fiber_node"
    )


def get_latest_links_per_cmts(plant_map: DataFrame) -> DataFrame:
    """Return the upstream links confirmed by each CMTS's latest refresh, ignoring rows with nulls."""
    links = get_upstream_links(plant_map).dropna()
    latest_refreshes = links.groupBy("cmts_id").agg(
        F.max(_UPDATE_TIME_COLUMN).alias(_UPDATE_TIME_COLUMN)
    )
    latest_links = join_skewed_lookup(
        links, latest_refreshes, latest_refreshes.columns, "left_semi"
    )
    return latest_links.select(
        "cmts_id", F.col("channel_name").alias("ref_chan"), "fiber_node"
    )


def build_channel_sets(node_map: DataFrame) -> DataFrame:
    """Build a sorted ``channels`` array for each CMTS and node. The chassis port count bounds its length."""
    per_node = node_map.filter(all_not_null(*NODE_KEYS)).groupBy(*NODE_KEYS)
    return per_node.agg(F.sort_array(F.collect_set("channel_name")).alias("channels"))


def inconsistent_nodes(node_map: DataFrame) -> DataFrame:
    """Return the node names used by more than one CMTS, with the number of distinct channel sets for each."""
    per_set = build_channel_sets(node_map).groupBy("fiber_node", "channels").count()
    per_name = per_set.groupBy("fiber_node").agg(
        F.sum("count").alias("unique_cmts_ids"),
        F.count("*").alias("unique_channel_sets"),
    )
    return per_name.filter(F.col("unique_cmts_ids") > 1)


def reconcile_maps(node_map: DataFrame, plant_map: DataFrame) -> DataFrame:
    """For each link with non-null keys, report which maps contain it and whether its channel has a newer plant record."""
    plant_links = get_upstream_links(plant_map).filter(all_not_null(*_LINK_KEYS))
    combined_links = plant_links.withColumn("in_plant", F.lit(True)).unionByName(
        node_map.filter(all_not_null(*_LINK_KEYS)).withColumn("in_plant", F.lit(False)),
        allowMissingColumns=True,
    )
    found_in = (
        F.when(F.bool_and("in_plant"), "phy_only")
        .when(F.bool_or("in_plant"), "both")
        .otherwise("cmts_only")
    )
    links = combined_links.groupBy(*_LINK_KEYS).agg(
        found_in.alias("found_in"),
        F.max(_UPDATE_TIME_COLUMN).alias(_UPDATE_TIME_COLUMN),
    )
    channel_updates = plant_links.groupBy(*CHANNEL_KEYS).agg(
        F.max(_UPDATE_TIME_COLUMN).alias("channel_confirmed")
    )
    is_superseded = F.coalesce(
        F.col(_UPDATE_TIME_COLUMN) < F.col("channel_confirmed"), F.lit(False)
    )
    return join_skewed_lookup(links, channel_updates, CHANNEL_KEYS, "left").select(
        *links.columns, is_superseded.alias("superseded")
    )


def build_link_validity_intervals(plant_map: DataFrame) -> DataFrame:
    """Return links valid from ``valid_after`` (exclusive, null if unbounded) to ``valid_until`` (inclusive).

    A record's timestamp is when the link was last confirmed, so each day maps to the first confirmation on or after it.
    """
    links = get_upstream_links(plant_map).dropna().distinct()
    daily_updates = links.groupBy(
        *CHANNEL_KEYS, to_calendar_date(_UPDATE_TIME_COLUMN).alias("valid_until")
    ).agg(F.min(_UPDATE_TIME_COLUMN).alias(_UPDATE_TIME_COLUMN))
    previous_date = F.lag("valid_until").over(
        Window.partitionBy(*CHANNEL_KEYS).orderBy("valid_until")
    )
    return (
        daily_updates.withColumn("valid_after", previous_date)
        .join(links, [*CHANNEL_KEYS, _UPDATE_TIME_COLUMN])
        .drop(_UPDATE_TIME_COLUMN)
    )


def find_plant_segments(node_map: DataFrame) -> DataFrame:
    """Return each node with its segment (the connected component of nodes sharing channels) and the segment's size."""
    links = node_map.dropna()
    # Linking each node to its channel's minimum node yields the same components as linking all pairs.
    min_nodes = links.groupBy(*CHANNEL_KEYS).agg(F.min("fiber_node").alias("b"))
    edges = join_skewed_lookup(links, min_nodes, CHANNEL_KEYS).select(
        F.col("fiber_node").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("vertex", "fiber_node")
    nodes = links.select("fiber_node").distinct().join(components, "fiber_node", "left")
    nodes = checkpoint(
        nodes.withColumn("component", F.coalesce("component", "fiber_node"))
    )

    node_counts = nodes.groupBy("component").agg(
        F.min("fiber_node").alias("segment_id"), F.count("*").alias("segment_nodes")
    )
    channels = join_skewed_lookup(
        min_nodes, nodes.toDF("b", "component"), ["b"]
    ).groupBy("component")
    channel_counts = channels.agg(
        F.count("*").alias("segment_channels"),
        F.count_distinct("cmts_id").alias("segment_cmts"),
    )
    return join_skewed_lookup(
        nodes, node_counts.join(channel_counts, "component"), ["component"]
    ).drop("component")


def trace_lineage(plant_map: DataFrame) -> DataFrame:
    """Map each retired node name to its current successors, with the minimum number of renames or splits to each.

    A name is current if any CMTS confirmed it in its own latest refresh. Names with no current successor get nulls.
    """
    links = checkpoint(get_upstream_links(plant_map).dropna().distinct())
    latest_refreshes = links.groupBy("cmts_id").agg(
        F.max(_UPDATE_TIME_COLUMN).alias("refreshed")
    )
    is_current = F.bool_or(F.col(_UPDATE_TIME_COLUMN) == F.col("refreshed"))
    node_status = checkpoint(
        join_skewed_lookup(links, latest_refreshes, ["cmts_id"])
        .groupBy("fiber_node")
        .agg(is_current.alias("current"))
    )

    paths = find_shortest_paths(
        _build_successor_edges(join_skewed_lookup(links, node_status, ["fiber_node"]))
    ).select(
        F.col("source.name").alias("old_node"),
        F.col("target.name").alias("current_node"),
        "hops",
    )
    retired_nodes = node_status.filter(~F.col("current")).select(
        F.col("fiber_node").alias("old_node")
    )
    return retired_nodes.join(paths, "old_node", "left")


def _build_successor_edges(links: DataFrame) -> DataFrame:
    """Build edges from the retired node names on a channel to the names at that channel's next update time.

    When there are many successors at once, the edges go through one junction vertex to avoid a Cartesian product.
    """

    def build_vertex(name: Column, junction: Column) -> Column:
        return F.struct(
            name.cast("string").alias("name"), junction.cast("string").alias("junction")
        )

    def build_edges(
        df: DataFrame, source: Column, target: Column, hops: int, is_terminal: Column
    ) -> DataFrame:
        return df.select(source, target, F.lit(hops).cast("bigint"), is_terminal).toDF(
            "source", "target", "hops", "final"
        )

    update_keys = [*CHANNEL_KEYS, _UPDATE_TIME_COLUMN]
    node_vertex = build_vertex(F.col("fiber_node"), F.lit(None))
    junction_vertex = build_vertex(
        F.lit(None),
        F.to_json(F.array(*(F.col(key).cast("string") for key in update_keys))),
    )
    needs_junction = F.col("count") > _MAX_DIRECT_SUCCESSORS
    previous_update = F.lag(_UPDATE_TIME_COLUMN).over(
        Window.partitionBy(*CHANNEL_KEYS).orderBy(_UPDATE_TIME_COLUMN)
    )
    successors = join_skewed_lookup(
        links,
        links.groupBy(*update_keys).count().withColumn("previous", previous_update),
        update_keys,
    )

    targets = successors.select(
        *CHANNEL_KEYS,
        F.col("previous").alias(_UPDATE_TIME_COLUMN),
        F.when(needs_junction, junction_vertex).otherwise(node_vertex).alias("entry"),
        (F.col("current") & ~needs_junction).alias("final"),
    ).distinct()
    transitions = join_skewed_lookup(
        links.filter(~F.col("current")), targets, update_keys
    )
    return build_edges(
        transitions, node_vertex, F.col("entry"), 1, F.col("final")
    ).union(
        build_edges(
            successors.filter(needs_junction),
            junction_vertex,
            node_vertex,
            0,
            F.col("current"),
        )
    )
