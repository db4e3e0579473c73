"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage and tolerate executor loss."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.session import materialize


def connected_components(edges: DataFrame, *, max_task_edges: int = 0) -> DataFrame:
    """Label each non-isolated ``vertex`` of the undirected edges (``a``, ``b``) with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every vertex into its
    neighbour with the smallest hash, itself included, and drops the resulting self-loops. This removes a constant
    fraction of the vertices, so the iteration count is logarithmic in component size, regardless of topology. The first
    iteration instead merges each ``a`` into one of its ``b``, which collapses a star whose edges point to its hub.

    The final iterations have few edges but still cost several shuffles each, so once contraction leaves at most
    ``max_task_edges`` edges, a single task resolves them. This yields the same components but requires vertices of an
    atomic type.
    """
    contractions = []
    for seed in count():
        # Rank each edge direction's target as a merge candidate. Lower ranks are preferred; the vertex itself ranks 0.
        forward_rank, backward_rank = (
            F.lit(0 if seed else rank).alias("rank") for rank in (-1, 1)
        )
        reversed_edge = F.struct(
            F.col("b").alias("a"), F.col("a").alias("b"), backward_rank
        )
        bidirectional_edges = F.array(F.struct("a", "b", forward_rank), reversed_edge)
        edges = materialize(
            edges.filter(F.col("a") != F.col("b"))
            .select(F.inline(bidirectional_edges))
            .distinct()
        )
        edge_count = edges.count() // 2
        if edge_count <= (max_task_edges if contractions else 0):
            break
        self_candidate, neighbour_candidate = (
            F.struct(
                rank.alias("rank"),
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("id"),
            )
            for rank, endpoint in ((F.lit(0), "a"), (F.col("rank"), "b"))
        )
        contraction = edges.groupBy(F.col("a").alias("vertex")).agg(
            F.min(F.least(self_candidate, neighbour_candidate))["id"].alias("component")
        )
        contractions.append(contraction)
        edges = join_skewed_lookup(
            edges.filter(F.col("a") < F.col("b")),
            contraction.toDF("a", "merged_a"),
            ["a"],
        )
        edges = (
            join_skewed_lookup(edges, contraction.toDF("b", "merged_b"), ["b"])
            .select("merged_a", "merged_b")
            .toDF("a", "b")
        )

    labels = (
        edges.filter(F.col("a") > F.col("b")).drop("rank").toDF("vertex", "component")
    )
    if edge_count:
        labels = materialize(_resolve_components_in_one_task(labels))
    for contraction in reversed(contractions):
        joined = join_skewed_lookup(
            contraction, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = joined.select(
            "vertex", F.coalesce("later", "component").alias("component")
        )
    return labels


def _resolve_components_in_one_task(edges: DataFrame) -> DataFrame:
    """Map each vertex to the smallest vertex in its component. The edges must fit in a single task."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        vertices = (
            pa.chunked_array(
                [chunk for column in table.columns for chunk in column.chunks]
            )
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, vertices).to_numpy() for column in table.columns]
        )
        roots = np.arange(len(vertices))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.RecordBatch.from_arrays(
            [vertices, vertices.take(roots)], schema=table.schema
        )

    return edges.coalesce(1).mapInArrow(run_union_find, edges.schema)


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable terminal ``target``.

    ``edges`` has the columns ``source``, ``target``, ``hops`` and ``final``, which marks a terminal target. Terminal
    vertices must have no outgoing edges. In each iteration a vertex inherits its successors' complete paths and uses
    pointer jumping to skip successors with only one partial path. This never increases the number of partial paths and
    halves the length of a linear chain each time. Cycles are supported.
    """
    is_final = F.col("final")
    path_keys = ["source", "target", "final"]
    paths, totals = edges, None
    while True:
        paths = (
            paths.filter(F.col("source") != F.col("target"))
            .groupBy(*path_keys)
            .agg(F.min("hops").alias("hops"))
        )
        paths = materialize(paths)
        previous_totals = totals
        partial_count, *totals = paths.agg(
            F.count_if(~is_final),
            F.count_if(is_final),
            F.sum(F.when(is_final, F.col("hops"))),
        ).first()
        if not partial_count or totals == previous_totals:
            return paths.filter(is_final).drop("final")

        complete_paths = paths.filter(is_final)
        partial_paths = paths.filter(~is_final)
        branch_vertices = (
            partial_paths.groupBy("source")
            .count()
            .filter(F.col("count") > 1)
            .select("source")
        )
        suffixes = complete_paths.unionByName(
            join_skewed_lookup(partial_paths, branch_vertices, ["source"], "left_anti")
        )
        prefixes = partial_paths.select(
            "source", F.col("target").alias("via"), F.col("hops").alias("first_hops")
        )
        joined = join_skewed_lookup(
            prefixes, suffixes.withColumnRenamed("source", "via"), ["via"]
        )
        extended_paths = joined.select(
            *path_keys, (F.col("first_hops") + F.col("hops")).alias("hops")
        )
        paths_to_branches = join_skewed_lookup(
            partial_paths, branch_vertices.toDF("target"), ["target"], "left_semi"
        )
        paths = complete_paths.unionByName(paths_to_branches).unionByName(
            extended_paths
        )
