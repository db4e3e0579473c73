"""Tests comparing the graph algorithms with plain Python searches on worst-case topologies."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from hfc_analytics.operators.graphs import connected_components, find_shortest_paths
from hfc_analytics.plans import audits, audits_sql
from hfc_analytics.schemas import PLANT_MAP
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    jan,
    make_source,
)


def shortest_path_lengths(start, edges):
    """Return the minimum hop count from ``start`` to each reachable vertex, using breadth-first search."""
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for successor in successors[vertex]:
            if successor not in distances:
                distances[successor] = distances[vertex] + 1
                queue.append(successor)
    return distances


def get_estimated_size_bytes(df):
    """Return the optimizer's size estimate for a DataFrame.

    If the estimate's digit count multiplies on every iteration, jobs on long chains never finish.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_connected_components_of_long_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    edges = [
        *((f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(300)),
        *(("", f"ray{i}") for i in range(200)),
        *(
            (f"v{a}", f"v{b}")
            for a, b in (rng.sample(range(150), 2) for _ in range(80))
        ),
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    components_df = connected_components(
        create_df(spark, "a string, b string", edges + [("x", "x")])
    )
    members = defaultdict(list)
    for vertex, component in components_df.collect():
        members[component].append(vertex)

    assert sorted(sum(members.values(), [])) == sorted({a for a, _ in undirected_edges})
    assert all(
        set(group) == set(shortest_path_lengths(group[0], undirected_edges))
        for group in members.values()
    )
    assert get_estimated_size_bytes(components_df) < 10**60


def test_shortest_paths_with_branches_and_cycles(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(70)) for _ in range(95)] + [
        (-1, -2),
        (-2, -1),
    ]
    edges_df = create_df(spark, "source bigint, target bigint", edges).selectExpr(
        "*", "1L AS hops", "target >= 60 AS final"
    )
    expected = [
        (start, end, hops)
        for start in range(60)
        for end, hops in shortest_path_lengths(start, edges).items()
        if end >= 60
    ]
    paths_df = find_shortest_paths(edges_df)
    assert_rows_equal(paths_df, expected)
    assert get_estimated_size_bytes(paths_df) < 10**6


def test_lineage_of_long_chain_and_high_fanout_channel(spark, tmp_path):
    def make_records(channel, names, days_ago):
        return [
            ("c", channel, name, "UP", jan(30, "22:00") - timedelta(days=days_ago))
            for name in names
        ]

    chain_rows = [
        record
        for age in range(150)
        for record in make_records("us1", [f"name{age}"], age)
    ]
    fanout_rows = [
        *make_records("us2", [f"oldest{i}" for i in range(20)], 2),
        *make_records("us2", [f"old{i}" for i in range(20)] + ["name40", "oldest3"], 1),
        *make_records("us2", [f"new{i}" for i in range(12)], 0),
    ]
    source = make_source(
        tmp_path,
        {PLANT_MAP: chain_rows + fanout_rows + make_records("us3", ["dead end"], 5)},
    )
    assert_matches_sql(
        audits.node_lineage(spark, source), source, audits_sql.NODE_LINEAGE
    )


@pytest.mark.parametrize("max_task_edges", [60, 1000])
def test_components_are_correct_when_single_task_processes_remaining_edges(
    spark, max_task_edges
):
    vertices = [f"v{i}" for i in random.Random(0).sample(range(400), 400)]
    groups = [vertices[:300], vertices[300:398], vertices[398:]]
    edges = [
        (group[i], group[i + 1])[:: (-1) ** i]
        for group in groups
        for i in range(len(group) - 1)
    ]
    edges += [edges[0], ("loop", "loop"), (None, vertices[0])]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"),
        max_task_edges=max_task_edges,
    )
    members_by_component = defaultdict(list)
    for vertex, component in components_df.collect():
        members_by_component[component].append(vertex)
    assert sorted(map(sorted, members_by_component.values())) == sorted(
        map(sorted, groups)
    )
    assert all(
        component in members for component, members in members_by_component.items()
    )
