"""Test the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsync.operators.components import connected_components
from shelfsync.operators.hierarchy import ancestry
from shelfsync.operators.overlap import count_pairwise_overlap
from shelfsync.operators.set_cover import greedy_set_cover
from shelfsync.plans.holdings import rollout_order
from shelfsync.specs import build_spec_sql
from shelfsync.tasks.graphs import label_connected_components
from tests.support import query_duckdb, session_settings, collect_sorted_tuples


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def reference_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def reference_set_cover(sets: dict) -> list[tuple]:
    remaining, covered, selected = dict(sets), set(), []
    while remaining:
        best = min(
            remaining, key=lambda set_id: (-len(remaining[set_id] - covered), set_id)
        )
        selected.append((best, len(sets[best]), len(sets[best] - covered)))
        covered |= remaining.pop(best)
    return selected


def random_holdings(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    shared_holdings = [(set_id, -1) for set_id in range(-3, 9)]
    return shared_holdings + [
        (rng.randrange(-3, 7), rng.randrange(40)) for _ in range(70)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_components_are_labeled_with_min_node_id(edges):
    left, right = np.array(edges).T
    roots = label_connected_components(left, right, 20)
    for component in reference_components(edges):
        assert {roots[node] for node in component} == {min(component)}


def test_connected_components_handles_long_chain_split_across_batches(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 2000)
    chain = list(zip(nodes[:999], nodes[1:1000]))
    star = [(nodes[1000], node) for node in nodes[1000:1600]]
    random_edges = [tuple(rng.sample(nodes[1600:], 2)) for _ in range(200)]
    edges = rng.sample(chain + star + random_edges, 1799)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        labels_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
        actual = collect_sorted_tuples(labels_df, "leader", "node")
    assert len(actual) == len({node for edge in edges for node in edge})
    assert set(map(frozenset, group_by_key(actual).values())) == reference_components(
        edges
    )


def test_ancestry_handles_deep_chain_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(130)} | {
        130: 120,
        200: 200,
        201: 999,
        202: None,
    }
    expected = []
    for start in parents:
        path = [start]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [(start, ancestor, depth) for depth, ancestor in enumerate(path)]
    organizations_df = spark.createDataFrame(
        parents.items(), "org_id bigint, parent_org_id bigint"
    )
    assert collect_sorted_tuples(ancestry(organizations_df)) == sorted(expected)


def test_pairwise_overlap_matches_intersection_sizes(spark):
    holdings = random_holdings(0) + [(99, 99)]
    sets = group_by_key(holdings)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    df = spark.createDataFrame(holdings, "holder bigint, thing bigint")
    assert collect_sorted_tuples(count_pairwise_overlap(df, "thing", "holder")) == [
        row for row in expected if row[2]
    ]


@pytest.mark.parametrize(("seed", "shortlist_size"), [(1, 1), (2, 3), (3, 5), (4, 18)])
def test_greedy_set_cover_is_independent_of_shortlist_size(spark, seed, shortlist_size):
    holdings = random_holdings(seed)
    df = spark.createDataFrame(holdings, "holder bigint, thing bigint")
    assert greedy_set_cover(
        df, "thing", "holder", shortlist_size
    ) == reference_set_cover(group_by_key(holdings))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_rollout_order_matches_reference_set_cover(request, spark, tables):
    source = request.getfixturevalue(tables)
    holdings = query_duckdb(source, build_spec_sql("current_holdings"))
    selected = reference_set_cover(
        group_by_key((row["tenant_id"], row["feed_number"]) for row in holdings)
    )
    cumulative_coverage = np.cumsum([gain for _, _, gain in selected])
    expected = [
        (step + 1, *selection, cumulative_coverage[step])
        for step, selection in enumerate(selected)
    ]
    assert collect_sorted_tuples(rollout_order(spark, source)) == expected
