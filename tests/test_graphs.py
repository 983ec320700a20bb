"""Test the graph algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_records, to_sorted_rows
from tests.rows import create_dataframe, request
from tollbook.operators.graph import connected_components
from tollbook.operators.similarity import similar_set_groups
from tollbook.operators.topology import compute_route_pagerank, count_route_transitions
from tollbook.operators.visitors import SESSION_GAP
from tollbook.sources.dataset import access_logs
from tollbook.workspace import get_shared_dir


def partition(member_labels) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_groups(sets: dict[str, set]) -> set[frozenset]:
    labels = {name: name for name in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if (
            overlap >= 2
            and 2 * overlap >= len(sets[left] | sets[right])
            and labels[left] != labels[right]
        ):
            labels |= {
                name: labels[left] for name in labels if labels[name] == labels[right]
            }
    return partition(labels.items())


def reference_flow_rank(requests: list[dict]) -> list[tuple]:
    events = [
        (row["remote_addr"], row["timestamp"], row["http_route"]) for row in requests
    ]
    events = sorted(event for event in events if None not in event)
    transitions = Counter(
        (prev[2], curr[2])
        for prev, curr in pairwise(events)
        if prev[0] == curr[0]
        and prev[2] != curr[2]
        and curr[1] - prev[1] <= SESSION_GAP
    )
    routes = sorted({route for _, _, route in events})
    counts = np.array(
        [[transitions[source, target] for target in routes] for source in routes]
    )
    outgoing = counts.sum(axis=1)
    probabilities = np.where(
        outgoing[:, None], counts / np.maximum(outgoing, 1)[:, None], 1 / len(routes)
    )
    scores = np.linalg.solve(
        np.eye(len(routes)) - 0.85 * probabilities.T,
        np.full(len(routes), 0.15 / len(routes)),
    )
    return list(
        zip(
            routes,
            counts.sum(axis=0).tolist(),
            outgoing.tolist(),
            scores.tolist(),
            strict=True,
        )
    )


def test_connected_components_on_long_chain_and_star(spark):
    edges = [
        *pairwise(range(200)),
        *((-1, leaf) for leaf in range(-50, -1)),
        (3, 3),
        (1, 0),
    ]
    result = connected_components(
        create_dataframe(
            spark, ({"a": a, "b": b} for a, b in edges), {"a": "int", "b": "int"}
        )
    )
    assert partition(to_sorted_rows(result.select("node", "component"))) == {
        frozenset(range(200)),
        frozenset(range(-50, 0)),
    }


def test_similar_set_groups_match_brute_force_with_high_overlap(spark):
    rng = Random(4)
    dense_sets = [set(rng.sample(range(12), 10)) for _ in range(300)]
    sparse_sets = [set(rng.sample(range(6, 36), rng.randint(1, 7))) for _ in range(120)]
    sets = {
        f"set {n}": items
        for n, items in enumerate(
            [*dense_sets, *sparse_sets, {99}, {99}, {97, 98}, {97, 98}]
        )
    }
    rows = (
        {"name": name, "item": item} for name, items in sets.items() for item in items
    )
    members = create_dataframe(spark, rows, {"name": "string", "item": "bigint"})
    result = similar_set_groups(members, Fraction(1, 2), min_common=2, first_probes=2)
    expected = brute_force_groups(sets)
    assert sum(len(group) > 1 for group in expected) > 5
    assert partition(to_sorted_rows(result.select("name", "group"))) == expected


def test_pagerank_matches_reference_on_edge_case_data(spark, awkward_data):
    logs = access_logs(spark, awkward_data)
    assert_same_rows(
        compute_route_pagerank(logs), reference_flow_rank(to_records(logs))
    )


def test_splitting_hot_addresses_by_minute_preserves_transition_counts(
    spark, awkward_data
):
    logs = access_logs(spark, awkward_data)
    split = count_route_transitions(logs, most_sorted=20)
    unsplit = count_route_transitions(logs)
    assert_same_rows(split.dropna(), unsplit.dropna())
    assert_same_rows(
        split.select("target").distinct(), unsplit.select("target").distinct()
    )


def test_pagerank_handles_closed_cycle_dangling_node_and_isolated_node(spark):
    walks = {"1": "abab", "2": "ca", "3": "cd", "4": "e"}
    rows = [
        request(f"00:0{n}", route, remote_addr=address)
        for address in walks
        for n, route in enumerate(walks[address])
    ]
    assert_same_rows(
        compute_route_pagerank(create_dataframe(spark, rows)), reference_flow_rank(rows)
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_connected_components_without_broadcast_leaves_one_checkpoint(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    checkpoints_before = set(shared_dir.glob("**/rdd-*"))
    edges = create_dataframe(
        spark,
        ({"a": node, "b": node + 3} for node in range(57)),
        {"a": "int", "b": "int"},
    )
    components = connected_components(edges).select("node", "component")
    assert partition(to_sorted_rows(components)) == {
        frozenset(range(start, 60, 3)) for start in range(3)
    }
    assert len(set(shared_dir.glob("**/rdd-*")) - checkpoints_before) == 1
