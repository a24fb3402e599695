"""Test connected components and PageRank against Python reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import assert_rows, read_records
from wardflow.operators.graph import connected_components, page_rank
from wardflow.queries import reports


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def reference_pagerank(edges, iterations):
    nodes = {node for edge in edges for node in edge}
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in edges.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = Counter()
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return [(node, in_weights[node], score) for node, score in scores.items()]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(1000)),
        *((-(2**63), leaf) for leaf in range(2000, 2500)),
        *(rng.sample(range(5000, 5600), 2) for _ in range(300)),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        components_df,
        reference_components({node for edge in edges for node in edge}, edges),
    )


def test_patient_identity_clusters(spark, data_dir):
    match_fields = {
        row["patient_id"]: (
            row["name"].strip().lower(),
            row["dob"],
            re.sub("[^0-9]", "", row["contact_no"] or ""),
        )
        for row in read_records(data_dir, "patients")
    }
    edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(match_fields, 2)
        if sum(
            left == right != ""
            for left, right in zip(match_fields[left_id], match_fields[right_id])
        )
        >= 2
    ]
    assert_rows(
        reports.patient_identity_clusters(spark, data_dir),
        reference_components(match_fields, edges),
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    "links",
    [
        pytest.param(
            {(-1, 2): 3, (-1, 3): 1, (2, 3): 1, (2, 4): 2, (5, -1): 1},
            id="two idle nodes",
        ),
        pytest.param(
            {(1, 2): 1, (2, 3): 4, (3, 2): 1},
            id="no idle node and one that nothing leads to",
        ),
    ],
)
def test_page_rank(spark, request, links, large):
    if large:
        request.getfixturevalue("as_if_large")
    edges_df = spark.createDataFrame(
        [(*edge, n) for edge, n in links.items()],
        "source long, target long, weight long",
    )
    assert_rows(page_rank(edges_df, iterations=3), reference_pagerank(links, 3))


def test_doctor_flow_rank(spark, data_dir):
    histories = defaultdict(list)
    for visit in read_records(data_dir, "appointments"):
        if visit["status"] == "Completed":
            sort_key = visit["appointment_date"], visit["appointment_id"]
            histories[visit["patient_id"]].append((sort_key, visit["doctor_id"]))
    transitions = (
        pair
        for visits in histories.values()
        for pair in pairwise(doctor for _, doctor in sorted(visits))
    )
    edges = Counter(
        (source, target) for source, target in transitions if source != target
    )
    assert_rows(
        reports.doctor_flow_rank(spark, data_dir), reference_pagerank(edges, 20)
    )
