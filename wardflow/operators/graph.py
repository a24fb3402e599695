"""Connected components and PageRank over edge tables with 64-bit node ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from wardflow.operators.joins import find_hot_keys, lookup, salted_join
from wardflow.operators.sizes import estimated_bytes, fits_broadcast
from wardflow.sources.scratch import stage, stage_measured

_ITERATIONS_PER_STAGE = 5
_TRANSITION_BYTES_PER_PARTITION = 4 * 2**20
_DANGLING_NODE = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for every ``node`` linked to another in ``edges`` (``a``, ``b``).

    A component is identified by its lowest node id. Each iteration merges every node into its lowest-ranked
    neighbour and keeps only the edges between different groups. Ranks are rehashed each time, so even a path
    graph shrinks by a constant factor per iteration (randomised contraction: Bögeholz, Brand and Todor,
    2020). Fully contracted components drop out, and adjacency lists are never materialized.
    """
    edges, edge_count = _distinct_edges(edges)
    leader_mappings = []
    while edge_count:
        leaders = stage(
            _select_leaders(edges, len(leader_mappings)), "component-leaders"
        )
        leader_mappings.append(leaders)
        contracted = edges
        for end, other_end in (("a", "b"), ("b", "a")):
            contracted = lookup(
                contracted,
                leaders.toDF(end, f"leader_{end}"),
                end,
                spread_by=other_end,
                skew_of=edges,
            )
        edges, edge_count = _distinct_edges(
            contracted.selectExpr("leader_a AS a", "leader_b AS b")
        )

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for leaders in reversed(leader_mappings):
        resolved = lookup(
            leaders, labels.toDF("leader", "final"), "leader", spread_by="node"
        )
        labels = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    labels = stage(labels, "components")
    components = labels.groupBy("leader").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup(labels, components, "leader", spread_by="node").drop("leader")


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    staged, counts = stage_measured(undirected.distinct(), "component-edges")
    return staged, counts["rows"]


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked among the node and its neighbours.

    The first iteration ranks by node id, which resolves simple star graphs.
    """

    def rank_sql(column: str) -> str:
        return f"xxhash64({iteration}, {column})" if iteration else column

    ends = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_sql('a')} < {rank_sql('b')}, a, b) AS better",
    )
    return ends.groupBy("node").agg(
        expr(f"min_by(better, {rank_sql('better')}) AS leader")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``arrivals`` (incoming weight) of every ``node`` in a directed graph.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Scores start uniform and always
    sum to 1; the score of dangling nodes (no outgoing edges) is redistributed across all nodes.

    A virtual node tracks the total dangling score by receiving a copy of each edge into a dangling node.
    Each iteration is therefore a single join and aggregation, with no separate pass to sum dangling scores.
    """
    edges = stage(edges, "rank-links")
    nodes = (
        edges.selectExpr(
            "posexplode(array(source, target)) AS (inbound, node)", "weight"
        )
        .groupBy("node")
        .agg(
            expr("sum(weight * (1 - inbound)) AS departures"),
            expr("sum(weight * inbound) AS arrivals"),
        )
        .withColumn("place", monotonically_increasing_id())
    )
    nodes, counts = stage_measured(
        nodes, "rank-nodes", idle=expr("count_if(departures = 0)")
    )
    uniform_score = when(col("place") == _DANGLING_NODE, counts["idle"]).otherwise(
        1
    ) / max(counts["rows"], 1)
    virtual_node = edges.sparkSession.range(
        _DANGLING_NODE, _DANGLING_NODE + 1, numPartitions=1
    )
    scores = (
        nodes.select("place").union(virtual_node).withColumn("score", uniform_score)
    )
    transitions = stage(_build_transitions(edges, nodes, scores), "rank-moves")

    next_score = (1 - damping) * uniform_score + damping * expr("sum(score * share)")
    with _score_joiner(transitions, nodes) as join_transitions:
        for iteration in range(1, iterations + 1):
            contributions = join_transitions(scores).selectExpr(
                "to AS place", "score", "share"
            )
            scores = contributions.groupBy("place").agg(next_score.alias("score"))
            if iteration % _ITERATIONS_PER_STAGE == 0 or iteration == iterations:
                scores = stage(scores, "rank-scores")
    return nodes.join(scores, "place").select("node", "arrivals", "score")


@contextmanager
def _score_joiner(
    transitions: DataFrame, nodes: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins scores to ``transitions``, reusing the setup across iterations.

    There is one score per node, so the size of the staged nodes determines whether scores can be broadcast.
    If so, the transitions are partitioned by target and cached, and iterations need no shuffle.
    """
    if not fits_broadcast(nodes):
        hot_hashes = find_hot_keys(transitions, ["place"])
        yield lambda scores: salted_join(
            transitions, scores, ["place"], hot_hashes, spread_by="to", how="inner"
        )
        return
    by_target = transitions.repartition(
        estimated_bytes(transitions) // _TRANSITION_BYTES_PER_PARTITION + 1, "to"
    ).persist()
    try:
        yield lambda scores: by_target.join(broadcast(scores), "place")
    finally:
        by_target.unpersist()


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_scores: DataFrame
) -> DataFrame:
    """Build the transition matrix: the ``share`` of its score that node ``place`` passes to node ``to``.

    The virtual dangling node has a transition to every node and to itself, even if the share is 0,
    so no node is dropped between iterations.
    """
    sources = nodes.selectExpr("node AS source", "place", "departures")
    targets = nodes.selectExpr(
        "node AS target",
        f"if(departures = 0, array(place, {_DANGLING_NODE}), array(place)) AS places",
    )
    indexed_edges = lookup(edges, sources, "source", spread_by="target")
    indexed_edges = lookup(
        indexed_edges, targets, "target", spread_by="source", skew_of=edges
    )
    edge_transitions = indexed_edges.selectExpr(
        "place", "explode(places) AS to", "weight / departures AS share"
    )
    return edge_transitions.union(
        uniform_scores.select(lit(_DANGLING_NODE), "place", "score")
    )
