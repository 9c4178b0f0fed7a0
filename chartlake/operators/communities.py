"""Louvain community detection on a weighted graph, by greedy modularity optimisation.

This is a parallel variant of Blondel et al., "Fast unfolding of communities in large networks"
(2008). Once node moves stop improving modularity, each community is contracted to one node and the
process repeats on the smaller graph. Every step is a join and an aggregation over the edges.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import make_loop_materializer, materialize


def detect_communities(
    undirected_edges: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Detect communities in undirected edges, each listed once as two nodes and an integer weight.

    Returns ``node``, ``strength`` (weighted degree) and ``group`` (community). Stops when a full
    level improves modularity by less than ``tolerance``. Communities grow only along edges, so
    they never span disconnected components. The result is deterministic.
    """
    edge_list = undirected_edges.toDF("one", "other", "weight")
    both_directions = F.array(
        F.struct(F.col("one").alias("node"), F.col("other").alias("neighbour")),
        F.struct(F.col("other").alias("node"), F.col("one").alias("neighbour")),
    )
    edges = materialize(edge_list.select(F.inline(both_directions), "weight"))
    total_weight = edges.agg(F.sum("weight")).first()[0]
    nodes = singletons = _init_singleton_communities(edges)
    modularity = _compute_modularity(edges, total_weight) if total_weight else None
    while modularity is not None:
        assignments, edges, new_modularity = _optimize_level(
            singletons, edges, total_weight, modularity
        )
        community_map = assignments.select(F.col("node").alias("part"), "group")
        prev_assignments = nodes.withColumnRenamed("group", "part")
        nodes = materialize(
            join_on_keys(prev_assignments, community_map, ["part"]).drop("part")
        )
        if new_modularity - modularity < tolerance:
            break
        singletons = _init_singleton_communities(edges)
        modularity = new_modularity
    return nodes


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    strength = F.sum("weight").alias("strength")
    return materialize(
        edges.groupBy("node").agg(strength, F.col("node").alias("group"))
    )


def _optimize_level(
    assignments: DataFrame, edges: DataFrame, total_weight: int, modularity: float
) -> tuple[DataFrame, DataFrame, float]:
    """Run one Louvain level and return the assignments, contracted graph and modularity.

    Stops when an iteration gains at most a quarter of the level's cumulative gain. At that point,
    contracting the communities gains more and runs on a smaller graph.
    """
    contracted, initial_modularity = edges, modularity
    materialize_moves, materialize_graph = (
        make_loop_materializer(edges.sparkSession, keep) for keep in (3, 2)
    )
    for iteration in itertools.count():
        proposed = assignments
        for direction in (1, -1):
            proposed = materialize_moves(
                _move_nodes(proposed, edges, total_weight, iteration, direction)
            )
        proposed_graph = materialize_graph(_contract_graph(edges, proposed))
        gain = _compute_modularity(proposed_graph, total_weight) - modularity
        if gain > 0:
            assignments = proposed
            contracted = proposed_graph
            modularity = modularity + gain
        if gain <= (modularity - initial_modularity) / 4:
            return assignments, contracted, modularity


def _move_nodes(
    assignments: DataFrame,
    edges: DataFrame,
    total_weight: int,
    iteration: int,
    direction: int,
) -> DataFrame:
    """Move each node to its best neighbouring community in one direction of a hash ordering.

    All moves in a step go in the same direction, so two neighbours can never swap communities.
    """
    neighbours = assignments.select(
        F.col("node").alias("neighbour"), F.col("group").alias("option")
    )
    current = assignments.select(
        "node", F.col("group").alias("option"), F.lit(0).alias("weight")
    )
    candidates = (
        join_on_keys(
            edges.filter(F.col("node") != F.col("neighbour")), neighbours, ["neighbour"]
        )
        .select("node", "option", "weight")
        .union(current)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = assignments.groupBy(F.col("group").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = join_on_keys(
        join_on_keys(candidates, assignments, ["node"]), volumes, ["option"]
    )

    is_current = F.col("option") == F.col("group")
    strength = F.col("strength")
    volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(0)
    gain = F.col("weight") - strength * (volume_without_node / total_weight)
    left_hash, right_hash = [
        F.xxhash64(F.lit(iteration), name) for name in ("group", "option")
    ][::direction]
    return (
        candidates.filter(is_current | (left_hash < right_hash))
        .groupBy("node", "strength")
        .agg(F.max(F.struct(gain, is_current, "option"))["option"].alias("group"))
    )


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate edges by community. Intra-community edges become self-loops."""
    for endpoint in ("node", "neighbour"):
        communities = assignments.select(F.col("node").alias(endpoint), "group")
        edges = (
            join_on_keys(edges, communities, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _compute_modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute modularity with each node as its own community. Exact sums keep it deterministic."""
    loop_weight = F.when(
        F.col("node") == F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    volume = F.sum("weight").cast("decimal(18, 0)")
    nodes = edges.groupBy("node").agg(
        F.sum(loop_weight).alias("inside"), (volume * volume).alias("square")
    )
    internal_weight, squared_volume_sum = nodes.agg(
        F.sum("inside"), F.sum("square")
    ).first()
    return internal_weight / total_weight - int(squared_volume_sum) / total_weight**2
