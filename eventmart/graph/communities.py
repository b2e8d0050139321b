"""Community detection on the user interaction graph.

Implements the Louvain method (Blondel et al., 2008) with synchronous updates. In each sweep, users move to the
neighbouring community with the highest modularity gain. Communities are then collapsed into single nodes, and
the process repeats on the coarsened graph. Unlike label propagation, this penalises large communities, so an
account that reacts to every user does not merge the whole graph into one.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import total, sum_if
from eventmart.graph.components import (
    apply_group_merges,
    label_groups,
    relabel_endpoints,
)
from eventmart.graph.links import neighbours
from eventmart.operators.joins import find_hot_keys, repeated_join, salted_join
from eventmart.sources.scratch import Store, intermediate_tables, materialize

# Only a hash-based sample of nodes may move per sweep, to keep neighbours from oscillating between communities.
_NODE_MOVE_PERCENT = 70

# Sampling can leave a sweep with no gain by chance, so a level ends only after this many consecutive stalled sweeps.
_MAX_STALLED_SWEEPS = 2


def interaction_communities(
    links: DataFrame, min_gain: float = 0.001, coarsen: bool = True
) -> DataFrame:
    """Return each linked user's ``degree`` and ``community``, labelled by its minimum user ID.

    Sweeps and levels each continue while they improve modularity by at least ``min_gain``. Only the first level
    runs on the full graph. If ``coarsen`` is false, no further levels run, so communities stay small.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    with intermediate_tables(links.sparkSession) as store:
        edges = store(neighbours(links))
        total_degree = max(edges.count(), 1)
        assignments, modularity = _optimize_modularity(
            edges.withColumn("weight", F.lit(1)), total_degree, min_gain, store
        )
        previous_modularity = -math.inf
        while coarsen and modularity - previous_modularity >= min_gain:
            hot_keys = find_hot_keys(
                assignments, ["user_id"], weight="degree", at_most=total_degree
            )
            grouped_edges = relabel_endpoints(edges, assignments, hot_keys).groupBy(
                "user_id", "neighbour"
            )
            previous_modularity = modularity
            merges, modularity = _optimize_modularity(
                store(grouped_edges.agg(F.count("*").alias("weight"))),
                total_degree,
                min_gain,
                store,
            )
            assignments = store(apply_group_merges(assignments, merges, total_degree))
        communities = label_groups(assignments).select(
            "user_id", "degree", F.col("name").alias("community")
        )
        return materialize(communities, "communities")


def _optimize_modularity(
    edges: DataFrame, total_degree: int, min_gain: float, store: Store
) -> tuple[DataFrame, float]:
    """Return the best assignments (``user_id``, ``degree``, ``group``) found for a weighted graph, and their modularity."""
    nodes = store(edges.groupBy("user_id").agg(F.sum("weight").alias("degree")))
    is_self_loop = F.col("user_id") == F.col("neighbour")
    # Zero-weight self-loops make each node's current group a candidate alongside its neighbours' groups.
    self_loops = nodes.withColumns({"neighbour": F.col("user_id"), "weight": F.lit(0)})
    hot_keys = find_hot_keys(nodes, ["user_id"], weight="degree", at_most=total_degree)
    outgoing_edges = salted_join(
        edges.filter(~is_self_loop), nodes, ["user_id"], hot=hot_keys
    )
    num_nodes = nodes.count()
    self_loop_weight = edges.filter(is_self_loop).agg(total("weight")).first()[0]
    assignments = nodes.withColumn("group", F.col("user_id"))
    best_assignments = assignments
    best_modularity = -math.inf
    last_improved_sweep = 0
    with repeated_join(
        outgoing_edges.unionByName(self_loops), ["neighbour"], hot_keys
    ) as join_edges:
        for sweep in count():
            volumes = assignments.groupBy("group").agg(F.sum("degree").alias("volume"))
            senders = assignments.select(F.col("user_id").alias("neighbour"), "group")
            messages = salted_join(
                senders,
                volumes,
                ["group"],
                hot=find_hot_keys(senders, ["group"], at_most=num_nodes),
            )
            can_move = (
                F.pmod(F.xxhash64(F.lit(sweep), "user_id"), F.lit(100))
                < _NODE_MOVE_PERCENT
            )
            candidates = (
                join_edges(messages)
                .filter(is_self_loop | can_move)
                .groupBy("user_id", "degree", "group", "volume")
                .agg(
                    F.sum("weight").alias("ties"),
                    F.bool_or(is_self_loop).alias("is_own"),
                )
            )
            moves = store(_select_best_communities(candidates, total_degree))
            # The statistics describe each node before it moves, so this is the modularity of the previous sweep.
            modularity = _modularity(moves, self_loop_weight, total_degree)
            if modularity - best_modularity >= min_gain:
                last_improved_sweep = sweep
            if modularity > best_modularity:
                best_assignments, best_modularity = assignments, modularity
            if sweep - last_improved_sweep >= _MAX_STALLED_SWEEPS:
                break
            assignments = moves.select(*assignments.columns)
    return best_assignments, best_modularity


def _modularity(moves: DataFrame, self_loop_weight: int, total_degree: int) -> float:
    """Compute modularity from exact integer sums, so that convergence does not depend on partitioning."""
    degree_product = F.col("own_volume").cast("decimal(19)") * F.col("degree")
    internal_weight, degree_product_sum = moves.agg(
        total("own_ties"), total(degree_product)
    ).first()
    return (internal_weight + self_loop_weight) / total_degree - int(
        degree_product_sum
    ) / total_degree**2


def _select_best_communities(candidates: DataFrame, total_degree: int) -> DataFrame:
    """Select the group with the highest modularity gain for each node, preferring its current group on a tie."""
    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("degree")
    ).otherwise(0)
    gain = F.col("ties") - F.col("degree") * (volume_without_node / total_degree)
    best_group = F.min(F.struct(-gain, ~F.col("is_own"), "group"))["group"]
    current_group_stats = (
        sum_if(F.col("is_own"), name).alias(f"own_{name}")
        for name in ("ties", "volume")
    )
    return candidates.groupBy("user_id", "degree").agg(
        best_group.alias("group"), *current_group_stats
    )
