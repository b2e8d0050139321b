"""Shortest-path distances from each user to the top creator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.graph.links import link_counts
from eventmart.operators.joins import HotKeys, find_hot_keys, salted_join
from eventmart.operators.ranking import ranking_order
from eventmart.operators.staging import union_batches
from eventmart.sources.scratch import Store, intermediate_tables, materialize

# Most users are visited within a few hops. Pruning their links at this interval keeps long paths cheap to traverse.
_PRUNE_INTERVAL_HOPS = 4


def hops_to_top_creator(links: DataFrame) -> DataFrame:
    """Find each linked user's shortest path to the ``creator`` with the highest in-degree.

    ``hops`` is the path length, or null if there is no path. ``via`` is the next hop; the smallest user ID breaks ties.
    """
    with intermediate_tables(links.sparkSession) as store:
        links = store(links.select("source", "target"))
        users = store(link_counts(links))
        top_creator = users.orderBy(*ranking_order("links_in", ["user_id"])).first()
        creator_id = F.lit(top_creator.user_id if top_creator else None).cast("string")
        hot_keys = find_hot_keys(
            users.withColumn("links", F.greatest("links_in", "links_out")),
            ["user_id"],
            weight="links",
        )
        distances = _reverse_bfs(
            links.toDF("user_id", "via"),
            users.filter(F.col("user_id") == creator_id),
            hot_keys,
            store,
        )
        all_users = users.select("user_id", creator_id.alias("creator"))
        return materialize(all_users.join(distances, "user_id", "left"), "hops")


def _reverse_bfs(
    links: DataFrame, start_users: DataFrame, hot_keys: HotKeys, store: Store
) -> DataFrame:
    """Run a breadth-first search from ``start_users`` over reversed links, materializing one layer per hop."""
    layers = [
        start_users.select(
            "user_id", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
        )
    ]
    num_pruned_layers = 0
    while not layers[-1].isEmpty():
        if len(layers) - num_pruned_layers > _PRUNE_INTERVAL_HOPS:
            links = store(
                salted_join(
                    links,
                    union_batches(*layers[num_pruned_layers:-1]),
                    ["user_id"],
                    "left_anti",
                    hot_keys,
                )
            )
            num_pruned_layers = len(layers) - 1
        frontier = layers[-1].select(F.col("user_id").alias("via"))
        candidates = (
            salted_join(links, frontier, ["via"], "left_semi", hot_keys)
            .groupBy("user_id")
            .agg(F.lit(len(layers)).alias("hops"), F.min("via").alias("via"))
        )
        layers.append(
            store(
                candidates.join(
                    union_batches(*layers[num_pruned_layers:]), "user_id", "left_anti"
                )
            )
        )
    return union_batches(*layers)
