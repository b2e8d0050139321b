"""User influence scores computed with PageRank.

Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import total
from eventmart.graph.links import link_counts
from eventmart.operators.joins import find_hot_keys, repeated_join
from eventmart.operators.staging import union_batches
from eventmart.sources.scratch import intermediate_tables, materialize


def influence_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each linked user's PageRank ``score``, in-degree and out-degree. Scores sum to 1.

    The scores of dangling nodes (users with no outgoing links) are redistributed evenly across all users.
    """
    has_out_links = F.col("links_out") > 0
    contribution = F.col("score") / F.col("links_out")
    with intermediate_tables(links.sparkSession) as store:
        links = store(links.select("source", "target"))
        users = store(link_counts(links))
        num_users = max(users.count(), 1)
        scores = users.withColumn("score", F.lit(1 / num_users))
        with repeated_join(
            links, ["source"], find_hot_keys(users, ["user_id"], weight="links_out")
        ) as join_links:
            for _ in range(iterations):
                contributions = scores.filter(has_out_links).select(
                    F.col("user_id").alias("source"), contribution.alias("share")
                )
                messages = join_links(contributions).select(
                    F.col("target").alias("user_id"), "share"
                )
                dangling_mass = (
                    scores.filter(~has_out_links).agg(total("score")).scalar()
                )
                score = (1 - damping) / num_users + damping * (
                    F.col("received") + dangling_mass / num_users
                )
                scores = store(
                    union_batches(users, messages)
                    .groupBy("user_id")
                    .agg(
                        F.max("links_out").alias("links_out"),
                        total("share").alias("received"),
                    )
                    .select("user_id", "links_out", score.alias("score"))
                )
        return materialize(
            users.join(scores.select("user_id", "score"), "user_id"), "influence"
        )
