"""Recommend creators that a user's community reacts to but the user has not reacted to yet.

Small communities (the ``circle`` column) are detected from the links. A creator's score is the fraction of the
community that links to them, smoothed by a global popularity prior with the weight of one member. The prior
breaks ties and ranks creators with no links from the community.

No cross join of users and creators is needed. Candidates come from the community and global rankings:
for a user with n links, the top k are among the first k + n + 1 entries of each, so the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.graph.communities import interaction_communities
from eventmart.graph.links import link_counts
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.overlap import with_group_size
from eventmart.operators.ranking import ranking_order, top_k_per_group, with_position
from eventmart.sources.scratch import Store, intermediate_tables, materialize

_POSITIONS_PER_TASK = 10_000


def recommend_creators(links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` creators per user with an outgoing link, excluding the user and already linked creators."""
    with intermediate_tables(links.sparkSession) as store:
        links = store(links.select("source", "target"))
        degrees = store(link_counts(links))
        # Skip coarsening: small communities better reflect their members' preferences.
        communities = interaction_communities(links, coarsen=False).select(
            "user_id", F.col("community").alias("circle")
        )
        users = store(
            with_group_size(
                degrees.filter("links_out > 0").join(communities, "user_id"),
                ["circle"],
                "members",
            )
        )
        creators = degrees.filter("links_in > 0").select(
            F.col("user_id").alias("creator_id"), "links_in"
        )
        global_ranking = store(
            with_position(creators, ranking_order("links_in", ["creator_id"]))
        )
        existing_links = links.toDF("user_id", "creator_id")

        positions = store(_generate_candidate_positions(users, k))
        community_candidates = salted_join(
            positions,
            _rank_creators_by_community(existing_links, users, global_ranking, store),
            ["circle", "position"],
        )
        global_candidates = salted_join(
            positions, global_ranking, ["position"]
        ).withColumn("in_circle", F.lit(0))
        prior = F.col("links_in") / (users.count() + 1)
        scored = (
            community_candidates.unionByName(global_candidates)
            .filter(F.col("user_id") != F.col("creator_id"))
            .groupBy("user_id", "creator_id")
            .agg(
                F.max((F.col("in_circle") + prior) / (F.col("members") + 1)).alias(
                    "score"
                )
            )
            .join(existing_links, ["user_id", "creator_id"], "left_anti")
        )
        top_creators = top_k_per_group(
            scored, ["user_id"], ranking_order("score", ["creator_id"]), k
        )
        return materialize(
            top_creators.select("user_id", "position", "creator_id", "score"),
            "recommendations",
        )


def _rank_creators_by_community(
    existing_links: DataFrame, users: DataFrame, global_ranking: DataFrame, store: Store
) -> DataFrame:
    """Rank creators within each community by links from its members (``in_circle``), then by global rank."""
    hot_keys = find_hot_keys(users, ["user_id"], weight="links_out")
    community_link_counts = (
        salted_join(
            existing_links, users.select("user_id", "circle"), ["user_id"], hot=hot_keys
        )
        .groupBy("circle", "creator_id")
        .agg(F.count("*").alias("in_circle"))
    )
    global_positions = global_ranking.withColumnRenamed("position", "overall")
    candidates = salted_join(
        store(community_link_counts), global_positions, ["creator_id"]
    )
    return with_position(
        candidates, ranking_order("in_circle", ["overall"]), within=["circle"]
    ).drop("overall")


def _generate_candidate_positions(users: DataFrame, k: int) -> DataFrame:
    """Generate one row per user and ranking ``position``, splitting high-degree users across tasks to avoid skew."""
    max_position = F.col("links_out") + k + 1
    chunk_start = F.col("first")
    positions = F.sequence(
        chunk_start, F.least(chunk_start + _POSITIONS_PER_TASK - 1, max_position)
    )
    return (
        users.withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_TASK))),
        )
        .repartition("user_id", "first")
        .select("user_id", "circle", "members", F.explode(positions).alias("position"))
    )
