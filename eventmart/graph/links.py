"""Directed links between users: A links to B if A reacted to content that B posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import total
from eventmart.functions.events import all_non_empty, is_reaction, is_type
from eventmart.operators.joins import find_hot_keys, is_hot_key, salted_join
from eventmart.operators.staging import union_batches


def reaction_links(events: DataFrame) -> DataFrame:
    """Build the edge list: one row per ``source`` and ``target`` pair, with its number of ``reactions``.

    A content ID can have several creators, so hot keys are detected by estimated join output size. Reactions on
    hot keys are pre-aggregated per user and salted before the join to creators. Other keys rarely have multiple
    reactions per user, so pre-aggregating them would only add a shuffle.
    """
    max_join_rows = F.count_if(is_reaction()).cast("double") * F.count_if(
        is_type("post")
    )
    join_sizes = (
        events.filter(all_non_empty("content_id"))
        .groupBy("content_id")
        .agg(max_join_rows.alias("rows"))
    )
    hot_keys = find_hot_keys(join_sizes, ["content_id"], weight="rows")
    reactions = events.filter(
        is_reaction() & all_non_empty("user_id", "content_id")
    ).select("content_id", "user_id")
    reaction_counts = union_batches(
        reactions.filter(is_hot_key(reactions, ["content_id"], hot_keys))
        .groupBy("content_id", "user_id")
        .count(),
        reactions.filter(~is_hot_key(reactions, ["content_id"], hot_keys)).withColumn(
            "count", F.lit(1)
        ),
    )
    return (
        salted_join(
            reaction_counts,
            _get_distinct_posts(events).withColumnRenamed("user_id", "target"),
            ["content_id"],
            hot=hot_keys,
        )
        .filter(F.col("user_id") != F.col("target"))
        .groupBy(F.col("user_id").alias("source"), "target")
        .agg(F.sum("count").alias("reactions"))
    )


def explode_link_endpoints(links: DataFrame) -> DataFrame:
    """Explode each link into one row per endpoint, with ``user_id``, ``neighbour`` and an ``outgoing`` flag."""
    endpoints = [
        F.struct(
            F.col(user_col).alias("user_id"),
            F.col(neighbour_col).alias("neighbour"),
            F.lit(is_outgoing).alias("outgoing"),
        )
        for user_col, neighbour_col, is_outgoing in [
            ("source", "target", True),
            ("target", "source", False),
        ]
    ]
    return links.select("*", F.inline(F.array(*endpoints))).drop("source", "target")


def neighbours(links: DataFrame) -> DataFrame:
    """Return the undirected graph as distinct (``user_id``, ``neighbour``) pairs in both directions."""
    return explode_link_endpoints(links).select("user_id", "neighbour").distinct()


def link_counts(links: DataFrame) -> DataFrame:
    """Return the in-degree (``links_in``) and out-degree (``links_out``) of each linked user."""
    is_outgoing = F.col("outgoing")
    links_by_user = explode_link_endpoints(links).groupBy("user_id")
    return links_by_user.agg(
        F.count_if(~is_outgoing).alias("links_in"),
        F.count_if(is_outgoing).alias("links_out"),
    )


def creator_reach(events: DataFrame) -> DataFrame:
    """Return each creator's post count, reactions received, audience size and number of mutual links."""
    is_outgoing = F.col("outgoing")
    received = F.col("received")
    audience_stats = (
        explode_link_endpoints(reaction_links(events))
        .groupBy("user_id", "neighbour")
        .agg(
            F.sum(F.when(~is_outgoing, F.col("reactions"))).alias("received"),
            F.bool_or(is_outgoing).alias("returned"),
        )
        .groupBy("user_id")
        .agg(
            total(received).alias("reactions"),
            F.count(received).alias("audience"),
            F.count_if(received.isNotNull() & F.col("returned")).alias("mutuals"),
        )
    )
    post_counts = (
        _get_distinct_posts(events).groupBy("user_id").agg(F.count("*").alias("posts"))
    )
    return post_counts.join(audience_stats, "user_id", "left").fillna(0)


def _get_distinct_posts(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_type("post") & all_non_empty("user_id", "content_id"))
        .select("content_id", "user_id")
        .distinct()
    )
