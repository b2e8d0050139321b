"""Content metrics: engagement, trends and reaction delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row
from eventmart.functions.events import (
    REACTIONS,
    all_non_empty,
    is_reaction,
    is_type,
    all_not_null,
)
from eventmart.functions.times import SECOND, event_date, micros_between
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.percentiles import compute_exact_percentiles
from eventmart.operators.ranking import ranking_order, top_k_per_group
from eventmart.sources.scratch import materialize

_DELAY_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def content_engagement(fact: DataFrame) -> DataFrame:
    """Build the content dimension: each item's original author, post time, reaction counts and audience size."""
    counts = {
        f"{event_type}s": F.count_if(is_type(event_type)) for event_type in REACTIONS
    }
    per_user = (
        fact.filter(all_non_empty("content_id"))
        .groupBy("content_id", "user_id")
        .agg(
            F.bool_or(is_type("post")).alias("posted"),
            F.min(F.when(is_type("post"), F.col("event_time"))).alias("posted_at"),
            F.bool_or(is_reaction()).alias("reacted"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("author", F.when(F.col("posted"), F.col("user_id")))
    )
    return (
        per_user.groupBy("content_id")
        .agg(
            first_row(["author", "posted_at"], ["posted_at", "author"]).alias("post"),
            *(F.sum(name).alias(name) for name in counts),
            F.count_if(F.col("reacted") & all_not_null("user_id")).alias("audience"),
        )
        .select("content_id", "post.*", *counts, "audience")
    )


def trending_content(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` content items per day by day-over-day increase in distinct users."""
    previous_day_window = (
        Window.partitionBy("content_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-1, -1)
    )
    growing_content = (
        fact.filter(all_not_null("user_id", "event_time") & all_non_empty("content_id"))
        .groupBy("content_id", event_date("event_time").alias("date"))
        .agg(F.count_distinct("user_id").alias("users"))
        .withColumn(
            "gain",
            F.col("users")
            - F.coalesce(F.sum("users").over(previous_day_window), F.lit(0)),
        )
        .filter(F.col("gain") > 0)
    )
    top_content = top_k_per_group(
        growing_content, ["date"], ranking_order("gain", ["content_id"]), k
    )
    return top_content.select("date", "position", "content_id", "users", "gain")


def get_first_post_times(fact: DataFrame) -> DataFrame:
    """Return each content item's earliest post time as ``posted_at``, ignoring posts without a timestamp."""
    posts = fact.filter(
        is_type("post") & all_not_null("event_time") & all_non_empty("content_id")
    )
    return posts.groupBy("content_id").agg(F.min("event_time").alias("posted_at"))


def get_reactions_after_post(fact: DataFrame, posts: DataFrame) -> DataFrame:
    """Return reactions at or after their content's ``posted_at``, with the ``delay`` in microseconds."""
    reactions = fact.filter(
        is_reaction() & all_not_null("event_time") & all_non_empty("content_id")
    )
    reactions = reactions.select("content_id", "user_id", "event_type", "event_time")
    matched = salted_join(
        reactions, posts, ["content_id"], hot=find_hot_keys(fact, ["content_id"])
    )
    return matched.withColumn(
        "delay", micros_between("posted_at", "event_time")
    ).filter(F.col("delay") >= 0)


def reaction_delay(fact: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and p99 post-to-reaction delay in seconds for each reaction type."""
    delays = materialize(
        get_reactions_after_post(fact, get_first_post_times(fact)).select(
            "event_type", "delay"
        ),
        "delays",
    )
    percentiles = compute_exact_percentiles(
        delays, "event_type", REACTIONS, "delay", list(_DELAY_PERCENTILES.values())
    )
    return percentiles.groupBy("event_type", F.col("size").alias("reactions")).agg(
        *(
            (F.max(F.when(F.col("percent") == percent, F.col("delay"))) / SECOND).alias(
                name
            )
            for name, percent in _DELAY_PERCENTILES.items()
        )
    )
