"""Regional user metrics and user region history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import all_not_null, event_region
from eventmart.operators.joins import (
    expanding_join,
    find_hot_keys,
    is_hot_key,
    null_safe_join,
)
from eventmart.operators.ranking import ranking_order, top_k_per_group
from eventmart.operators.star import user_segment
from eventmart.operators.windows import GroupWindow, apply_user_windows


def top_users_per_region(staged: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` users per region by event count, with their share of the region's events."""
    counts = (
        staged.filter(all_not_null("user_id"))
        .groupBy(event_region(), "user_id")
        .agg(F.count("*").alias("events"))
    )
    top_users = top_k_per_group(
        counts, ["region"], ranking_order("events", ["user_id"]), k
    )
    totals = counts.groupBy("region").agg(F.sum("events").alias("total"))
    share = F.col("events") / F.col("total")
    return null_safe_join(top_users, totals, ["region"]).select(
        "region", "position", "user_id", "events", share.alias("share")
    )


def region_audience_overlap(dim: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for each pair of regions with users in common.

    Every pair of a user's regions appears in the result. Users with the same small region set are aggregated
    before generating pairs. Users with too many regions (hot keys) are paired with a skew-aware self-join instead.
    """
    user_key = ["user_id"]
    user_regions = (
        dim.filter(all_not_null("user_id", "region"))
        .select("user_id", "region")
        .distinct()
    )
    hot_keys = find_hot_keys(
        user_regions.groupBy(user_key).agg(F.pow(F.count("*"), 2).alias("pairs")),
        user_key,
        weight="pairs",
    )
    pairs = _count_pairs_by_region_set(
        user_regions.filter(~is_hot_key(user_regions, user_key, hot_keys))
    )
    if hot_keys:
        hot_rows = user_regions.filter(is_hot_key(user_regions, user_key, hot_keys))
        joined = expanding_join(
            hot_rows.toDF("user_id", "region_a"),
            hot_rows.toDF("user_id", "region_b"),
            user_key,
            hot_keys,
        )
        pairs = pairs.unionByName(
            joined.filter("region_a < region_b").groupBy("region_a", "region_b").count()
        )
    region_sizes = user_regions.groupBy("region").count()
    jaccard = F.col("shared_users") / (
        F.col("users_a") + F.col("users_b") - F.col("shared_users")
    )
    return (
        pairs.groupBy("region_a", "region_b")
        .agg(F.sum("count").alias("shared_users"))
        .join(region_sizes.toDF("region_a", "users_a"), "region_a")
        .join(region_sizes.toDF("region_b", "users_b"), "region_b")
        .select("region_a", "region_b", "shared_users", jaccard.alias("jaccard"))
    )


def user_region_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 user dimension with a new ``version`` each time a user's region changes.

    ``valid_to`` is exclusive, and null for the current version. If several regions share a timestamp, the
    one that sorts first is used.
    """
    region = F.col("region")
    timestamp = F.col("timestamp")
    version = F.col("version")

    def build_validity_periods(events: DataFrame, window: GroupWindow) -> DataFrame:
        deduplicated = events.groupBy("user_id", timestamp).agg(
            F.min(region).alias("region")
        )
        changes = window.with_previous(
            deduplicated, [timestamp], region, "left"
        ).filter(~region.eqNullSafe(F.col("left")))
        # Each region change opens a new version and closes the previous one.
        is_version_start = F.col("move") == version
        return (
            window.with_running_total(
                changes.drop("left"), [timestamp], F.lit(1), "move"
            )
            .withColumn(
                "version",
                F.explode(F.array("move", F.col("move") - 1).cast("array<int>")),
            )
            .filter(version > 0)
            .groupBy("user_id", version)
            .agg(
                F.max(F.when(is_version_start, region)).alias("region"),
                F.min(timestamp).alias("valid_from"),
                F.max(F.when(~is_version_start, timestamp)).alias("valid_to"),
            )
        )

    events = staged.select("user_id", timestamp, event_region())
    history = user_segment(
        apply_user_windows(
            events, build_validity_periods, needing=["timestamp", "region"]
        )
    )
    return history.select(
        "user_id", "version", "region", "user_segment", "valid_from", "valid_to"
    )


def fill_missing_regions(staged: DataFrame) -> DataFrame:
    """Forward-fill missing regions with the user's last known region as of the event timestamp.

    ``source`` records whether the region is the event's ``own``, ``last_seen`` or ``unknown``.
    """
    events = staged.select("event_id", "user_id", "timestamp", event_region())
    # At equal timestamps, the smallest region sorts immediately before the nulls, so it becomes the fill value.
    order_by = [F.asc("timestamp"), F.desc_nulls_last("region")]
    with_last_seen = apply_user_windows(
        events,
        lambda df, window: window.with_previous(
            df, order_by, F.col("region"), "last_seen"
        ),
        needing=["timestamp"],
    )
    null_key_events = events.filter(~all_not_null("user_id", "timestamp"))
    source = (
        F.when(all_not_null("region"), "own")
        .when(all_not_null("last_seen"), "last_seen")
        .otherwise("unknown")
    )
    return with_last_seen.unionByName(null_key_events, allowMissingColumns=True).select(
        "event_id",
        "user_id",
        "timestamp",
        F.coalesce("region", "last_seen").alias("region"),
        source.alias("source"),
    )


def _count_pairs_by_region_set(user_regions: DataFrame) -> DataFrame:
    """Explode each distinct region set into (``region_a``, ``region_b``) pairs with the set's user ``count``."""
    remaining_regions = F.slice("regions", F.col("index") + 2, F.size("regions"))
    return (
        user_regions.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .groupBy("regions")
        .count()
        .select("regions", "count", F.posexplode("regions").alias("index", "region_a"))
        .select("region_a", F.explode(remaining_regions).alias("region_b"), "count")
    )
