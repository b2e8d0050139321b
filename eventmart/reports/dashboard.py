"""Dashboard reports.

The region and platform reports attribute *all* of a user's events to *each* region or platform the user
has ever appeared in, so their totals can exceed the event count. :func:`apportion_region_activity`
and :func:`count_events_by_origin` avoid this double counting.

Events are pre-aggregated per user before any join. The join then yields one row per dimension row,
regardless of user activity, and only the fact table's ``user_id`` column is read.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.events import event_platform, event_region
from eventmart.functions.times import event_date
from eventmart.operators.ranking import (
    ranking_order,
    order_by_date,
    order_by_measure,
    top_k_rows,
)
from eventmart.operators.star import count_events_per_user
from eventmart.sources.catalog import scan_warehouse

TOP_USERS = 20


def count_events_by_type(fact: DataFrame) -> DataFrame:
    """Return the ``count`` per ``event_type``, unordered."""
    return fact.groupBy("event_type").count()


def count_activity_by_region(per_user: DataFrame, dim: DataFrame) -> DataFrame:
    """Return unordered ``activity`` per ``region`` from per-user ``events`` and distinct (user, region) pairs."""
    return (
        per_user.join(dim, "user_id")
        .groupBy("region")
        .agg(F.sum("events").alias("activity"))
    )


def count_events_by_platform(per_user: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return ``events`` per ``platform``, unordered. Users with multiple regions are not double counted."""
    user_platforms = platforms.select("user_id", "platform").distinct()
    return (
        per_user.join(user_platforms, "user_id")
        .groupBy("platform")
        .agg(F.sum("events").alias("events"))
    )


def events_by_type(fact: DataFrame) -> DataFrame:
    """Count events per type, most frequent first."""
    return order_by_measure(count_events_by_type(fact), "count", ["event_type"])


def activity_by_region(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Count all events of the users seen in each region, highest count first."""
    return order_by_measure(
        count_activity_by_region(count_events_per_user(fact), dim),
        "activity",
        ["region"],
    )


def count_events_by_day(fact: DataFrame) -> DataFrame:
    """Count events per calendar day of ``event_time``, earliest first. Days without events are omitted."""
    return order_by_date(
        fact.groupBy(event_date("event_time").alias("date")).agg(
            F.count("*").alias("events")
        )
    )


def events_by_platform(fact: DataFrame, platforms: DataFrame) -> DataFrame:
    """Count all events of the users seen on each platform, highest count first."""
    return order_by_measure(
        count_events_by_platform(count_events_per_user(fact), platforms),
        "events",
        ["platform"],
    )


def user_activity(fact: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the distinct (user, region, platform) rows of active users, each with the user's total event count."""
    return (
        platforms.select("user_id", "region", "platform")
        .join(count_events_per_user(fact), "user_id")
        .distinct()
    )


def top_users(activity: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` rows of :func:`user_activity` by event count. A user can appear more than once."""
    return top_k_rows(
        activity, ranking_order("events", ["user_id", "region", "platform"]), k
    )


def compute_region_share(by_region: DataFrame) -> DataFrame:
    """Compute each region's percentage of total ``activity``, which is not the same as the total event count."""
    total = by_region.agg(F.sum("activity")).scalar()
    return by_region.select(
        "region",
        "activity",
        F.try_divide(F.col("activity") * 100.0, total).alias("share_pct"),
    )


def apportion_region_activity(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Return each region's ``activity`` and its ``events`` with each user's count split evenly across their regions.

    ``events`` sums to the event count of the users in the dimension, so it shows how inflated ``activity`` is.
    """
    region_counts = dim.groupBy("user_id").agg(F.count("*").alias("regions"))
    return (
        dim.join(count_events_per_user(fact).join(region_counts, "user_id"), "user_id")
        .groupBy("region")
        .agg(
            F.sum("events").alias("activity"),
            F.sum(F.col("events") / F.col("regions")).alias("events"),
        )
    )


def count_events_by_origin(staged: DataFrame) -> DataFrame:
    """Count events and distinct users by event-level region, platform and type, including all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up columns: 4 for region, 2 for platform and 1 for type.
    Events are pre-aggregated per user and combination, so the cube expands that smaller table, not the raw events.
    """
    per_user = staged.groupBy(
        event_region(), event_platform(), "event_type", "user_id"
    ).count()
    return (
        per_user.cube("region", "platform", "event_type")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("count").alias("events"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("level", "region", "platform", "event_type", "events", "users")
    )


def build_dashboard_reports(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five dashboard reports from a star schema, keyed by name."""
    fact = star["fact_events"]
    platforms = star["dim_user_platforms"]
    return {
        "by_type": events_by_type(fact),
        "by_day": count_events_by_day(fact),
        "by_region": activity_by_region(fact, star["dim_users"]),
        "by_platform": events_by_platform(fact, platforms),
        "top_users": top_users(user_activity(fact, platforms)),
    }


def refresh_reports(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """Build the five reports from the current tables in database ``db``. Fails if a table is missing."""
    return build_dashboard_reports(scan_warehouse(spark, db))
