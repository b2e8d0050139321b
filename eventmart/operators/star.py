"""The star schema: a fact table with one row per staged event, and two user dimensions.

Region and device are event-level attributes, so a user has one dimension row for each
observed combination.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.functions.events import (
    HOME_REGION,
    all_not_null,
    event_platform,
    event_region,
    segment_for_region,
)
from eventmart.functions.times import date_key, event_date
from eventmart.operators.joins import null_safe_join, salted_join
from eventmart.operators.ranking import ranking_order, top_k_per_group
from eventmart.operators.staging import union_batches


def select_user_attributes(staged_df: DataFrame) -> DataFrame:
    """Select ``user_id``, ``region`` and ``platform`` for each event."""
    return staged_df.select("user_id", event_region(), event_platform())


def user_segment(df: DataFrame, home: str = HOME_REGION) -> DataFrame:
    """Add ``user_segment``: ``Domestic`` where ``region`` is exactly ``home``, else ``International``."""
    return df.withColumn("user_segment", segment_for_region("region", home))


def event_attributes(staged_df: DataFrame) -> DataFrame:
    """Return each event's region, platform, segment and date as top-level columns."""
    return staged_df.select(
        "event_id",
        "user_id",
        event_region(),
        event_platform(),
        segment_for_region("metadata.region").alias("user_segment"),
        event_date("timestamp").alias("date"),
    )


def fact_events(staged_df: DataFrame) -> DataFrame:
    """Build the fact table with event time and date key but no metadata. Duplicates are kept."""
    event_time = F.col("timestamp")
    return staged_df.select(
        *schemas.EVENT_FIELDS,
        event_time.alias("event_time"),
        date_key(event_time).alias("date_key")
    )


def dim_users(staged_df: DataFrame) -> DataFrame:
    """Return one row per distinct user and region, including nulls, with the region's segment."""
    return derive_user_dimension(select_user_attributes(staged_df))


def derive_user_dimension(user_regions_df: DataFrame) -> DataFrame:
    """Derive the user dimension from any table with ``user_id`` and ``region``, such as the platform dimension."""
    return user_segment(user_regions_df.select("user_id", "region").distinct())


def dim_user_platforms(staged_df: DataFrame) -> DataFrame:
    """Return one row per distinct user, region and platform, including nulls."""
    return select_user_attributes(staged_df).distinct()


def build_star(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and both dimensions, keyed by table name."""
    return {
        "fact_events": fact_events(staged_df),
        "dim_users": dim_users(staged_df),
        "dim_user_platforms": dim_user_platforms(staged_df),
    }


def reconcile_dimensions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Reconcile both dimensions with each other and with the fact table, so that joins do not drop events.

    Each dimension is backfilled with the (user, region) pairs found only in the other. Users missing from both
    get a row with a null region. Backfilled rows have a null platform.
    """
    join_keys = ["user_id", "region"]
    existing_keys_df = union_batches(
        *(tables[name].select(join_keys) for name in schemas.DIMENSIONS)
    ).distinct()
    missing_users_df = (
        count_events_per_user(tables["fact_events"])
        .select("user_id")
        .join(existing_keys_df, "user_id", "left_anti")
    )
    required_df = user_segment(union_batches(existing_keys_df, missing_users_df))
    return {
        name: union_batches(
            tables[name],
            null_safe_join(required_df, tables[name], join_keys, "left_anti"),
        ).select(schema.names)
        for name, schema in schemas.DIMENSIONS.items()
    }


def get_latest_events(fact_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the latest row. Break ties by user, type and content, ascending."""
    order_by = ranking_order(
        "event_time", ["user_id", "event_type", "content_id", "date_key"]
    )
    return top_k_per_group(fact_df, ["event_id"], order_by, 1).drop("position")


def count_events_per_user(events_df: DataFrame) -> DataFrame:
    """Count rows per non-null ``user_id`` as ``events``."""
    return (
        events_df.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("events"))
    )


def join_events_with_users(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Join each event to all of its user's dimension rows. Events with no matching user are dropped.

    The dimension grows with the data, so no broadcast is forced. Hot user keys are salted to handle skew.
    """
    return salted_join(fact_df, dim_df, ["user_id"]).select(
        *fact_df.columns, "region", "user_segment"
    )


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, adding each row's source table name as the first column, ``label_col``."""
    return union_batches(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items())
    )
