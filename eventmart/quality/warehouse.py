"""Data quality checks for a loaded star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.functions.columns import zero_if_null, total, sum_if
from eventmart.functions.events import all_not_null, segment_for_region
from eventmart.functions.times import date_key
from eventmart.operators.joins import salted_join
from eventmart.operators.staging import union_batches
from eventmart.operators.star import (
    count_events_per_user,
    fact_events,
    get_latest_events,
    union_tables,
)
from eventmart.sources.scratch import materialize


def star_integrity_check(star: Mapping[str, DataFrame]) -> DataFrame:
    """Run eight integrity checks and return the number of ``violations`` per ``check_name``.

    The checks cover duplicate event IDs, null user IDs, incorrect date keys, incorrect segments, users with
    multiple regions, and users or regions that are present in one table but missing from another.
    """
    fact = star["fact_events"]
    users = star["dim_users"]
    duplicates = fact.agg(
        (F.count("*") - F.count_distinct("event_id")).alias("repeated_event_id")
    )
    return _unpivot_check_results(
        duplicates,
        _check_user_integrity(fact, users),
        _count_dimension_mismatches(star),
    )


def tables_in_step(star: Mapping[str, DataFrame]) -> DataFrame:
    """Run only the two consistency checks that fail when the tables come from different loads."""
    orphans = _check_user_integrity(star["fact_events"], star["dim_users"]).select(
        "orphan_event"
    )
    return _unpivot_check_results(orphans, _count_dimension_mismatches(star))


def upsert_preview(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Preview an upsert of the staged events on ``event_id`` without modifying the fact table.

    Counts the staged IDs (``events``) and the ``stored_rows`` they would replace, grouped by ``effect``:
    ``inserted``, ``unchanged`` or ``changed``. ``fields`` lists the columns that differ in any stored row.
    """
    fields = ["user_id", "event_type", "content_id", "event_time"]
    latest = get_latest_events(fact_events(staged)).select(
        "event_id", F.struct(*fields).alias("new")
    )
    latest = materialize(latest, "winners")
    diff_flags = [
        F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name])).alias(name)
        for name in fields
    ]
    matched = (
        salted_join(fact, latest, ["event_id"])
        .groupBy("event_id")
        .agg(F.count("*").alias("rows"), *diff_flags)
    )
    changed = F.nullif(
        F.concat_ws(",", *(F.when(F.col(name), name) for name in fields)), F.lit("")
    )
    effect = (
        F.when(~all_not_null("rows"), "inserted")
        .when(changed.isNull(), "unchanged")
        .otherwise("changed")
    )
    return (
        latest.join(matched, "event_id", "left")
        .groupBy(effect.alias("effect"), changed.alias("fields"))
        .agg(F.count("*").alias("events"), total("rows").alias("stored_rows"))
    )


def audit_join_fanout(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Count users and events by join fan-out, i.e. the number of dimension rows per user."""
    rows_per_user = dim.groupBy("user_id").count()
    return (
        count_events_per_user(fact)
        .join(rows_per_user, "user_id", "left")
        .groupBy(zero_if_null("count").alias("dim_rows"))
        .agg(F.count("*").alias("users"), F.sum("events").alias("events"))
        .withColumn("joined_rows", F.col("events") * F.col("dim_rows"))
    )


def _unpivot_check_results(*results: DataFrame) -> DataFrame:
    return union_batches(
        *(df.unpivot([], df.columns, "check_name", "violations") for df in results)
    )


def _check_user_integrity(fact: DataFrame, users: DataFrame) -> DataFrame:
    wrong_key = ~F.col("date_key").eqNullSafe(date_key("event_time"))
    wrong_segment = ~F.col("user_segment").eqNullSafe(segment_for_region("region"))
    combined = union_batches(
        fact.select("user_id", wrong_key.alias("wrong_key")),
        users.select("user_id", wrong_segment.alias("wrong_segment")),
    )
    per_user = combined.groupBy("user_id").agg(
        F.count("wrong_key").alias("events"),
        F.count("wrong_segment").alias("dim_rows"),
        F.count_if("wrong_key").alias("wrong_keys"),
        F.count_if("wrong_segment").alias("wrong_segments"),
    )
    has_user_id = all_not_null("user_id")
    dim_rows = F.col("dim_rows")
    return per_user.agg(
        sum_if(~has_user_id, "events").alias("null_user"),
        total("wrong_keys").alias("wrong_date_key"),
        sum_if(has_user_id & (dim_rows == 0), "events").alias("orphan_event"),
        F.count_if(has_user_id & (F.col("events") == 0)).alias("idle_user"),
        F.count_if(has_user_id & (dim_rows > 1)).alias("multi_region_user"),
        total("wrong_segments").alias("wrong_segment"),
    )


def _count_dimension_mismatches(star: Mapping[str, DataFrame]) -> DataFrame:
    in_users = F.col("dimension") == "dim_users"
    pairs = union_tables(
        {name: star[name] for name in schemas.DIMENSIONS}, "dimension"
    ).groupBy("user_id", "region")
    mismatch_flags = pairs.agg(
        (F.bool_and(in_users) == F.bool_or(in_users)).alias("one_sided")
    )
    return mismatch_flags.agg(F.count_if("one_sided").alias("dimension_mismatch"))
