"""Data quality audits for raw and staged events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.functions.columns import first_row, zero_if_null, sum_if
from eventmart.functions.times import (
    DAY,
    HOUR,
    epoch_micros,
    event_date,
    micros_between,
)
from eventmart.operators.joins import find_hot_keys, is_hot_key
from eventmart.operators.staging import (
    INVALID_TIMESTAMP,
    NULL_ID,
    drop_null_ids,
    flatten_metadata,
    filter_timestamped_events,
    validate_events,
    warn_on_null_ids,
)
from eventmart.sources.scratch import materialize

PROFILED_FIELDS = (
    *schemas.EVENT_FIELDS,
    "timestamp",
    "metadata.device",
    "metadata.region",
)
PAYLOAD_FIELDS = (
    "user_id",
    "event_type",
    "content_id",
    "timestamp",
    "device",
    "region",
)


def audit_null_ids(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of null event IDs. Runs eagerly to log a warning if any are found."""
    null_ids = F.count_if(F.col("event_id").isNull())
    audit = raw.agg(
        F.count("*").alias("total_rows"),
        null_ids.alias("null_ids"),
        (null_ids > 0).alias("has_null_ids"),
    )
    audit = materialize(audit, "audit")
    warn_on_null_ids(audit.first().null_ids)
    return audit


def profile_fields(
    raw: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Return one row per string field with its null, empty and distinct counts, max length and most frequent value.

    All fields are profiled in a single scan, and rows are pre-aggregated by value before grouping by field alone.
    """
    field_values = F.array(
        *(
            F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
            for name in fields
        )
    )
    counts = raw.select(F.inline(field_values)).groupBy("field", "value").count()
    placeholder_rows = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field"),
        F.lit(None).alias("value"),
        F.lit(0).alias("count"),
    )
    value = F.col("value")
    non_null_count = F.when(value.isNotNull(), F.col("count"))
    most_frequent = first_row(
        [value.alias("top_value"), non_null_count.alias("top_count")],
        [-non_null_count, value],
    )
    return (
        counts.unionByName(placeholder_rows)
        .groupBy("field")
        .agg(
            sum_if(value.isNull(), "count").alias("nulls"),
            sum_if(value == "", "count").alias("empties"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent.alias("commonest"),
        )
        .select(
            "field", "nulls", "empties", "distinct_values", "max_length", "commonest.*"
        )
    )


def deduplicate_events(raw: DataFrame) -> DataFrame:
    """Return the latest record for each event ID, with counts of its ``deliveries`` and payload ``variants``.

    Ties within a batch are broken by the payload that sorts first. Non-skewed IDs are shuffled once. Hot keys
    with too many rows for one task, as the empty ID may have, are pre-aggregated by payload.
    """
    events = flatten_metadata(drop_null_ids(raw))
    key = ["event_id"]
    hot_keys = find_hot_keys(events, key)
    non_skewed = _get_latest_deliveries(
        events.filter(~is_hot_key(events, key, hot_keys)).repartition(*key)
    )
    return (
        non_skewed.union(
            _get_latest_deliveries(events.filter(is_hot_key(events, key, hot_keys)))
        )
        if hot_keys
        else non_skewed
    )


def _get_latest_deliveries(events: DataFrame) -> DataFrame:
    by_payload = events.groupBy("event_id", *PAYLOAD_FIELDS)
    variants = by_payload.agg(
        F.max("batch_time").alias("batch_time"), F.count("*").alias("deliveries")
    )
    latest = first_row(
        [*PAYLOAD_FIELDS, "batch_time"], [-epoch_micros("batch_time"), *PAYLOAD_FIELDS]
    )
    return (
        variants.groupBy("event_id")
        .agg(
            latest.alias("latest"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("variants"),
        )
        .select("event_id", "latest.*", "deliveries", "variants")
    )


def build_late_arrival_report(raw: DataFrame) -> DataFrame:
    """Count events by arrival delay in calendar days, with the cumulative share received within each delay."""
    days_late = F.datediff(event_date("batch_time"), event_date("event_time"))
    delay_counts = (
        filter_timestamped_events(raw)
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("batch_time").alias("batches"),
        )
    )
    running_total = F.sum("events").over(Window.orderBy("days_late"))
    return delay_counts.withColumn(
        "cumulative_share", running_total / F.sum("events").over(Window.partitionBy())
    )


def delivery_health(raw: DataFrame) -> DataFrame:
    """Return per-batch health metrics to help identify when a producer failed or started lagging.

    ``late`` counts events that occurred more than a day before their batch. ``repeats`` counts duplicates of an ID
    seen in an earlier batch or within the same batch. The window runs over only one row per batch.
    """
    outcome = F.col("outcome")
    batch_metrics = (
        validate_events(raw)
        .groupBy("batch_time")
        .agg(
            F.count("*").alias("events"),
            F.count_if(outcome == NULL_ID).alias("null_ids"),
            F.count_if(outcome == INVALID_TIMESTAMP).alias("bad_times"),
            F.count_if(micros_between("event_time", "batch_time") > DAY).alias("late"),
        )
    )
    first_deliveries = (
        drop_null_ids(raw)
        .groupBy("event_id")
        .agg(F.min("batch_time").alias("batch_time"))
    )
    batch_gap_micros = micros_between(
        F.lag("batch_time").over(Window.orderBy("batch_time")), "batch_time"
    )
    return batch_metrics.join(
        first_deliveries.groupBy("batch_time").count(), "batch_time", "left"
    ).select(
        *batch_metrics.columns,
        (F.col("events") - F.col("null_ids") - zero_if_null("count")).alias("repeats"),
        (batch_gap_micros / HOUR).alias("hours_since_previous"),
    )
