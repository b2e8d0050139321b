"""Streaming aggregations for the hourly count and region activity reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.events import all_not_null
from eventmart.functions.times import (
    DAY,
    HOUR,
    event_date,
    from_epoch_micros,
    micros_between,
    time_bucket_start,
)
from eventmart.operators.staging import STAGED, validate_events
from eventmart.streaming.sinks import KeyedTable, append_to_files, for_each_batch


def stream_hourly_counts(
    delivered: DataFrame, root: str, every: str | None = None, max_days_late: int = 30
) -> list[StreamingQuery]:
    """Incrementally update :func:`hourly_counts` and append rejected rows with a ``reason`` to ``<root>/refused/table``.

    Lateness depends only on an event's own batch time, so batches may arrive out of order and every row is either
    counted or rejected. There is no watermark: the state is one count per hour and event type.
    """
    lag = micros_between("event_time", "batch_time")
    reason = (
        F.when(F.col("outcome") != STAGED, F.col("outcome"))
        .when(lag.isNull(), "no_time")
        .when(lag < 0, "in_the_future")
        .when(lag > max_days_late * DAY, "too_late")
    )
    validated_df = validate_events(delivered).withColumn("reason", reason)
    counts_df = (
        validated_df.filter(~all_not_null("reason"))
        .groupBy(
            from_epoch_micros(time_bucket_start("event_time", HOUR)).alias(
                "hour_start"
            ),
            "event_type",
        )
        .agg(F.count("*").alias("events"))
    )
    rejected_df = validated_df.filter(all_not_null("reason")).select(
        *delivered.columns, "reason"
    )
    return [
        for_each_batch(
            counts_df, _hourly_table(delivered.sparkSession, root).upsert, root, every
        ),
        append_to_files(rejected_df, f"{root}/refused", every),
    ]


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the event counts per wall-clock hour and event type."""
    return _hourly_table(spark, root).read()


def _hourly_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "hour_start timestamp_ntz, event_type string, events long"
    return KeyedTable(spark, f"{root}/table", schema, ["hour_start", "event_type"])


def stream_region_activity(
    staged_df: DataFrame, dim_users_df: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`region_activity`, attributing each event to all its user's regions in the dimension.

    Each micro-batch is pre-aggregated by user and day before the join to avoid skew from very active users.
    """
    table = _region_table(staged_df.sparkSession, root)
    regions_df = dim_users_df.select(
        "user_id", "region", F.lit(True).alias("known_user")
    )

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            events_df.groupBy("user_id", event_date("timestamp").alias("date"))
            .count()
            .join(regions_df, "user_id", "left")
            .fillna({"known_user": False})
            .groupBy("date", "region", "known_user")
            .agg(F.sum("count").alias("activity"))
        )
        table.add(deltas_df, batch_id)

    return for_each_batch(
        staged_df.select("user_id", "timestamp"), process_batch, root, every
    )


def region_activity(spark: SparkSession, root: str) -> DataFrame:
    """Read the activity per day and region. ``known_user`` is false for users missing from the dimension."""
    return _region_table(spark, root).read()


def _region_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "date date, region string, known_user boolean, activity long"
    return KeyedTable(spark, f"{root}/table", schema, ["date", "region", "known_user"])
