"""Streaming queries for user state and sessions. Out-of-order and arbitrarily late events are supported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.columns import first_row
from eventmart.functions.events import all_not_null, event_platform, event_region
from eventmart.functions.times import epoch_micros, from_epoch_micros
from eventmart.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    merge_sessions,
    assign_session_numbers,
)
from eventmart.sources.scratch import cached
from eventmart.streaming.sinks import KeyedTable, for_each_batch


def stream_user_state(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`user_states` table. Region and platform come from the latest event by event time."""
    latest = first_row(
        ["region", "platform"], [-epoch_micros("timestamp"), "region", "platform"]
    )
    updates_df = (
        staged.filter(all_not_null("user_id"))
        .select("user_id", "timestamp", event_region(), event_platform())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            latest.alias("latest"),
        )
        .withColumn("latest", F.when(all_not_null("last_seen"), F.col("latest")))
        .select("*", "latest.*")
    )
    return for_each_batch(
        updates_df, _state_table(staged.sparkSession, root).upsert, root, every
    )


def user_states(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per user with the event count, first and last event time, and latest region and platform."""
    return _state_table(spark, root).read()


def _state_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "user_id string, events long, first_seen timestamp_ntz, last_seen timestamp_ntz, region string, platform string"
    return KeyedTable(
        spark, f"{root}/table", schema, ["user_id"], divided_by=["user_id"]
    )


def stream_sessions(
    staged: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`sessions` table, merging two sessions when a late event closes the gap between them.

    Spark's session windows do not support update mode, and they process each user in a single task. Instead, each
    micro-batch is reduced to activity spans and merged with only the stored sessions those spans could affect.
    Only changed rows are written.
    """
    table = _session_table(staged.sparkSession, root)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                build_activity_spans(batch_df, "timestamp").drop("block")
            ) as spans_df,
            cached(_find_mergeable_sessions(table, spans_df)) as existing_df,
            cached(
                merge_sessions(
                    assign_session_numbers(existing_df.unionByName(spans_df))
                ).drop("session_no")
            ) as merged_df,
        ):
            updates_df = merged_df.join(existing_df, merged_df.columns, "left_anti")
            superseded_df = existing_df.join(
                merged_df, ["user_id", "started"], "left_anti"
            )
            table.upsert(updates_df, batch_id, deleted=superseded_df)

    return for_each_batch(
        staged.select("user_id", "timestamp"), upsert_sessions, root, every
    )


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return all sessions, including open ones, with their start time, end time and event count."""
    return _session_table(spark, root).read()


def _find_mergeable_sessions(table: KeyedTable, spans_df: DataFrame) -> DataFrame:
    """Return stored sessions that had not timed out by the user's earliest new span. End times never decrease."""
    cutoffs_df = spans_df.groupBy("user_id").agg(
        (F.min(epoch_micros("started")) - SESSION_GAP).alias("since")
    )
    min_cutoff = from_epoch_micros(
        F.lit(cutoffs_df.agg(F.min("since")).first()[0] or 0)
    )
    recent_df = table.read(
        matching=cutoffs_df.select("user_id"), where=F.col("ended") >= min_cutoff
    )
    return (
        recent_df.join(cutoffs_df, "user_id")
        .filter(epoch_micros("ended") >= F.col("since"))
        .drop("since")
    )


def _session_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "user_id string, started timestamp_ntz, ended timestamp_ntz, events long"
    return KeyedTable(
        spark, f"{root}/table", schema, ["user_id", "started"], divided_by=["user_id"]
    )
