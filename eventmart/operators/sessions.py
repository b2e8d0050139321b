"""Sessionization: group each user's activity into sessions separated by an inactivity gap.

Sessions are built from activity spans. A span is a single event, a stored session, or a user's activity
in one time bucket. Bucketing limits even the most active user to 48 spans per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.events import all_not_null
from eventmart.functions.times import MINUTE, micros_between, time_bucket_start

SESSION_GAP = 30 * MINUTE


def build_activity_spans(
    events_df: DataFrame, time_col: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate ``started``, ``ended`` and ``events`` per user and time bucket (``block``).

    A bucket is too short to contain a session boundary.
    """
    return (
        events_df.filter(all_not_null("user_id", time_col))
        .groupBy("user_id", time_bucket_start(time_col, gap).alias("block"))
        .agg(
            F.min(time_col).alias("started"),
            F.max(time_col).alias("ended"),
            F.count("*").alias("events"),
        )
    )


def assign_session_numbers(spans_df: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add ``session_no`` to spans, which may overlap. A session ends when inactivity exceeds ``gap``."""
    user_window = Window.partitionBy("user_id").orderBy("started")
    previous_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        micros_between(previous_max_end, "started") > gap, F.lit(True)
    )
    session_no = F.count_if("_opens").over(user_window).cast("int")
    return (
        spans_df.withColumn("_opens", is_new_session)
        .withColumn("session_no", session_no)
        .drop("_opens")
    )


def merge_sessions(sessionized_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`assign_session_numbers` to one row per session."""
    return sessionized_df.groupBy("user_id", "session_no").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("events").alias("events"),
    )
