"""User journey analytics: sessions, event transitions, platform switches and the engagement funnel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.events import is_type, all_not_null, event_platform
from eventmart.functions.times import HOUR, micros_between, time_bucket_start
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    assign_session_numbers,
)
from eventmart.operators.staging import union_batches
from eventmart.operators.windows import GroupWindow, apply_user_windows
from eventmart.sources.scratch import materialize

FUNNEL = ("like", "comment", "share", "post")


def user_sessions(fact: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize events on inactivity longer than ``gap``, counting events and distinct content items per session.

    For hot users, sessions are computed over time buckets and then joined back to the events.
    """
    timestamp = F.col("event_time")

    def sessionize(events: DataFrame, window: GroupWindow) -> DataFrame:
        if window.split:
            buckets = assign_session_numbers(
                build_activity_spans(events, "event_time", gap), gap
            )
            sessionized = salted_join(
                events.withColumn("block", time_bucket_start(timestamp, gap)),
                buckets,
                ["user_id", "block"],
            )
        else:
            sessionized = assign_session_numbers(
                events.withColumns({"started": timestamp, "ended": timestamp}), gap
            )
        return sessionized.groupBy("user_id", "session_no").agg(
            F.min(timestamp).alias("started"),
            F.max(timestamp).alias("ended"),
            F.count("*").alias("events"),
            F.count_distinct("content_id").alias("contents"),
        )

    return apply_user_windows(
        fact.select("user_id", timestamp, "content_id"),
        sessionize,
        needing=["event_time"],
    )


def event_transitions(fact: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute transition counts and probabilities between consecutive event types within a session.

    A redelivered row sorts next to its original, and identical consecutive events do not count as a transition.
    """
    order_by = ["event_time", "event_id", "event_type"]
    event = F.struct(*order_by)
    previous = F.col("previous")
    event_pairs = apply_user_windows(
        fact.select("user_id", *order_by),
        lambda events, window: window.with_previous(
            events, order_by, event, "previous"
        ),
        needing=order_by,
    )
    counts = (
        event_pairs.filter(
            (previous != event)
            & (micros_between("previous.event_time", "event_time") <= gap)
        )
        .groupBy(
            previous["event_type"].alias("from_type"),
            F.col("event_type").alias("to_type"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def platform_switches(staged: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count switches, distinct users and same-session switches (``within_visit``) from each platform to another.

    Events without a platform are skipped. Timestamp ties are broken by platform.
    """
    order_by = ["timestamp", "platform"]
    event_pairs = apply_user_windows(
        staged.select("user_id", "timestamp", event_platform()),
        lambda events, window: window.with_previous(
            events, order_by, F.struct(*order_by), "previous"
        ),
        needing=order_by,
    )
    return (
        event_pairs.filter(F.col("previous.platform") != F.col("platform"))
        .groupBy(
            F.col("previous.platform").alias("from_platform"),
            F.col("platform").alias("to_platform"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(micros_between("previous.timestamp", "timestamp") <= gap).alias(
                "within_visit"
            ),
        )
    )


def engagement_funnel(fact: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Count users who reach each funnel step strictly after the previous one, with the mean time to convert."""
    events = fact.filter(all_not_null("user_id", "event_time"))
    hot_users = find_hot_keys(
        fact.filter(F.col("event_type").isin(*steps[1:])), ["user_id"]
    )
    converted, summaries = None, []
    for step_number, event_type in enumerate(steps, start=1):
        step_events = events.filter(is_type(event_type)).select("user_id", "event_time")
        if converted is None:
            step_events = step_events.withColumn(
                "since", F.lit(None).cast("timestamp_ntz")
            )
        else:
            previous_step = converted.select(
                "user_id", F.col("reached_at").alias("since")
            )
            step_events = salted_join(
                step_events, previous_step, ["user_id"], hot=hot_users
            ).filter(F.col("event_time") > F.col("since"))
        converted = materialize(
            step_events.groupBy("user_id", "since").agg(
                F.min("event_time").alias("reached_at")
            ),
            "step",
        )
        summaries.append(
            converted.agg(
                F.lit(step_number).alias("step"),
                F.lit(event_type).alias("event_type"),
                F.count("*").alias("users"),
                F.avg(micros_between("since", "reached_at") / HOUR).alias("mean_hours"),
            )
        )
    conversion = F.try_divide("users", F.lag("users").over(Window.orderBy("step")))
    return union_batches(*summaries).select(
        "step", "event_type", "users", conversion.alias("conversion"), "mean_hours"
    )
