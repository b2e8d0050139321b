"""Concurrent user metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row
from eventmart.functions.times import (
    HOUR,
    SECOND,
    epoch_micros,
    from_epoch_micros,
    time_bucket_start,
)
from eventmart.operators.sessions import (
    SESSION_GAP,
    build_activity_spans,
    merge_sessions,
    assign_session_numbers,
)


def peak_concurrent_users(fact: DataFrame, timeout: int = SESSION_GAP) -> DataFrame:
    """Compute each hour's peak concurrent user count and the earliest time it was reached.

    A user is active from each event until ``timeout`` microseconds later (exclusive). Session start and end deltas
    are summed within each second, then across the hour's seconds, so no window partition holds all of an hour's deltas.
    """
    sessions = merge_sessions(
        assign_session_numbers(
            build_activity_spans(fact, "event_time", timeout), timeout
        )
    )
    hour = F.col("hour")
    instant = F.col("instant")
    expires_at = epoch_micros("ended") + timeout
    deltas = F.array(
        F.struct(
            F.greatest(epoch_micros("started"), hour).alias("instant"),
            F.lit(1).alias("step"),
        ),
        F.struct(expires_at.alias("instant"), F.lit(-1).alias("step")),
    )
    peak = first_row(["users", "instant"], [-F.col("users"), "instant"]).alias("peak")
    return (
        sessions.withColumn(
            "hour",
            F.explode(
                F.sequence(
                    time_bucket_start("started", HOUR), expires_at - 1, F.lit(HOUR)
                )
            ),
        )
        .select("hour", F.inline(deltas))
        .filter(instant < hour + HOUR)
        .groupBy(
            "hour",
            (instant - F.pmod(instant, F.lit(SECOND))).alias("second"),
            "instant",
        )
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "users", F.sum("step").over(Window.partitionBy("second").orderBy("instant"))
        )
        .groupBy("hour", "second")
        .agg(F.sum("step").alias("net"), peak)
        .withColumn(
            "before",
            F.sum("net").over(Window.partitionBy("hour").orderBy("second"))
            - F.col("net"),
        )
        .select(
            "hour",
            (F.col("before") + F.col("peak.users")).alias("users"),
            "peak.instant",
        )
        .groupBy("hour")
        .agg(peak)
        .select(
            from_epoch_micros(hour).alias("hour_start"),
            F.col("peak.users").alias("peak_users"),
            from_epoch_micros("peak.instant").alias("peak_time"),
        )
    )
