"""Detect accounts with bot-like bursts of activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row
from eventmart.functions.times import (
    MINUTE,
    epoch_micros,
    event_date,
    from_epoch_micros,
)
from eventmart.operators.windows import GroupWindow, apply_user_windows


def burst_accounts(
    fact: DataFrame, min_events: int = 10, span: int = MINUTE
) -> DataFrame:
    """Return the peak and burst day count of accounts with at least ``min_events`` distinct events within ``span``.

    Each event emits a +1 delta at its timestamp and a -1 delta ``span`` later. Unlike a sliding window, the
    running sum of these deltas costs the same regardless of how many events fall within the span.
    """
    micros = F.col("micros")
    rolling_count = F.col("load")
    deltas = [
        F.struct(
            (epoch_micros("event_time") + offset).alias("micros"),
            F.lit(delta).alias("change"),
        )
        for offset, delta in [(0, 1), (span, -1)]
    ]

    def compute_rolling_counts(events: DataFrame, window: GroupWindow) -> DataFrame:
        changes = events.distinct().select("user_id", F.inline(F.array(*deltas)))
        # At equal timestamps, -1 sorts before +1, so the last +1 row has the correct count for that timestamp.
        return window.with_running_total(
            changes, ["micros", "change"], F.col("change"), "load"
        )

    events = fact.select("user_id", "event_id", "event_time")
    timestamp = from_epoch_micros(micros)
    peak = first_row(
        [rolling_count.alias("peak_events"), timestamp.alias("peak_time")],
        [-rolling_count, micros],
    )
    return (
        apply_user_windows(events, compute_rolling_counts, needing=["event_time"])
        .filter((F.col("change") > 0) & (rolling_count >= min_events))
        .groupBy("user_id")
        .agg(
            peak.alias("peak"),
            F.count_distinct(event_date(timestamp)).alias("burst_days"),
        )
        .select("user_id", "peak.*", "burst_days")
    )
