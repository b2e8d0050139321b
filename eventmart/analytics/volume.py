"""Event volume over time. Window functions run on daily or hour-of-week aggregates, never on individual events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.events import all_not_null, event_platform
from eventmart.functions.times import event_date
from eventmart.operators.calendar import fill_missing_dates


def daily_volume(fact: DataFrame) -> DataFrame:
    """Count ``events`` per ``date`` from the first to the last event, filling missing dates with 0."""
    timestamped_events = fact.filter(all_not_null("event_time"))
    daily_counts = timestamped_events.groupBy(
        event_date("event_time").alias("date")
    ).agg(F.count("*").alias("events"))
    return fill_missing_dates(daily_counts, "date")


def daily_trend(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily volume with a 7-day moving average, running total and week-over-week change."""
    by_date = Window.orderBy("date")
    prev_week_events = F.lag("events", 7).over(by_date)
    return daily_volume(fact).select(
        "date",
        "events",
        F.avg("events").over(by_date.rowsBetween(-6, 0)).alias("avg_7d"),
        F.sum("events").over(by_date).alias("running_total"),
        F.try_divide(
            (F.col("events") - prev_week_events) * 100.0, prev_week_events
        ).alias("week_change_pct"),
    )


def daily_anomalies(
    fact: DataFrame, history_days: int = 28, tolerance: float = 5.0
) -> DataFrame:
    """Flag each day as a ``spike``, a ``drop`` or ``normal`` relative to a trailing window.

    The baseline is the window's median and the spread is its median absolute deviation, so an earlier outage or
    spike does not mask the next one. Days without a full history are excluded.
    """
    history = F.col("history")
    baseline = F.col("baseline")
    deviation = F.col("events") - baseline
    threshold = F.col("spread") * tolerance
    flag = (
        F.when(deviation > threshold, "spike")
        .when(-deviation > threshold, "drop")
        .otherwise("normal")
    )
    return (
        daily_volume(fact)
        .withColumn(
            "history",
            F.collect_list("events").over(
                Window.orderBy("date").rowsBetween(-history_days, -1)
            ),
        )
        .filter(F.size(history) == history_days)
        .withColumn("baseline", _median(history, history_days))
        .withColumn(
            "spread",
            _median(
                F.transform(history, lambda events: F.abs(events - baseline)),
                history_days,
            ),
        )
        .select("date", "events", "baseline", "spread", flag.alias("flag"))
    )


def weekday_hour_profile(staged: DataFrame) -> DataFrame:
    """Count events by platform, weekday (Monday is 1) and hour, with their share of the platform total."""
    weekday = F.weekday(event_date("timestamp")) + 1
    return (
        staged.filter(all_not_null("timestamp"))
        .groupBy(
            event_platform(),
            weekday.alias("weekday"),
            F.hour("timestamp").alias("hour"),
        )
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("platform")),
        )
    )


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (
        F.get(sorted_values, (length - 1) // 2) + F.get(sorted_values, length // 2)
    ) / 2.0
