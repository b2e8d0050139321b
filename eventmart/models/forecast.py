"""Daily event volume forecasts by event type."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.events import EVENT_TYPES
from eventmart.functions.times import event_date, is_between


def daily_volume_forecast(
    fact: DataFrame,
    start: date,
    days: int = 14,
    seasonality_days: int = 84,
    level_days: int = 28,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count per event type for each of ``days`` dates from ``start``.

    The forecast is the type's level over the ``level_days`` before ``start``, multiplied by a weekday factor
    estimated across all types over the last ``seasonality_days``. Both use medians to be robust to spikes and outages.
    Events are aggregated once, so the window functions run on a fixed-size grid of types and days.
    """
    day, actual = F.col("day"), F.col("actual")
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.pmod(day, F.lit(7)))
    first_active_day = F.min(F.when(actual > 0, day)).over(global_window)
    median_total = F.median(F.when(F.col("is_history"), F.col("day_total")))
    weekday_factor = F.try_divide(
        median_total.over(weekday_window), median_total.over(global_window)
    )
    is_recent = F.col("is_history") & (day >= -level_days)
    level = F.median(F.when(is_recent, F.try_divide(actual, "factor"))).over(
        Window.partitionBy("event_type")
    )
    return (
        _build_dense_daily_counts(fact, start, max(seasonality_days, level_days), days)
        .withColumn(
            "is_history",
            F.coalesce((day >= first_active_day) & (day < 0), F.lit(False)),
        )
        .withColumn("day_total", F.sum(actual).over(Window.partitionBy(day)))
        .withColumn("factor", F.coalesce(weekday_factor, F.lit(1.0)))
        .withColumn("forecast", F.coalesce(level, F.lit(0.0)) * F.col("factor"))
        .filter(day >= 0)
        .select(
            "event_type",
            F.date_add(F.lit(start), day).alias("date"),
            "actual",
            "forecast",
        )
    )


def _build_dense_daily_counts(
    fact: DataFrame, start: date, history_days: int, days: int
) -> DataFrame:
    """Count events as ``actual`` per type and ``day`` offset from ``start``, filling gaps with 0."""
    in_date_range = is_between(
        "event_time", start - timedelta(history_days), start + timedelta(days)
    )
    events = fact.filter(F.col("event_type").isin(*EVENT_TYPES) & in_date_range).select(
        "event_type",
        F.datediff(event_date("event_time"), F.lit(start)).alias("day"),
        F.lit(1).alias("actual"),
    )
    grid = fact.sparkSession.range(-history_days, days, numPartitions=1).select(
        F.explode(F.lit(list(EVENT_TYPES))).alias("event_type"),
        F.col("id").cast("int").alias("day"),
        F.lit(0).alias("actual"),
    )
    return (
        events.unionByName(grid)
        .groupBy("event_type", "day")
        .agg(F.sum("actual").alias("actual"))
    )
