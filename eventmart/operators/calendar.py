"""Tables at daily or weekly grain, which stay small regardless of event volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.times import date_key, event_date, week_start


def build_dim_dates(fact: DataFrame) -> DataFrame:
    """Build the ``date_key`` dimension for every day from the first event to the last. Monday is ``weekday`` 1."""
    date_range = F.sequence(
        event_date(F.min("event_time")), event_date(F.max("event_time"))
    )
    weekday = F.weekday("date") + 1
    return (
        fact.agg(date_range.alias("days"))
        .select(F.explode("days").alias("date"))
        .select(
            date_key("date").alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            week_start("date").alias("week"),
            weekday.alias("weekday"),
            (weekday > 5).alias("is_weekend"),
        )
    )


def fill_missing_dates(counts: DataFrame, date_col: str, step: int = 1) -> DataFrame:
    """Add zero-filled rows for missing dates between the first and last ``date_col``, ``step`` days apart."""
    days_to_next = F.coalesce(
        F.datediff(F.lead(date_col).over(Window.orderBy(date_col)), date_col),
        F.lit(step),
    )
    measures = [name for name in counts.columns if name != date_col]
    return (
        counts.withColumn("_until_next", days_to_next)
        .withColumn(
            "_offset",
            F.explode(F.sequence(F.lit(0), F.col("_until_next") - step, F.lit(step))),
        )
        .select(
            F.date_add(date_col, F.col("_offset")).alias(date_col),
            *(
                F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
