"""Concentration metrics for the distribution of events across users and content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.events import all_not_null


def engagement_concentration(
    fact: DataFrame,
    fields: Sequence[str] = ("user_id", "content_id"),
    percents: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """Compute each field's exact Gini coefficient and the share of events from its most frequent values.

    The top p percent is rounded up to a whole number of values. Only the distinct event counts are sorted,
    not the values themselves; N events produce fewer than sqrt(2N) distinct counts.
    """
    frequency = F.col("each")
    num_tied = F.col("tied")
    num_above = F.col("busier")
    num_values = F.col("distinct_values")
    total_events = F.sum(frequency * num_tied)
    field_window = Window.partitionBy("field")

    def compute_top_share(percent: int) -> Column:
        num_remaining = F.greatest(
            F.ceil(num_values * percent / 100) - num_above, F.lit(0)
        )
        return (
            F.sum(frequency * F.least(num_tied, num_remaining)) / total_events
        ).alias(f"top_{percent}_share")

    num_below = num_values - num_above - num_tied
    gini = (
        F.sum(frequency * num_tied * ((num_below - num_above) / num_values))
        / total_events
    )
    return (
        fact.unpivot([], list(fields), "field", "value")
        .filter(all_not_null("value"))
        .groupBy("field", "value")
        .agg(F.count("*").alias("each"))
        .groupBy("field", frequency)
        .agg(F.count("*").alias("tied"))
        .withColumn("distinct_values", F.sum(num_tied).over(field_window))
        .withColumn(
            "busier",
            F.sum(num_tied).over(field_window.orderBy(frequency.desc())) - num_tied,
        )
        .groupBy("field", num_values)
        .agg(
            total_events.alias("events"),
            *map(compute_top_share, percents),
            gini.alias("gini"),
        )
    )
