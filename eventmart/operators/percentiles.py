"""Exact percentiles for a small number of very large groups."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of low bits ignored in each pass. Each pass splits the previous bucket into at most 2**16 sub-buckets.
_BUCKET_SHIFT_BITS = (48, 32, 16, 0)


def compute_exact_percentiles(
    rows: DataFrame,
    group_col: str,
    groups: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the value at rank ceil(``size`` * percent / 100) for each listed group and each ``percent``.

    Spark's built-in exact percentile collects each group in a single task. This instead narrows down the rank with
    four histograms of the integer ``value_col``, each a regular aggregation. ``rows`` is scanned four
    times, so it should be materialized. Only one row per group and percentile is broadcast.
    """
    rows = rows.filter(F.col(group_col).isin(*groups) & F.col(value_col).isNotNull())
    coarse_histogram = rows.groupBy(
        group_col, F.shiftright(value_col, _BUCKET_SHIFT_BITS[0]).alias("bucket")
    ).count()
    targets = _find_rank_bucket(
        coarse_histogram.withColumn(
            "size", F.sum("count").over(Window.partitionBy(group_col))
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.expr("greatest((size * percent + 99) div 100, 1)")),
        group_col,
    )
    for coarse_shift, fine_shift in pairwise(_BUCKET_SHIFT_BITS):
        bucket_rows = rows.withColumn(
            "bucket", F.shiftright(value_col, coarse_shift)
        ).join(F.broadcast(targets), [group_col, "bucket"])
        histogram = bucket_rows.groupBy(
            group_col,
            "percent",
            "size",
            "rank",
            F.shiftright(value_col, fine_shift).alias("bucket"),
        ).count()
        targets = _find_rank_bucket(histogram, group_col)
    return targets.select(
        group_col, "size", "percent", F.col("bucket").alias(value_col)
    )


def _find_rank_bucket(histogram: DataFrame, group_col: str) -> DataFrame:
    """Return the bucket containing each target rank, with ``rank`` made relative to that bucket."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col, "percent").orderBy("bucket")
    ) - F.col("count")
    relative_ranks = histogram.withColumn("rank", F.col("rank") - preceding_count)
    return relative_ranks.filter(F.col("rank").between(1, F.col("count"))).drop("count")
