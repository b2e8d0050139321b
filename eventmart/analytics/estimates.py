"""Approximate aggregations with known error bounds, computed from bounded-size sketches or from samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import all_not_null, event_platform, event_region
from eventmart.functions.times import SECOND, event_date, micros_between, week_start
from eventmart.operators.joins import get_shuffle_partitions
from eventmart.operators.staging import filter_timestamped_events

# HyperLogLog with 2**14 registers has a standard error of 0.8% and uses at most 16 KiB.
_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error of about 0.02 percentage points and uses under 0.5 MB.
_QUANTILE_SKETCH_SIZE = 16_384


def daily_user_sketches(staged: DataFrame) -> DataFrame:
    """Compute the exact ``events`` count and a mergeable HyperLogLog ``sketch`` of users per day and region."""
    return (
        staged.filter(all_not_null("user_id", "timestamp")).groupBy(
            event_date("timestamp").alias("date"), event_region()
        )
        # Hash the id first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _REGISTER_BITS).alias("sketch"),
        )
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per region by day, week, month and overall by merging the daily sketches."""
    starts = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": F.trunc("date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "region", "events", "sketch")
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def approx_lag_quantiles(
    raw_events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate event-to-batch lag percentiles in seconds per platform, with a rank error within 0.05 points."""
    sketch = F.kll_sketch_agg_bigint(
        micros_between("event_time", "batch_time"), _QUANTILE_SKETCH_SIZE
    )
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    lags = F.kll_sketch_get_quantile_bigint(
        merged, F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        _with_merge_group(filter_timestamped_events(raw_events))
        .groupBy(event_platform(), "merge_group")
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        .groupBy("platform")
        .agg(
            F.sum("events").alias("events"),
            F.lit(list(percentiles)).alias("percentile"),
            lags.alias("lag"),
        )
        .select("platform", "events", F.inline(F.arrays_zip("percentile", "lag")))
        .select(
            "platform",
            "percentile",
            "events",
            (F.col("lag") / SECOND).alias("lag_seconds"),
        )
    )


def approx_heavy_hitters(
    fact: DataFrame,
    fields: Sequence[str] = ("user_id", "content_id"),
    min_share: float = 1 / 500,
) -> DataFrame:
    """Find all values in more than ``min_share`` of a field's non-null rows, and none below half that share.

    Builds a frequent-items sketch per field in one scan. Tracking 20 / ``min_share`` values bounds the error of
    each ``estimate`` to ``min_share`` / 5 of the rows, so a threshold halfway between the two limits is safe.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    return (
        _with_merge_group(
            fact.unpivot([], list(fields), "field", "value").filter(
                all_not_null("value")
            )
        )
        .groupBy("field", "merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("field")
        .agg(F.sum("rows").alias("rows"), merged.alias("sketch"))
        .withColumn(
            "top",
            F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k)),
        )
        .select("field", "rows", F.inline("top").alias("value", "estimate"))
        .filter(F.col("estimate") >= F.col("rows") * min_share * 0.75)
        .drop("rows")
    )


def sample_events(fact: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Deterministically sample one in ``sampling_factor`` event ids by hash, keeping all rows for each sampled id."""
    return fact.filter(F.pmod(F.xxhash64("event_id"), F.lit(sampling_factor)) == 0)


def sampled_daily_report(sample: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Estimate daily event counts from the output of :func:`sample_events`."""
    daily_counts = sample.groupBy(event_date("event_time").alias("date")).agg(
        F.count("*").alias("sampled")
    )
    return daily_counts.withColumn("estimate", F.col("sampled") * sampling_factor)


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Add a ``merge_group`` key for two-stage aggregation, so no single task merges every partition's sketches."""
    num_groups = math.isqrt(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("merge_group", F.spark_partition_id() % num_groups)
