"""Join helpers for nullable and skewed keys."""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.scratch import cached

ROWS_PER_SLICE_SETTING = "spark.eventmart.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 250_000

# KEY_BUCKETS and SLICES apply per unit of this many shuffle partitions, so larger clusters split keys more finely.
TASKS_PER_UNIT = 1024

# Keys are counted in this many hash buckets, which bounds the size of the shuffle, its result and the broadcast.
KEY_BUCKETS = 16_384

# A key gets at most its proportional share of this many slices (salt values). In a very large table, a slice is then
# a quarter of an average partition, and replicating whole buckets grows the other join side by at most 50%.
SLICES = 4096
SLICES_PER_TASK = SLICES // TASKS_PER_UNIT

# Maps each hash bucket that needs salting to its number of slices. Empty if there are no hot keys.
# Only valid while the session's shuffle partition count is unchanged.
HotKeys = Mapping[int, int]


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    weight: str | None = None,
    at_most: int | None = None,
) -> HotKeys:
    """Find keys that exceed the per-task row target. Triggers a job that reads only the key and weight columns.

    If ``weight`` is given, that column is summed instead of counting rows. ``at_most`` is an optional upper
    bound on the total row count; the job is skipped if that many rows fit in one slice.
    """
    slice_size = rows_per_slice(rows.sparkSession)
    if at_most is not None and at_most <= slice_size:
        return {}
    size = F.count("*") if weight is None else F.sum(weight)
    large_buckets = dict(
        rows.groupBy(_bucket(rows, on))
        .agg(size.alias("size"))
        .filter(F.col("size") > slice_size)
        .collect()
    )
    slice_size = max(
        slice_size,
        sum(large_buckets.values())
        / (SLICES * _get_work_unit_count(rows.sparkSession)),
    )
    return {
        bucket: math.ceil(size / slice_size)
        for bucket, size in large_buckets.items()
        if size > slice_size
    }


def is_hot_key(rows: DataFrame, on: Sequence[str], hot: HotKeys) -> Column:
    """Return whether a row's key is hot or shares a hash bucket with a hot key."""
    return _bucket(rows, on).isin(*hot) if hot else F.lit(False)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform ``rows.join(other, on, how)``, salting the hot keys of ``rows`` to spread them across tasks.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it, which is not the case
    when ``other`` was just aggregated by the join key. Here each row of a hot key gets one salt value, and matching
    rows of ``other`` are replicated for every salt value. Without hot keys, this is a regular join.

    Detecting hot keys evaluates ``rows`` an extra time. If that is expensive, pass ``hot`` computed from a cheaper
    table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the copied side")
    hot = find_hot_keys(rows, on) if hot is None else hot
    return (
        _assign_salt(rows, on, hot)
        .join(
            _replicate_across_salts(other, on, hot), _get_salted_join_keys(on, hot), how
        )
        .drop("_slice")
    )


def expanding_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Perform a salted inner join with high fan-out.

    Spark would coalesce partitions based on the small input size. An explicit partition count prevents that.
    """
    join_keys = _get_salted_join_keys(on, hot)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    replicated = _replicate_across_salts(other, on, hot).repartition(
        num_partitions, *join_keys
    )
    return (
        _assign_salt(rows, on, hot)
        .repartition(num_partitions, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("_slice")
    )


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], hot: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that performs a salted inner join with ``rows``, for use in iterative algorithms.

    ``rows`` is salted, repartitioned and sorted once and then cached, so each iteration shuffles only the other side.
    """
    join_keys = _get_salted_join_keys(on, hot)
    with cached(
        _assign_salt(rows, on, hot)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as partitioned:
        yield lambda other: partitioned.join(
            _replicate_across_salts(other, on, hot), join_keys
        ).drop("_slice")


class CoPartitioner:
    """Co-partition DataFrames by the column ``on``, so that an aggregation and several joins share one shuffle.

    The sum of ``weight`` in ``load`` estimates the work per key, and the partition count scales with the total.
    Keys larger than a quarter of an average partition are salted by the value of ``slice_by``. DataFrames
    without that column are replicated for every salt value.
    """

    def __init__(
        self, load: DataFrame, on: str, weight: str, slice_by: str, min_tasks: int
    ):
        spark = load.sparkSession
        self._on = [on]
        self._slice_by = slice_by
        bucket_sizes = dict(
            load.groupBy(_bucket(load, [on])).agg(F.sum(weight)).collect()
        )
        total_size = sum(bucket_sizes.values())
        self._tasks = max(
            min_tasks, math.ceil(total_size / (SLICES_PER_TASK * rows_per_slice(spark)))
        )
        slice_size = total_size / min(
            SLICES_PER_TASK * self._tasks, SLICES * _get_work_unit_count(spark)
        )
        self._hot = {
            bucket: math.ceil(size / slice_size)
            for bucket, size in bucket_sizes.items()
            if size > slice_size
        }

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows``. If any key is hot, add the salt column ``_slice``, which aggregations must retain."""
        rows = rows.drop("_slice")
        if self._slice_by in rows.columns:
            salted = _with_salt(
                rows, self._on, self._hot, F.pmod(F.hash(self._slice_by), "_slices")
            )
        else:
            salted = _replicate_across_salts(rows, self._on, self._hot)
        return salted.repartition(
            self._tasks, *_get_salted_join_keys(self._on, self._hot)
        )

    def left_join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Left join two co-partitioned DataFrames. Needs no shuffle inside ``session.allow_subset_key_joins``."""
        # Put the salt second so that a later join on only the first key column can reuse the sort order.
        return left.join(
            right, [*_get_salted_join_keys(on[:1], self._hot), *on[1:]], "left"
        )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner joins and all left join types."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _get_work_unit_count(spark: SparkSession) -> int:
    return math.ceil(get_shuffle_partitions(spark) / TASKS_PER_UNIT)


def _bucket(rows: DataFrame, on: Sequence[str]) -> Column:
    return F.pmod(
        F.xxhash64(*on), F.lit(KEY_BUCKETS * _get_work_unit_count(rows.sparkSession))
    )


def _get_salted_join_keys(on: Sequence[str], hot: HotKeys) -> list[str]:
    return [*on, "_slice"] if hot else list(on)


def _assign_salt(rows: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    """Assign a hash-based salt that is stable across task retries. The partition id spreads out duplicate rows."""
    return _with_salt(
        rows, on, hot, F.pmod(F.hash(*rows.columns, F.spark_partition_id()), "_slices")
    )


def _replicate_across_salts(
    rows: DataFrame, on: Sequence[str], hot: HotKeys
) -> DataFrame:
    return _with_salt(
        rows, on, hot, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )


def _with_salt(
    rows: DataFrame, on: Sequence[str], hot: HotKeys, salt: Column
) -> DataFrame:
    if not hot:
        return rows
    # Encode as JSON so the plan contains a single literal regardless of the number of hot keys.
    hot_keys_json = F.lit(
        json.dumps(
            [{"_bucket": bucket, "_slices": count} for bucket, count in hot.items()]
        )
    )
    entries = F.inline(
        F.from_json(hot_keys_json, "array<struct<_bucket:long,_slices:int>>")
    )
    slice_counts = rows.sparkSession.range(1, numPartitions=1).select(entries)
    joined = rows.join(
        F.broadcast(slice_counts), _bucket(rows, on) == F.col("_bucket"), "left"
    )
    return joined.fillna({"_slices": 1}).select(*rows.columns, salt.alias("_slice"))
