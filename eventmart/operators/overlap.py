"""Find overlapping sets without generating every pair that shares a frequent item.

Implements prefix filtering for set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006). Items are
ordered by frequency (``crowd``), the number of sets that contain them. If two sets must share at least t items,
each can exclude its t - 1 most frequent items (its suffix) and they will still match on another. The most frequent
items therefore generate no pairs. The result is exact: suffix items are looked up later for each candidate pair.

Only one side's suffix needs to be looked up. A set's ``cutoff`` is the point in the ordering where its suffix
starts, and below the lower of the two cutoffs neither set excludes any items.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.events import all_non_empty
from eventmart.operators.joins import (
    HotKeys,
    expanding_join,
    find_hot_keys,
    rows_per_slice,
    salted_join,
)
from eventmart.operators.ranking import top_k_per_group


def get_distinct_engagements(fact: DataFrame) -> DataFrame:
    """Return the distinct user and content pairs, excluding null or empty ids."""
    return (
        fact.filter(all_non_empty("user_id", "content_id"))
        .select("user_id", "content_id")
        .distinct()
    )


def with_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    size_col: str,
    at_least: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the row count per ``keys`` group as ``size_col``, dropping groups smaller than ``at_least``."""
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias(size_col))
    return salted_join(
        rows, group_sizes.filter(F.col(size_col) >= at_least), keys, hot=hot
    )


def frequency_desc_order(item_col: str) -> list[Column]:
    """Return the global item ordering that all sets must use, most frequent first."""
    return [F.desc("crowd"), F.desc(item_col)]


def get_max_pairable_group_size(spark: SparkSession) -> int:
    """Return the largest group size whose pairs fit in one task."""
    return math.isqrt(rows_per_slice(spark))


def get_most_frequent_items(
    set_items: DataFrame,
    owner_col: str,
    item_col: str,
    k: int,
    only_if: Column | None = None,
) -> DataFrame:
    """Collect each owner's top ``k`` rows by frequency (``crowd``) into the array ``withheld``, with their ``cutoff``.

    ``only_if`` is a predicate on ``position`` and ``crowd`` that can truncate the array. It must keep the first row.
    """
    item_struct = F.struct(
        *(name for name in set_items.columns if name not in (owner_col, "crowd"))
    )
    return (
        top_k_per_group(set_items, [owner_col], frequency_desc_order(item_col), k)
        .filter(F.lit(True) if only_if is None else only_if)
        .groupBy(owner_col)
        .agg(
            F.min(F.struct("crowd", item_col)).alias("cutoff"),
            F.sort_array(F.collect_list(item_struct)).alias("withheld"),
        )
    )


def exclude_frequent_items(
    rows: DataFrame,
    frequent_items: DataFrame,
    owner_col: str,
    item_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the columns of :func:`get_most_frequent_items` and drop rows whose item is in the owner's ``withheld``."""
    return salted_join(rows, frequent_items, [owner_col], hot=hot).filter(
        ~F.array_contains(f"withheld.{item_col}", F.col(item_col))
    )


def generate_candidate_pairs(
    prefix_rows: DataFrame, on: Sequence[str], owner_col: str
) -> DataFrame:
    """Self-join on the ``on`` columns, returning pairs of rows from different owners as structs ``a`` and ``b``.

    ``a`` is the side with the lower ``cutoff``. Keys are salted according to the number of pairs they
    produce, so even the largest remaining group is spread across tasks.
    """
    row_struct = F.struct(*(name for name in prefix_rows.columns if name not in on))
    pair_counts = prefix_rows.groupBy(*on).agg(F.pow(F.count("*"), 2).alias("pairs"))
    hot = find_hot_keys(pair_counts, on, weight="pairs")
    pairs = expanding_join(
        prefix_rows.select(*on, row_struct.alias("a")),
        prefix_rows.select(*on, row_struct.alias("b")),
        on,
        hot,
    )
    return pairs.filter(
        F.struct("a.cutoff", f"a.{owner_col}") < F.struct("b.cutoff", f"b.{owner_col}")
    )


def ordered_pair(left_col: str, right_col: str) -> list[Column]:
    """Return the smaller of two user ids as ``user_a`` and the larger as ``user_b``."""
    return [
        F.least(left_col, right_col).alias("user_a"),
        F.greatest(left_col, right_col).alias("user_b"),
    ]
