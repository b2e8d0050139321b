"""Sorting and ranking helpers that avoid shuffling an entire table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.joins import get_shuffle_partitions
from eventmart.operators.windows import GroupWindow


def ranking_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return the standard ranking order: ``measure`` descending, then ``keys`` ascending with nulls last."""
    return [F.desc(measure), *map(F.asc_nulls_last, keys)]


def top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    return _with_row_number(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark also applies this limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_position(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a row number as ``position``, computed in parallel either globally or ``within`` each group."""
    window = GroupWindow(within, get_shuffle_partitions(df.sparkSession))
    return window.with_running_total(df, order_by, F.lit(1), "position")


def order_by_measure(
    report_df: DataFrame, measure: str, keys: Sequence[str]
) -> DataFrame:
    """Sort a small report (one row per type, region or platform) by ``measure`` descending and add ``position``.

    Use :func:`with_position` for tables that grow with the number of users.
    """
    return _with_row_number(report_df, ranking_order(measure, keys))


def order_by_date(daily_df: DataFrame) -> DataFrame:
    """Sort a report with one row per ``date`` in ascending order, nulls last, and add ``position``."""
    return _with_row_number(daily_df, [F.asc_nulls_last("date")])


def _with_row_number(small_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    return small_df.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy("position")
