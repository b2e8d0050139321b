"""Skew-aware window functions for groups that may be too large for a single task.

A standard window processes each group in one task. That is cheapest for typical users, but does not scale to a
hot key with a third of all events, or to global row numbering. :class:`GroupWindow` computes the same functions
with or without splitting groups, and :func:`apply_user_windows` chooses the strategy for each user.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmart.functions.columns import ColumnOrName, zero_if_null
from eventmart.functions.events import all_not_null
from eventmart.operators.joins import (
    find_hot_keys,
    is_hot_key,
    null_safe_join,
    get_shuffle_partitions,
)
from eventmart.sources.scratch import materialize

Order = Sequence[ColumnOrName]


@dataclass(frozen=True)
class GroupWindow:
    """Window functions partitioned by ``key``. The order of tied rows is nondeterministic.

    With ``blocks > 1``, rows are range-partitioned into that many evenly sized blocks, regardless of skew in
    keys or values. Blocks are processed independently, then combined using only each key's last row per block.
    """

    key: Sequence[str]
    blocks: int = 1

    @property
    def split(self) -> bool:
        """Whether groups are split into multiple blocks."""
        return self.blocks > 1

    def with_previous(
        self, df: DataFrame, order_by: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` from the group's preceding rows."""
        previous = F.last(value, ignorenulls=True).over(
            _preceding_rows_frame(self._in_task(order_by))
        )
        if not self.split:
            return df.withColumn(output_col, previous)
        blocks_df = self._in_blocks(df, order_by, previous, output_col)
        with_carry_df = self._with_carry(
            blocks_df, F.last(F.coalesce(value, output_col), ignorenulls=True)
        )
        return with_carry_df.select(
            *df.columns, F.coalesce(output_col, "_carry").alias(output_col)
        )

    def with_running_total(
        self, df: DataFrame, order_by: Order, value: Column, output_col: str
    ) -> DataFrame:
        """Add the group's running total of ``value``, including the current row. ``value`` must not be null."""
        total = F.sum(value).over(
            self._in_task(order_by).rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.split:
            return df.withColumn(output_col, total)
        with_carry_df = self._with_carry(
            self._in_blocks(df, order_by, total, output_col), F.sum(output_col)
        )
        return with_carry_df.select(
            *df.columns, (F.col(output_col) + zero_if_null("_carry")).alias(output_col)
        )

    def _in_task(self, order_by: Order) -> WindowSpec:
        return Window.partitionBy(
            [*self.key, "_block"] if self.split else list(self.key)
        ).orderBy(*order_by)

    def _in_blocks(
        self, df: DataFrame, order_by: Order, window_expr: Column, output_col: str
    ) -> DataFrame:
        """Evaluate ``window_expr`` within each range partition (block).

        Range boundaries are resampled on every execution, so the result is materialized.
        """
        is_last = F.lead("_block").over(self._in_task(order_by)).isNull()
        blocks_df = (
            # The source partition ID is a tiebreaker that lets identical rows be split across ranges.
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(self.blocks, *self.key, *order_by, "_origin")
            .select(*df.columns, F.spark_partition_id().alias("_block"))
            .repartitionById(self.blocks, "_block")
        )
        return materialize(
            blocks_df.withColumns({output_col: window_expr, "_is_last": is_last}),
            "blocks",
        )

    def _with_carry(self, blocks_df: DataFrame, agg_expr: Column) -> DataFrame:
        """Add ``_carry``: an aggregate over the last row of each of the group's preceding blocks."""
        join_keys = [*self.key, "_block"]
        carry = agg_expr.over(
            _preceding_rows_frame(Window.partitionBy(*self.key).orderBy("_block"))
        )
        return null_safe_join(
            blocks_df,
            blocks_df.filter("_is_last").select(*join_keys, carry.alias("_carry")),
            join_keys,
        )


def apply_user_windows(
    events_df: DataFrame,
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
    needing: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` separately to regular users and any hot-key users, and union the results.

    ``transform`` receives one subset of the events and a per-user window suited to it. Events with a null
    ``user_id`` or a null in any ``needing`` column are dropped. Regular users' events are shuffled once, and
    later per-user windows and aggregations reuse that partitioning. Hot key detection takes an extra scan of
    ``user_id``, so ``events_df`` should be read directly from a stored table.
    """
    key_cols = ["user_id"]
    hot_keys = find_hot_keys(events_df.filter(all_not_null(*key_cols)), key_cols)
    valid_df = events_df.filter(all_not_null(*key_cols, *needing))
    regular_df = transform(
        valid_df.filter(~is_hot_key(valid_df, key_cols, hot_keys)).repartition(
            *key_cols
        ),
        GroupWindow(key_cols),
    )
    if not hot_keys:
        return regular_df
    num_blocks = max(
        sum(hot_keys.values()), get_shuffle_partitions(events_df.sparkSession)
    )
    return regular_df.unionByName(
        transform(
            valid_df.filter(is_hot_key(valid_df, key_cols, hot_keys)),
            GroupWindow(key_cols, num_blocks),
        )
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
