"""Compact the small files produced by frequent loads."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import isin_null_safe, total
from eventmart.session import optimize_small_file_reads
from eventmart.sources.changes import changing
from eventmart.sources.locations import input_files
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import DAY_COLUMN, StoredTable

TARGET_FILE_BYTES = 128 * 2**20


class RowCountMismatchError(RuntimeError):
    """Raised when the compacted row count differs from the original. The original files are kept."""


def get_file_stats_by_day(table: StoredTable) -> DataFrame:
    """Return the ``files``, ``bytes`` and ``rows`` totals for each day partition, without reading data columns."""
    file_stats = (
        table.read()
        .groupBy(DAY_COLUMN, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return file_stats.groupBy(DAY_COLUMN).agg(
        F.count("*").cast("int").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact_fact_files(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day partition that has more files than it needs at ``target_bytes`` per file.

    A partition's files are replaced only after a copy with the same row count has been written. Returns the
    pre-compaction :func:`get_file_stats_by_day` result with a ``compacted`` flag for each partition.
    """
    if not table.by_day:
        raise ValueError(f"{table.path} is not divided by day")
    target_files = F.ceil(F.col("bytes") / target_bytes)
    with optimize_small_file_reads(table.spark), changing(table) as change:
        stats = materialize(
            get_file_stats_by_day(table).withColumn(
                "compacted", target_files < F.col("files")
            ),
            "days",
        )
        to_compact = {
            row[DAY_COLUMN]: row
            for row in stats.filter("compacted")
            .withColumn("wanted", target_files)
            .collect()
        }
        if to_compact:
            df = table.read().filter(isin_null_safe(DAY_COLUMN, to_compact))
            compacted_df = change.replace(
                df,
                list(to_compact),
                {day: row.wanted for day, row in to_compact.items()},
            )
            compacted_counts = dict(compacted_df.groupBy(DAY_COLUMN).count().collect())
            if mismatched_days := [
                day
                for day, row in to_compact.items()
                if compacted_counts.get(day) != row.rows
            ]:
                raise RowCountMismatchError(
                    f"row counts changed on days {mismatched_days}"
                )
    return stats


def compact_dimension(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Compact an unpartitioned table if it has more files than its size requires. Returns True if compacted."""
    with changing(table) as change:
        df = table.read()
        file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
        total_bytes, row_count = file_stats.agg(
            total("file_size"), total("count")
        ).first()
        target_files = max(math.ceil(total_bytes / target_bytes), 1)
        needs_compaction = target_files < len(input_files(df))
        if (
            needs_compaction
            and change.replace(df.repartition(target_files)).count() != row_count
        ):
            raise RowCountMismatchError(f"the row count of {table.path} changed")
    return needs_compaction
