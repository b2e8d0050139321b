"""Crash-safe transactions for stored tables.

Parquet folders have no native transaction support, so a transaction runs in three phases:

1. All output is staged in a working folder next to the table.
2. A small plan file is written to that folder. This is the commit point.
3. The plan is executed. Each of its steps is idempotent.

A crash before phase 2 leaves the tables unchanged. After it, the next job that opens the table replays
the plan first. A table must have a single writer at a time, and readers can see partial results during phase 3.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.columns import isin_null_safe
from eventmart.session import run_concurrently
from eventmart.sources.locations import CommitLog, Location, TempFolder, input_files
from eventmart.sources.tables import (
    DAY_COLUMN,
    StoredTable,
    collect_day_keys,
    get_observed_day_keys,
    observe_day_keys,
)

logger = logging.getLogger(__name__)

_PLAN_FILE = "plan.json"
_COMMITTED_PLAN_FILE = "finished.json"


class PendingTransactionError(RuntimeError):
    """Raised on an attempt to read a table that has a pending transaction."""


class Transaction:
    """Collects writes that must be committed atomically. See :func:`changing`."""

    def __init__(self, table: StoredTable, folder: Location):
        self._table = table
        self._folder = folder
        self.steps: list[dict[str, Any]] = []

    def _new_step(self, action: str, table: StoredTable, **details: Any) -> str:
        source = str(self._folder / f"rows-{len(self.steps)}")
        target = {
            "path": str(table.location),
            "schema": table.schema.jsonValue(),
            "by_day": table.by_day,
        }
        self.steps.append(
            {"action": action, "source": source, "table": target, **details}
        )
        return source

    def add(self, df: DataFrame, to: StoredTable | None = None) -> None:
        """Append ``df`` to the table, or to ``to`` if given, without modifying existing files."""
        table = to or self._table
        table.writer(df).parquet(self._new_step("add", table))

    def replace(
        self,
        df: DataFrame,
        days: Sequence[str | None] | None = None,
        files_per_day: Mapping[str | None, int] | None = None,
    ) -> DataFrame:
        """Overwrite the given day partitions, or the whole table, with ``df``, which may read from the same table.

        Returns the staged data so that the caller can validate it before the old files are replaced.
        """
        file_counts = list(files_per_day.items()) if files_per_day else None
        source = self._new_step(
            "replace", self._table, days=days, files_per_day=file_counts
        )
        df = df.select(*self._table.schema.names)
        if days is None:
            df.write.parquet(source)
        else:
            # _piece identifies one task's output for one day. Readers of the staged data ignore this column.
            df = df.withColumn("_piece", F.xxhash64(DAY_COLUMN, F.spark_partition_id()))
            metrics = Observation()
            observe_day_keys(
                df, metrics, F.approx_count_distinct("_piece").alias("pieces")
            ).write.parquet(source)
            self.steps[-1]["written"] = {
                "days": get_observed_day_keys(metrics),
                "pieces": metrics.get["pieces"],
            }
        return self._table.spark.read.schema(self._table.schema).parquet(source)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        touching: DataFrame,
        more_days: Sequence[str | None] = (),
    ) -> None:
        """Apply ``transform`` to the day partitions in ``touching`` or ``more_days``, or all rows if unpartitioned.

        Nothing is rewritten if both are empty.
        """
        if not self._table.by_day:
            if more_days or not touching.isEmpty():
                self.replace(transform(self._table.read()))
        elif days := list({*collect_day_keys(touching), *more_days}):
            self.replace(
                transform(self._table.read().filter(isin_null_safe(DAY_COLUMN, days))),
                days,
            )

    def start_afresh(self, df: DataFrame) -> StoredTable:
        """Rebuild the table from ``df`` via a folder rename. Resets the load history, since those rows are gone.

        Returns the staged table, which is readable until the transaction is applied.
        """
        table = self._table
        rebuild_log = _get_rebuild_log(self._table)
        source = self._new_step(
            "switch", table, earlier=str(_replaced_folder(table) / self._folder.name)
        )
        staged_table = StoredTable(
            table.spark, source, table.schema, table.by_day
        ).overwrite(df)
        if rebuild_log.folder.exists():
            self.record(rebuild_log)
        return staged_table

    def record(self, log: CommitLog, **entry: Any) -> None:
        """Append an entry to ``log`` if and only if this transaction commits."""
        self._new_step(
            "note",
            self._table,
            file=str(log.folder / str(log.latest() + 1)),
            content=entry,
        )

    def claim_load(self, load_id: str) -> bool:
        """Claim ``load_id`` for this transaction. Returns False if that load was already applied to the table."""
        marker = _load_marker_path(self._table, load_id)
        if marker.exists():
            return False
        self._new_step(
            "note", self._table, file=str(marker), content={"load_id": load_id}
        )
        return True


@contextmanager
def changing(table: StoredTable) -> Iterator[Transaction]:
    """Open a transaction on ``table`` that commits when the block exits without an error.

    Read the table inside the block, after any interrupted transaction has been recovered.
    """
    recover_transactions(table)
    work_folder = TempFolder(_transactions_folder(table))
    txn = Transaction(table, work_folder.location)
    try:
        yield txn
    except Exception:
        work_folder.remove()
        raise
    (work_folder.location / _PLAN_FILE).write_json(txn.steps)
    _execute_plan(work_folder.location)
    work_folder.remove()


def recover_transactions(table: StoredTable) -> None:
    """Replay any transaction on ``table`` that an interrupted job committed but did not fully apply."""
    for folder in list_orphaned_folders(table):
        if (folder / _PLAN_FILE).exists():
            _execute_plan(folder)
            logger.warning(
                "finished an interrupted change of %s; %s is no longer needed",
                table.path,
                folder,
            )
            # An unpartitioned table opened while its files were missing is mistaken for a new, day-partitioned one.
            if (
                table.by_day
                and not StoredTable.open(table.spark, table.path, table.schema).by_day
            ):
                raise ValueError(
                    f"{table.path} has been restored and is not divided by day; open it again"
                )


def require_no_pending_transaction(table: StoredTable) -> None:
    """Raise if a transaction is pending. Readers must not recover it, since the writer may still be running."""
    if any((folder / _PLAN_FILE).exists() for folder in list_orphaned_folders(table)):
        raise PendingTransactionError(
            f"{table.path} is being changed; wait for that job, or run it again if it was stopped"
        )


def list_replaced_versions(table: StoredTable) -> list[Location]:
    """List the table folders replaced by :func:`rebuild`. They are retained until deleted manually."""
    parent = _replaced_folder(table)
    return [parent / name for name in parent.child_names()]


def list_orphaned_folders(table: StoredTable) -> list[Location]:
    """List working folders of interrupted jobs. They can be deleted manually after :func:`recover_transactions`."""
    parent = _transactions_folder(table)
    return [parent / name for name in parent.child_names()]


def append_idempotent(table: StoredTable, df: DataFrame, load_id: str) -> bool:
    """Append ``df`` unless ``load_id`` was already applied to the table. Returns whether it was appended."""
    with changing(table) as txn:
        is_new = txn.claim_load(load_id)
        if is_new:
            txn.add(df)
    return is_new


@contextmanager
def changing_all(*tables: StoredTable) -> Iterator[list[Transaction]]:
    """Open a transaction on each table. None commits until the block exits, so an error inside it aborts them all."""
    with ExitStack() as stack:
        yield [stack.enter_context(changing(table)) for table in tables]


def rebuild(*replacements: tuple[StoredTable, DataFrame]) -> None:
    """Rebuild each table from its DataFrame. All are staged before any swap, so a failed write changes no table."""
    with changing_all(*(table for table, _ in replacements)) as txns:
        df_by_txn = {txn: df for txn, (_, df) in zip(txns, replacements)}
        run_concurrently(lambda txn: txn.start_afresh(df_by_txn[txn]), txns)


def _sidecar_folder(table: StoredTable, suffix: str) -> Location:
    """Return a metadata folder next to the table, since overwrite mode clears the table's own folder."""
    location = table.location
    return location.parent / f"{location.name}.{suffix}"


def _transactions_folder(table: StoredTable) -> Location:
    return _sidecar_folder(table, "changes")


def _replaced_folder(table: StoredTable) -> Location:
    return _sidecar_folder(table, "replaced")


def _get_rebuild_log(table: StoredTable) -> CommitLog:
    return CommitLog(_sidecar_folder(table, "loads"))


def _load_marker_path(table: StoredTable, load_id: str) -> Location:
    rebuild_log = _get_rebuild_log(table)
    return (
        rebuild_log.folder
        / f"since-{rebuild_log.latest()}"
        / f"load-{quote(load_id, safe='')}.json"
    )


def _execute_plan(folder: Location) -> None:
    for step in (folder / _PLAN_FILE).read_json():
        _run_step(folder.spark, step)
    (folder / _PLAN_FILE).move_to(folder / _COMMITTED_PLAN_FILE)


def _run_step(spark: SparkSession, step: dict[str, Any]) -> None:
    target = step["table"]
    table = StoredTable(
        spark, target["path"], StructType.fromJson(target["schema"]), target["by_day"]
    )
    logger.info("%s: %s", step["action"], table.path)
    if step["action"] == "add":
        _move_data_files(Location(spark, step["source"]), table.location.make_folder())
    elif step["action"] == "replace":
        staged_df = spark.read.schema(table.schema).parquet(step["source"])
        _overwrite_partitions(
            table, staged_df, step["days"], step["files_per_day"], step.get("written")
        )
    elif step["action"] == "switch":
        _swap_folders(
            Location(spark, step["source"]),
            table.location,
            Location(spark, step["earlier"]),
        )
    elif not (metadata_file := Location(spark, step["file"])).exists():
        metadata_file.write_json(step["content"])


def _swap_folders(staged: Location, current: Location, backup: Location) -> None:
    if staged.exists():
        if current.exists():
            backup.parent.make_folder()
            current.move_to(backup)
        staged.move_to(current)


def _move_data_files(source: Location, target: Location) -> None:
    """Move data files into ``target``. Spark file names are unique, so only partition folders can collide."""
    for name in source.child_names():
        if name.startswith(("_", ".")):
            continue
        child, destination = source / name, target / name
        if name.startswith(f"{DAY_COLUMN}=") and destination.exists():
            _move_data_files(child, destination)
        else:
            child.move_to(destination)


def _overwrite_partitions(
    table: StoredTable,
    staged_df: DataFrame,
    days: list | None,
    files_per_day: list | None,
    write_stats: dict | None,
) -> None:
    if days is None:
        table.overwrite(staged_df)
        return
    # Pending plans from older library versions have no write statistics.
    written_days = write_stats["days"] if write_stats else collect_day_keys(staged_df)
    # Rows that were only filtered are still clustered by day, so no shuffle is needed to keep the file count low.
    is_fragmented = not write_stats or write_stats["pieces"] > 2 * (
        len(written_days) + len(input_files(staged_df))
    )
    if files_per_day:
        staged_df = _assign_file_numbers(staged_df, files_per_day)
    elif is_fragmented:
        staged_df = staged_df.hint("rebalance", DAY_COLUMN)
    table.overwrite_days(staged_df)
    if days_to_clear := set(days) - set(written_days):
        table.empty_days(days_to_clear)


def _assign_file_numbers(staged_df: DataFrame, files_per_day: list) -> DataFrame:
    """Repartition each day into its target file count, hashing row position so that duplicate rows also spread out."""
    days, counts = zip(*files_per_day)
    file_counts = pa.table(
        {"day": pa.array(days, pa.string()), "files": pa.array(counts, pa.int64())}
    )
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return (
        staged_df.withColumn("position", position_hash)
        .join(
            staged_df.sparkSession.createDataFrame(file_counts),
            F.col(DAY_COLUMN).eqNullSafe(F.col("day")),
        )
        .repartition(sum(counts), DAY_COLUMN, F.pmod("position", "files"))
    )
