"""Delete all rows belonging to confirmed automated accounts."""

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import total
from eventmart.operators.joins import salted_join
from eventmart.operators.star import union_tables
from eventmart.session import run_concurrently
from eventmart.sources.changes import (
    changing,
    list_orphaned_folders,
    list_replaced_versions,
)
from eventmart.sources.locations import CommitLog
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import DAY_COLUMN, StoredTable

logger = logging.getLogger(__name__)


def purge_automated_accounts(
    tables: Mapping[str, StoredTable], labels: DataFrame
) -> DataFrame:
    """Delete the rows of accounts labelled ``automated = 1`` and return audit counts for each table.

    Day partitions with no matching rows are not rewritten. Each table's audit record is committed with its deletes,
    so rerunning an interrupted purge completes it and includes the interrupted run's deletes in the counts.
    """
    accounts = labels.filter(F.col("automated") == 1).select("user_id")
    first_location = tables[min(tables)].location
    purge_log = CommitLog(first_location.parent / f"{first_location.name}.purges")
    purge_id = purge_log.latest() + 1
    audit_folder = purge_log.folder / f"receipts-{purge_id}"
    audit_dfs = run_concurrently(
        lambda name: _purge_table(
            tables[name], accounts, CommitLog(audit_folder / name)
        ),
        tables,
    )
    purge_log.commit(purge_id, tables=list(tables))
    return union_tables(dict(zip(tables, audit_dfs)), "table_name")


def _purge_table(
    table: StoredTable, accounts: DataFrame, audit_log: CommitLog
) -> DataFrame:
    with changing(table) as change:
        existing_df = table.read()
        counts = existing_df.groupBy(
            ["user_id", DAY_COLUMN] if table.by_day else ["user_id"]
        ).count()
        delete_counts = materialize(
            counts.join(accounts, "user_id", "left_semi"), "deleted"
        )
        rows_deleted, users_deleted = delete_counts.agg(
            total("count"), F.count_distinct("user_id")
        ).first()
        previous_counts = Counter(
            audit_log.entry(audit_log.latest()) if audit_log.latest() else {}
        )
        audit_record = {
            "rows_before": previous_counts["rows_deleted"] + existing_df.count(),
            "rows_deleted": previous_counts["rows_deleted"] + rows_deleted,
            "users_deleted": previous_counts["users_deleted"] + users_deleted,
        }
        change.rewrite(
            lambda df: salted_join(df, accounts, ["user_id"], "left_anti"),
            touching=delete_counts,
        )
        change.record(audit_log, **audit_record)
    for folder in [*list_orphaned_folders(table), *list_replaced_versions(table)]:
        logger.warning(
            "an earlier job left %s, which may hold copies of purged rows; remove it",
            folder,
        )
    audit_record = audit_record | {"rows_after": table.read().count()}
    return table.spark.range(1).select(
        *(F.lit(value).cast("long").alias(name) for name, value in audit_record.items())
    )
