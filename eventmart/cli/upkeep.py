"""Maintenance commands that modify a star schema or report in place. All are safe to rerun after an interruption."""

from datetime import date

from pyspark.sql import SparkSession

from eventmart import schemas
from eventmart.cli.output import show_or_write
from eventmart.maintenance.archive import archive_old_events
from eventmart.maintenance.compaction import compact_dimension, compact_fact_files
from eventmart.maintenance.merging import (
    append_fact_days,
    merge_user_dimensions,
    upsert_fact_events,
)
from eventmart.maintenance.purge import purge_automated_accounts
from eventmart.maintenance.region_report import RegionReport
from eventmart.maintenance.repairs import remove_repeated_events, repair_date_keys
from eventmart.quality.warehouse import upsert_preview
from eventmart.sources.parquet import (
    read_staging,
    scan_parquet,
    scan_star,
    star_table,
    star_tables,
)


def append(spark: SparkSession, staging: str, star: str, load_id: str) -> None:
    """Append a batch of staged events to the star schema, idempotently by load ID."""
    fact_table, *dimensions = star_tables(spark, star).values()
    staged_events = read_staging(spark, staging)
    merge_user_dimensions(*dimensions, staged_events)
    print(
        "added"
        if append_fact_days(fact_table, staged_events, load_id)
        else "already loaded"
    )


def upsert(spark: SparkSession, staging: str, star: str, dry_run: bool = False) -> None:
    """Upsert staged events into the star schema by event ID, or preview the changes in a dry run."""
    fact_table, *dimensions = star_tables(spark, star).values()
    staged_events = read_staging(spark, staging)
    if dry_run:
        show_or_write(upsert_preview(fact_table.read(), staged_events))
    else:
        merge_user_dimensions(*dimensions, staged_events)
        show_or_write(
            upsert_fact_events(fact_table, staged_events).groupBy("action").count()
        )


def build_region_report(spark: SparkSession, star: str, root: str) -> None:
    """Build and store the regional report in a form that supports incremental updates."""
    tables = scan_star(spark, star)
    RegionReport(spark, root).rebuild(tables["fact_events"], tables["dim_users"])


def update_region_report(
    spark: SparkSession, staging: str, root: str, load_id: str
) -> None:
    """Update the stored regional report with a batch of staged events, idempotently by load ID."""
    report = RegionReport(spark, root)
    report.update(read_staging(spark, staging), load_id)
    show_or_write(report.read().orderBy("activity", ascending=False))


def purge(spark: SparkSession, star: str, labels: str) -> None:
    """Delete the accounts labelled as automated from the star schema's files."""
    account_labels = scan_parquet(spark, labels, schemas.ACCOUNT_LABELS)
    show_or_write(purge_automated_accounts(star_tables(spark, star), account_labels))


def repair_days(spark: SparkSession, star: str) -> None:
    """Move fact rows with an incorrect date key to the partition that matches their event time."""
    show_or_write(repair_date_keys(star_table(spark, star, "fact_events")))


def remove_repeats(spark: SparkSession, star: str) -> None:
    """Deduplicate the fact table, keeping one row per event."""
    print(
        f"{remove_repeated_events(star_table(spark, star, 'fact_events')).count()} events were repeated"
    )


def compact(spark: SparkSession, star: str, target_mib: int = 128) -> None:
    """Compact small files in the dimension tables and the fact table's daily partitions."""
    fact_table, *dimensions = star_tables(spark, star).values()
    for dimension in dimensions:
        compact_dimension(dimension, target_mib * 2**20)
    print(
        f"compacted {compact_fact_files(fact_table, target_mib * 2**20).filter('compacted').count()} days"
    )


def archive(spark: SparkSession, star: str, folder: str, before: date) -> None:
    """Move events older than the cutoff date from the fact table to an archive directory."""
    archive_old_events(star_table(spark, star, "fact_events"), folder, before)
