"""Dry runs of the maintenance jobs. Each modifies a scratch copy of a dataset and reports the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.maintenance import archive, merging, purge, repairs
from eventmart.maintenance.region_report import RegionReport
from eventmart.operators.joins import find_hot_keys, null_safe_join, salted_join
from eventmart.operators.star import fact_events, union_tables
from eventmart.session import run_concurrently
from eventmart.sources.datasets import read_table
from eventmart.sources.scratch import materialize, scratch_path
from eventmart.sources.tables import DAY_COLUMN, StoredTable


def upsert_fact_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert the staged events by id and return the fact table with the ``action`` applied to each row."""
    fact = _copy_table(spark, dataset, "fact_events")
    # Each upserted id ends up with one row, so the upsert creates no new hot keys and these can be reused below.
    hot_keys = find_hot_keys(fact.read(), ["event_id"])
    actions = merging.upsert_fact_events(
        fact, read_table(spark, dataset, "staged_events"), hot_keys
    )
    return salted_join(fact.read(), actions, ["event_id"], "left", hot_keys).fillna(
        {"action": "kept"}
    )


def merge_user_dimensions(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the staged events into both dimensions and return their union, flagging inserted rows with ``is_new``."""
    tables = {name: _copy_table(spark, dataset, name) for name in schemas.DIMENSIONS}
    merging.merge_user_dimensions(
        *tables.values(), read_table(spark, dataset, "staged_events")
    )

    def flag_existing_rows(name: str) -> DataFrame:
        original = read_table(spark, dataset, name).distinct()
        return null_safe_join(
            tables[name].read(),
            original.withColumn("is_new", F.lit(False)),
            original.columns,
            "left",
        )

    combined_df = union_tables(
        {name: flag_existing_rows(name) for name in tables}, "table_name"
    ).fillna({"is_new": True})
    return combined_df.select(
        "table_name", "user_id", "region", "platform", "user_segment", "is_new"
    )


def append_fact_days(spark: SparkSession, dataset: str) -> DataFrame:
    """Append the staged events, retry the load once, and return the before, added and after row counts per day."""
    original = read_table(spark, dataset, "fact_events")
    staged = read_table(spark, dataset, "staged_events")
    fact = _copy_table(spark, dataset, "fact_events")
    for _ in range(2):
        merging.append_fact_days(fact, staged, load_id="staged_events")
    phases = {
        "rows_before": original,
        "rows_added": fact_events(staged),
        "rows_after": fact.read(),
    }
    return (
        union_tables(phases, "phase")
        .groupBy(F.nullif(F.col(DAY_COLUMN), F.lit("")).alias(DAY_COLUMN))
        .agg(*(F.count_if(F.col("phase") == phase).alias(phase) for phase in phases))
    )


def update_region_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each region's activity before and after updating the stored report with the staged events."""
    report = RegionReport(spark, scratch_path(spark, "region-report"))
    report.rebuild(
        read_table(spark, dataset, "fact_events"),
        read_table(spark, dataset, "dim_users"),
    )
    before_df = materialize(
        report.read().withColumnRenamed("activity", "activity_before")
    )
    report.update(read_table(spark, dataset, "staged_events"), load_id="staged_events")
    joined_df = null_safe_join(report.read(), before_df, ["region"], "left").fillna(
        {"activity_before": 0}
    )
    return joined_df.select(
        "region", "activity_before", F.col("activity").alias("activity_after")
    )


def purge_automated_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Purge confirmed automated accounts and return audit counts for each table."""
    copies = run_concurrently(
        lambda name: _copy_table(spark, dataset, name), schemas.STAR
    )
    labels = read_table(spark, dataset, "account_labels")
    return purge.purge_automated_accounts(dict(zip(schemas.STAR, copies)), labels)


def repair_date_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the fact table after moving each row to the day partition that matches its ``event_time``."""
    fact = _copy_table(spark, dataset, "fact_events")
    repairs.repair_date_keys(fact)
    return fact.read()


def deduplicate_fact_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the fact table after deduplicating redelivered events."""
    fact = _copy_table(spark, dataset, "fact_events")
    repairs.remove_repeated_events(fact)
    return fact.read()


def archive_old_events(
    spark: SparkSession, dataset: str, cutoff: date = date(2025, 12, 1)
) -> DataFrame:
    """Archive events older than ``cutoff`` and return event counts by day, type and tier."""
    fact = _copy_table(spark, dataset, "fact_events")
    archive_path = scratch_path(spark, "archive")
    archive.archive_old_events(fact, archive_path, cutoff)
    return archive.count_events_by_tier(fact, archive_path)


def _copy_table(spark: SparkSession, dataset: str, name: str) -> StoredTable:
    """Copy a table to scratch storage, partitioned by day if it has a date key."""
    table = StoredTable.open(
        spark, f"{scratch_path(spark, 'copy')}/{name}", schemas.STAR[name]
    )
    return table.overwrite(read_table(spark, dataset, name))
