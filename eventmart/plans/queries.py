"""Test harnesses for the warehouse jobs: each runs a job on a dataset in a scratch directory and returns its output."""

from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.functions.times import timestamp_ntz_literal
from eventmart.operators.staging import (
    INVALID_TIMESTAMP,
    flatten_metadata,
    union_batches,
    validate_events,
)
from eventmart.operators.star import reconcile_dimensions, union_tables
from eventmart.plans import (
    end_to_end,
    evolving,
    incremental,
    ingest,
    load,
    salvage,
    updates,
)
from eventmart.plans.publish import QualityCheckError, VersionedWarehouse, StarTables
from eventmart.quality.warehouse import tables_in_step
from eventmart.reports.kpis import build_chart_data
from eventmart.sources.datasets import (
    find_table,
    read_star,
    read_table,
    restore_landing,
)
from eventmart.sources.landing import restore_batch_files
from eventmart.sources.parquet import read_staging, scan_star, write_staging, write_star
from eventmart.sources.scratch import materialize, scratch_path


def ingest_and_stage(spark: SparkSession, dataset: str) -> DataFrame:
    """Run a full ingest of the landing files and return the staged events."""
    staging_path = f"{scratch_path(spark, 'ingest')}/staging"
    ingest.ingest_and_stage(spark, restore_landing(spark, dataset), staging_path)
    return flatten_metadata(read_staging(spark, staging_path))


def stage_extra_fields(spark: SparkSession, dataset: str) -> DataFrame:
    """Stage and return events using a schema extended with the fields that newer producers send."""
    extended_schema = StructType.fromDDL(
        "event_id string, user_id string, event_type string, content_id string, timestamp string, "
        "metadata struct<device: string, region: string, network: string>, "
        "app_version string, tags array<string>, origin struct<event_id: string, screen: string>"
    )
    staging_path = f"{scratch_path(spark, 'ingest')}/staging"
    ingest.ingest_and_stage(
        spark, restore_landing(spark, dataset), staging_path, schema=extended_schema
    )
    return read_staging(
        spark, staging_path, schemas.derive_staging_schema(extended_schema)
    ).select(
        "event_id",
        "user_id",
        "timestamp",
        "metadata.region",
        "metadata.network",
        "app_version",
        F.array_join("tags", ",").alias("tag_list"),
        F.col("origin.event_id").alias("origin_event_id"),
        F.col("origin.screen").alias("origin_screen"),
    )


def validate_raw_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Stage or quarantine each raw event and return its parsed timestamp and validation outcome."""
    root = scratch_path(spark, "validate")
    raw = read_table(spark, dataset, "raw_events")
    validated = ingest.validate_raw_events(raw, f"{root}/staging", f"{root}/quarantine")
    return validated.select(
        "event_id",
        "batch_time",
        F.col("timestamp").alias("time_text"),
        "event_time",
        "outcome",
    )


def incremental_ingest(
    spark: SparkSession, dataset: str, second_run_from: str = "events_20260516"
) -> DataFrame:
    """Return the ingest ledger after three runs: the earlier files, the remaining files, and no new files."""
    root = scratch_path(spark, "incremental")
    landing_path = f"{root}/landing"
    staging_path = f"{root}/staging"
    state_path = f"{root}/state"
    files = read_table(spark, dataset, "raw_batches")
    in_first_run = F.col("file_name") < second_run_from
    for new_files in (files.filter(in_first_run), files.filter(~in_first_run)):
        restore_batch_files(new_files, landing_path)
        incremental.ingest_new_files(spark, landing_path, staging_path, state_path)
    incremental.ingest_new_files(spark, landing_path, staging_path, state_path)
    return incremental.read_ledger(spark, state_path).withColumn(
        "file_name", F.url_decode("file_name")
    )


def salvage_damaged_batches(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the complete events recovered from truncated landing files."""
    landing_path = restore_landing(spark, dataset)
    recovered = salvage.salvage_damaged_batches(
        spark, landing_path, scratch_path(spark, "recovered")
    )
    return flatten_metadata(recovered).withColumn(
        "file_name", F.url_decode("file_name")
    )


def load_new_deliveries(
    spark: SparkSession, dataset: str, second_run_from: date = date(2026, 4, 16)
) -> DataFrame:
    """Return the chart data after each of three incremental loads: earlier batches, all batches, and no new batches."""
    warehouse = updates.IncrementalWarehouse(
        spark, scratch_path(spark, "warehouse"), load.generate_scratch_database_name()
    )
    warehouse.start_from(read_star(spark, dataset))
    raw = read_table(spark, dataset, "raw_events")
    first_run_events = raw.filter(
        F.col("batch_time") < timestamp_ntz_literal(second_run_from)
    )
    return union_batches(
        *map(warehouse.load_new_deliveries, (first_run_events, raw, raw))
    )


def build_star_schema(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the star schema from staged events and return the union of the fact table and both dimensions."""
    star_path = scratch_path(spark, "star")
    load.build_star_schema(
        spark, find_table(spark, dataset, "staged_events"), star_path
    )
    return union_tables(scan_star(spark, star_path), "table_name")


def rebuild_or_keep_outputs(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild from all raw events, then without invalid timestamps, and return each run's status and table counts."""
    root = scratch_path(spark, "warehouse")
    raw = read_table(spark, dataset, "raw_events")
    staging_path = f"{root}/staging"
    star_path = f"{root}/star"
    write_staging(read_table(spark, dataset, "staged_events"), staging_path)
    write_star(read_star(spark, dataset), star_path)
    agg_exprs = F.count("*").alias("row_count"), F.count_distinct("user_id").alias(
        "users"
    )

    def try_rebuild(run: int, events: DataFrame) -> DataFrame:
        try:
            load.rebuild_warehouse(events, staging_path, star_path)
            status = "replaced"
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            status = "failed"
        tables = {
            "staged_events": read_staging(spark, staging_path),
            **scan_star(spark, star_path),
        }
        counts = union_tables(
            {name: table.agg(*agg_exprs) for name, table in tables.items()},
            "table_name",
        )
        result = counts.withColumns({"run": F.lit(run), "status": F.lit(status)})
        return materialize(
            result.select("run", "table_name", "status", "row_count", "users")
        )

    first_result = try_rebuild(1, raw)
    return first_result.union(
        try_rebuild(
            2, validate_events(raw).filter(F.col("outcome") != INVALID_TIMESTAMP)
        )
    )


def load_warehouse(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the star schema into a new database and return a summary of each catalog table."""
    return load.describe_warehouse(spark, load.load_scratch_database(spark, dataset))


def raw_files_to_reports(spark: SparkSession, dataset: str) -> DataFrame:
    """Run the end-to-end pipeline on the landing files and return the four reports' chart data by label."""
    landing_path = restore_landing(spark, dataset)
    root = scratch_path(spark, "warehouse")
    return build_chart_data(
        end_to_end.run_warehouse_pipeline(
            spark, landing_path, root, load.generate_scratch_database_name()
        )
    )


def publish_warehouse_atomically(spark: SparkSession, dataset: str) -> DataFrame:
    """Publish two loads with quality checks and return the table counts visible to readers after each.

    The first is the reconciled star schema. The second has the original dimensions and is rolled back if they are
    inconsistent.
    """
    warehouse = VersionedWarehouse(spark, scratch_path(spark, "published"))
    star = read_star(spark, dataset)
    loads = {
        "completed": star | reconcile_dimensions(star),
        "as_is": {name: star[name] for name in schemas.DIMENSIONS},
    }
    agg_exprs = F.count("*").alias("row_count"), F.count_distinct("user_id").alias(
        "users"
    )

    def try_publish(tables: StarTables) -> DataFrame:
        try:
            warehouse.publish(tables, checks=tables_in_step)
            outcome = "published"
        except QualityCheckError:
            outcome = "rolled_back"
        counts = union_tables(
            {name: table.agg(*agg_exprs) for name, table in warehouse.read().items()},
            "table_name",
        )
        return counts.select(
            F.lit(outcome).alias("outcome"),
            F.lit(warehouse.current_release()).alias("release"),
            "*",
        )

    return union_tables(
        {name: try_publish(tables) for name, tables in loads.items()}, "load_name"
    )


def union_evolving_batches(spark: SparkSession, dataset: str) -> DataFrame:
    """Union all batches into one table and return the optional fields that producers send."""
    files = read_table(spark, dataset, "raw_batches")
    keys = ["app_version", "caption", "retry", "tags"]
    combined = evolving.union_evolving_batches(
        files, scratch_path(spark, "combined"), keys, metadata_keys=["network"]
    )
    tag_count = F.json_array_length("tags").alias("tag_count")
    return combined.select(
        "file_name",
        "event_id",
        "app_version",
        "caption",
        "metadata.network",
        "retry",
        tag_count,
    )
