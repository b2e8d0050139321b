"""Round-trip queries that exercise the readers and writers on a dataset's tables, using scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.staging import flatten_metadata
from eventmart.operators.star import union_tables
from eventmart.plans.load import (
    attach_scratch_database,
    load_scratch_database,
    generate_scratch_database_name,
)
from eventmart.sources import catalog, landing, parquet
from eventmart.sources.datasets import (
    read_star,
    read_table,
    restore_landing,
    table_path,
)
from eventmart.sources.scratch import scratch_path


def land_raw_batches(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the raw events as one JSON batch per batch time and read them back."""
    folder = scratch_path(spark, "landing")
    landing.land_batches(read_table(spark, dataset, "raw_events"), folder)
    landed_df = landing.scan_landed_batches(spark, folder)
    return landed_df.select(
        "*", landed_df.metadata.isNotNull().alias("has_metadata"), "metadata.*"
    ).drop("metadata")


def write_raw_batch(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the raw events as a single JSON batch and read them back."""
    folder = scratch_path(spark, "landing")
    landing.write_raw_batch(
        read_table(spark, dataset, "raw_events"), folder, datetime.now()
    )
    return flatten_metadata(landing.scan_raw_json(spark, folder))


def scan_raw_json(spark: SparkSession, dataset: str) -> DataFrame:
    """Restore the landing folder and read its events, skipping malformed files."""
    return flatten_metadata(
        landing.scan_raw_json(spark, restore_landing(spark, dataset), strict=False)
    )


def scan_parquet(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the fact table with the schema inferred from its Parquet files."""
    return parquet.scan_parquet(spark, table_path(dataset, "fact_events"))


def write_staging(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the staged events to a staging folder and read them back."""
    folder = scratch_path(spark, "staging")
    parquet.write_staging(read_table(spark, dataset, "staged_events"), folder)
    return flatten_metadata(parquet.read_staging(spark, folder))


def write_star(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the star schema to a warehouse folder and read back the union of its tables."""
    folder = scratch_path(spark, "star")
    parquet.write_star(read_star(spark, dataset), folder)
    return union_tables(parquet.scan_star(spark, folder), "table_name")


def replace_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Create a catalog table from the platform dimension, replace it with the user dimension and read it back."""
    db = generate_scratch_database_name()
    folder = catalog.ensure_database(spark, db, scratch_path(spark, "database"))
    for source in ("dim_user_platforms", "dim_users"):
        catalog.replace_table(
            read_table(spark, dataset, source),
            catalog.quote_identifier(db, "users"),
            f"{folder}/users",
        )
    return catalog.scan_table(spark, db, "users")


def list_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """List the table names in a scratch database backed by the star schema."""
    return catalog.list_tables(spark, attach_scratch_database(spark, dataset))


def scan_table(spark: SparkSession, dataset: str) -> DataFrame:
    """Load a scratch warehouse and read its fact table from the catalog."""
    return catalog.scan_table(
        spark, load_scratch_database(spark, dataset), "fact_events"
    )
