"""Commands for the batch ETL pipeline, from the landing directory to the reports."""

import time
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.cli.output import show_or_write
from eventmart.operators.star import reconcile_dimensions
from eventmart.plans.end_to_end import run_warehouse_pipeline, write_reports
from eventmart.plans.evolving import union_evolving_batches
from eventmart.plans.incremental import ingest_new_files
from eventmart.plans.ingest import (
    ingest_and_stage,
    restage_nanosecond_timestamps,
    validate_raw_events,
)
from eventmart.plans.load import (
    attach_warehouse,
    build_star_schema,
    load_warehouse,
    rebuild_warehouse,
)
from eventmart.plans.publish import VersionedWarehouse
from eventmart.plans.salvage import salvage_damaged_batches
from eventmart.plans.updates import IncrementalWarehouse
from eventmart.quality.domains import standardize_values
from eventmart.quality.warehouse import tables_in_step
from eventmart.sources.datasets import read_star
from eventmart.sources.landing import land_batches, read_batch_files, write_raw_batch
from eventmart.sources.locations import require_disjoint_paths
from eventmart.sources.parquet import read_staging, scan_parquet, write_staging
from eventmart.sources.synthetic import synthetic_events


def run(
    spark: SparkSession, landing: str, root: str, database: str = "eventmart"
) -> None:
    """Run the ingest, model, load and report steps, resuming an interrupted run."""
    show_or_write(run_warehouse_pipeline(spark, landing, root, database)["kpis"])


def generate(
    spark: SparkSession,
    landing: str,
    events: int = 2000,
    users: int = 50,
    seed: int = 0,
) -> None:
    """Write one batch of synthetic events to the landing directory. Without a seed, every batch has new users."""
    now = datetime.now()
    batch = synthetic_events(
        spark, events, users, seed=seed or time.time_ns(), anchor=now
    )
    print(f"landed {write_raw_batch(batch, landing, now)}")


def land(spark: SparkSession, delivered: str, landing: str) -> None:
    """Land a Parquet table of delivered events as one JSON batch per batch timestamp."""
    print(
        f"landed {len(land_batches(scan_parquet(spark, delivered, schemas.DELIVERED), landing))} new batches"
    )


def ingest(
    spark: SparkSession,
    landing: str,
    staging: str,
    quarantine: str | None = None,
    strict: bool = False,
    schema: str | None = None,
) -> None:
    """Overwrite staging with the valid events from all landed files.

    With --strict, a malformed file or an invalid timestamp fails the run and leaves staging unchanged. Use
    --schema to pass a Spark DDL schema, which may add fields to the default ones.
    """
    raw_schema = StructType.fromDDL(schema) if schema else schemas.RAW
    for outcome, row_count in sorted(
        ingest_and_stage(
            spark, landing, staging, quarantine, strict, raw_schema
        ).items()
    ):
        print(f"{outcome}: {row_count}")


def ingest_new(spark: SparkSession, landing: str, staging: str, state: str) -> None:
    """Incrementally ingest newly landed files into staging. The state directory holds the ledger and quarantine."""
    print(f"finished run {ingest_new_files(spark, landing, staging, state)}")


def validate(spark: SparkSession, raw: str, staging: str, quarantine: str) -> None:
    """Split a Parquet table of raw events into staging and quarantine."""
    validate_raw_events(scan_parquet(spark, raw), staging, quarantine)


def restage(spark: SparkSession, source: str, staging: str) -> None:
    """Restage files, converting nanosecond timestamps to microseconds."""
    restage_nanosecond_timestamps(spark, source, staging)


def standardize(spark: SparkSession, source: str, staging: str) -> None:
    """Restage events, standardizing misspelled event types, devices and regions."""
    require_disjoint_paths(spark, source, staging)
    write_staging(standardize_values(read_staging(spark, source)), staging)


def combine(
    spark: SparkSession, landing: str, output: str, keys: str | None = None
) -> None:
    """Union all landed events into one table, preserving undeclared keys. Comma-separated --keys become columns."""
    require_disjoint_paths(spark, landing, output)
    union_evolving_batches(
        read_batch_files(spark, landing), output, keys.split(",") if keys else ()
    ).printSchema()


def salvage(spark: SparkSession, landing: str, recovered: str) -> None:
    """Recover complete events from truncated landing files and save them as input for the validate command."""
    print(
        f"recovered {salvage_damaged_batches(spark, landing, recovered).count()} events"
    )


def model(spark: SparkSession, staging: str, star: str) -> None:
    """Rebuild the star schema's files from staging."""
    build_star_schema(spark, staging, star)


def rebuild(spark: SparkSession, raw: str, staging: str, star: str) -> None:
    """Rebuild staging and the star schema from raw Parquet events. An invalid timestamp leaves both unchanged."""
    rebuild_warehouse(scan_parquet(spark, raw, schemas.RAW), staging, star)


def load(
    spark: SparkSession, star: str, database: str, location: str | None = None
) -> None:
    """Load the star schema's files into catalog tables. A new database stores its files at --location."""
    show_or_write(load_warehouse(spark, star, database, location))


def update(
    spark: SparkSession,
    delivered: str,
    root: str,
    database: str = "eventmart",
    star: str | None = None,
) -> None:
    """Incrementally update a warehouse and its reports with new batches from a Parquet table of delivered events.

    On the first run, pass --star to initialize the warehouse from an existing star schema.
    """
    warehouse = IncrementalWarehouse(spark, root, database)
    if star:
        warehouse.start_from(read_star(spark, star))
    show_or_write(
        warehouse.load_new_deliveries(scan_parquet(spark, delivered, schemas.DELIVERED))
    )


def report(
    spark: SparkSession, database: str, output: str, location: str | None = None
) -> None:
    """Write the five reports and the KPIs for a database.

    Without a metastore, set --location to the path where an earlier command loaded the database.
    """
    if location:
        attach_warehouse(spark, database, location)
    show_or_write(write_reports(spark, database, output)["kpis"])


def publish(
    spark: SparkSession,
    star: str,
    root: str,
    complete: bool = False,
    unchecked: bool = False,
) -> None:
    """Atomically publish a snapshot of the star schema, unless its tables fail the consistency check.

    With --complete, first reconcile the snapshot's dimensions by adding any missing rows.
    """
    tables = read_star(spark, star)
    if complete:
        tables |= reconcile_dimensions(tables)
    release = VersionedWarehouse(spark, root).publish(
        tables, None if unchecked else tables_in_step
    )
    print(f"release {release} is current")


def roll_back(spark: SparkSession, root: str) -> None:
    """Roll back to the previously published release."""
    print(f"release {VersionedWarehouse(spark, root).roll_back()} is current")
