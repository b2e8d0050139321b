"""Read tables from a dataset: a folder that stores each table as ``<table>.parquet`` or ``<table>``.

A warehouse root, with its ``staging`` and ``star`` folders, is also a valid dataset.
"""

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas
from eventmart.sources.landing import restore_batch_files
from eventmart.sources.locations import Location
from eventmart.sources.scratch import scratch_path
from eventmart.sources.tables import StoredTable

TABLES = {
    "raw_batches": schemas.BATCH_FILES,
    "raw_events": schemas.DELIVERED,
    "staged_events": schemas.STAGED,
    "account_labels": schemas.ACCOUNT_LABELS,
    **schemas.STAR,
}


def table_path(dataset: str, name: str) -> str:
    """Return the default path of a table in a dataset."""
    return f"{dataset}/{name}.parquet"


def find_table(spark: SparkSession, dataset: str, name: str) -> str:
    """Resolve a table's path in a dataset. Falls back to the default path, so a missing table fails on read."""
    root = Location(spark, dataset)
    candidates = (name, "staging" if name == "staged_events" else f"star/{name}")
    return next(
        (f"{dataset}/{path}" for path in candidates if (root / path).exists()),
        table_path(dataset, name),
    )


def read_table(spark: SparkSession, dataset: str, name: str) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return (
        StoredTable.open(spark, find_table(spark, dataset, name), TABLES[name])
        .read()
        .select(TABLES[name].names)
    )


def read_star(spark: SparkSession, dataset: str) -> dict[str, DataFrame]:
    """Read a dataset's fact table and both dimensions, keyed by name."""
    return {name: read_table(spark, dataset, name) for name in schemas.STAR}


def restore_landing(spark: SparkSession, dataset: str) -> str:
    """Unpack a dataset's ``raw_batches`` into a new landing folder in scratch space, and return its path."""
    landing_path = scratch_path(spark, "landing")
    restore_batch_files(read_table(spark, dataset, "raw_batches"), landing_path)
    return landing_path
