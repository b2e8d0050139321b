"""Manage warehouse tables in the Spark catalog."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.sources.locations import Location
from eventmart.sources.tables import DAY_COLUMN, StoredTable


def quote_identifier(*parts: str) -> str:
    """Build an optionally qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> str:
    """Create the database if it does not exist, at ``location`` if given, and return its actual location."""
    if location is None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(db)}")
    else:
        folder = str(Location(spark, location))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(db)} LOCATION :folder",
            args={"folder": folder},
        )
    return unquote(spark.catalog.getDatabase(db).locationUri)


def replace_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Create or overwrite the table ``name``, including its schema, with its data stored at ``path``.

    The explicit path lets a new catalog reuse a folder left by a previous session.
    """
    writer = (
        df.write.format("parquet")
        .mode("overwrite")
        .options(path=path, partitionOverwriteMode="static")
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)


def register_table(table: StoredTable, name: str) -> None:
    """Register existing files as the external table ``name``, without copying them."""
    partition_clause = f"PARTITIONED BY ({DAY_COLUMN})" if table.by_day else ""
    statement = f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION :folder"
    table.spark.sql(statement, args={"folder": str(table.location)})
    if table.by_day:
        table.spark.catalog.recoverPartitions(name)


def list_tables(spark: SparkSession, db: str) -> DataFrame:
    """Return the ``name`` of every permanent table in a database."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(db)}")
    return tables.filter(~F.col("isTemporary")).select(F.col("tableName").alias("name"))


def scan_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Refresh and read a catalog table, picking up reloads by other sessions. Fails if the table is missing."""
    spark.catalog.refreshTable(quote_identifier(db, name))
    return spark.table(quote_identifier(db, name))


def scan_warehouse(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """Read a database's current fact table and both dimensions, keyed by name. Fails if any is missing."""
    return {name: scan_table(spark, db, name) for name in schemas.STAR}
