"""Parquet readers and writers for the staging layer and the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventmart import schemas
from eventmart.functions.columns import named
from eventmart.functions.times import from_epoch_micros
from eventmart.sources.changes import rebuild
from eventmart.sources.tables import StoredTable


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. An explicit schema skips inference from footers and sets partition types."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_staging(
    spark: SparkSession, path: str, schema: StructType = schemas.STAGED
) -> DataFrame:
    """Read the staged events at ``path``. Fields in ``schema`` that are missing from the files are null."""
    return spark.read.schema(schema).parquet(path).select(*map(named, schema.names))


def write_staging(
    staged_df: DataFrame, path: str, schema: StructType = schemas.STAGED
) -> None:
    """Overwrite the staging folder, leaving it intact if computing or writing fails. ``metadata`` stays nested."""
    rebuild((StoredTable(staged_df.sparkSession, path, schema), staged_df))


def read_nanosecond_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read staging files with a nanosecond ``timestamp``, as written by pandas, flooring it to microseconds.

    Spark has no nanosecond timestamp type, so the column is read as its underlying integers.
    """
    fields = [
        StructField(f.name, LongType()) if f.name == "timestamp" else f
        for f in schemas.STAGED
    ]
    floored_micros = F.expr("(timestamp - pmod(timestamp, 1000)) div 1000")
    staged_df = scan_parquet(spark, path, StructType(fields))
    return staged_df.withColumn("timestamp", from_epoch_micros(floored_micros))


def star_table(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    """Open a star schema table in a warehouse folder."""
    return StoredTable.open(spark, f"{warehouse}/{name}", schemas.STAR[name])


def star_tables(spark: SparkSession, warehouse: str) -> dict[str, StoredTable]:
    """Open the fact table, user dimension and platform dimension in a warehouse folder, in that order."""
    return {name: star_table(spark, warehouse, name) for name in schemas.STAR}


def write_star(tables: Mapping[str, DataFrame], path: str) -> None:
    """Overwrite all the given tables under ``path``, or none if one fails. A new fact table is partitioned by day."""
    rebuild(
        *((star_table(df.sparkSession, path, name), df) for name, df in tables.items())
    )


def scan_star(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the fact table and both dimensions from a warehouse folder, keyed by table name."""
    return {name: table.read() for name, table in star_tables(spark, path).items()}
