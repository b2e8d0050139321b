"""Tables stored as plain Parquet folders, optionally partitioned by day."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.columns import named
from eventmart.session import optimize_small_file_reads, run_concurrently
from eventmart.sources.locations import Location

DAY_COLUMN = "date_key"

_NULL_DAY_PARTITION = f"{DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"

# Spark writes empty keys to the null partition. To keep them distinct, this character is appended to
# any key that is empty or consists only of this character.
_PARTITION_KEY_PADDING = "~"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet folder with an explicit schema.

    If ``by_day`` is set, it is partitioned by ``date_key``. Partition values are read back as the original strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType) -> StoredTable:
        """Open the table at ``path``, detecting its layout. A new table with a day key is partitioned by it."""
        if DAY_COLUMN not in schema.names:
            return cls(spark, path, schema)
        is_unpartitioned = any(
            name.endswith(".parquet") for name in Location(spark, path).child_names()
        )
        return cls(spark, path, schema, by_day=not is_unpartitioned)

    @property
    def location(self) -> Location:
        """The table's folder."""
        return Location(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Fails if the folder does not exist."""
        with optimize_small_file_reads(self.spark):
            df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            _replace_padded_keys(df, F.substr(DAY_COLUMN, F.lit(2)))
            if self.by_day
            else df
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, creating its folder and returning an empty DataFrame if it does not exist yet."""
        self.location.make_folder()
        return self.read()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for this table's layout.

        Rebalancing produces one file per small day partition and splits large ones across multiple tasks.
        """
        df = df.select(*map(named, self.schema.names))
        return (
            _day_partitioned_writer(df.hint("rebalance", DAY_COLUMN))
            if self.by_day
            else df.write
        )

    def overwrite(self, df: DataFrame) -> StoredTable:
        """Overwrite the table in place. Use ``changes.rebuild`` unless ``df`` is durably stored elsewhere."""
        self.writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)
        if self.by_day and not any(
            name.startswith(DAY_COLUMN) for name in self.location.child_names()
        ):
            # An empty partitioned write produces no data files. Add one so other readers can infer the schema.
            self._no_rows().write.parquet(f"{self.path}/{_NULL_DAY_PARTITION}")
        return self

    def overwrite_days(self, partitioned_df: DataFrame) -> None:
        """Overwrite the day partitions present in ``partitioned_df`` without repartitioning it."""
        writer = _day_partitioned_writer(partitioned_df.select(*self.schema.names))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def empty_days(self, days: Iterable[str | None]) -> None:
        """Truncate the given day partitions, which dynamic partition overwrite cannot do."""
        target_partitions = set(map(_partition_folder_name, days))
        folders = [
            f"{self.path}/{name}"
            for name in self.location.child_names()
            if unquote(name) in target_partitions
        ]
        empty_df = self._no_rows().drop(DAY_COLUMN)
        run_concurrently(
            lambda folder: empty_df.write.mode("overwrite").parquet(folder), folders
        )

    def _no_rows(self) -> DataFrame:
        return empty_dataframe(self.spark, self.schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def collect_day_keys(df: DataFrame) -> list[str | None]:
    """Collect the distinct day keys of ``df``. The result is small: one value per day partition."""
    return [row[DAY_COLUMN] for row in df.select(DAY_COLUMN).distinct().collect()]


def observe_day_keys(
    df: DataFrame, observation: Observation, *aggregates: Column
) -> DataFrame:
    """Attach an observation that collects day keys and ``aggregates`` during the write, avoiding an extra scan."""
    days = F.collect_set(DAY_COLUMN)
    has_null = F.bool_or(F.isnull(DAY_COLUMN))
    return df.observe(
        observation, days.alias("days"), has_null.alias("has_null_day"), *aggregates
    )


def get_observed_day_keys(observation: Observation) -> list[str | None]:
    """Return the day keys recorded by :func:`observe_day_keys`, equivalent to :func:`collect_day_keys`."""
    metrics = observation.get
    return [*metrics["days"], None] if metrics["has_null_day"] else metrics["days"]


def _day_partitioned_writer(df: DataFrame) -> DataFrameWriter:
    return _replace_padded_keys(
        df, F.concat(DAY_COLUMN, F.lit(_PARTITION_KEY_PADDING))
    ).write.partitionBy(DAY_COLUMN)


def _replace_padded_keys(df: DataFrame, replacement: Column) -> DataFrame:
    is_padded = F.btrim(DAY_COLUMN, F.lit(_PARTITION_KEY_PADDING)) == ""
    return df.withColumn(
        DAY_COLUMN, F.when(is_padded, replacement).otherwise(F.col(DAY_COLUMN))
    )


def _partition_folder_name(day: str | None) -> str:
    return (
        _NULL_DAY_PARTITION
        if day is None
        else f"{DAY_COLUMN}={day}{'' if day.strip(_PARTITION_KEY_PADDING) else _PARTITION_KEY_PADDING}"
    )
