"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.registry import Query
from eventmart.sources.datasets import TABLES, table_path

START = datetime(2026, 1, 5)

# Tests run thousands of tiny jobs, so per-job overhead dominates. None of these settings affects query plans.
_SMALL_JOB_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def local_session(scratch_dir: Path) -> SparkSession:
    """Get or create the local SparkSession shared by all tests."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=_SMALL_JOB_CONFIG)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_dataset_path(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from START, which is midnight on a Monday."""
    return START + timedelta(**offset)


def fact_row(
    event_id: str,
    user_id: str | None,
    event_type: str | None,
    content_id: str | None,
    event_time: datetime | None,
) -> tuple:
    """Build a fact row, deriving its date key from the event time."""
    return (
        event_id,
        user_id,
        event_type,
        content_id,
        event_time,
        event_time and f"{event_time:%Y%m%d}",
    )


def batch_body(*event_ids: str | None, **fields: object) -> str:
    """Return the JSON body of a batch file with one event per ID."""
    event = {
        "user_id": "u1",
        "event_type": "like",
        "timestamp": "2026-01-05T10:00:00",
        **fields,
    }
    return json.dumps([{"event_id": event_id, **event} for event_id in event_ids])


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files to a directory and return its path."""
    for name, body in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(body)
    directory.mkdir(parents=True, exist_ok=True)
    return str(directory)


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet part file under a directory to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_dataset(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(directory), name)
        )
    return str(directory)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_rows(df))


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query's full result, or None if there is none."""
    module = query.__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(statement: str, dataset_path: str) -> pa.Table:
    """Run SQL against a dataset's tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(dataset_path, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, dataset_path: str) -> None:
    """Assert that columns, types and rows match the SQL result in any order, with a tolerance for floats only."""
    actual = df.toArrow()
    expected = run_sql(statement, dataset_path)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
