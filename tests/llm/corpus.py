"""Synthetic documents and helpers for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_dataset_path

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "address",
        "body",
        "bucket",
        "digest",
        "kept",
        "node",
        "partition",
        "payload",
        "position",
        "remainder",
        "rest",
    ),
    *(
        "row",
        "set_id",
        "shard_id",
        "size",
        "spans",
        "start",
        "task",
        "token_ids",
        "turn",
        "verdict",
        "version",
    ),
    *("a.b", "c d"),
)

_SYLLABLES = ["ka", "to", "mi", "ra", "su", "ne", "lo", "vi", "dé", "ßa"]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate a deterministic, pseudo-random word sequence specific to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def read_test_table(name: str, dataset: str = "sf0.01") -> list[dict]:
    """Read a table from a test dataset as a list of dicts."""
    return pq.read_table(f"{get_dataset_path(dataset)}/{name}.parquet").to_pylist()


def query_in_duckdb(statement: str, **tables: pa.Table) -> list[tuple]:
    """Run SQL against the given Arrow tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
