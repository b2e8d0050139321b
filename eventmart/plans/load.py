"""Jobs that build the star schema files from staging and load them into catalog tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from eventmart import schemas
from eventmart.operators.staging import stage_events
from eventmart.operators.star import (
    dim_user_platforms,
    fact_events,
    union_tables,
    derive_user_dimension,
)
from eventmart.session import run_concurrently
from eventmart.sources.catalog import (
    ensure_database,
    list_tables,
    quote_identifier,
    register_table,
    replace_table,
    scan_table,
)
from eventmart.sources.changes import (
    Transaction,
    changing_all,
    require_no_pending_transaction,
)
from eventmart.sources.datasets import find_table
from eventmart.sources.locations import require_disjoint_paths
from eventmart.sources.parquet import (
    read_staging,
    scan_parquet,
    star_table,
    star_tables,
)
from eventmart.sources.scratch import scratch_path
from eventmart.sources.tables import DAY_COLUMN, StoredTable


def build_star_schema(
    spark: SparkSession, staging_path: str, warehouse_path: str
) -> None:
    """Build the star schema from the staged events and overwrite its three tables under ``warehouse_path``."""
    require_disjoint_paths(
        spark, staging_path, *(f"{warehouse_path}/{name}" for name in schemas.STAR)
    )
    staged_df = read_staging(spark, staging_path)
    with changing_all(*star_tables(spark, warehouse_path).values()) as star_txns:
        _prepare_star(staged_df, *star_txns)


def rebuild_warehouse(
    raw_df: DataFrame, staging_path: str, warehouse_path: str
) -> None:
    """Rebuild staging and the star schema from raw events, replacing either all four tables or none.

    An event with an ID and an invalid timestamp fails the rebuild, and the error includes the invalid value.
    """
    spark = raw_df.sparkSession
    require_disjoint_paths(
        spark, staging_path, *(f"{warehouse_path}/{name}" for name in schemas.STAR)
    )
    tables = (
        StoredTable(spark, staging_path, schemas.STAGED),
        *star_tables(spark, warehouse_path).values(),
    )
    with changing_all(*tables) as (staging_txn, *star_txns):
        _prepare_star(staging_txn.start_afresh(stage_events(raw_df)).read(), *star_txns)


def load_warehouse(
    spark: SparkSession, path: str, db: str, location: str | None = None
) -> DataFrame:
    """Copy the star schema at ``path`` into database ``db``, replacing existing tables, and list its tables.

    Each source is ``<path>/<table>`` or ``<path>/<table>.parquet``. All sources are opened before any table is
    replaced, so a missing source changes nothing. Date partitioning is preserved without a shuffle.
    ``location`` is the storage location for a newly created database.
    """
    sources = {name: _open_source(spark, path, name) for name in schemas.STAR}
    db_path = ensure_database(spark, db, location)
    require_disjoint_paths(
        spark,
        *(table.path for table in sources.values()),
        *(f"{db_path}/{name}" for name in sources),
    )

    def load_table(name: str) -> None:
        table = sources[name]
        replace_table(
            table.read(),
            quote_identifier(db, name),
            f"{db_path}/{name}",
            [DAY_COLUMN] if table.by_day else [],
        )

    run_concurrently(load_table, sources)
    return list_tables(spark, db)


def attach_warehouse(spark: SparkSession, db: str, location: str) -> None:
    """Register any previously loaded tables at ``location`` that are missing from the catalog.

    Without a metastore, catalog entries are lost when the session that created them ends.
    """
    ensure_database(spark, db, location)
    for name in schemas.STAR:
        if not spark.catalog.tableExists(quote_identifier(db, name)):
            register_table(
                _open_source(spark, location, name), quote_identifier(db, name)
            )


def load_scratch_database(spark: SparkSession, path: str) -> str:
    """Load the star schema into a new database in the shared scratch directory, and return its name."""
    db = generate_scratch_database_name()
    load_warehouse(spark, path, db, scratch_path(spark, "database"))
    return db


def attach_scratch_database(spark: SparkSession, path: str) -> str:
    """Like :func:`load_scratch_database`, but register external tables over ``path`` without copying data."""
    db = generate_scratch_database_name()
    ensure_database(spark, db, scratch_path(spark, "database"))
    attach_warehouse(spark, db, path)
    return db


def generate_scratch_database_name() -> str:
    """Generate a unique database name."""
    return f"eventmart_{uuid.uuid4().hex}"


def describe_warehouse(spark: SparkSession, db: str) -> DataFrame:
    """Return the row count, distinct user count and sorted column names of each table in a database."""

    def describe_table(df: DataFrame) -> DataFrame:
        user_count = (
            F.count_distinct("user_id")
            if "user_id" in df.columns
            else F.lit(0).cast("long")
        )
        column_names = F.lit(",".join(sorted(df.columns)))
        return df.agg(
            F.count("*").alias("row_count"),
            user_count.alias("users"),
            column_names.alias("column_names"),
        )

    table_names = [row.name for row in list_tables(spark, db).collect()]
    return union_tables(
        {name: describe_table(scan_table(spark, db, name)) for name in table_names},
        "name",
    )


def _prepare_star(
    staged_df: DataFrame,
    fact_txn: Transaction,
    users_txn: Transaction,
    platforms_txn: Transaction,
) -> None:
    """Write the fact table and both dimensions within their transactions.

    The user dimension is derived from the written platform dimension to avoid another scan of the events.
    """

    def write_dimensions() -> None:
        platforms_table = platforms_txn.start_afresh(dim_user_platforms(staged_df))
        users_txn.start_afresh(derive_user_dimension(platforms_table.read()))

    run_concurrently(
        lambda write: write(),
        [lambda: fact_txn.start_afresh(fact_events(staged_df)), write_dimensions],
    )


def _open_source(spark: SparkSession, path: str, name: str) -> StoredTable:
    """Open a source table with the schema inferred from its files. Only the date partition column is declared."""
    table_path = find_table(spark, path, name)
    table = StoredTable.open(spark, table_path, schemas.STAR[name])
    # The table directory does not exist between the two renames of a swap, so the lookup can miss it.
    require_no_pending_transaction(
        table if table.location.exists() else star_table(spark, path, name)
    )
    schema = scan_parquet(spark, table_path).schema
    if table.by_day:
        schema = StructType(
            [field for field in schema if field.name != DAY_COLUMN]
        ).add(DAY_COLUMN, StringType())
    return StoredTable(spark, table_path, schema, table.by_day)
