"""Incremental ingestion that loads each landing file exactly once, even across reruns and interruptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.batches import MALFORMED_FILE, decode_batches
from eventmart.operators.staging import STAGED, select_staged_rows
from eventmart.plans.ingest import quarantine_rejected_rows
from eventmart.session import optimize_small_file_reads
from eventmart.sources.landing import list_batch_files, read_named_files
from eventmart.sources.locations import CommitLog, Location, require_disjoint_paths
from eventmart.sources.scratch import intermediate_tables

_LEDGER_SCHEMA = "file_name string, status string, staged long, run int"


def ingest_new_files(
    spark: SparkSession, landing_path: str, staging: str, state_path: str
) -> int:
    """Append valid events from files not yet in the ledger to staging, and return the run ID.

    Files are identified by name. ``state_path`` holds the ledger and the quarantine. A run writes only to its own
    ``run=<id>`` partitions and commits its ID last, so a retry reuses the same ID and overwrites any
    partial output of the interrupted run. A run with no new files leaves an empty partition directory in staging.
    """
    require_disjoint_paths(spark, landing_path, staging, state_path)
    if any(
        name.endswith(".parquet") for name in Location(spark, staging).child_names()
    ):
        raise ValueError(
            f"{staging} was filled by a full ingest, which keeps no ledger"
        )
    commit_log = _runs(spark, state_path)
    run_id = commit_log.latest() + 1
    with optimize_small_file_reads(spark), intermediate_tables(spark) as materialize:
        new_files_df = materialize(
            list_batch_files(spark, landing_path).join(
                read_ledger(spark, state_path), "file_name", "left_anti"
            )
        )
        file_count = new_files_df.count()
        if (
            file_count
            or Location(spark, f"{state_path}/quarantine/run={run_id}").exists()
        ):
            decoded_df = materialize(
                decode_batches(read_named_files(new_files_df, landing_path))
            )
            quarantine_rejected_rows(
                decoded_df, f"{state_path}/quarantine/run={run_id}"
            )
            select_staged_rows(decoded_df).write.mode("overwrite").parquet(
                f"{staging}/run={run_id}"
            )
            _build_ledger_entries(decoded_df).write.mode("overwrite").parquet(
                f"{state_path}/ledger/run={run_id}"
            )
    Location(spark, f"{staging}/run={run_id}").make_folder()
    commit_log.commit(run_id, files=file_count)
    return run_id


def read_ledger(spark: SparkSession, state_path: str) -> DataFrame:
    """Return one row per file processed by a committed run, with its ``run``, ``status`` and ``staged`` count."""
    ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(
        str(Location(spark, f"{state_path}/ledger").make_folder())
    )
    return ledger_df.filter(F.col("run") <= _runs(spark, state_path).latest()).select(
        "file_name", "run", "status", "staged"
    )


def _runs(spark: SparkSession, state_path: str) -> CommitLog:
    return CommitLog(Location(spark, f"{state_path}/runs"))


def _build_ledger_entries(decoded_df: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    return decoded_df.groupBy("file_name").agg(
        F.when(F.bool_or(outcome == MALFORMED_FILE), "rejected")
        .otherwise("loaded")
        .alias("status"),
        F.count_if(outcome == STAGED).alias("staged"),
    )
