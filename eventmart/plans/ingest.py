"""Ingestion jobs that populate the staging layer."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.operators.batches import (
    MALFORMED_FILE,
    decode_batches,
    select_quarantined_rows,
)
from eventmart.operators.staging import (
    INVALID_TIMESTAMP,
    NULL_ID,
    STAGED,
    select_staged_rows,
    validate_events,
    warn_on_null_ids,
)
from eventmart.session import optimize_small_file_reads
from eventmart.sources.landing import read_batch_files
from eventmart.sources.locations import require_disjoint_paths
from eventmart.sources.parquet import read_nanosecond_staging, write_staging
from eventmart.sources.scratch import intermediate_tables


class InvalidInputError(ValueError):
    """Raised when strict ingestion encounters a malformed file or an invalid event timestamp."""


def ingest_and_stage(
    spark: SparkSession,
    landing_path: str,
    staging_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    schema: StructType = schemas.RAW,
) -> Counter[str]:
    """Overwrite staging with the valid events from all landing files, and return the count per outcome.

    Rejected records go to ``quarantine_path`` (next to staging by default) with a rejection reason. With
    ``strict``, a malformed file or invalid timestamp fails the job before staging is modified; null event IDs
    only log a warning. An extended ``schema`` stages additional fields, preserving their types and nesting.
    """
    quarantine_path = quarantine_path or f"{staging_path.rstrip('/')}_quarantine"
    staged_schema = schemas.derive_staging_schema(schema)
    require_disjoint_paths(spark, landing_path, staging_path, quarantine_path)
    with optimize_small_file_reads(spark), intermediate_tables(spark) as materialize:
        decoded_df = materialize(
            decode_batches(read_batch_files(spark, landing_path), schema)
        )
        outcome_counts = quarantine_rejected_rows(decoded_df, quarantine_path, strict)
        write_staging(select_staged_rows(decoded_df), staging_path, staged_schema)
    return outcome_counts


def quarantine_rejected_rows(
    decoded_df: DataFrame, quarantine_path: str, strict: bool = False
) -> Counter[str]:
    """Overwrite ``quarantine_path`` with the rejected rows, and return the count per outcome.

    ``decoded_df`` is the materialized output of ``decode_batches``.
    """
    outcome_counts = Counter(dict(decoded_df.groupBy("outcome").count().collect()))
    warn_on_null_ids(outcome_counts[NULL_ID])
    select_quarantined_rows(decoded_df).hint("rebalance").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    if strict and (outcome_counts[MALFORMED_FILE] or outcome_counts[INVALID_TIMESTAMP]):
        raise InvalidInputError(
            f"{outcome_counts[MALFORMED_FILE]} malformed files and {outcome_counts[INVALID_TIMESTAMP]} events with a bad time; "
            f"see {quarantine_path}"
        )
    return outcome_counts


def validate_raw_events(
    raw_df: DataFrame, staging_path: str, quarantine_path: str
) -> DataFrame:
    """Stage the valid raw events and quarantine the invalid ones unchanged.

    Returns every input row with its ``event_time`` and ``outcome``.
    """
    require_disjoint_paths(raw_df.sparkSession, staging_path, quarantine_path)
    validated_df = validate_events(raw_df)
    validated_df.filter(F.col("outcome") != STAGED).drop("event_time").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    write_staging(select_staged_rows(validated_df), staging_path)
    return validated_df


def restage_nanosecond_timestamps(
    spark: SparkSession, source_path: str, staging_path: str
) -> None:
    """Overwrite staging with the events from files that have nanosecond-precision timestamps."""
    require_disjoint_paths(spark, source_path, staging_path)
    write_staging(read_nanosecond_staging(spark, source_path), staging_path)
