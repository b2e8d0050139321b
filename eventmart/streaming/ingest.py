"""Streaming ingestion of events into the warehouse."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.maintenance.merging import append_fact_days, merge_user_dimensions
from eventmart.operators.batches import decode_batches, select_quarantined_rows
from eventmart.operators.staging import drop_null_ids, select_staged_rows
from eventmart.sources.landing import stream_batch_files, find_zero_byte_files
from eventmart.sources.locations import Location, require_disjoint_paths
from eventmart.sources.parquet import star_tables
from eventmart.sources.scratch import cached, intermediate_tables, write_and_read
from eventmart.streaming.sinks import KeyedTable, appended_rows, for_each_batch

_FIRST_DELIVERIES_SCHEMA = "event_id string, user_id string, event_type string, content_id string, timestamp string, batch_time timestamp_ntz"


def stream_files_to_star(
    spark: SparkSession,
    landing: str,
    root: str,
    every: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load batch files into the star schema under ``root`` as they land.

    Rejected files and events go to ``<root>/quarantine``. Replaying a micro-batch is idempotent: fact loads are
    deduplicated by load id, only missing dimension rows are inserted, and its quarantine partition is overwritten.
    """
    require_disjoint_paths(spark, landing, root)
    fact, users, platforms = star_tables(spark, root).values()
    stream_id = _get_or_create_stream_id(
        Location(spark, f"{root}/checkpoint/load-prefix.json")
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(spark) as materialize:
            decoded_df = materialize(decode_batches(files_df))
            append_fact_days(
                fact, select_staged_rows(decoded_df), f"{stream_id}-{batch_id}"
            )
            merge_user_dimensions(users, platforms, select_staged_rows(decoded_df))
            empty_files_df = find_zero_byte_files(
                _read_micro_batch_file_uris(
                    Location(spark, f"{root}/checkpoint"), batch_id
                ),
                decoded_df,
                landing,
            )
            rejected_df = select_quarantined_rows(
                decoded_df.unionByName(decode_batches(empty_files_df))
            ).hint("rebalance")
            rejected_df.write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}"
            )

    return for_each_batch(
        stream_batch_files(spark, landing, files_per_trigger),
        process_batch,
        root,
        every,
    )


def stream_deduplicate(
    delivered: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append the earliest delivery of each event id to :func:`first_deliveries`, however late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row per id within a micro-batch and shuffle all its duplicates to one
    task. Instead, each micro-batch is pre-aggregated to its earliest rows, and only the ids are kept as state.
    """
    key = ["event_id"]
    seen_ids_table = KeyedTable(
        delivered.sparkSession, f"{root}/seen", "event_id string", key, divided_by=key
    )
    earliest = F.min(
        F.struct("batch_time", "user_id", "event_type", "content_id", "timestamp")
    ).alias("earliest")

    def process_batch(events_df: DataFrame, batch_id: int) -> None:
        if seen_ids_table.has_batch(batch_id):
            return
        with cached(
            events_df.groupBy(key).agg(earliest).select("event_id", "earliest.*")
        ) as earliest_df:
            new_events_df = earliest_df.join(
                seen_ids_table.read(matching=earliest_df.select(key)), key, "left_anti"
            )
            seen_ids_table.upsert(
                write_and_read(new_events_df, f"{root}/table/batch={batch_id}"),
                batch_id,
            )

    return for_each_batch(
        drop_null_ids(delivered).drop("metadata"), process_batch, root, every
    )


def first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated events written by :func:`stream_deduplicate`."""
    return appended_rows(spark, root, _FIRST_DELIVERIES_SCHEMA)


def _read_micro_batch_file_uris(checkpoint: Location, batch_id: int) -> DataFrame:
    """Read the ``uri`` of each file in a micro-batch from the checkpoint's source log.

    The log also includes zero-byte files, for which the stream emits no rows.
    """

    def read_log_offset(micro_batch_id: int) -> int:
        return json.loads(
            (checkpoint / "offsets" / str(micro_batch_id)).read_bytes().splitlines()[-1]
        )["logOffset"]

    start_offset = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    end_offset = read_log_offset(batch_id)
    log_names = (
        f"{offset}{suffix}"
        for offset in range(start_offset, end_offset + 1)
        for suffix in ("", ".compact")
    )
    log_paths = [
        str(log)
        for name in log_names
        if (log := checkpoint / "sources" / "0" / name).exists()
    ]
    entries_df = checkpoint.spark.read.schema("path string, batchId long").json(
        log_paths
    )
    return entries_df.filter(F.col("batchId").between(start_offset, end_offset)).select(
        F.col("path").alias("uri")
    )


def _get_or_create_stream_id(marker: Location) -> str:
    """Return the stream id stored in ``marker``, creating it if needed.

    Micro-batch ids restart with each new checkpoint, so load ids need a prefix stored with the checkpoint.
    """
    if not marker.exists():
        marker.write_json(f"stream-{uuid.uuid4().hex}")
    return marker.read_json()
