"""Streaming commands. With --every they run continuously; otherwise they process the available data and exit."""

from typing import Literal

from pyspark.sql import SparkSession

from eventmart import schemas
from eventmart.cli.output import show_or_write
from eventmart.session import optimize_small_file_reads
from eventmart.sources.datasets import read_table
from eventmart.streaming import content, counts, ingest, kpis, users
from eventmart.streaming.replay import wait_for, watch_folder

StreamName = Literal[
    "deduplicate",
    "hourly-counts",
    "live-kpis",
    "trending-content",
    "post-reactions",
    "sessions",
    "user-state",
]

# Stream name -> (input schema, function that starts the query, function that reads its output table).
_STREAMS = {
    "deduplicate": (
        schemas.DELIVERED,
        ingest.stream_deduplicate,
        ingest.first_deliveries,
    ),
    "hourly-counts": (
        schemas.DELIVERED,
        counts.stream_hourly_counts,
        counts.hourly_counts,
    ),
    "live-kpis": (schemas.STAGED, kpis.stream_live_kpis, kpis.live_kpis),
    "trending-content": (
        schemas.STAGED,
        content.stream_trending_content,
        content.trending_periods,
    ),
    "post-reactions": (
        schemas.STAGED,
        content.stream_post_reactions,
        content.post_reactions,
    ),
    "sessions": (schemas.STAGED, users.stream_sessions, users.sessions),
    "user-state": (schemas.STAGED, users.stream_user_state, users.user_states),
}


def watch_landing(
    spark: SparkSession, landing: str, star: str, every: str | None = None
) -> None:
    """Stream files from the landing directory into a star schema, once or continuously at a trigger interval."""
    with optimize_small_file_reads(spark):
        wait_for(ingest.stream_files_to_star(spark, landing, star, every))


def watch_regions(
    spark: SparkSession, staging: str, star: str, root: str, every: str | None = None
) -> None:
    """Incrementally update daily activity per region as staged events arrive."""
    events = watch_folder(spark, staging, schemas.STAGED)
    wait_for(
        counts.stream_region_activity(
            events, read_table(spark, star, "dim_users"), root, every
        )
    )
    show_or_write(counts.region_activity(spark, root))


def stream(
    spark: SparkSession,
    name: StreamName,
    source: str,
    root: str,
    every: str | None = None,
    output: str | None = None,
) -> None:
    """Run the named streaming query on a Parquet source directory, then show or export its output table."""
    schema, start_query, read_output = _STREAMS[name]
    wait_for(start_query(watch_folder(spark, source, schema), root, every))
    show_or_write(read_output(spark, root), output)
