"""Archive old events from the fact table while keeping their daily counts queryable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.times import event_date, timestamp_ntz_literal
from eventmart.operators.star import union_tables
from eventmart.sources.changes import changing
from eventmart.sources.locations import require_disjoint_paths
from eventmart.sources.tables import StoredTable


def archive_old_events(fact: StoredTable, archive_path: str, cutoff: date) -> None:
    """Move events older than ``cutoff`` to ``archive_path``. Events with a null ``event_time`` are not archived.

    Archiving the rows, writing their counts and deleting them from the fact table are committed together, so
    every row is in exactly one tier after an interrupted run is restarted.
    """
    require_disjoint_paths(fact.spark, fact.path, archive_path)
    is_old = F.col("event_time") < timestamp_ntz_literal(cutoff)
    with changing(fact) as change:
        old_events = fact.read().filter(is_old)
        if not old_events.isEmpty():
            change.add(old_events, to=get_archive_table(fact, archive_path))
            change.add(
                _count_daily_events(old_events),
                to=_get_archive_counts_table(fact.spark, archive_path),
            )
            change.rewrite(
                lambda df: df.filter(~is_old | is_old.isNull()), touching=old_events
            )


def get_archive_table(fact: StoredTable, archive_path: str) -> StoredTable:
    """Return the archived events table, which has the same schema and partitioning as the fact table."""
    return StoredTable(fact.spark, f"{archive_path}/events", fact.schema, fact.by_day)


def count_events_by_tier(fact: StoredTable, archive_path: str) -> DataFrame:
    """Count events by day, type and tier. The archive tier uses precomputed counts instead of scanning its rows."""
    tiers = {
        "archive": _get_archive_counts_table(fact.spark, archive_path).read_or_empty(),
        "live": _count_daily_events(fact.read()),
    }
    return (
        union_tables(tiers, "tier")
        .groupBy("date", "event_type", "tier")
        .agg(F.sum("events").alias("events"))
    )


def _get_archive_counts_table(spark: SparkSession, archive_path: str) -> StoredTable:
    schema = StructType.fromDDL("date date, event_type string, events long")
    return StoredTable(spark, f"{archive_path}/daily_counts", schema)


def _count_daily_events(events: DataFrame) -> DataFrame:
    return events.groupBy(event_date("event_time").alias("date"), "event_type").agg(
        F.count("*").alias("events")
    )
