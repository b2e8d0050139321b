"""Repair the problems that the integrity check finds in a stored fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import all_non_empty
from eventmart.functions.times import date_key
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.star import get_latest_events
from eventmart.sources.changes import changing
from eventmart.sources.scratch import materialize
from eventmart.sources.tables import DAY_COLUMN, StoredTable


def repair_date_keys(fact: StoredTable) -> DataFrame:
    """Move each row to the day partition that matches its ``event_time``, so partition filters do not miss rows.

    Only partitions that lose or gain rows are rewritten. Returns the number of ``rows`` moved from each ``old_key``
    to each ``new_key``.
    """
    expected_key = date_key("event_time")
    with changing(fact) as change:
        mismatched_df = fact.read().filter(~expected_key.eqNullSafe(F.col(DAY_COLUMN)))
        moves = mismatched_df.groupBy(
            F.col(DAY_COLUMN).alias("old_key"), expected_key.alias("new_key")
        )
        moves = materialize(moves.agg(F.count("*").alias("rows")), "moves")
        affected_days = moves.select(
            F.explode(F.array("old_key", "new_key")).alias(DAY_COLUMN)
        )
        change.rewrite(
            lambda df: df.withColumn(DAY_COLUMN, expected_key), touching=affected_days
        )
    return moves


def remove_repeated_events(fact: StoredTable) -> DataFrame:
    """Deduplicate events by ``event_id``, keeping the latest row with the same tie-breaking as the upsert.

    Rows with an empty id are all kept, since they cannot be identified as duplicates. Only day partitions with
    duplicates are rewritten. Returns each duplicated ``event_id`` with its original number of ``rows``.
    """
    keys = ["event_id"]
    with changing(fact) as change:
        existing_df = fact.read()
        counts = (
            existing_df.filter(all_non_empty("event_id"))
            .groupBy(keys)
            .agg(F.count("*").alias("rows"))
        )
        duplicate_ids = materialize(counts.filter(F.col("rows") > 1), "repeated")
        hot_keys = find_hot_keys(duplicate_ids, keys, weight="rows")
        duplicates_df = materialize(
            salted_join(
                existing_df, duplicate_ids, keys, "left_semi", hot_keys
            ).distinct(),
            "deliveries",
        )
        latest_df = get_latest_events(duplicates_df).hint("rebalance", DAY_COLUMN)
        change.rewrite(
            lambda df: salted_join(
                df, duplicate_ids, keys, "left_anti", hot_keys
            ).unionByName(latest_df),
            touching=duplicates_df,
        )
    return duplicate_ids
