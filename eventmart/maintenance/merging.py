"""Incrementally load staged events into the stored star schema."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventmart.operators.joins import (
    HotKeys,
    find_hot_keys,
    null_safe_join,
    salted_join,
)
from eventmart.operators.star import (
    dim_user_platforms,
    fact_events,
    get_latest_events,
    user_segment,
)
from eventmart.sources.changes import append_idempotent, changing
from eventmart.sources.scratch import cached, materialize
from eventmart.sources.tables import (
    StoredTable,
    get_observed_day_keys,
    observe_day_keys,
)


def append_fact_days(fact: StoredTable, staged: DataFrame, load_id: str) -> bool:
    """Append staged events, including late arrivals, to their day partitions without rewriting existing files.

    The load is skipped if its ``load_id`` has already been applied to the table. Returns whether rows were added.
    """
    return append_idempotent(fact, fact_events(staged), load_id)


def upsert_fact_events(
    fact: StoredTable, staged: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Upsert the latest staged version of each event, replacing all existing rows with the same ``event_id``.

    Only day partitions that lose or gain rows are rewritten, and the operation is idempotent.
    Returns each upserted ``event_id`` with its ``action``, either ``replaced`` or ``inserted``.

    Pass ``hot_keys`` if the table's skewed event ids are already known, to skip the scan that detects them.
    """
    observation = Observation()
    updates = materialize(
        observe_day_keys(get_latest_events(fact_events(staged)), observation), "winners"
    )
    with changing(fact) as change:
        existing_keys = fact.read().select("event_id", "date_key")
        hot_keys = (
            find_hot_keys(existing_keys, ["event_id"]) if hot_keys is None else hot_keys
        )
        matched_keys = materialize(
            salted_join(
                existing_keys, updates, ["event_id"], "left_semi", hot_keys
            ).distinct(),
            "outdated",
        )
        rebalanced_updates = updates.hint("rebalance", "date_key")
        change.rewrite(
            lambda df: salted_join(
                df, matched_keys, ["event_id"], "left_anti", hot_keys
            ).unionByName(rebalanced_updates),
            touching=matched_keys,
            more_days=get_observed_day_keys(observation),
        )
    replaced_ids = (
        matched_keys.select("event_id")
        .distinct()
        .withColumn("action", F.lit("replaced"))
    )
    return (
        updates.select("event_id")
        .join(replaced_ids, "event_id", "left")
        .fillna({"action": "inserted"})
    )


def merge_user_dimensions(
    users: StoredTable, platforms: StoredTable, staged: DataFrame
) -> None:
    """Insert new combinations of user, region and platform into the dimension tables.

    Key comparison is null-safe, so rerunning or restarting the merge does not insert duplicates.
    """
    with cached(dim_user_platforms(staged)) as user_platforms:
        _insert_missing_rows(
            users,
            user_segment(user_platforms.drop("platform").distinct()),
            ["user_id", "region"],
        )
        _insert_missing_rows(platforms, user_platforms, user_platforms.columns)


def _insert_missing_rows(
    dimension: StoredTable, source_df: DataFrame, join_keys: list[str]
) -> None:
    with changing(dimension) as change:
        change.add(
            null_safe_join(
                source_df, dimension.read_or_empty(), join_keys, "left_anti"
            ).hint("rebalance")
        )
