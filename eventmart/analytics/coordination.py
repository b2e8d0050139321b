"""Detect accounts that repeatedly make the same reaction to the same content at nearly the same time.

The result is exact but avoids a full self-join per content item. Candidate pairs are generated only within the
same or adjacent time buckets, excluding each account's most popular items. The excluded items are then verified
for the candidate pairs only (see ``operators.overlap``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import all_non_empty, is_reaction, all_not_null
from eventmart.functions.times import MINUTE, epoch_micros, time_bucket_start
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.overlap import (
    get_max_pairable_group_size,
    generate_candidate_pairs,
    get_most_frequent_items,
    ordered_pair,
    with_group_size,
    exclude_frequent_items,
)
from eventmart.sources.scratch import Store, intermediate_tables, materialize

# Join keys for co-occurring reactions. ``meeting`` identifies a window covering a time bucket and the previous one.
_COOCCURRENCE_KEYS = ("content_id", "event_type", "meeting")
_ENGAGEMENT_KEYS = ("user_id", "content_id")
_PAIR_KEYS = ("user_a", "user_b")


def coordinated_accounts(
    fact: DataFrame, min_contents: int = 5, span: int = 5 * MINUTE
) -> DataFrame:
    """Find account pairs that made the same reaction within ``span`` on at least ``min_contents`` content items."""
    if min_contents < 2:
        raise ValueError(
            "min_contents must be at least 2, or one viral post pairs up everybody"
        )
    with intermediate_tables(fact.sparkSession) as store:
        visits = store(_find_cooccurring_visits(fact, span, store))
        visit_counts = store(visits.groupBy(*_ENGAGEMENT_KEYS).count())
        candidates = store(
            generate_candidate_pairs(
                store(_select_candidate_visits(visits, visit_counts, min_contents)),
                _COOCCURRENCE_KEYS,
                "user_id",
            )
            .filter(_is_within_span(span, "a.times", "b.times"))
            .groupBy(*ordered_pair("a.user_id", "b.user_id"), "a.withheld")
            .agg(F.count_distinct("content_id").alias("contents"))
            .filter(F.col("contents") + F.size("withheld") >= min_contents)
        )
        pairs_to_verify = store(
            _orient_pairs_by_visit_count(
                candidates.select(*_PAIR_KEYS, F.inline("withheld")), visit_counts
            )
        )
        verified = (
            salted_join(
                visits,
                pairs_to_verify,
                _ENGAGEMENT_KEYS,
                hot=find_hot_keys(visit_counts, _ENGAGEMENT_KEYS, weight="count"),
            )
            .join(
                visits.withColumnsRenamed(
                    {"user_id": "partner", "times": "partner_times"}
                ),
                ["partner", *_COOCCURRENCE_KEYS],
            )
            .filter(_is_within_span(span, "times", "partner_times"))
            .groupBy(*_PAIR_KEYS)
            .agg(F.count_distinct("content_id").alias("contents"))
        )
        totals = (
            candidates.drop("withheld")
            .unionByName(verified)
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("contents").alias("contents"))
        )
        return materialize(
            totals.filter(F.col("contents") >= min_contents), "coordinated"
        )


def _find_cooccurring_visits(fact: DataFrame, span: int, store: Store) -> DataFrame:
    """Aggregate reactions per account and time bucket, dropping co-occurrence keys with one reaction (the majority).

    Reactions in the same bucket are always within ``span``, so only each bucket's first and last ``times`` are needed.
    """
    micros = epoch_micros("event_time")
    bucket = F.col("slot")
    reactions = (
        fact.filter(
            is_reaction()
            & all_not_null("event_time")
            & all_non_empty("user_id", "content_id")
        )
        .select(
            "user_id",
            "content_id",
            "event_type",
            "event_time",
            time_bucket_start("event_time", span).alias("slot"),
        )
        .withColumn("meeting", F.explode(F.array(bucket, bucket + span)))
        # Count by hash to reduce shuffle size. A collision only lets an unpaired reaction pass the filter.
        .withColumn("place", F.xxhash64(*_COOCCURRENCE_KEYS))
    )
    shared_keys = store(reactions.groupBy("place").count().filter(F.col("count") > 1))
    return (
        salted_join(
            reactions,
            shared_keys,
            ["place"],
            "left_semi",
            find_hot_keys(shared_keys, ["place"], weight="count"),
        )
        .groupBy("user_id", *_COOCCURRENCE_KEYS, bucket)
        .agg(
            F.struct(F.min(micros).alias("first"), F.max(micros).alias("last")).alias(
                "times"
            )
        )
        .drop("slot")
    )


def _select_candidate_visits(
    visits: DataFrame, visit_counts: DataFrame, min_contents: int
) -> DataFrame:
    """Select visits for candidate generation, excluding up to ``min_contents - 1`` popular items per account.

    When ``min_contents`` exceeds 2, the last eligible item is excluded only if it is viral. Keeping it means a
    candidate pair must match on two items, which avoids verifying single chance co-occurrences.
    """
    user_items = with_group_size(
        visit_counts.drop("count"), ["content_id"], "crowd", at_least=2
    )
    is_viral = F.col("crowd") > get_max_pairable_group_size(visits.sparkSession)
    should_exclude = (F.col("position") <= max(min_contents - 2, 1)) | is_viral
    excluded_items = get_most_frequent_items(
        user_items, "user_id", "content_id", min_contents - 1, only_if=should_exclude
    )
    return exclude_frequent_items(
        visits,
        excluded_items,
        "user_id",
        "content_id",
        find_hot_keys(visit_counts, ["user_id"], weight="count"),
    )


def _orient_pairs_by_visit_count(
    pair_items: DataFrame, visit_counts: DataFrame
) -> DataFrame:
    """For items both accounts visited, label the account with fewer visits ``user_id`` and the other ``partner``.

    Joining from the partner's side instead would duplicate a high-volume account's visits for each of its pairs.
    """
    pair_members = pair_items.withColumn("user_id", F.explode(F.array(*_PAIR_KEYS)))
    return (
        salted_join(pair_members, visit_counts, _ENGAGEMENT_KEYS)
        .groupBy(*_PAIR_KEYS, "content_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "user_id")))["user_id"].alias(
                "both"
            )
        )
        .filter(F.size("both") == 2)
        .select(
            *_PAIR_KEYS,
            "content_id",
            F.get("both", 0).alias("user_id"),
            F.get("both", 1).alias("partner"),
        )
    )


def _is_within_span(span: int, left: str, right: str) -> Column:
    return (
        F.greatest(f"{left}.first", f"{right}.first")
        - F.least(f"{left}.last", f"{right}.last")
        <= span
    )
