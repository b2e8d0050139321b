"""Exact set similarity join that finds accounts engaging with the same content without comparing every pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import sum_if
from eventmart.functions.events import all_not_null
from eventmart.operators.joins import find_hot_keys, salted_join
from eventmart.operators.overlap import (
    get_distinct_engagements,
    generate_candidate_pairs,
    ordered_pair,
    with_group_size,
)
from eventmart.sources.scratch import intermediate_tables, materialize

# Items with equal frequency are hashed into this many ranks, so that a prefix cutoff can fall between them.
_RANKS_PER_FREQUENCY = 16


def similar_accounts(
    fact: DataFrame, min_jaccard: float = 0.5, min_contents: int = 10
) -> DataFrame:
    """Return all account pairs whose content sets have a Jaccard similarity of at least ``min_jaccard``.

    Such a pair shares at least that fraction of either set, so prefix filtering can exclude just under that
    fraction, each account's most frequent items, from candidate generation (see ``operators.overlap``).
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    rank = F.col("crowd") * _RANKS_PER_FREQUENCY + F.pmod(
        F.hash("content_id"), F.lit(_RANKS_PER_FREQUENCY)
    )
    in_prefix = F.col("rank") <= F.col("cutoff")
    hot_users = find_hot_keys(fact, ["user_id"])
    with intermediate_tables(fact.sparkSession) as store:
        content_sets = store(
            with_group_size(
                get_distinct_engagements(fact),
                ["user_id"],
                "size",
                at_least=min_contents,
                hot=hot_users,
            )
        )
        ranked = store(
            with_group_size(
                content_sets, ["content_id"], "crowd", at_least=2
            ).withColumn("rank", rank)
        )
        engagements = store(
            salted_join(
                ranked,
                _compute_prefix_cutoffs(ranked, min_jaccard),
                ["user_id"],
                hot=hot_users,
            )
        )
        candidates = store(
            _generate_candidate_pairs(
                engagements.filter(in_prefix).drop("crowd", "rank"), min_jaccard
            )
        )

        suffixes = engagements.filter(~in_prefix).select("user_id", "content_id")
        probes = salted_join(suffixes, candidates, ["user_id"], hot=hot_users)
        suffix_matches = probes.join(
            engagements.withColumnRenamed("user_id", "partner"),
            ["partner", "content_id"],
            "left_semi",
        )
        scored_pairs = (
            candidates.unionByName(
                suffix_matches.drop("content_id").withColumn("shared", F.lit(1))
            )
            .groupBy(*ordered_pair("user_id", "partner"), "sizes")
            .agg(F.sum("shared").alias("shared"))
            .select(
                "user_a", "user_b", "shared", _jaccard(F.col("shared")).alias("jaccard")
            )
        )
        return materialize(
            scored_pairs.filter(F.col("jaccard") >= min_jaccard), "similar"
        )


def _compute_prefix_cutoffs(ranked: DataFrame, min_jaccard: float) -> DataFrame:
    """Return each account's last prefix rank (``cutoff``) and suffix length (``withheld``).

    The window runs over an account's distinct ranks, which are few even if it has very many items.
    An account whose shared items all fall in the suffix cannot match any other and is dropped.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(F.desc("rank"))
    )
    in_suffix = F.col("from_the_top") / F.col("size") < min_jaccard
    cutoff = F.max(F.when(~in_suffix, F.col("rank")))
    return (
        ranked.groupBy("user_id", "size", "rank")
        .count()
        .withColumn("from_the_top", cumulative_count)
        .groupBy("user_id")
        .agg(cutoff.alias("cutoff"), sum_if(in_suffix, "count").alias("withheld"))
        .filter(all_not_null("cutoff"))
    )


def _generate_candidate_pairs(prefixes: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs that would reach ``min_jaccard`` if every suffix item matched, with their prefix overlap."""
    combined_size = F.col("a.size") + F.col("b.size")
    return (
        generate_candidate_pairs(prefixes, ["content_id"], "user_id")
        .filter(
            F.least("a.size", "b.size") / F.greatest("a.size", "b.size") >= min_jaccard
        )
        .groupBy(
            "a.user_id",
            F.col("b.user_id").alias("partner"),
            combined_size.alias("sizes"),
            "a.withheld",
        )
        .agg(F.count("*").alias("shared"))
        .filter(_jaccard(F.col("shared") + F.col("withheld")) >= min_jaccard)
        .drop("withheld")
    )


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (F.col("sizes") - intersection_size)
