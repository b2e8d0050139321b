"""Related content by exact audience overlap, robust to accounts that engage with nearly all content.

A self-join on user would be quadratic for the most active accounts. Three optimizations avoid that:

* Prefix filtering excludes each item's most active users from candidate generation (see ``operators.overlap``).
* Heavy users, however many there are, never generate content pairs. Each item stores its heavy users in an array,
  so their overlap is an array intersection. Items that share only heavy users are compared as equivalence classes
  of identical arrays.
* A class only considers candidates that could still enter the top k of one of its items.

The remaining pairs still outnumber the input rows, so they are shuffled only twice, by a suffix user and then by
``related_id``, and the smaller tables are co-partitioned with them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import zero_if_null
from eventmart.functions.events import all_not_null
from eventmart.operators.joins import (
    HotKeys,
    CoPartitioner,
    expanding_join,
    find_hot_keys,
    is_hot_key,
    salted_join,
    get_shuffle_partitions,
)
from eventmart.operators.overlap import (
    get_distinct_engagements,
    get_max_pairable_group_size,
    generate_candidate_pairs,
    get_most_frequent_items,
    with_group_size,
    exclude_frequent_items,
)
from eventmart.operators.ranking import ranking_order, top_k_per_group
from eventmart.operators.staging import union_batches
from eventmart.session import allow_subset_key_joins
from eventmart.sources.scratch import Store, intermediate_tables, materialize

_RESULT = ["content_id", "position", "related_id", "shared_users"]

# A task that aggregates and joins pairs fills this many buffers, so scale the partition count by the same factor.
_PAIR_BUFFERS = 4


def related_content(fact: DataFrame, k: int = 5, min_shared: int = 3) -> DataFrame:
    """Return the top ``k`` related items per content item by shared users, requiring at least ``min_shared``."""
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or one busy account relates everything"
        )
    hot_contents = find_hot_keys(fact, ["content_id"])
    with intermediate_tables(fact.sparkSession) as store:
        audiences = with_group_size(
            get_distinct_engagements(fact),
            ["content_id"],
            "audience",
            min_shared,
            hot_contents,
        ).drop("audience")
        engagements = store(_flag_heavy_users(store(audiences), store))
        least_active_first = F.sort_array(F.collect_list(F.struct("crowd", "user_id")))[
            "user_id"
        ]
        heavy_users = store(
            engagements.filter("is_heavy")
            .groupBy("content_id")
            .agg(least_active_first.alias("accounts"))
        )
        cutoffs = store(_compute_prefix_cutoffs(engagements, heavy_users, min_shared))
        prefixes = store(_select_prefix_users(engagements, cutoffs, hot_contents))
        candidates = _find_pairs_via_regular_users(
            prefixes, cutoffs, engagements, heavy_users, min_shared, hot_contents
        )
        overlaps = _add_heavy_user_overlap(candidates).filter(
            F.col("shared_users") >= min_shared
        )
        top_pairs = _top_k_pairs(
            overlaps.select(
                _explode_both_directions("content_id", "related_id"), "shared_users"
            ),
            "content_id",
            k,
        )
        heavy_contents = heavy_users.filter(F.size("accounts") >= min_shared)
        with allow_subset_key_joins(fact.sparkSession):
            if heavy_contents.isEmpty():
                return materialize(top_pairs.select(_RESULT), "related")
            top_pairs = store(top_pairs)
        # A pair in both inputs has its full count in the first and only its heavy-user count in the second.
        combined = union_batches(
            top_pairs,
            _top_pairs_via_heavy_users(heavy_contents, top_pairs, k, min_shared, store),
        )
        related = combined.groupBy("content_id", "related_id").agg(
            F.max("shared_users").alias("shared_users")
        )
        return materialize(
            _top_k_pairs(related, "content_id", k).select(_RESULT), "related"
        )


def _flag_heavy_users(audiences: DataFrame, store: Store) -> DataFrame:
    """Add each user's content count and flag users who would generate too many pairs for one task."""
    content_count = F.col("crowd")
    user_activity = store(
        audiences.groupBy("user_id")
        .agg(F.count("*").alias("crowd"))
        .filter(content_count > 1)
    )
    engagements = salted_join(
        audiences,
        user_activity,
        ["user_id"],
        hot=find_hot_keys(user_activity, ["user_id"], weight="crowd"),
    )
    return engagements.withColumn(
        "is_heavy", content_count > get_max_pairable_group_size(audiences.sparkSession)
    )


def _compute_prefix_cutoffs(
    engagements: DataFrame, heavy_users: DataFrame, min_shared: int
) -> DataFrame:
    """Return each item's ``cutoff``, regular suffix users (``withheld``) and ``n_heavy`` heavy ``accounts``."""
    cutoffs = get_most_frequent_items(
        engagements, "content_id", "user_id", min_shared - 1
    ).join(heavy_users, "content_id", "left")
    regular_suffix_users = F.filter("withheld", lambda user: ~user["is_heavy"])
    return cutoffs.withColumns(
        {
            "withheld": regular_suffix_users,
            "n_heavy": zero_if_null(F.array_size("accounts")),
        }
    )


def _select_prefix_users(
    engagements: DataFrame, cutoffs: DataFrame, hot_contents: HotKeys
) -> DataFrame:
    """Return the regular (non-heavy) users in each item's prefix, used to generate candidate pairs."""
    prefixes = exclude_frequent_items(
        engagements.filter(~F.col("is_heavy")),
        cutoffs,
        "content_id",
        "user_id",
        hot_contents,
    )
    return prefixes.select("user_id", "crowd", "content_id", "cutoff", "n_heavy")


def _find_pairs_via_regular_users(
    prefixes: DataFrame,
    cutoffs: DataFrame,
    engagements: DataFrame,
    heavy_users: DataFrame,
    min_shared: int,
    hot_contents: HotKeys,
) -> DataFrame:
    """Return one row per candidate pair with regular users in common, counting them in ``shared_users``.

    Suffix users are probed one at a time, since the first miss prunes most pairs. Only the remaining pairs are
    joined with the other suffix users and the heavy users of both items (``accounts`` and ``theirs``).
    """
    first_suffix_user = _first_suffix_user(min_shared)
    num_partitions = _PAIR_BUFFERS * get_shuffle_partitions(prefixes.sparkSession)
    # The user's content count is an upper bound on the pairs that a prefix row generates.
    by_user = CoPartitioner(
        prefixes.select(first_suffix_user, "crowd"),
        "user_id",
        "crowd",
        slice_by="related_id",
        min_tasks=num_partitions,
    )
    related_prefixes = prefixes.withColumnRenamed("content_id", "related_id")
    by_related = CoPartitioner(
        related_prefixes,
        "related_id",
        "crowd",
        slice_by="user_id",
        min_tasks=num_partitions,
    )
    related_users = engagements.filter(~F.col("is_heavy")).select(
        F.col("content_id").alias("related_id"), "user_id"
    )

    candidates = by_user.deal(
        _generate_candidate_pairs(prefixes, min_shared, hot_contents)
    )
    pairs = candidates.groupBy(*candidates.drop("count").columns).agg(
        F.sum("count").alias("shared_users")
    )
    pairs = _probe_and_prune_pairs(pairs, related_users, by_user, min_shared)
    other_suffix_users = F.array_remove(
        "withheld.user_id", F.col("cutoff.user_id")
    ).alias("others")
    # This side has one row per item in each task, so a hash join uses less memory than sorting the pairs again.
    details = by_user.deal(
        cutoffs.select("content_id", first_suffix_user, other_suffix_users, "accounts")
    ).hint("shuffle_hash")
    pairs = by_user.left_join(pairs, details, ["content_id", "user_id"])
    # Run at least once, even with no suffix users left, to repartition the pairs by related_id.
    for suffix_index in range(max(min_shared - 2, 1)):
        probes = pairs.withColumn(
            "user_id", F.coalesce(F.get("others", suffix_index), "content_id")
        )
        pairs = _probe_and_prune_pairs(
            by_related.deal(probes), related_users, by_related, min_shared
        )
    return by_related.left_join(
        pairs, by_related.deal(heavy_users.toDF("related_id", "theirs")), ["related_id"]
    )


def _first_suffix_user(min_shared: int) -> Column:
    """Return an item's least active suffix user, falling back to ``content_id`` to avoid skew if all are heavy."""
    is_regular = F.col("n_heavy") < min_shared - 1
    return (
        F.when(is_regular, F.col("cutoff.user_id"))
        .otherwise(F.col("content_id"))
        .alias("user_id")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_shared: int, hot_contents: HotKeys
) -> DataFrame:
    """Generate content pairs whose ``count`` sums to their prefix overlap, with the first ``user_id`` to probe.

    A pair can additionally share up to ``unasked`` suffix users and ``heavy_at_most`` heavy users.
    """
    pairs = generate_candidate_pairs(prefixes, ["user_id"], "content_id").select(
        "a.*", "b"
    )
    pairs = pairs.select(
        "content_id",
        _first_suffix_user(min_shared),
        F.col("b.content_id").alias("related_id"),
        F.greatest(min_shared - 1 - F.col("n_heavy"), F.lit(0)).alias("unasked"),
        F.least("n_heavy", "b.n_heavy").alias("heavy_at_most"),
    )
    # A pair of hot keys can produce too many rows for one task, so pre-aggregate those pairs.
    both_hot = is_hot_key(pairs, ["content_id"], hot_contents) & is_hot_key(
        pairs, ["related_id"], hot_contents
    )
    hot_pair_counts = pairs.filter(both_hot).groupBy(*pairs.columns).count()
    return (
        pairs.filter(~both_hot)
        .withColumn("count", F.lit(1))
        .unionByName(hot_pair_counts)
    )


def _probe_and_prune_pairs(
    pairs: DataFrame,
    related_users: DataFrame,
    partitioner: CoPartitioner,
    min_shared: int,
) -> DataFrame:
    """Count ``user_id`` as shared if the related item has it, then prune pairs that cannot reach ``min_shared``."""
    shared = F.col("shared_users")
    remaining_probes = F.col("unasked")
    is_match = all_not_null("found") & (remaining_probes > 0)
    return (
        partitioner.left_join(
            pairs,
            partitioner.deal(related_users.withColumn("found", F.lit(True))),
            ["related_id", "user_id"],
        )
        .withColumns(
            {
                "shared_users": shared + is_match.cast("int"),
                "unasked": F.greatest(remaining_probes - 1, F.lit(0)),
            }
        )
        .filter(shared + remaining_probes + F.col("heavy_at_most") >= min_shared)
        .drop("found")
    )


def _add_heavy_user_overlap(pairs: DataFrame) -> DataFrame:
    """Add the number of heavy users in both ``accounts`` and ``theirs`` to each pair's ``shared_users``."""
    heavy_overlap = zero_if_null(F.array_size(F.array_intersect("accounts", "theirs")))
    return pairs.withColumn("shared_users", F.col("shared_users") + heavy_overlap).drop(
        "accounts", "theirs"
    )


def _top_pairs_via_heavy_users(
    contents: DataFrame, top_pairs: DataFrame, k: int, min_shared: int, store: Store
) -> DataFrame:
    """Return each item's best matches by heavy-user overlap alone, where they can compete with ``top_pairs``.

    Items with identical heavy users form an equivalence class: they have the same matches and differ only by ID.
    A class therefore needs just its ``k + 1`` smallest IDs as representatives, the extra one allowing for the
    removal of self-pairs. The smallest ID identifies the class (``name``).
    """
    kth_overlaps = top_pairs.filter(F.col("position") == k).select(
        "content_id", F.col("shared_users").alias("bar")
    )
    threshold = F.min(F.coalesce("bar", F.lit(min_shared)))
    # In a class with more than k items, each item can fill its top k from within the class.
    threshold = (
        F.when(F.count("*") > k, F.greatest(threshold, F.size("accounts")))
        .otherwise(threshold)
        .cast("int")
    )
    by_accounts = contents.join(kth_overlaps, "content_id", "left").groupBy("accounts")
    classes = store(
        by_accounts.agg(
            F.min("content_id").alias("name"),
            F.count("*").alias("size"),
            threshold.alias("bar"),
        )
    )
    hot_keys = find_hot_keys(classes, ["accounts"], weight="size")
    class_members = store(
        salted_join(contents, classes, ["accounts"], hot=hot_keys).select(
            "content_id", "name"
        )
    )

    pairs = (
        _generate_class_pairs(classes, min_shared)
        .withColumn("shared_users", F.lit(0))
        .join(contents, "content_id", "left")
    )
    pairs = _add_heavy_user_overlap(
        pairs.join(contents.toDF("related_id", "theirs"), "related_id", "left")
    )
    qualifying_pairs = pairs.filter(
        F.col("shared_users") >= F.col("bar")
    ).withColumnRenamed("content_id", "name")
    representatives = top_k_per_group(
        class_members, ["name"], [F.asc("content_id")], k + 1
    )
    representatives = representatives.select(
        F.col("name").alias("related_id"), F.col("content_id").alias("stand_in")
    )
    class_matches = (
        _top_k_pairs(qualifying_pairs, "name", k + 1)
        .join(representatives, "related_id")
        .withColumn("related_id", F.col("stand_in"))
    )
    content_pairs = salted_join(
        class_members, _top_k_pairs(class_matches, "name", k + 1), ["name"]
    )
    return content_pairs.filter(F.col("content_id") != F.col("related_id")).select(
        "content_id", "related_id", "shared_users"
    )


def _generate_class_pairs(classes: DataFrame, min_shared: int) -> DataFrame:
    """Use prefix filtering to find class pairs, including self-pairs, that may reach the threshold ``bar``."""

    def explode_prefix(min_overlap: Column) -> Column:
        prefix_length = F.greatest(F.size("accounts") - min_overlap + 1, F.lit(0))
        return F.explode(F.slice("accounts", 1, prefix_length)).alias("user_id")

    probes = classes.select(
        F.col("name").alias("content_id"), "bar", explode_prefix(F.col("bar"))
    )
    prefix_index = classes.select(
        F.col("name").alias("related_id"),
        F.size("accounts").alias("n_heavy"),
        explode_prefix(F.lit(min_shared)),
    )
    pair_estimates = prefix_index.groupBy("user_id").agg(
        F.pow(F.count("*"), 2).alias("pairs")
    )
    candidates = expanding_join(
        probes,
        prefix_index,
        ["user_id"],
        find_hot_keys(pair_estimates, ["user_id"], weight="pairs"),
    )
    return (
        candidates.filter(F.col("n_heavy") >= F.col("bar"))
        .select("content_id", "related_id", "bar")
        .distinct()
    )


def _top_k_pairs(pairs: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, [group_col], ranking_order("shared_users", ["related_id"]), k
    )


def _explode_both_directions(left: str, right: str) -> Column:
    return F.inline(
        F.array(
            F.struct(left, right),
            F.struct(F.col(right).alias(left), F.col(left).alias(right)),
        )
    )
