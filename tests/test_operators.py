"""Test skew-resistant operators against naive reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.analytics.coordination import coordinated_accounts
from eventmart.analytics.related import related_content
from eventmart.analytics.similarity import similar_accounts
from eventmart.functions.times import MINUTE
from eventmart.operators import joins
from eventmart.operators.overlap import (
    generate_candidate_pairs,
    get_most_frequent_items,
    with_group_size,
    exclude_frequent_items,
)
from eventmart.operators.percentiles import compute_exact_percentiles
from eventmart.operators.ranking import ranking_order, order_by_measure, with_position
from eventmart.operators.windows import GroupWindow, apply_user_windows
from eventmart.session import allow_subset_key_joins
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    at,
    collect_multiset,
    fact_row,
    create_df,
    collect_rows,
    settings,
)

NO_BROADCAST_OR_COALESCE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 50 != 1, F.col("id") % 40)
    with settings(
        spark, {joins.ROWS_PER_SLICE_SETTING: 30, **NO_BROADCAST_OR_COALESCE_CONFIG}
    ):
        yield spark.range(3000).withColumn("key", key)


def generate_skewed_likes(seed, users, contents, count):
    """Generate like events with skewed distributions of user and content IDs."""
    rng = random.Random(seed)

    def sample_id(prefix, cardinality):
        return f"{prefix}{int(cardinality * rng.random() ** 2)}"

    return [
        fact_row(
            "e",
            sample_id("u", users),
            "like",
            sample_id("c", contents),
            at(minutes=rng.randrange(40)),
        )
        for _ in range(count)
    ]


def group_into_sets(rows, owner, item):
    item_sets = defaultdict(set)
    for row in rows:
        item_sets[row[owner]].add(row[item])
    return item_sets


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("buckets", [5, joins.KEY_BUCKETS])
def test_salted_join_matches_plain_join_even_with_bucket_collisions(
    spark, skewed, monkeypatch, how, buckets
):
    monkeypatch.setattr(joins, "KEY_BUCKETS", buckets)
    right_df = create_df(
        spark,
        [(-1, "a"), (-1, "b"), (2, "c"), (7, "d"), (None, "e"), (99, "f")],
        "key long, value string",
    )
    assert collect_multiset(
        joins.salted_join(skewed, right_df, ["key"], how)
    ) == collect_multiset(skewed.join(right_df, ["key"], how))


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    joined_df = joins.salted_join(skewed, skewed.groupBy("key").count(), ["key"])
    partition_sizes = Counter(
        partition
        for key, partition in collect_rows(
            joined_df.select("key", F.spark_partition_id())
        )
        if key == -1
    )
    assert (
        len(partition_sizes) >= 7
        and max(partition_sizes.values()) < partition_sizes.total() / 3
    )


@pytest.mark.parametrize(("tasks", "slices"), [(8, 4096), (3000, 12_288)])
def test_max_salt_count_scales_with_shuffle_partitions(spark, tasks, slices):
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        weighted_df = spark.range(1).withColumn("rows", F.lit(3 * 2**40))
        hot_keys = joins.find_hot_keys(weighted_df, ["id"], weight="rows")
        assert (
            list(hot_keys.values()) == [slices]
            and weighted_df.filter(
                joins.is_hot_key(weighted_df, ["id"], hot_keys)
            ).count()
            == 1
        )


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    duplicates_df = skewed.repartition(64).select("key").filter("key = -1")
    joined_df = joins.salted_join(
        duplicates_df, duplicates_df.groupBy("key").count(), ["key"]
    )
    partition_sizes = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("blocks", [1, 2, 13])
def test_group_window_results_do_not_depend_on_block_count(spark, blocks):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaabc"), step, step if rng.random() < 0.05 else None)
        for step in range(400)
    ]
    last_values = {}
    totals = Counter()
    expected = Counter()
    for user, step, value in rows:
        totals[user] += step
        expected[user, step, value, last_values.get(user), totals[user]] += 1
        if value is not None:
            last_values[user] = value
    window = GroupWindow(["user_id"], blocks)
    events_df = create_df(spark, rows, "user_id string, step long, value long")
    lagged_df = window.with_previous(events_df, ["step"], F.col("value"), "previous")
    assert (
        collect_multiset(
            window.with_running_total(lagged_df, ["step"], F.col("step"), "total")
        )
        == expected
    )


def test_user_windows_split_only_hot_users_and_distribute_duplicates_across_blocks(
    spark,
):
    def add_row_numbers(df, window):
        numbered_df = window.with_running_total(df, ["step"], F.lit(1), "number")
        return numbered_df.withColumns(
            {
                "split": F.lit(window.split),
                "files": F.lit(len(numbered_df.inputFiles())),
            }
        )

    events_df = spark.range(0, 1200, numPartitions=16).selectExpr(
        "if(id % 60 = 0, 'ann', 'bot') AS user_id", "0 AS step"
    )
    with settings(spark, {joins.ROWS_PER_SLICE_SETTING: 200}):
        rows = apply_user_windows(events_df, add_row_numbers).collect()
    assert {(row.user_id, row.split) for row in rows} == {("ann", False), ("bot", True)}
    assert sorted(row.number for row in rows if row.split) == list(range(1, 1181))
    assert max(row.files for row in rows) >= 6


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        joins.salted_join(skewed, skewed, ["key"], "full")


def test_ranking_orders_by_count_then_code_point(spark):
    labels = [
        None,
        *{
            prefix + suffix
            for prefix in EDGE_CASE_STRINGS[1:]
            for suffix in EDGE_CASE_STRINGS[1:]
        },
    ]
    rows = [(label, len(label or "") % 2) for label in labels]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0]))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    report_df = create_df(spark, rows, "label string, n long")
    assert collect_rows(order_by_measure(report_df, "n", ["label"])) == expected
    assert (
        collect_rows(
            with_position(report_df, ranking_order("n", ["label"])).orderBy("position")
        )
        == expected
    )


def test_percentiles_are_exact_across_value_ranges(spark):
    rng = random.Random(2)
    percents = [0, 1, 50, 99, 100]
    groups = {
        "wide": [rng.randrange(-(2**62), 2**62) for _ in range(300)],
        "narrow": [2**40 + rng.randrange(-3, 3) for _ in range(200)],
        "single": [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(spark, rows, "g string, v long")
    assert set(
        collect_rows(compute_exact_percentiles(df, "g", list(groups), "v", percents))
    ) == {
        (
            name,
            len(values),
            percent,
            sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1],
        )
        for name, values in groups.items()
        for percent in percents
    }


def test_copartitioner_distributes_hot_key_and_matches_plain_joins(spark, skewed):
    weighted_df = skewed.withColumn("weight", F.lit(1))
    partitioner = joins.CoPartitioner(
        weighted_df, "key", "weight", slice_by="id", min_tasks=2
    )
    even_rows_df = skewed.filter("id % 2 = 0").withColumn("even", F.lit(True))
    key_counts_df = skewed.groupBy("key").count()
    joined_df = partitioner.left_join(
        partitioner.deal(weighted_df), partitioner.deal(even_rows_df), ["key", "id"]
    )
    joined_df = partitioner.left_join(
        joined_df, partitioner.deal(key_counts_df), ["key"]
    )
    expected_df = weighted_df.join(even_rows_df, ["key", "id"], "left").join(
        key_counts_df, "key", "left"
    )
    with allow_subset_key_joins(spark):
        assert collect_multiset(
            joined_df.select(*expected_df.columns)
        ) == collect_multiset(expected_df)
        assert (
            max(collect_multiset(joined_df.select(F.spark_partition_id())).values())
            < 500
        )


def test_items_shared_by_all_members_generate_no_candidate_pairs(spark):
    items = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))
    members_df = with_group_size(
        spark.range(2000).withColumn("item", F.explode(items)), ["item"], "crowd"
    )
    filtered_df = exclude_frequent_items(
        members_df, get_most_frequent_items(members_df, "id", "item", 2), "id", "item"
    )
    assert generate_candidate_pairs(filtered_df, ["item"], "id").count() == 1000


@pytest.mark.parametrize(
    ("rows_per_slice", "k", "min_shared"),
    [(4, 5, 3), (4, 2, 2), (150, 3, 4), (10**6, 5, 3)],
)
def test_related_content_matches_brute_force(spark, rows_per_slice, k, min_shared):
    rows = generate_skewed_likes(k, users=120, contents=90, count=1100)
    audiences = group_into_sets(rows, owner=3, item=1)
    expected = set()
    for content, audience in audiences.items():
        candidates = sorted(
            (-len(audience & users), other)
            for other, users in audiences.items()
            if other != content
        )
        top_k = [
            (other, -neg_overlap)
            for neg_overlap, other in candidates[:k]
            if -neg_overlap >= min_shared
        ]
        expected |= {
            (content, position, *pair) for position, pair in enumerate(top_k, start=1)
        }
    with settings(spark, {joins.ROWS_PER_SLICE_SETTING: rows_per_slice}):
        assert collect_multiset(
            related_content(create_df(spark, rows, schemas.FACT_EVENTS), k, min_shared)
        ) == Counter(expected)


@pytest.mark.parametrize(
    ("rows_per_slice", "min_shared"), [(40, 2), (100, 3), (100, 4)]
)
def test_related_content_handles_viral_posts_missing_ids_and_user_content_id_collisions(
    spark, rows_per_slice, min_shared
):
    likes = [
        (row[1][1:], row[3][1:])
        for row in generate_skewed_likes(7, users=120, contents=60, count=700)
    ]
    likes += [
        (str(user), content) for user in range(120) for content in ("0", "1", "", None)
    ]
    likes += [(user, str(content)) for user in ("", None) for content in range(60)]
    audiences, expected = group_into_sets(filter(all, likes), owner=1, item=0), []
    for content, audience in audiences.items():
        candidates = sorted(
            (-len(audience & users), other)
            for other, users in audiences.items()
            if other != content
        )
        expected += [
            (content, n, other, -neg_overlap)
            for n, (neg_overlap, other) in enumerate(candidates, start=1)
        ]
    fact_df = create_df(spark, likes + likes[::3], "user_id string, content_id string")
    with settings(
        spark,
        {
            joins.ROWS_PER_SLICE_SETTING: rows_per_slice,
            **NO_BROADCAST_OR_COALESCE_CONFIG,
        },
    ):
        assert collect_multiset(related_content(fact_df, 60, min_shared)) == Counter(
            row for row in expected if row[3] >= min_shared
        )


@pytest.mark.parametrize(("accounts", "contents"), [(5, 30_000), (200, 2000)])
def test_related_content_avoids_pair_explosion_for_identical_audiences(
    spark, monkeypatch, accounts, contents
):
    """A naive self-join would yield 2,250 million and 400 million pairs; one equivalence class yields a single pair."""
    pair_counts = []

    def count_and_join(*args):
        pair_counts.append(joins.expanding_join(*args).count())
        return joins.expanding_join(*args)

    for module in ("analytics.related", "operators.overlap"):
        monkeypatch.setattr(f"eventmart.{module}.expanding_join", count_and_join)
    columns = (
        f"string(id % {accounts}) AS user_id",
        f"string(100000 + id div {accounts}) AS content_id",
    )
    related_df = related_content(spark.range(accounts * contents).selectExpr(*columns))
    assert related_df.count() == 5 * contents and sum(pair_counts) == 1
    assert set(collect_multiset(related_df.select("related_id", "shared_users"))) == {
        (str(100000 + n), accounts) for n in range(6)
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similar_accounts_match_brute_force(spark, threshold):
    rows = generate_skewed_likes(3, users=150, contents=9, count=1000)
    item_sets = {
        user: contents
        for user, contents in group_into_sets(rows, owner=1, item=3).items()
        if len(contents) >= 3
    }
    pairs = [
        (
            a,
            b,
            len(item_sets[a] & item_sets[b]),
            len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]),
        )
        for a, b in combinations(sorted(item_sets), 2)
    ]
    expected = Counter(pair for pair in pairs if pair[3] >= threshold)
    assert (
        expected
        and collect_multiset(
            similar_accounts(create_df(spark, rows, schemas.FACT_EVENTS), threshold, 3)
        )
        == expected
    )


@pytest.mark.parametrize(("min_contents", "minutes"), [(2, 1), (3, 5), (5, 7)])
@pytest.mark.parametrize(
    "rows_per_slice", [120, 10**6], ids=["some viral", "none viral"]
)
def test_coordinated_accounts_match_brute_force(
    spark, min_contents, minutes, rows_per_slice
):
    rows = generate_skewed_likes(4, users=30, contents=25, count=600)
    shared_content = defaultdict(set)
    for left, right in combinations(sorted(rows), 2):
        if (
            left[1] != right[1]
            and left[3] == right[3]
            and abs(left[4] - right[4]) <= timedelta(minutes=minutes)
        ):
            shared_content[left[1], right[1]].add(left[3])
    expected = Counter(
        (*pair, len(contents))
        for pair, contents in shared_content.items()
        if len(contents) >= min_contents
    )
    with settings(spark, {joins.ROWS_PER_SLICE_SETTING: rows_per_slice}):
        actual_df = coordinated_accounts(
            create_df(spark, rows, schemas.FACT_EVENTS), min_contents, minutes * MINUTE
        )
    assert expected and collect_multiset(actual_df) == expected
