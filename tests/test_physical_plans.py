"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from eventmart.analytics import related
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from eventmart.quality.events import deduplicate_events
from eventmart.registry import discover_queries
from eventmart.sources.datasets import TABLES, read_star, read_table
from eventmart.sources.parquet import write_star
from eventmart.sources.scratch import materialize
from tests.support import at, collect_multiset, create_df, settings, get_dataset_path


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a named query's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 1000,
            },
        ):
            discover_queries()[name](spark, get_dataset_path("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def test_user_dimension_prunes_nested_schema(plan):
    assert "ReadSchema: struct<user_id:string,metadata:struct<region:string>>" in plan(
        "dim_users"
    )


def test_events_are_pruned_and_aggregated_before_dimension_join(plan):
    join_inputs_plan = plan("activity_by_region").partition("SortMergeJoin")[2]
    assert (
        "partial_count" in join_inputs_plan
        and "ReadSchema: struct<user_id:string>" in join_inputs_plan
    )


def test_top_users_avoids_global_sort(plan):
    assert "TakeOrderedAndProject(limit=20" in plan("top_users")


@pytest.mark.parametrize("name", ["top_users_per_region", "trending_content"])
def test_per_group_ranking_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["stage_events", "fact_events", "event_attributes", "standardize_values"]
)
def test_row_level_transforms_use_no_shuffles_or_python_udfs(plan, name):
    assert not re.search("Exchange|Python", plan(name))


@pytest.mark.parametrize(
    "name", ["user_sessions", "burst_accounts", "fill_missing_regions"]
)
def test_user_windows_shuffle_once_without_skew(plan, name):
    assert plan(name).count("Exchange") == 1


def test_deduplication_shuffles_once_without_skew_and_hot_key_path_matches(spark, plan):
    assert plan("deduplicate_events").count("Exchange") == 1
    rows = [
        (
            "" if n % 3 else f"e{n}",
            f"u{n % 7}",
            "like",
            "c",
            None,
            None,
            at(hours=n % 5),
        )
        for n in range(90)
    ]
    deliveries_df = create_df(spark, rows, TABLES["raw_events"])
    with settings(spark, {ROWS_PER_SLICE_SETTING: 10}):
        skew_result_df = deduplicate_events(deliveries_df)
    assert collect_multiset(skew_result_df) == collect_multiset(
        deduplicate_events(deliveries_df)
    )
    assert collect_multiset(
        skew_result_df.filter("event_id = ''").select("deliveries", "variants")
    ) == {(60, 7): 1}


def test_content_pairs_are_shuffled_twice_before_ranking(plan, monkeypatch):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(related, "materialize", explain_and_materialize)
    post_join_plan, _ = re.split(r"SortMergeJoin .*Inner", plan("related_content"))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", post_join_plan)
    assert shuffle_keys == ["content_id", "related_id", "user_id"]


@pytest.mark.parametrize("name", ["approx_lag_quantiles", "approx_heavy_hitters"])
def test_sketches_preserve_scan_parallelism_and_merge_in_two_levels(plan, name):
    assert "Coalesce" not in plan(name) and plan(name).count("Exchange") == 2


def test_forecast_pushes_down_time_filter(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time",
        plan("daily_volume_forecast"),
    )


def test_date_key_filter_prunes_partitions(spark, tmp_path, capsys):
    write_star(read_star(spark, get_dataset_path("sf0.001")), str(tmp_path))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        read_table(spark, str(tmp_path), "fact_events").filter(
            "date_key = '20260105'"
        ).explain()
    assert re.search(r"PartitionFilters: \[[^]]*= 20260105", capsys.readouterr().out)
