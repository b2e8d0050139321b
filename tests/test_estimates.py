"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventmart.analytics import estimates, queries
from eventmart.operators.sql import PARSED_TIME
from eventmart.sources.datasets import read_table
from tests.support import collect_multiset, collect_rows, run_sql, get_dataset_path


@pytest.fixture(params=["ordinary", "awkward"])
def dataset(request, awkward):
    return awkward if request.param == "awkward" else get_dataset_path("sf0.1")


def sql_rows(query, dataset):
    return [tuple(row.values()) for row in run_sql(query, dataset).to_pylist()]


def test_approx_active_users_within_relative_error(spark, dataset):
    query = """
        SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, "timestamp")::DATE END AS start,
               metadata.region, count(*) AS events, count(DISTINCT user_id) AS users
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM staged_events)
        WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in sql_rows(query, dataset)}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_active_users(spark, dataset))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, dataset):
    query = f"""
        SELECT device, list(lag) AS lags
        FROM (SELECT metadata.device, (epoch_us(batch_time) - epoch_us({PARSED_TIME})) / 1e6 AS lag
              FROM raw_events WHERE event_id IS NOT NULL)
        WHERE lag IS NOT NULL GROUP BY ALL"""
    lags_by_platform = dict(sql_rows(query, dataset))
    quantiles = collect_rows(queries.approx_lag_quantiles(spark, dataset))
    assert Counter(row[:2] for row in quantiles) == {
        (platform, p): 1 for platform in lags_by_platform for p in (50, 90, 95, 99)
    }
    for platform, percentile, event_count, lag in quantiles:
        lags = lags_by_platform[platform]
        assert event_count == len(lags) and lag in lags
        assert (
            100 * sum(value <= lag for value in lags) / event_count >= percentile - 0.05
        )
        assert (
            100 * sum(value < lag for value in lags) / event_count <= percentile + 0.05
        )


def assert_heavy_hitters(fact_df):
    heavy_hitters = collect_rows(estimates.approx_heavy_hitters(fact_df))
    for column in ("user_id", "content_id"):
        exact = Counter(
            dict(collect_rows(fact_df.dropna(subset=column).groupBy(column).count()))
        )
        estimated = {
            value: estimate for name, value, estimate in heavy_hitters if name == column
        }
        error_bound = exact.total() / 1000
        assert {
            value for value, count in exact.items() if count > 2 * error_bound
        } <= set(estimated)
        assert all(
            exact[value] >= error_bound >= abs(estimate - exact[value])
            for value, estimate in estimated.items()
        )


def test_heavy_hitters(spark, dataset):
    assert_heavy_hitters(read_table(spark, dataset, "fact_events"))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    near_threshold_expr = "CASE WHEN id % 490 = 0 THEN '' WHEN id % 1010 = 1 THEN 'light' ELSE string(id) END AS user_id"
    assert_heavy_hitters(
        spark.range(300_000).selectExpr(
            near_threshold_expr, "string(id % 499) AS content_id"
        )
    )


def test_sampling_is_deterministic_by_event_id(spark, dataset):
    fact_df = read_table(spark, dataset, "fact_events")
    sample_df = estimates.sample_events(fact_df)
    is_like = F.col("event_type") == "like"
    assert collect_multiset(sample_df) == collect_multiset(
        fact_df.join(sample_df, "event_id", "left_semi")
    )
    assert collect_multiset(
        estimates.sample_events(fact_df.filter(is_like).repartition(3))
    ) == collect_multiset(sample_df.filter(is_like))


def test_sampled_daily_report_within_sampling_error(spark, dataset):
    query = """
        SELECT date, sum(copies)::BIGINT AS events, sqrt(sum(copies * copies)) AS spread
        FROM (SELECT event_time::DATE AS date, event_id, count(*) AS copies FROM fact_events GROUP BY ALL)
        GROUP BY ALL"""
    estimated = {
        date: estimate
        for date, _, estimate in collect_rows(
            queries.sampled_daily_report(spark, dataset)
        )
    }
    for date, event_count, error_scale in sql_rows(query, dataset):
        assert abs(estimated.get(date, 0) - event_count) <= 30 + 15 * error_scale
