"""Test model quality on held-out data and guard against data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.analytics.content import get_first_post_times
from eventmart.functions.times import timestamp_ntz_literal
from eventmart.graph.communities import interaction_communities
from eventmart.graph.links import reaction_links
from eventmart.graph.sql import LINKS
from eventmart.models import (
    accounts,
    churn,
    forecast,
    popularity,
    queries,
    recommendations,
    segments,
)
from eventmart.models.linear import LinearModel
from eventmart.models.queries import CUTOFF
from eventmart.sources.datasets import read_table
from tests.support import (
    START,
    assert_matches_sql,
    at,
    collect_multiset,
    fact_row,
    create_df,
    collect_rows,
    run_sql,
    settings,
    get_dataset_path,
)


@pytest.fixture(scope="module")
def large():
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="module")
def fact(spark):
    return read_table(spark, get_dataset_path("sf0.01"), "fact_events")


def before(events_df, cutoff):
    return events_df.where(F.col("event_time") < timestamp_ntz_literal(cutoff))


def area_under_curve(scores, labels):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_load_returns_latest_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinearModel.load(spark, str(tmp_path))
    for model in (LinearModel({"a": 1.5}, -2.0), LinearModel({"b": 0.25}, 1.0)):
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model


def test_automation_model_meets_auc_threshold_on_holdout(spark, large):
    scores_pdf = queries.automated_account_model(spark, large).toPandas()
    holdout_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.label.notna()]
    assert (
        scores_pdf.score.between(0, 1).all()
        and area_under_curve(holdout_pdf.score, holdout_pdf.label) >= 0.8
    )


def test_automation_model_returns_every_account_with_its_label(spark, awkward):
    reference_sql = """
        SELECT DISTINCT user_id, CASE WHEN automated IN (0, 1) THEN automated END AS label,
               left(user_id, 1) IN ('0', '1', '2', '3') AS held_out
        FROM fact_events LEFT JOIN account_labels USING (user_id) WHERE user_id IS NOT NULL"""
    scores_df = queries.automated_account_model(spark, awkward).dropna(subset="score")
    assert_matches_sql(scores_df.drop("score"), reference_sql, awkward)


def test_automation_model_is_independent_of_holdout_labels_and_row_order(spark, fact):
    labels_df = read_table(spark, get_dataset_path("sf0.01"), "account_labels")
    flipped_df = labels_df.withColumn(
        "automated", F.abs(F.col("automated") - accounts.is_holdout().cast("int"))
    )
    baseline_model, perturbed_model = (
        accounts.train_automation_model(
            accounts.with_labels(accounts.build_account_features(events), labels)
        )
        for events, labels in [(fact, labels_df), (fact.repartition(5), flipped_df)]
    )
    assert baseline_model == perturbed_model != LinearModel()


def test_anomaly_scores_rank_automated_accounts_higher(spark, large):
    ranked_df = queries.unusual_account_scores(spark, large)
    sorted_pdf = ranked_df.orderBy("position").toPandas()
    assert (
        sorted_pdf.position.tolist() == list(range(1, len(sorted_pdf) + 1))
        and sorted_pdf.score.is_monotonic_decreasing
    )
    labelled_pdf = ranked_df.join(
        read_table(spark, large, "account_labels").dropna(), "user_id"
    ).toPandas()
    assert area_under_curve(labelled_pdf.score, labelled_pdf.automated) >= 0.75


def test_churn_model_meets_auc_threshold(spark, large):
    scores_pdf = queries.churn_model(spark, large).toPandas()
    assert (
        scores_pdf.score.between(0, 1).all()
        and area_under_curve(scores_pdf.score, scores_pdf.churned) >= 0.7
    )


def test_churn_model_returns_recently_active_users_with_labels(spark, awkward):
    reference_sql = """
        SELECT user_id, NOT bool_or(event_time >= '2026-01-26' AND event_time < '2026-02-23') AS churned
        FROM fact_events WHERE user_id IS NOT NULL GROUP BY ALL
        HAVING bool_or(event_time >= '2025-12-29' AND event_time < '2026-01-26')"""
    assert_matches_sql(
        queries.churn_model(spark, awkward).dropna().drop("score"),
        reference_sql,
        awkward,
    )


def test_churn_scores_ignore_events_after_cutoff(fact):
    full_scores, pre_cutoff_scores = (
        collect_multiset(
            churn.score_churn(df, CUTOFF, churn.train_churn_model(df, CUTOFF)).drop(
                "churned"
            )
        )
        for df in (fact, before(fact, CUTOFF))
    )
    assert full_scores == pre_cutoff_scores


def test_popularity_model_outperforms_constant_baseline(spark, large):
    posts_pdf = queries.post_popularity_model(spark, large).toPandas()
    actual = np.log1p(posts_pdf.later)
    predicted = np.log1p(posts_pdf.predicted)
    assert (posts_pdf.predicted >= 0).all() and (
        (actual - predicted) ** 2
    ).mean() <= 0.8 * actual.var(ddof=0)


def test_early_and_later_reaction_counts_match_reference_sql(spark, large):
    reference_sql = """
        WITH posts AS (
            SELECT content_id, min(event_time) AS posted FROM fact_events WHERE event_type = 'post' AND content_id <> ''
            GROUP BY ALL HAVING posted::DATE BETWEEN '2026-01-26' AND '2026-02-15'),
        reactions AS (SELECT * FROM fact_events WHERE event_type IN ('like', 'share', 'comment', 'follow'))
        SELECT content_id, count(*) FILTER (event_time >= posted AND event_time < posted + INTERVAL 1 DAY) AS early,
               count(*) FILTER (event_time >= posted + INTERVAL 1 DAY AND event_time < posted + INTERVAL 7 DAY) AS later
        FROM posts LEFT JOIN reactions USING (content_id) GROUP BY content_id"""
    assert_matches_sql(
        queries.post_popularity_model(spark, large).drop("predicted"),
        reference_sql,
        large,
    )


def test_popularity_model_has_no_future_data_leakage(fact):
    model = popularity.train_popularity_model(fact, CUTOFF)
    assert model == popularity.train_popularity_model(before(fact, CUTOFF), CUTOFF)
    first_day_df = fact.join(get_first_post_times(fact), "content_id").where(
        "event_time < posted_at + INTERVAL 24 HOURS"
    )
    full_predictions, first_day_predictions = (
        collect_multiset(
            popularity.predict_popularity(
                df, CUTOFF, CUTOFF + timedelta(21), model
            ).drop("later")
        )
        for df in (fact, first_day_df.drop("posted_at"))
    )
    assert full_predictions == first_day_predictions


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 1.25), ("sf0.1", 1.0)])
def test_forecast_error_is_within_tolerance_of_four_week_mean_baseline(
    spark, size, allowed
):
    dataset = get_dataset_path(size)
    baseline_sql = """
        SELECT event_type, count(*) / 28 AS mean FROM fact_events
        WHERE event_time >= '2026-01-12' AND event_time < '2026-02-09' GROUP BY ALL"""
    daily_pdf = (
        queries.daily_volume_forecast(spark, dataset)
        .toPandas()
        .merge(run_sql(baseline_sql, dataset).to_pandas())
    )
    assert len(daily_pdf) == 70 and (daily_pdf.date.min(), daily_pdf.date.max()) == (
        date(2026, 2, 9),
        date(2026, 2, 22),
    )
    assert (daily_pdf.actual - daily_pdf.forecast).abs().sum() < allowed * (
        daily_pdf.actual - daily_pdf["mean"]
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    volumes = {day: 8 if day % 7 >= 5 else 4 for day in range(35)} | {
        20: 0,
        30: 90,
        35: 50,
    }
    rows = [
        fact_row("e", "u", "like", "c", at(days=day))
        for day, volume in volumes.items()
        for _ in range(volume)
    ]
    daily_df = forecast.daily_volume_forecast(
        create_df(spark, rows, schemas.FACT_EVENTS),
        START.date() + timedelta(35),
        days=7,
    )
    likes_pdf = daily_df.where("event_type = 'like'").orderBy("date").toPandas()
    assert (
        likes_pdf.forecast.tolist() == pytest.approx([4, 4, 4, 4, 4, 8, 8])
        and likes_pdf.actual.tolist() == [50] + [0] * 6
    )
    assert collect_multiset(
        daily_df.where("event_type <> 'like'").select("actual", "forecast")
    ) == {(0, 0.0): 28}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_explain_most_variance_in_user_behavior(spark, size):
    users_pdf = queries.behavior_clusters(spark, get_dataset_path(size)).toPandas()
    rates = users_pdf.filter(like="_rate")
    within_cluster_sse = (
        ((rates - rates.groupby(users_pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(users_pdf.cluster) == set(range(5))
        and users_pdf.events.min() >= 10
        and np.allclose(rates.sum(axis=1), 1)
    )
    assert within_cluster_sse <= 0.35 * ((rates - rates.mean()) ** 2).to_numpy().sum()


def test_clusters_do_not_depend_on_partitioning(spark, fact):
    expected = collect_multiset(segments.cluster_users_by_behavior(fact))
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            collect_multiset(segments.cluster_users_by_behavior(fact.repartition(5)))
            == expected
        )


def test_recommendations_outperform_popularity_baseline_on_new_links(spark, large):
    training_sql = LINKS.replace(
        "fact_events", "(SELECT * FROM fact_events WHERE event_time < '2026-01-26')"
    )
    training_links, all_links = (
        {(row["source"], row["target"]) for row in run_sql(sql, large).to_pylist()}
        for sql in (training_sql, LINKS)
    )
    in_degree = Counter(target for _, target in training_links)
    ranked_creators = sorted(
        in_degree, key=lambda creator: (-in_degree[creator], creator)
    )
    baseline = {
        (user, creator)
        for user in {source for source, _ in training_links}
        for creator in [
            other
            for other in ranked_creators
            if other != user and (user, other) not in training_links
        ][:10]
    }
    recommended = set(
        collect_rows(
            queries.creator_recommendations(spark, large).select(
                "user_id", "creator_id"
            )
        )
    )
    assert Counter(user for user, _ in recommended) == Counter(
        user for user, _ in baseline
    )
    assert not recommended & training_links and len(
        recommended & all_links
    ) > 1.5 * len(baseline & all_links)


def test_recommendations_match_brute_force(spark, fact, monkeypatch):
    monkeypatch.setattr(recommendations, "_POSITIONS_PER_TASK", 7)
    links_df = reaction_links(fact)
    pairs = set(collect_rows(links_df.select("source", "target")))
    communities = dict(
        collect_rows(interaction_communities(links_df, coarsen=False).drop("degree"))
    )
    global_counts = Counter(target for _, target in pairs)
    community_counts = Counter(
        (communities[source], target) for source, target in pairs
    )
    actual = defaultdict(list)
    for user, _, creator, _ in sorted(
        collect_rows(recommendations.recommend_creators(links_df))
    ):
        actual[user].append(creator)
    for user in {source for source, _ in pairs}:
        eligible = [
            creator
            for creator in global_counts
            if creator != user and (user, creator) not in pairs
        ]
        eligible.sort(
            key=lambda creator: (
                -community_counts[communities[user], creator],
                -global_counts[creator],
                creator,
            )
        )
        assert actual[user] == eligible[:10]
