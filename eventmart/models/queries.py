"""Model queries over a dataset directory. Each trained model is saved and reloaded before scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.times import timestamp_ntz_literal
from eventmart.graph.links import reaction_links
from eventmart.models import (
    accounts,
    churn,
    forecast,
    popularity,
    recommendations,
    segments,
)
from eventmart.models.linear import LinearModel
from eventmart.sources.datasets import read_table
from eventmart.sources.scratch import materialize, scratch_path

# Train/test split date: models train on earlier events, leaving later ones for evaluation.
CUTOFF = date(2026, 1, 26)


def automated_account_model(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each active account's probability of being automated, with its label if available."""
    features = materialize(
        accounts.build_account_features(read_table(spark, dataset, "fact_events")),
        "behaviour",
    )
    labelled = accounts.with_labels(
        features, read_table(spark, dataset, "account_labels")
    )
    scored = accounts.score_automation(
        labelled, _save_and_reload(spark, accounts.train_automation_model(labelled))
    )
    return scored.select(
        "user_id", "label", accounts.is_holdout().alias("held_out"), "score"
    )


def churn_model(spark: SparkSession, dataset: str, cutoff: date = CUTOFF) -> DataFrame:
    """Return each recently active user's probability of being inactive for the four weeks from ``cutoff``."""
    fact = read_table(spark, dataset, "fact_events")
    return churn.score_churn(
        fact, cutoff, _save_and_reload(spark, churn.train_churn_model(fact, cutoff))
    )


def post_popularity_model(
    spark: SparkSession,
    dataset: str,
    cutoff: date = CUTOFF,
    end: date = date(2026, 2, 16),
) -> DataFrame:
    """Return predicted and actual reaction counts on days 2-7 for posts created in ``[cutoff, end)``."""
    fact = read_table(spark, dataset, "fact_events")
    model = _save_and_reload(spark, popularity.train_popularity_model(fact, cutoff))
    return popularity.predict_popularity(fact, cutoff, end, model)


def creator_recommendations(
    spark: SparkSession, dataset: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten creators per user, based on posts and reactions before ``cutoff``."""
    training_events = read_table(spark, dataset, "fact_events").filter(
        F.col("event_time") < timestamp_ntz_literal(cutoff)
    )
    return recommendations.recommend_creators(reaction_links(training_events))


def daily_volume_forecast(
    spark: SparkSession, dataset: str, cutoff: date = date(2026, 2, 9)
) -> DataFrame:
    """Return forecast and actual daily counts per event type for the two weeks from ``cutoff``."""
    return forecast.daily_volume_forecast(
        read_table(spark, dataset, "fact_events"), cutoff
    )


def behavior_clusters(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster users into five segments by their event type distribution."""
    return segments.cluster_users_by_behavior(read_table(spark, dataset, "fact_events"))


def unusual_account_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all accounts by an anomaly score over event rate, active hours, regions and platforms."""
    return accounts.score_account_anomalies(read_table(spark, dataset, "staged_events"))


def _save_and_reload(spark: SparkSession, model: LinearModel) -> LinearModel:
    path = scratch_path(spark, "model")
    model.save(spark, path)
    return LinearModel.load(spark, path)
