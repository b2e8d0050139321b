"""Churn prediction: which recently active users will be inactive for the next four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import sum_if
from eventmart.functions.events import all_not_null
from eventmart.functions.times import event_date, is_between
from eventmart.models.linear import LinearModel, fit_classifier

HORIZON_DAYS = 28
HISTORY_DAYS = 2 * HORIZON_DAYS

_LOOKBACK_DAYS = (7, 14, HORIZON_DAYS, 2 * HORIZON_DAYS)
_FEATURES = (
    "days_silent",
    "log_days_silent",
    "log_tenure",
    "log_events",
    *(f"active_{n}" for n in _LOOKBACK_DAYS),
)


def build_churn_features(
    fact: DataFrame, cutoff: date, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Build features from ``history_days`` of history for users active in the four weeks before ``cutoff``.

    Only the ``churned`` label uses future data: it is true if the user has no events in the four weeks from ``cutoff``.
    """
    days_ago = F.col("days_ago")
    in_date_range = is_between(
        "event_time", cutoff - timedelta(history_days), cutoff + timedelta(HORIZON_DAYS)
    )
    return (
        fact.filter(all_not_null("user_id") & in_date_range)
        .groupBy(
            "user_id",
            F.datediff(F.lit(cutoff), event_date("event_time")).alias("days_ago"),
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.bool_and(days_ago > 0).alias("churned"),
            F.min(F.when(days_ago > 0, days_ago)).alias("days_silent"),
            F.log(F.max(days_ago)).alias("log_tenure"),
            F.log1p(sum_if(days_ago.between(1, HORIZON_DAYS), "count")).alias(
                "log_events"
            ),
            *(
                F.log1p(F.count_if(days_ago.between(1, n))).alias(f"active_{n}")
                for n in _LOOKBACK_DAYS
            ),
        )
        .filter(F.col("days_silent") <= HORIZON_DAYS)
        .withColumn("log_days_silent", F.log("days_silent"))
    )


def train_churn_model(
    fact: DataFrame, cutoff: date, history_days: int = HISTORY_DAYS
) -> LinearModel:
    """Train on features as of four weeks before ``cutoff``, so the labels are fully observed by ``cutoff``."""
    return fit_classifier(
        build_churn_features(fact, cutoff - timedelta(HORIZON_DAYS), history_days),
        _FEATURES,
        F.col("churned"),
    )


def score_churn(
    fact: DataFrame, cutoff: date, model: LinearModel, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each recently active user's churn probability as ``score``, with the actual outcome."""
    return build_churn_features(fact, cutoff, history_days).select(
        "user_id", "churned", model.probability().alias("score")
    )
