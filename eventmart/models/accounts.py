"""Supervised and unsupervised detection of automated accounts."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import first_row, total, sum_if
from eventmart.functions.events import EVENT_TYPES, is_type, all_not_null
from eventmart.functions.times import MINUTE, event_date, time_bucket_start
from eventmart.models.linear import LinearModel, fit_classifier
from eventmart.operators.ranking import ranking_order, with_position
from eventmart.operators.star import dim_user_platforms
from eventmart.sources.scratch import materialize

_NIGHT_END_HOUR = 6

ACTIVITY_FEATURES = (
    "events_per_day",
    "events_per_minute",
    "peak_per_minute",
    "hours_per_day",
    "night_share",
)
BEHAVIOUR_FEATURES = (
    "volume",
    *ACTIVITY_FEATURES,
    *(f"{event_type}_share" for event_type in EVENT_TYPES),
)

# Each anomaly feature is a ratio or a log-scaled count, so it lies between 0 and 44.
_ANOMALY_FEATURES = (*ACTIVITY_FEATURES, "regions", "platforms")
_BINS_PER_UNIT = 20


def build_account_features(
    events: DataFrame, time_col: str = "event_time"
) -> DataFrame:
    """Compute the ``events`` count and ``BEHAVIOUR_FEATURES`` (log-scaled counts and ratios) per non-null user.

    Aggregates by minute, then by day, then by user, so no step collects all of a user's events in one task.
    """
    hour, event_count = F.col("hour"), F.col("events")
    sums = [total(name).alias(name) for name in ("events", *EVENT_TYPES)]
    user_totals = (
        events.filter(all_not_null("user_id"))
        .groupBy(
            "user_id",
            event_date(time_col).alias("date"),
            F.hour(time_col).alias("hour"),
            time_bucket_start(time_col, MINUTE),
        )
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(is_type(event_type)).alias(event_type)
                for event_type in EVENT_TYPES
            ),
        )
        .groupBy("user_id", "date")
        .agg(
            *sums,
            F.count("*").alias("minutes"),
            F.max(F.when(all_not_null("date"), event_count).otherwise(1)).alias("peak"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"),
            sum_if(hour < _NIGHT_END_HOUR, event_count).alias("night"),
        )
        .groupBy("user_id")
        .agg(
            *sums,
            *(total(name).alias(name) for name in ("minutes", "hours", "night")),
            F.max("peak").alias("peak"),
            F.count("*").alias("days"),
        )
    )
    return user_totals.select(
        "user_id",
        "events",
        F.log(event_count).alias("volume"),
        F.log(event_count / F.col("days")).alias("events_per_day"),
        F.log(event_count / F.col("minutes")).alias("events_per_minute"),
        F.log("peak").alias("peak_per_minute"),
        F.log1p(F.col("hours") / F.col("days")).alias("hours_per_day"),
        *(
            _smoothed_share(name).alias(f"{name}_share")
            for name in ("night", *EVENT_TYPES)
        ),
    )


def with_labels(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``: 1 for an automated account, 0 for a human, otherwise null."""
    valid_labels = labels.filter(F.col("automated").isin(0, 1)).select(
        "user_id", F.col("automated").alias("label")
    )
    return accounts.join(valid_labels, "user_id", "left")


def is_holdout() -> Column:
    """Return whether an account is in the holdout set: the 25% of hexadecimal ids that start with 0-3."""
    return F.col("user_id").rlike(r"\A[0-3]")


def train_automation_model(accounts: DataFrame) -> LinearModel:
    """Train a classifier on the labelled rows from :func:`with_labels`, excluding the holdout set."""
    return fit_classifier(
        accounts.filter(all_not_null("label") & ~is_holdout()),
        BEHAVIOUR_FEATURES,
        F.col("label"),
    )


def score_automation(accounts: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score``, the probability of being automated, to the output of :func:`build_account_features`."""
    return accounts.withColumn("score", model.probability())


def evaluate_holdout_auc(accounts: DataFrame, model: LinearModel) -> float:
    """Return the ROC AUC on the labelled holdout rows from :func:`with_labels`."""
    scored = score_automation(
        accounts.filter(all_not_null("label") & is_holdout()), model
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)


def score_account_anomalies(staged: DataFrame) -> DataFrame:
    """Rank all accounts by an unsupervised anomaly score over event rate, active hours, regions and platforms.

    Each feature contributes its negative log tail probability, based on the fraction of accounts with at least
    that value (adapted from ECOD; Li et al., 2022). ``main_sign`` is the top contributing feature. Values are
    grouped into bins of width 0.05, so the broadcast score table has under 1,000 rows per feature.
    """
    distinct_counts = [
        F.log1p(F.count_distinct(column)).alias(f"{column}s")
        for column in ("region", "platform")
    ]
    cardinalities = dim_user_platforms(staged).groupBy("user_id").agg(*distinct_counts)
    accounts = materialize(
        build_account_features(staged, "timestamp").join(cardinalities, "user_id"),
        "accounts",
    )
    bin_index = F.floor(F.col("value") * _BINS_PER_UNIT)
    features = accounts.unpivot(
        ["user_id", "events"], _ANOMALY_FEATURES, "sign", "value"
    ).withColumn("level", bin_index)
    feature_window = Window.partitionBy("sign")
    tail_score = F.log(
        F.sum("count").over(feature_window)
        / F.sum("count").over(feature_window.orderBy(F.desc("level")))
    )
    # Decimal sums are order-independent, so accounts with identical features get identical scores.
    bin_scores = (
        features.groupBy("sign", "level")
        .count()
        .withColumn("surprise", tail_score.cast("decimal(6,3)"))
    )
    scored = (
        features.join(F.broadcast(bin_scores), ["sign", "level"])
        .groupBy("user_id", "events")
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            first_row(["sign"], [-F.col("surprise"), "sign"])["sign"].alias(
                "main_sign"
            ),
        )
    )
    return with_position(scored, ranking_order("score", ["user_id"]))


def _smoothed_share(count_col: str) -> Column:
    """Return ``count_col`` as a fraction of the user's events, smoothed to avoid extremes at low counts."""
    return F.col(count_col) / (F.col("events") + len(EVENT_TYPES))
