"""Predict a post's reactions over the rest of its first week from its first-day engagement."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.analytics.content import get_first_post_times, get_reactions_after_post
from eventmart.functions.events import is_type
from eventmart.functions.times import DAY, HOUR, is_between
from eventmart.models.linear import LinearModel, fit_regressor

_WEEK_DAYS = 7

# First-day buckets, in hours since posting. Reactions in the last bucket indicate sustained engagement.
_HOUR_BUCKETS = {
    f"hours_{start}_to_{end}": (start, end)
    for start, end in pairwise((0, 1, 4, 12, 24))
}
_COUNT_FEATURES = ("early", "early_users", "early_shares", *_HOUR_BUCKETS)


def train_popularity_model(fact: DataFrame, cutoff: date) -> LinearModel:
    """Train a regressor on posts whose first week ended by ``cutoff``."""
    train_df = _build_post_features(fact, date.min, cutoff - timedelta(_WEEK_DAYS))
    return fit_regressor(
        train_df, [f"log_{name}" for name in _COUNT_FEATURES], F.log1p("later")
    )


def predict_popularity(
    fact: DataFrame, start: date, end: date, model: LinearModel
) -> DataFrame:
    """Return ``early``, ``later`` and ``predicted`` reaction counts for content posted in ``[start, end)``."""
    predicted = F.greatest(F.expm1(model.value()), F.lit(0.0))
    posts = _build_post_features(fact, start, end)
    return posts.select("content_id", "early", "later", predicted.alias("predicted"))


def _build_post_features(fact: DataFrame, start: date, end: date) -> DataFrame:
    posts = get_first_post_times(fact).filter(is_between("posted_at", start, end))
    events_in_range = fact.filter(
        is_between("event_time", start, end + timedelta(_WEEK_DAYS))
    )
    delay = F.col("delay")
    is_early = delay < DAY
    reaction_counts = (
        get_reactions_after_post(events_in_range, posts)
        .filter(delay < _WEEK_DAYS * DAY)
        .groupBy("content_id")
        .agg(
            F.count_if(is_early).alias("early"),
            F.count_if(~is_early).alias("later"),
            F.count_distinct(F.when(is_early, F.col("user_id"))).alias("early_users"),
            F.count_if(is_early & is_type("share")).alias("early_shares"),
            *(
                F.count_if(
                    (delay >= start_hour * HOUR) & (delay < end_hour * HOUR)
                ).alias(name)
                for name, (start_hour, end_hour) in _HOUR_BUCKETS.items()
            ),
        )
    )
    log_features = {f"log_{name}": F.log1p(name) for name in _COUNT_FEATURES}
    return (
        posts.join(reaction_counts, "content_id", "left")
        .fillna(0)
        .withColumns(log_features)
    )
