"""Segments of users with a similar mix of posting, liking, sharing, commenting and following."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.events import EVENT_TYPES, is_type, all_not_null
from eventmart.session import run_concurrently
from eventmart.sources.scratch import cached, materialize

_RATE_FEATURES = tuple(f"{kind}_rate" for kind in EVENT_TYPES)
_VECTORS_PER_TASK = 5000
_MAX_TASKS = 4096


def cluster_users_by_behavior(
    fact: DataFrame, k: int = 5, min_events: int = 10, attempts: int = 4
) -> DataFrame:
    """Each sufficiently active user's rate of every event type, and their k-means ``cluster``."""
    users = materialize(
        fact.filter(all_not_null("user_id") & F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            *(
                (F.count_if(is_type(kind)) / F.count("*")).alias(rate)
                for kind, rate in zip(EVENT_TYPES, _RATE_FEATURES)
            ),
        )
        .filter(F.col("events") >= min_events),
        "rates",
    )
    return users.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(users, k, attempts))
    )


def _fit_centroids(users: DataFrame, k: int, attempts: int) -> list[list[float]]:
    """The tightest of several fits to the distinct mixes, each weighted by its number of users.

    k-means draws its starting points by position, so the mixes are laid out by value. The result then
    does not depend on the order of the input or on the size of the cluster.
    """
    mixes = users.groupBy(*_RATE_FEATURES).count()
    distinct = mixes.count()
    if distinct < 2:
        return [[0.0] * len(_RATE_FEATURES)]
    tasks = min(1 + distinct // _VECTORS_PER_TASK, _MAX_TASKS)
    laid_out = mixes.repartition(tasks, *_RATE_FEATURES).sortWithinPartitions(
        *_RATE_FEATURES
    )
    with cached(
        laid_out.select(
            array_to_vector(F.array(*_RATE_FEATURES)).alias("features"), "count"
        )
    ) as points:
        fits = run_concurrently(
            lambda seed: KMeans(k=k, seed=seed, weightCol="count").fit(points),
            range(attempts),
        )
    best = min(fits, key=lambda fit: round(fit.summary.trainingCost, 6))
    return sorted(centre.round(9).tolist() for centre in best.clusterCenters())


def _nearest_centroid(centres: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(rate) - at) ** 2 for rate, at in zip(_RATE_FEATURES, centre))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
