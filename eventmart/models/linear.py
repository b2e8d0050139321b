"""Linear models that are fitted with Spark ML, stored as coefficients and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.sources.locations import CommitLog, Location
from eventmart.sources.scratch import intermediate_tables

_REGULARIZATION = 0.01

# Task completion order adds floating-point noise to a fit. Round the coefficients to keep scores reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A weight per feature column and an intercept. The default model is untrained and evaluates to 0."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0

    def value(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert :meth:`value` from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version in the directory ``path``."""
        commit_log = CommitLog(Location(spark, path))
        commit_log.commit(commit_log.latest() + 1, **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load the latest model version from the directory ``path``."""
        commit_log = CommitLog(Location(spark, path))
        if not (latest_version := commit_log.latest()):
            raise FileNotFoundError(f"no model is stored in {path}")
        return cls(**commit_log.entry(latest_version))


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label. If either class is missing, every probability is 0.5."""
    estimator = LogisticRegression(regParam=_REGULARIZATION, family="binomial")
    return _fit(
        estimator, examples, features, label, learnable=F.min("label") < F.max("label")
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a ridge regression. If the training set is empty, every prediction is 0."""
    return _fit(
        LinearRegression(regParam=_REGULARIZATION),
        examples,
        features,
        label,
        learnable=F.count("*") > 0,
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    learnable: Column,
) -> LinearModel:
    with intermediate_tables(examples.sparkSession) as store:
        train_df = store(
            examples.select(*features, label.cast("double").alias("label"))
        )
        if not train_df.agg(learnable).first()[0]:
            return LinearModel()
        feature_vector = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in features))
        )
        model = estimator.fit(
            train_df.select(feature_vector.alias("features"), "label")
        )
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients.toArray())
    }
    return LinearModel(weights, round(model.intercept, _DECIMALS))
