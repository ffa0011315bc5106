"""Logistic regression, fitted by Spark ML and applied as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class LogOddsModel:
    """A linear model of the log odds of an outcome."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability, computed from the feature columns named in ``weights``."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sigmoid(sum(terms, F.lit(self.intercept)))


def fit_log_odds(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    regularization: float = 0.001,
    times: Column | None = None,
    least_weight: float | None = None,
) -> LogOddsModel | None:
    """Fit a logistic regression on a boolean ``label``, or return None if either class has no examples.

    ``times`` is the sample weight (default 1), and ``least_weight`` is a lower bound on the coefficients.
    Duplicate examples are aggregated into one weighted row, which does not affect the fit.
    """
    double_features = (F.col(name).cast("double").alias(name) for name in feature_cols)
    total_weight = F.sum(F.lit(1) if times is None else times).alias("weight")
    weighted_examples = materialize(
        examples.groupBy(*double_features, F.expr(f"double({label}) AS label")).agg(
            total_weight
        )
    )
    if not weighted_examples.agg(F.expr("min(label) < max(label)")).first()[0]:
        return None
    estimator = LogisticRegression(
        weightCol="weight", regParam=regularization, tol=1e-4
    )
    if least_weight is not None:
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(feature_cols), [least_weight] * len(feature_cols))
        )
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            weighted_examples
        )
    )
    return LogOddsModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


def fit_probability(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    regularization: float = 0.001,
) -> Column | None:
    """Fit a model and return the predicted probability that ``label`` is true, or None if either class is missing."""
    model = fit_log_odds(examples, feature_cols, label, regularization)
    return None if model is None else model.probability()


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
