"""Linear and logistic models: fitted on the cluster, stored as a table, scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.session import materialize
from obslake.sources.warehouse import Table

# Minimal L2 regularisation to prevent constant or duplicate features from making the system singular.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + F.exp(-self.prediction()))

    def store(self, table: Table) -> None:
        """Overwrite `table` with a single row containing the model."""
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )
        model_df = table.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept), weights.cast("map<string, double>")
        )
        table.replace(model_df.toDF("intercept", "weights"))

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        """Load the latest model stored in `table`."""
        return cls(**table.read().first().asDict())


def fit_least_squares(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear regression on a numeric `label`. With no training data, the model predicts 0.

    A single aggregation builds the normal equations, so the driver only solves a system with one row per feature.
    """
    terms = [F.lit(1.0), *map(F.col, features)]
    equation_exprs = (
        F.array(*(F.avg(term * other) for other in (*terms, F.col(label))))
        for term in terms
    )
    equations = np.nan_to_num(
        np.array(training_df.agg(*equation_exprs).first(), dtype=float)
    )
    intercept, *weights = np.linalg.solve(
        equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), equations[:, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(features, weights, strict=True)))


def fit_logistic(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression on a boolean `label`. If either class is absent, predict the smoothed positive rate.

    Duplicate examples are first aggregated into weighted rows, so with low-cardinality features the solver
    iterates over a small table regardless of the length of the history.
    """
    weighted_df = materialize(
        training_df.groupBy(*features, F.col(label).cast("double").alias(label)).count()
    )
    class_counts = dict(weighted_df.groupBy(label).sum("count").collect())
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)),
            {},
        )
    estimator = LogisticRegression(
        labelCol=label, weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            weighted_df
        )
    )
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )
