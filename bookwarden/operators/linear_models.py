"""Generalised linear models over column expressions, fitted with MLlib and scored as a single SQL expression.

A *design* is a fixed set of named, non-null numeric features. Its size doesn't depend on the data, so fitting only
aggregates a small matrix per task, and values unseen during training can't break scoring.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwarden.sources.scratch import materialise

Design = Mapping[str, Column]

# Task completion order affects the low bits of floating-point sums. Rounding keeps reruns reproducible.
_WEIGHT_DIGITS = 6
# A column's one-hot features are collinear with the intercept, so a unique fit needs some regularisation.
_MIN_PENALTY = 1e-6


def indicator(name: str, condition: Column) -> dict[str, Column]:
    """Build a binary feature that is 1 where the condition is true and 0 where it is false or null."""
    return {name: F.when(condition, 1.0).otherwise(0.0)}


def levels(column: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode ``categories``. Any other value encodes as all zeros, so it scores close to their mean."""
    return {
        f"{column}={value}": F.col(column).eqNullSafe(value).cast("double")
        for value in categories
    }


def scale(
    name: str, value: Column, lower: float, upper: float, steps: int = 20
) -> dict[str, Column]:
    """Clip a value to its plausible range, quantise and scale it to [-1, 1], and add a missing-value indicator."""
    step = F.rint(
        (F.least(F.greatest(value, F.lit(lower)), F.lit(upper)) - lower)
        * (steps / (upper - lower))
    )
    scaled = F.when(value.isNull(), 0.0).otherwise(step * 2 / steps - 1)
    return {name: scaled} | indicator(f"no {name}", value.isNull())


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature of a design."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def predictor(self, design: Design) -> Column:
        return sum(
            (design[feature] * weight for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self, design: Design) -> Column:
        return 1 / (1 + F.exp(-self.predictor(design)))


def fit_logistic(df: DataFrame, design: Design, label: Column) -> LinearModel:
    """Fit an L2-regularised logistic regression, falling back to the smoothed base rate unless both classes occur.

    Rows with identical features are first aggregated into one weighted example. The input is therefore scanned once,
    and the solver iterates over examples whose number is bounded by the design.
    """
    counts_df = df.groupBy(*_feature_columns(design)).agg(
        F.count("*").alias("weight"), F.count_if(label).alias("events")
    )
    train_df = materialise(
        counts_df.withColumn("label", F.col("events") / F.col("weight"))
    )
    trials, rate, varying_cols = _summarise(train_df, design)
    if not 0 < rate < 1 or not varying_cols:
        return LinearModel(
            round(
                math.log((trials * rate + 1) / (trials * (1 - rate) + 1)),
                _WEIGHT_DIGITS,
            )
        )
    return _fit(
        train_df, varying_cols, "binomial", information=trials * rate * (1 - rate)
    )


def fit_trimmed_linear(
    df: DataFrame, design: Design, label: Column, max_residual: float
) -> LinearModel:
    """Fit a ridge regression, then refit without the rows whose absolute residual exceeds ``max_residual``."""

    def fit_ridge(subset_df: DataFrame, fallback: LinearModel) -> LinearModel:
        count, mean, varying_cols = _summarise(subset_df, design)
        if not count:
            return fallback
        return (
            _fit(subset_df, varying_cols, "gaussian", count)
            if varying_cols
            else LinearModel(round(mean, _WEIGHT_DIGITS))
        )

    train_df = materialise(
        df.select(
            *_feature_columns(design), label.alias("label"), F.lit(1).alias("weight")
        )
    )
    initial_model = fit_ridge(train_df, LinearModel())
    residual = F.col("label") - initial_model.predictor(
        dict(zip(design, map(F.col, train_df.columns)))
    )
    return fit_ridge(train_df.filter(F.abs(residual) <= max_residual), initial_model)


def _feature_columns(design: Design) -> list[Column]:
    """Return the feature columns, which must come before ``label`` and ``weight`` in the training DataFrame."""
    return [
        feature.alias(f"_term_{index}") for index, feature in enumerate(design.values())
    ]


def _summarise(
    train_df: DataFrame, design: Design
) -> tuple[int, float, dict[str, str]]:
    """Return the total weight, the weighted mean label and a mapping of non-constant features to their columns."""
    feature_cols = dict(zip(design, train_df.columns))
    varies_exprs = [
        f"MIN({column}) < MAX({column})" for column in feature_cols.values()
    ]
    weight, mean, *flags = train_df.selectExpr(
        "SUM(weight)", "SUM(weight * label) / SUM(weight)", *varies_exprs
    ).first()
    return weight or 0, mean or 0.0, dict(compress(feature_cols.items(), flags))


def _fit(
    train_df: DataFrame,
    feature_cols: Mapping[str, str],
    family: str,
    information: float,
) -> LinearModel:
    """Fit a GLM with an L2 penalty of ``1 / information``, which stabilises small datasets and fades on large ones."""
    penalty = max(1 / information, _MIN_PENALTY)
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="weight", tol=1e-3
    )
    features = array_to_vector(F.array(*feature_cols.values())).alias("features")
    model = estimator.fit(train_df.select(features, "label", "weight"))
    weights = [
        round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, _WEIGHT_DIGITS), dict(zip(feature_cols, weights))
    )
