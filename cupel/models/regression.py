"""Regression models fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-3


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Return the weighted least-squares prediction of ``label`` from non-null features, or 0 with no training rows."""
    examples = _assemble_training_data(
        training, features, label, weight.alias("weight")
    )
    if (constant := _get_constant_label(examples, default=0.0)) is not None:
        return lit(constant)
    return _linear_predictor(
        LinearRegression(
            regParam=_RIDGE_PENALTY, solver="normal", weightCol="weight"
        ).fit(examples),
        features,
    )


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Return the predicted probability that a boolean ``label`` is true, or 0.5 with no training rows."""
    examples = _assemble_training_data(training, features, label)
    if (constant := _get_constant_label(examples, default=0.5)) is not None:
        return lit(constant)
    log_odds = _linear_predictor(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-3).fit(examples), features
    )
    return 1 / (1 + exp(-log_odds))


def _assemble_training_data(
    training: DataFrame,
    features: Sequence[Column],
    label: Column,
    *extra_columns: Column,
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return training.select(
        vector.alias("features"), label.cast("double").alias("label"), *extra_columns
    )


def _get_constant_label(examples: DataFrame, default: float) -> float | None:
    """Return the label if it is constant, ``default`` if there are no labels, and None otherwise."""
    min_label, max_label = (
        examples.agg(F.min("label"), F.max("label")).fillna(default).first()
    )
    return min_label if min_label == max_label else None


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature.cast("double") * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(model.intercept))
