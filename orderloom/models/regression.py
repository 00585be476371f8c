"""Fit an MLlib generalised linear model on column expressions and return it as an expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, log, log1p

from orderloom.sources.scratch import cached

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-5


def fit_linear_score(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    offset: Column | float = 0.0,
) -> Column:
    """Fit a GLM on a few numeric features and return its linear predictor, excluding the offset.

    The predictor is a plain column expression, so it is compiled into the scoring query. Returns a
    literal 0 if the label is constant, since there is nothing to fit.
    """
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        lit(offset).alias("offset"),
    )
    with cached(training_df):
        min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(0.0)
        estimator = GeneralizedLinearRegression(
            family=family, offsetCol="offset", regParam=RIDGE_PENALTY, tol=TOLERANCE
        )
        model = estimator.fit(training_df)
    return sum(
        (x * weight for x, weight in zip(features, model.coefficients.tolist())),
        lit(model.intercept),
    )


def chance_of(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_odds_of(chance: Column) -> Column:
    return log(chance) - log1p(-chance)
