"""Logistic regression with models persisted as a small, auditable table of named weights."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from remitweave.scaling.scratch import materialize
from remitweave.sources.sinks import write_table

INTERCEPT = "intercept"

# Task completion order causes floating-point noise in a fit. Rounding keeps reruns reproducible.
_WEIGHT_DECIMALS = 5

Features = Mapping[str, Column]
Weights = dict[str, float]


def fit_logistic(
    df: DataFrame, features: Features, label_col: str, l2_penalty: float
) -> Weights:
    """Fit a model that minimises mean log loss plus `l2_penalty` times the sum of squared weights.

    The intercept is not regularised. Features are not standardised and must not be null. If either
    class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    train_df = materialize(
        df.select(
            vector.alias("features"), col(label_col).cast("double").alias("label")
        )
    )
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (positives and negatives):
        odds = (positives + 1) / (negatives + 1)
        return {INTERCEPT: math.log(odds), **dict.fromkeys(features, 0.0)}
    lr = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=2e-7, maxIter=300
    )
    model = lr.fit(train_df)
    term_weights = zip(
        (INTERCEPT, *features), (model.intercept, *model.coefficients.toArray())
    )
    return {
        term: round(float(weight), _WEIGHT_DECIMALS) for term, weight in term_weights
    }


def probability(weights: Weights, features: Features) -> Column:
    """Return the predicted probability of the positive class as a native column expression."""
    terms = (value.cast("double") * weights[name] for name, value in features.items())
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def save_weights(spark: SparkSession, weights: Weights, path: str) -> DataFrame:
    """Write the model as a table of `term` and `weight`, and return that table."""
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    df = spark.range(1, numPartitions=1).select(
        explode(weight_map).alias("term", "weight")
    )
    return write_table(df, path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load a model written by `save_weights`. The table has one row per feature."""
    return dict(spark.read.schema("term string, weight double").parquet(path).collect())


def assign_fold(label_id_col: str, test_every: int = 5) -> Column:
    """Assign 'test' to ids divisible by `test_every`, 'unlabelled' to null ids, else 'train'."""
    return (
        when(isnull(label_id_col), "unlabelled")
        .when(col(label_id_col) % test_every == 0, "test")
        .otherwise("train")
    )
