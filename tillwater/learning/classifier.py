"""Logistic regression and feature engineering helpers shared by the binary classifiers."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from tillwater.operators.joins import lookup

# Boolean column that marks the rows whose labels may be used for training.
TRAINING = "training"

REGULARIZATION = 0.01
CONVERGENCE_TOLERANCE = 1e-4


def fit_classifier(
    training: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression for the boolean ``label``. Features must be numeric and non-null.

    Returns the probability as a column expression, so scoring costs no more than any other column.
    Falls back to a smoothed base rate if the training data does not contain both classes.
    """
    feature_names = [f"feature_{i}" for i in range(len(features))]
    examples = training.select(col(label).cast("double"), *features).toDF(
        "label", *feature_names
    )
    examples.persist()
    try:
        row_count, positive_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 1) / (row_count + 2))
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        model = LogisticRegression(
            regParam=REGULARIZATION, tol=CONVERGENCE_TOLERANCE
        ).fit(vectors)
    finally:
        examples.unpersist()
    feature_weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = model.intercept + sum(
        feature * weight for feature, weight in feature_weights
    )
    return 1 / (1 + exp(-margin))


def log_size(amount: Column | str) -> Column:
    """Return ln(1 + x) to compress long-tailed amounts. A negative or null x is treated as 0."""
    return log1p(greatest(amount, lit(0)))


def base_rate(df: DataFrame, label: str) -> float:
    """Return the positive rate of the training rows, smoothed to lie strictly between 0 and 1."""
    return df.where(TRAINING).agg((count_if(label) + 1) / (count("*") + 2)).first()[0]


def with_target_encoding(
    df: DataFrame,
    output_col: str,
    keys: list[str],
    label: str,
    prior_rate: float,
    prior_count: int,
) -> DataFrame:
    """Add ``output_col``, the log-odds of the label in the row's group minus the prior log-odds.

    Uses leave-one-out encoding over training rows only. Each group is smoothed with ``prior_count``
    pseudo-observations at ``prior_rate``, so a small or unseen group scores near 0.
    """
    group_stats = (
        df.where(TRAINING)
        .groupBy(keys)
        .agg(count("*").alias("_cases"), count_if(label).alias("_positives"))
    )
    row_count = zeroifnull("_cases") - col(TRAINING).cast("int")
    positive_count = zeroifnull("_positives") - (col(TRAINING) & col(label)).cast("int")
    rate = (positive_count + prior_count * prior_rate) / (row_count + prior_count)
    log_odds_ratio = log(rate / (1 - rate)) - math.log(prior_rate / (1 - prior_rate))
    return lookup(df, group_stats, keys, "left").select(
        *df.columns, log_odds_ratio.alias(output_col)
    )
