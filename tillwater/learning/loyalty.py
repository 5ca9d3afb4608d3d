"""Repeat purchase prediction and customer segmentation."""

from datetime import date, datetime, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    date_diff,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillwater.functions.times import DAY, elapsed, utc_date
from tillwater.learning.classifier import fit_classifier, log_size
from tillwater.marts.customers import purchase_totals
from tillwater.scratch import materialize
from tillwater.session import map_concurrently

# K-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
CLUSTERING_SEEDS = (1, 2, 3)
CLUSTERING_TOLERANCE = 0.01


def repeat_purchase_probability(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return the actual outcome and predicted probability of a repeat purchase within the horizon.

    Covers customers who ordered before the cutoff. The model is trained on features and labels from
    one horizon earlier, so no orders at or after the cutoff leak into training.
    """
    feature_names = (
        "past_orders",
        "recent_orders",
        "idle_days",
        "tenure_days",
        "spend",
    )
    features = [log_size(name) for name in feature_names]
    training = _customer_features_as_of(orders, cutoff - horizon, horizon)
    probability = fit_classifier(training, "ordered_again", features)
    return _customer_features_as_of(orders, cutoff, horizon).select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def customer_segments(orders: DataFrame, as_of: date, num_segments: int) -> DataFrame:
    """Return each purchasing customer's recency, frequency, spend (RFM) and k-means ``segment``.

    The three features are log-transformed and standardized before clustering.
    """
    customers = materialize(
        purchase_totals(orders).select(
            "customer_id",
            date_diff(lit(as_of), utc_date("last_order_at")).alias("recency_days"),
            "order_count",
            col("lifetime_spend").alias("spend"),
        )
    )
    features = [log_size(name) for name in ("recency_days", "order_count", "spend")]
    moments = customers.agg(*(struct(avg(c), stddev_pop(c)) for c in features)).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    vectors = customers.withColumn("features", array_to_vector(array(*scaled_features)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, tol=CLUSTERING_TOLERANCE, maxIter=50
        ).fit(vectors)

    models = map_concurrently(orders.sparkSession, fit_kmeans, CLUSTERING_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(
        *customers.columns, col("prediction").alias("segment")
    )


def _customer_features_as_of(
    orders: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    created_at = col("created_at")
    is_past = created_at < as_of
    return (
        orders.where(created_at < as_of + horizon)
        .groupBy("customer_id")
        .agg(
            count_if(is_past).alias("past_orders"),
            count_if(is_past & (created_at >= as_of - horizon)).alias("recent_orders"),
            elapsed(F.max(when(is_past, created_at)), lit(as_of), DAY).alias(
                "idle_days"
            ),
            elapsed(F.min(created_at), lit(as_of), DAY).alias("tenure_days"),
            F.sum(when(is_past, col("total_amount"))).alias("spend"),
            bool_or(~is_past).alias("ordered_again"),
        )
        .where(col("past_orders") > 0)
    )
