"""Predict whether an order will be returned, based on its contents."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from tillwater.learning.classifier import (
    TRAINING,
    base_rate,
    fit_classifier,
    log_size,
    with_target_encoding,
)
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize

PRIOR_ORDERS = {"customer_id": 10, "category_id": 30}


def return_risk(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the return ``probability`` of delivered or returned orders from the cutoff onward.

    Features are the order's size and the target-encoded return rates of its customer and categories
    for orders created before the cutoff. The result includes the actual ``returned`` label.
    """
    completed_orders = materialize(
        orders.where(col("order_status").isin("DELIVERED", "RETURNED")).select(
            "order_id",
            "customer_id",
            "total_amount",
            (col("order_status") == "RETURNED").alias("returned"),
            (col("created_at") < cutoff).alias(TRAINING),
        )
    )
    base_return_rate = base_rate(completed_orders, "returned")

    def encode_return_rate(df: DataFrame, key: str) -> DataFrame:
        return with_target_encoding(
            df, "record", [key], "returned", base_return_rate, PRIOR_ORDERS[key]
        )

    line_items = lookup(
        items, products.select("product_id", "category_id"), "product_id"
    )
    order_categories = lookup(
        line_items.select("order_id", "category_id").distinct(),
        completed_orders,
        "order_id",
    )
    category_features = (
        encode_return_rate(materialize(order_categories), "category_id")
        .groupBy("order_id")
        .agg(
            F.max("record").alias("worst_category"),
            avg("record").alias("mean_category"),
            count("*").alias("categories"),
        )
    )
    features_df = materialize(
        encode_return_rate(completed_orders, "customer_id").join(
            category_features, "order_id", "left"
        )
    )
    features = [
        *map(zeroifnull, ("record", "worst_category", "mean_category")),
        *map(log_size, ("categories", "total_amount")),
    ]
    probability = fit_classifier(features_df.where(TRAINING), "returned", features)
    test_df = features_df.where(~col(TRAINING))
    return test_df.select("order_id", "returned", probability.alias("probability"))
