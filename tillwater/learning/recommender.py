"""Recommend products that a customer has not purchased yet.

Customers are clustered into segments with similar preferences, and a product's score for a customer
is its share of the purchases in their segment. All purchases are used and every step is a sum over
them, so the cost is linear and no task holds a customer's full history. The exact top unpurchased
products are derived from each segment's ranking, without scoring every customer-product pair.
"""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from tillwater.operators.joins import lookup
from tillwater.operators.ranking import running_totals
from tillwater.operators.versions import top_per_key
from tillwater.scratch import IterationCheckpointer, materialize

NUM_SEGMENTS = 24
EMBEDDING_DIM = 16
EMBEDDING_ITERATIONS = 3
# Pseudo-count that smooths the scores of small segments toward the global purchase distribution.
PRIOR_PURCHASES = 300


def purchases_before(
    orders: DataFrame, items: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return distinct customer-product pairs from non-cancelled orders before the cutoff."""
    valid_orders = orders.where(
        (col("order_status") != "CANCELLED") & (col("created_at") < cutoff)
    )
    purchases = lookup(
        items, valid_orders.select("order_id", "customer_id"), "order_id"
    )
    return purchases.select("customer_id", "product_id").distinct()


def recommend(
    purchases: DataFrame, top_n: int, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, or fewer if no more were ever sold."""
    purchases = materialize(purchases)
    return recommend_from_segments(
        purchases, cluster_customers(purchases, num_segments), top_n
    )


def compute_customer_embeddings(purchases: DataFrame) -> DataFrame:
    """Compute a ``taste`` embedding that places customers with similar purchases close together.

    Product embeddings are initialized randomly. Each iteration sets customers to the mean of their
    products, and products to the mean of their buyers. Noise decays quickly, while differences
    between customer groups decay slowly (Lin and Cohen, "Power Iteration Clustering", 2010).
    """
    axes = [f"axis_{i}" for i in range(EMBEDDING_DIM)]
    means = [avg(axis).alias(axis) for axis in axes]
    checkpointer = IterationCheckpointer()

    def average_by_customer(embeddings: DataFrame) -> DataFrame:
        return checkpointer.store(
            embeddings.groupBy("customer_id").agg(count("*").alias("owned"), *means)
        )

    initial_embedding = {
        axis: xxhash64("product_id", lit(axis)) / 2.0**63 for axis in axes
    }
    customers = average_by_customer(purchases.withColumns(initial_embedding))
    for _ in range(EMBEDDING_ITERATIONS):
        products = (
            lookup(purchases, customers, "customer_id")
            .groupBy("product_id")
            .agg(*means)
        )
        customers = average_by_customer(lookup(purchases, products, "product_id"))
    purchase_count = col("owned")
    centroid = customers.agg(
        *(F.sum(purchase_count * col(axis)) / F.sum(purchase_count) for axis in axes)
    ).first()
    centered_cols = (col(axis) - (mean or 0.0) for axis, mean in zip(axes, centroid))
    return customers.select("customer_id", array(*centered_cols).alias("taste"))


def cluster_customers(purchases: DataFrame, num_segments: int) -> DataFrame:
    """Assign each customer a zero-based ``segment`` using k-means on normalized embeddings."""
    embeddings = compute_customer_embeddings(purchases).withColumn(
        "taste", array_to_vector("taste")
    )
    if embeddings.isEmpty():
        return embeddings.select("customer_id", lit(0).alias("segment"))
    normalized = Normalizer(inputCol="taste", outputCol="features").transform(
        embeddings
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, maxIter=10, predictionCol="segment", solver="row", seed=1
    )
    return materialize(
        kmeans.fit(normalized).transform(normalized).select("customer_id", "segment")
    )


def recommend_from_segments(
    purchases: DataFrame, customer_segments: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` unpurchased products ranked highest in each customer's ``segment``.

    The candidate set is bounded: each result is at most ``top_n`` positions after the top of the
    ranking or after a purchased product, and its rank is at most ``top_n`` plus the purchase count.
    """
    segment_purchases = lookup(purchases, customer_segments, "customer_id")
    ranking = materialize(
        _rank_products_by_segment(
            segment_purchases,
            (customer_segments.agg(F.max("segment")).first()[0] or 0) + 1,
        )
    )
    ranked_purchases = materialize(
        lookup(segment_purchases, ranking.drop("score"), ["segment", "product_id"])
    )

    rank = col("place")
    join_keys = ["customer_id", "segment", "place"]
    purchase_counts = purchases.groupBy("customer_id").agg(count("*").alias("size"))
    candidates = (
        lookup(ranked_purchases, purchase_counts, "customer_id")
        .where(rank < col("size") + top_n)
        .select(join_keys)
        .union(customer_segments.select("customer_id", "segment", lit(0)))
        .withColumn("place", explode(sequence(rank + 1, rank + top_n)))
        .distinct()
        .join(ranked_purchases, join_keys, "left_anti")
    )
    top_candidates = top_per_key(
        candidates, ["customer_id"], [rank], top_n, "recommendation_rank"
    )
    return lookup(top_candidates, ranking, ["segment", "place"]).select(
        "customer_id", "recommendation_rank", "product_id", "score"
    )


def _rank_products_by_segment(purchases: DataFrame, num_segments: int) -> DataFrame:
    """Compute the rank (``place``) and ``score`` of every product ever sold, in every segment."""
    segment_counts = (
        count_if(col("segment") == segment_id) for segment_id in range(num_segments)
    )
    prior = count("*") * PRIOR_PURCHASES / max(purchases.count(), 1)
    smoothed_count = col("buyers") + col("prior")
    ranked = running_totals(
        purchases.groupBy("product_id")
        .agg(array(*segment_counts).alias("counts"), prior.alias("prior"))
        .select("product_id", "prior", posexplode("counts").alias("segment", "buyers")),
        [smoothed_count.desc(), "product_id"],
        {"place": lit(1), "purchases": col("buyers")},
        ["segment"],
    )
    score = smoothed_count / (col("purchases_total") + PRIOR_PURCHASES)
    return ranked.select("segment", "product_id", "place", score.alias("score"))
