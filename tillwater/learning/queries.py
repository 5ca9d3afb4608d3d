"""Train and apply the models on an export or, for functions that take a location, on a lake.

The default cutoffs hold out the last weeks of an export, and predictions are returned with the
actual outcomes so that their accuracy can be measured.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwater.learning import (
    anomalies,
    deliveries,
    demand,
    loyalty,
    recommender,
    returns,
    reviews,
)
from tillwater.model.shop import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SHIPPING,
)
from tillwater.sources.export import EXPORT_TIME, Export
from tillwater.sources.lake import current_tables

MAY_START = datetime(2025, 5, 1, tzinfo=UTC)
JUNE_START = datetime(2025, 6, 1, tzinfo=UTC)
MONTH = timedelta(days=30)
FORECAST_DAYS = 14
FORECAST_START = EXPORT_TIME.date() - timedelta(days=FORECAST_DAYS)


def recommend_products(
    spark: SparkSession, location: str, cutoff: datetime = JUNE_START, top_n: int = 10
) -> DataFrame:
    """Recommend the top products that each customer had not purchased before the cutoff."""
    orders, items = current_tables(spark, location, ORDERS, ORDER_ITEMS)
    return recommender.recommend(
        recommender.purchases_before(orders, items, cutoff), top_n
    )


def forecast_category_demand(
    spark: SparkSession,
    location: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual units per category and day."""
    items, products = current_tables(spark, location, ORDER_ITEMS, PRODUCTS)
    return demand.forecast_category_units(items, products, start, days)


def predict_repeat_purchase(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = JUNE_START,
    horizon: timedelta = MONTH,
) -> DataFrame:
    """Predict each customer's reorder probability within the horizon; low values signal churn."""
    return loyalty.repeat_purchase_probability(
        Export(spark, folder).scan(ORDERS), cutoff, horizon
    )


def cluster_customers(
    spark: SparkSession,
    location: str,
    as_of: date = EXPORT_TIME.date(),
    segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return loyalty.customer_segments(
        *current_tables(spark, location, ORDERS), as_of, segments
    )


def predict_order_returns(
    spark: SparkSession, location: str, cutoff: datetime = MAY_START
) -> DataFrame:
    """Predict the probability that each recent order is returned."""
    orders, items, products = current_tables(
        spark, location, ORDERS, ORDER_ITEMS, PRODUCTS
    )
    return returns.return_risk(orders, items, products, cutoff)


def predict_late_delivery(
    spark: SparkSession, location: str, cutoff: datetime = MAY_START
) -> DataFrame:
    """Predict the probability that each recent shipment misses its estimated delivery."""
    return deliveries.late_delivery_risk(
        *current_tables(spark, location, SHIPPING), cutoff
    )


def predict_review_rating(
    spark: SparkSession, location: str, cutoff: datetime = MAY_START
) -> DataFrame:
    """Predict each recent review's rating from its text, alongside the actual rating."""
    return reviews.predict_ratings_from_text(
        *current_tables(spark, location, REVIEWS), cutoff
    )


def review_complaint_topics(
    spark: SparkSession, location: str, topics: int = 20
) -> DataFrame:
    """Find recurring topics in low-rated reviews, by product and category."""
    return reviews.complaint_topics(
        *current_tables(spark, location, REVIEWS, PRODUCTS), topics
    )


def flag_unusual_orders(
    spark: SparkSession, folder: str, flagged_share: float = 0.01
) -> DataFrame:
    """Score every order for anomalies in its amount, address, timing and payments."""
    orders, payments, items = map(
        Export(spark, folder).stored, (ORDERS, PAYMENTS, ORDER_ITEMS)
    )
    return anomalies.score_orders(orders, payments, items, flagged_share)
