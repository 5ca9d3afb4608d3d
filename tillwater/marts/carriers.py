"""Carrier delivery performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from tillwater.functions.text import normalize_name
from tillwater.functions.times import HOUR, elapsed, utc_month


def performance_by_month(shipping: DataFrame) -> DataFrame:
    """Aggregate volume, failures, transit time and on-time rate by carrier and ship month.

    Time metrics use only the ``timed`` shipments: those delivered at or after their ship time.
    """
    has_valid_times = col("delivered_at") >= col("shipped_at")
    transit_hours = elapsed("shipped_at", "delivered_at", HOUR)
    is_on_time = col("delivered_at") <= col("estimated_delivery")
    return (
        shipping.dropna(subset="shipped_at")
        .groupBy(
            normalize_name("carrier").alias("carrier"),
            utc_month("shipped_at").alias("ship_month"),
        )
        .agg(
            count("*").alias("shipments"),
            count_if(col("shipping_status") == "FAILED").alias("failed"),
            count_if(has_valid_times).alias("timed"),
            avg(when(has_valid_times, transit_hours)).alias("avg_transit_hours"),
            avg(when(has_valid_times, is_on_time.cast("int"))).alias("on_time_rate"),
        )
    )
