"""Demand forecasting of units ordered per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    date_sub,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tillwater.functions.times import utc_date
from tillwater.scratch import materialize

WEEKS_OF_HISTORY = 8
SHARE_HALF_LIFE_DAYS = 56


def forecast_category_units(
    items: DataFrame, products: DataFrame, start: date, days: int
) -> DataFrame:
    """Return daily actual and forecast units per category from ``start``, fitted on earlier data.

    Individual categories are too noisy to estimate weekly seasonality. Instead, total demand is
    forecast as the median for the same weekday in recent weeks, which is robust to promotional
    spikes, and allocated by each category's share, weighted toward recent days.
    """
    day = col("day")
    demand = materialize(
        items.groupBy("product_id", utc_date("created_at").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "day")
        .agg(F.sum("units").alias("units"))
    )
    training = demand.where(day < start)

    recent_days = demand.sparkSession.range(
        1, 7 * WEEKS_OF_HISTORY + 1, numPartitions=1
    ).select(date_sub(lit(start), col("id").cast("int")).alias("day"))
    weekday_medians = (
        recent_days.where(day >= training.select(F.min("day")).scalar())
        .join(training.groupBy("day").agg(F.sum("units").alias("units")), "day", "left")
        .groupBy(weekday("day").alias("weekday"))
        .agg(median(greatest("units", lit(0))).alias("shop_units"))
    )
    age_days = date_diff(lit(start), day)
    weight = F.sum(
        greatest("units", lit(0)) * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
    )
    share = try_divide("weight", training.select(weight).scalar())
    horizon = sequence(lit(start), lit(start + timedelta(days=days - 1)))
    return (
        training.groupBy("category_id")
        .agg(weight.alias("weight"))
        .withColumn("day", explode(horizon))
        .withColumn("weekday", weekday("day"))
        .join(weekday_medians, "weekday", "left")
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            day.alias("forecast_date"),
            zeroifnull("units").alias("actual_units"),
            zeroifnull(share * col("shop_units")).alias("forecast_units"),
        )
    )
