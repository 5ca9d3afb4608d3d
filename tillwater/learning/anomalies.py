"""Unsupervised anomaly scoring of orders for manual fraud review.

Each order has several signals, where higher values are more anomalous. A signal's surprisal is the
negative log of the fraction of orders that are at least as extreme, as in Li et al., "ECOD:
Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions" (2022). This puts
all signals on a common scale with no weights to tune.
"""

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillwater.functions.text import first_matching_condition, normalize_name
from tillwater.functions.times import HOUR, time_bucket
from tillwater.learning.classifier import log_size
from tillwater.operators.joins import lookup
from tillwater.quality.reconcile import order_totals
from tillwater.scratch import materialize

SIGNAL_GROUPS = {
    "amount": ("total", "total_against_habit", "total_against_items"),
    "address": ("customers_at_address", "address_against_habit"),
    "timing": ("burst_against_habit",),
    "payment": ("failed_payments", "payment_methods", "overpayment"),
}

# Signals are binned in steps of about 13%, which limits each histogram to a few hundred bins.
BINS_PER_LOG_UNIT = 8


def score_orders(
    orders: DataFrame, payments: DataFrame, items: DataFrame, flagged_share: float
) -> DataFrame:
    """Return every order with a score per signal group, the total score and the top-scoring group.

    ``flagged`` marks approximately the top ``flagged_share`` of orders by score.
    """
    signal_names = [name for group in SIGNAL_GROUPS.values() for name in group]
    bins = (
        floor(log_size(name) * BINS_PER_LOG_UNIT).cast("int").alias(name)
        for name in signal_names
    )
    binned = materialize(
        _compute_signals(orders, payments, items).select(
            "order_id", "customer_id", *bins
        )
    )
    histograms = _collect_histograms(binned, signal_names)

    # Signals within a group tend to be correlated, so use only the maximum.
    scores = {
        f"{group}_score": array_max(
            array(*(_surprisal(n, histograms[n]) for n in signals))
        )
        for group, signals in SIGNAL_GROUPS.items()
    }
    scored = (
        binned.withColumns(scores)
        .drop(*signal_names)
        .withColumn("score", sum(map(col, scores)))
    )
    is_top_group = {
        group: col(f"{group}_score") == greatest(*scores) for group in SIGNAL_GROUPS
    }
    threshold = scored.select(percentile_approx("score", 1 - flagged_share)).scalar()
    return scored.withColumns(
        {
            "main_reason": first_matching_condition(is_top_group),
            "flagged": col("score") > threshold,
        }
    )


def _compute_signals(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    payment_stats = payments.groupBy("order_id").agg(
        count_if(col("payment_status") == "FAILED").alias("failed_payments"),
        count_distinct("payment_method").alias("payment_methods"),
        F.sum(when(col("payment_status") == "COMPLETED", col("amount"))).alias("paid"),
    )
    return (
        _compare_to_customer_baseline(orders)
        .join(payment_stats, "order_id", "left")
        .join(order_totals(items), "order_id", "left")
        .withColumn("total_against_items", F.abs(col("total") - F.abs("items_total")))
        .withColumn("overpayment", col("paid") - col("total"))
    )


def _compare_to_customer_baseline(orders: DataFrame) -> DataFrame:
    """Compare each order with its customer's baseline, so high volume alone is not anomalous."""
    order_features = orders.select(
        "order_id",
        "customer_id",
        F.abs("total_amount").cast("double").alias("total"),
        xxhash64(normalize_name("shipping_address")).alias("address"),
        time_bucket("created_at", HOUR).alias("hour"),
    )
    by_address = order_features.groupBy("customer_id", "address").agg(
        F.count("*").alias("to_address"), F.sum("total").alias("spent_there")
    )
    by_hour = order_features.groupBy("customer_id", "hour").agg(
        F.count("*").alias("in_hour")
    )
    baselines = by_address.groupBy("customer_id").agg(
        (F.sum("spent_there") / F.sum("to_address")).alias("usual_total"),
        F.max("to_address").alias("to_main_address"),
        (F.max("to_address") / F.sum("to_address")).alias("main_address_share"),
    )
    order_velocity = by_hour.groupBy("customer_id").agg(
        avg("in_hour").alias("usual_burst")
    )
    customer_counts = by_address.groupBy("address").agg(
        F.count("*").alias("customers_at_address")
    )

    address_rarity = col("to_main_address") / col("to_address") - 1
    return (
        order_features.transform(lookup, by_address, ["customer_id", "address"])
        .transform(lookup, by_hour, ["customer_id", "hour"])
        .transform(lookup, baselines.join(order_velocity, "customer_id"), "customer_id")
        .transform(lookup, customer_counts, "address")
        .withColumn(
            "total_against_habit", (col("total") + 1) / (col("usual_total") + 1)
        )
        .withColumn("address_against_habit", address_rarity * col("main_address_share"))
        .withColumn("burst_against_habit", (col("in_hour") - 1) / col("usual_burst"))
    )


def _collect_histograms(
    binned: DataFrame, signal_names: list[str]
) -> dict[str, Counter]:
    bin_counts = (
        binned.unpivot([], signal_names, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    histograms = defaultdict(Counter)
    for signal, bin_index, count in bin_counts.collect():
        histograms[signal][bin_index] = count
    return histograms


def _surprisal(signal: str, histogram: Counter) -> Column:
    counts = [histogram[i] for i in range(max(histogram, default=-1) + 1)]
    surprisal_by_bin = [
        math.log(histogram.total() / sum(counts[i:])) for i in range(len(counts))
    ]
    return get(lit(surprisal_by_bin).cast("array<double>"), signal)
