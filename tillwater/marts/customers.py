"""Customer value, retention and identity resolution reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    months_between,
    unix_micros,
    zeroifnull,
)

from tillwater.functions.money import to_money
from tillwater.functions.text import normalize_email, normalize_phone
from tillwater.functions.times import utc_month
from tillwater.operators.graphs import connected_components
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import rank_values, value_at_rank
from tillwater.plans.gold import is_delivered
from tillwater.scratch import materialize

SCORE_LEVELS = 5


def purchase_totals(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders into each customer's last order time, order count and spend."""
    return (
        orders.where(is_delivered())
        .groupBy("customer_id")
        .agg(
            F.max("created_at").alias("last_order_at"),
            count("*").alias("order_count"),
            F.sum("total_amount").alias("lifetime_spend"),
        )
    )


def rfm_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return purchase totals with recency, frequency and spend scores for non-deleted customers.

    Scores are quintiles (1 to 5) based on the share of customers with a strictly smaller value, so
    ties get the same score. This needs only four exact boundaries per metric, not a rank for every
    customer.
    """
    non_deleted = customers.where(isnull("deleted_at"))
    totals = materialize(
        purchase_totals(orders).join(non_deleted, "customer_id", "left_semi")
    )
    metrics = {
        "recency_score": to_money(unix_micros("last_order_at"), 22),
        "frequency_score": to_money("order_count", 22),
        "spend_score": to_money("lifetime_spend", 22),
    }
    metric_values = totals.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quintile_ranks = (
        col("group_size") * level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)
    )
    boundaries = dict(
        rank_values(metric_values, "value", ["score"])
        .groupBy("score")
        .agg(array(*(value_at_rank("value", rank) for rank in quintile_ranks)))
        .collect()
    )

    def score_metric(name: str) -> Column:
        exceeds_boundary = (
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, [])
        )
        return sum(exceeds_boundary, lit(1))

    return totals.withColumns({name: score_metric(name) for name in metrics})


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month")
    return (
        orders.where(col("order_status") != "CANCELLED")
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            to_money(F.sum("revenue"), 22).alias("revenue"),
        )
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that share an email or phone number, directly or transitively.

    Each account is linked only to the lowest customer id with the same contact, so a widely shared
    phone number produces one edge per account rather than one per pair.
    """
    contact_keys = ["kind", "contact"]
    contacts = (
        customers.withColumns(
            {"email": normalize_email("email"), "phone": normalize_phone("phone")}
        )
        .unpivot("customer_id", ["email", "phone"], *contact_keys)
        .dropna(subset="contact")
    )
    shared_contacts = (
        contacts.groupBy(contact_keys)
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
    )
    edges = lookup(contacts, shared_contacts, contact_keys).select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").count()
    clustered = customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("cluster_id", "customer_id").alias("cluster_id")
    )
    return lookup(clustered, non_root_counts, "cluster_id", "left").select(
        *clustered.columns, (zeroifnull("count") + 1).alias("cluster_size")
    )
