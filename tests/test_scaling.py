"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import at, rows, measure_job
from tillwater.model.shop import ORDERS
from tillwater.operators import baskets
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import number_rows
from tillwater.operators.timeline import as_of_join, merge_sessions, validity_periods
from tillwater.plans.gold import GOLD_INPUTS
from tillwater.plans.queries import product_performance, product_sales, top_products
from tillwater.quality.queries import (
    CHECKED_TABLES,
    check_foreign_keys,
    check_unique_keys,
)
from tillwater.sources.export import Export

NUM_ROWS = 90_000


@pytest.fixture
def plan(capsys):
    """Return a function that executes a query and returns its final physical plan."""

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def skewed(spark, configure, many_partitions):
    """Return a DataFrame in which key 0 holds a third of the rows.

    Disable auto-broadcast joins and lower the AQE thresholds so Spark treats the data as large.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    id_col = col("id")
    return spark.range(NUM_ROWS, numPartitions=8).withColumns(
        {
            "key": when(id_col % 3 == 0, 0).otherwise(id_col),
            "time": timestamp_seconds(id_col * 10),
            "noise": xxhash64(id_col),
        }
    )


def max_task_row_fraction(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    max_row_hash = F.max(xxhash64(*df.columns))
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), max_row_hash).collect()
    )
    row_counts = [row_count for _, row_count, _ in partition_stats]
    return max(row_counts) / sum(row_counts)


def test_gold_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, exports, plan
):
    plan_text = plan(product_sales(spark, exports[0]))
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan_text))
    assert "order_status" in read_schemas
    assert not re.search("shipping_address|description|unit_price", read_schemas)
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_versions_are_partially_deduplicated_before_shuffle(spark, exports, plan):
    plan_text = plan(Export(spark, exports[0]).current(ORDERS))
    assert "WindowGroupLimit" in plan_text and "row_number(), 1, Partial" in plan_text


def test_watermark_filter_is_pushed_down(spark, exports, plan):
    plan_text = plan(Export(spark, exports[0]).changes(ORDERS, at(0)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(updated_at", plan_text)


def test_top_products_avoids_global_sort(spark, exports, plan):
    plan_text = plan(top_products(spark, exports[0]))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, plan):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in plan(
        joined_df.groupBy("key").agg(F.max("noise"), F.max("count"))
    )
    assert max_task_row_fraction(joined_df) < 0.2


def test_number_rows_distributes_hot_key_across_tasks(skewed):
    numbered_df = number_rows(skewed, ["id"], "number", ["key"]).where("key = 0")
    assert numbered_df.where(col("number") != col("id") / 3 + 1).isEmpty()
    assert max_task_row_fraction(numbered_df) < 0.8


def test_validity_periods_distributes_hot_key_across_tasks(skewed):
    assert (
        max_task_row_fraction(validity_periods(skewed, "key", "time", ["noise"])) < 0.2
    )


def test_as_of_join_splits_hot_key_within_one_time_bucket(skewed):
    events_df = skewed.select("key", "noise", lit(at(0)).alias("happened"))
    joined_df = as_of_join(
        events_df, skewed.select("key", "time"), "key", "happened", "time"
    )
    assert max_task_row_fraction(joined_df) < 0.2


def test_as_of_join_is_not_quadratic_within_one_key_and_hour(spark):
    """A pairwise join of these events and states would require 160 billion comparisons."""
    base_df = spark.range(400_000).withColumn("key", lit(0))
    id_col = col("id")
    states_df = base_df.select(
        "key", timestamp_micros(2 * id_col).alias("time"), id_col.alias("n")
    )
    events_df = base_df.withColumn("happened", timestamp_micros(2 * id_col + 1))
    joined_df = as_of_join(events_df, states_df, "key", "happened", "time")
    assert joined_df.where("id = n").count() == 400_000


def test_salted_join_distributes_large_basket_across_tasks(spark):
    basket_df = spark.range(20_000).selectExpr(
        "0 AS basket", "id AS item", "20000 AS size"
    )
    other_items_df = basket_df.where("item < 20").withColumnRenamed("item", "other")
    pairs_df = baskets._salted_join(basket_df, "item", other_items_df, ["basket"])
    assert pairs_df.count() == 400_000 and max_task_row_fraction(pairs_df) < 0.3


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (product_performance, GOLD_INPUTS),
        (check_foreign_keys, CHECKED_TABLES),
        (check_unique_keys, CHECKED_TABLES),
    ],
)
def test_each_table_is_scanned_once(spark, exports, query, tables):
    export = Export(spark, exports[0])
    row_counts = [
        (export.history if t is ORDERS else export.known)(t).count() for t in tables
    ]
    assert measure_job(
        spark, lambda: query(spark, exports[0]).collect()
    ).read < 1.1 * sum(row_counts)


def test_merge_sessions_handles_single_long_session_for_hot_key(skewed):
    intervals_df = skewed.selectExpr(
        "key", "time AS first_at", "time AS last_at", "1 AS events"
    )
    sessions_df = merge_sessions(intervals_df, "key", timedelta(minutes=30))
    assert rows(sessions_df.where("key = 0"), "events") == [(NUM_ROWS // 3,)]
