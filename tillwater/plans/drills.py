"""Simulate completed and interrupted publishes on a temporary lake to show what SQL readers see."""

import uuid
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwater.model.shop import SILVER_TABLES
from tillwater.model.spec import LANDED_AT
from tillwater.operators.frames import union_all
from tillwater.operators.versions import current_rows
from tillwater.plans.gold import (
    GOLD_INPUTS,
    PRODUCT_PERFORMANCE,
    product_sales,
    rebuild_gold,
)
from tillwater.plans.silver import rebuild_silver
from tillwater.scratch import materialize
from tillwater.session import map_concurrently
from tillwater.sources.export import Export
from tillwater.sources.lake import Lake

FIRST_RUN = datetime(2025, 6, 1, tzinfo=UTC)

# Table name -> (change timestamp column, amount column).
_METRIC_COLUMNS = {
    "customers": ("updated_at", "NULL"),
    "products": ("updated_at", "price"),
    "orders": ("updated_at", "total_amount"),
    "order_items": ("updated_at", "total_price"),
    PRODUCT_PERFORMANCE: ("NULL", "total_revenue"),
}


def publish_stable_tables(
    spark: SparkSession, export_dir: str, cutoff: datetime = FIRST_RUN
) -> DataFrame:
    """Run the Silver and Gold publish three times, querying the tables by name after each run.

    The first run processes rows that landed before ``cutoff``. The second processes all rows but
    is interrupted between writing and publishing. The third runs to completion.
    """
    export = Export(spark, export_dir)
    database = f"drill_{uuid.uuid4().hex}"
    lake = Lake.temporary(spark).adopt_history(export, SILVER_TABLES).expose(database)
    try:
        initial_dfs = {
            t: lake.history(t).where(col(LANDED_AT) < cutoff) for t in SILVER_TABLES
        }
        lake.silver.publish(
            {t.name: current_rows(df, t) for t, df in initial_dfs.items()}
        )
        rebuild_gold(lake)
        run_metrics = [_read_by_name(spark, database, 1)]
        _simulate_interrupted_publish(lake)
        run_metrics.append(_read_by_name(spark, database, 2))
        rebuild_silver(lake)
        rebuild_gold(lake)
        return union_all([*run_metrics, _read_by_name(spark, database, 3)])
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _simulate_interrupted_publish(lake: Lake) -> None:
    with suppress(
        InterruptedError
    ), lake.silver.draft() as silver, lake.gold.draft() as gold:
        map_concurrently(
            lake.spark,
            lambda table: silver.replace(
                table.name, current_rows(lake.history(table), table)
            ),
            SILVER_TABLES,
        )
        inputs = (silver.read(table.name) for table in GOLD_INPUTS)
        gold.replace(PRODUCT_PERFORMANCE, product_sales(*inputs))
        raise InterruptedError


def _read_by_name(spark: SparkSession, database: str, run_number: int) -> DataFrame:
    metrics_query = " UNION ALL ".join(
        f"SELECT {run_number} AS run_number, '{name}' AS table_name, count(*) AS row_count,"
        f" CAST(max({ts_col}) AS timestamp) AS newest_change,"
        f" CAST(sum({amount_col}) AS decimal(30, 2)) AS amount FROM {database}.{name}"
        for name, (ts_col, amount_col) in _METRIC_COLUMNS.items()
    )
    return materialize(spark.sql(metrics_query))
