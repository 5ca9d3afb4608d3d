"""Seed data for a new shop. Loading is idempotent and never overwrites existing rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwater.model.shop import CATEGORIES, INVENTORY, SUPPLIERS
from tillwater.model.spec import Table
from tillwater.operators.changes import greatest_id
from tillwater.operators.conform import prepare_inserts
from tillwater.operators.frames import literal_frame
from tillwater.operators.ranking import number_rows
from tillwater.sources.store import Snapshot, Store

# Seed category ids mapped to their parent ids, and the seed supplier ids.
SEED_CATEGORY_PARENTS = {
    1: None,
    2: None,
    3: None,
    4: None,
    5: None,
    6: 1,
    7: 1,
    8: 2,
    9: 2,
}
SEED_SUPPLIER_IDS = (1, 2, 3)


def build_seed_rows(spark: SparkSession, now: datetime) -> dict[Table, DataFrame]:
    categories = literal_frame(
        spark,
        (
            (key, f"Starter category {key}", parent)
            for key, parent in SEED_CATEGORY_PARENTS.items()
        ),
        "category_id bigint, name string, parent_id bigint",
    )
    suppliers = literal_frame(
        spark,
        ((key, f"Starter supplier {key}") for key in SEED_SUPPLIER_IDS),
        "supplier_id bigint, company_name string",
    )
    return {
        table: prepare_inserts(df, table, lit(now))
        for table, df in ((CATEGORIES, categories), (SUPPLIERS, suppliers))
    }


def load_seed_rows(store: Store, now: datetime) -> Snapshot:
    """Insert the seed categories and suppliers whose ids are not already in the store."""
    snapshot = store.snapshot()
    tables = {}
    for table, seed_rows in build_seed_rows(store.spark, now).items():
        existing = snapshot.read_or_empty(table.name, table.schema)
        tables[table.name] = existing.unionByName(
            seed_rows.join(existing, table.key, "left_anti")
        )
    return store.publish(tables)


def opening_stock(
    products: DataFrame, inventory: DataFrame, now: datetime
) -> DataFrame:
    """Build an inventory row with default values for each product that has none."""
    missing_products = (
        products.select("product_id")
        .distinct()
        .join(inventory, "product_id", "left_anti")
    )
    numbered = number_rows(missing_products, ["product_id"], "place")
    new_rows = numbered.withColumn(
        INVENTORY.key, greatest_id(inventory, INVENTORY.key) + col("place")
    )
    return prepare_inserts(new_rows, INVENTORY, lit(now))
