"""Silver layer: the latest row per key, rebuilt from all of Bronze or merged from new batches.

No cleansing is applied, and only orders known to be deleted at the source are excluded. Rows keep
their ``landed_at`` so that a merge breaks ties exactly as a rebuild does.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, isnull, lit, struct

from tillwater.errors import TableProcessingError
from tillwater.model.shop import ORDER_ITEMS, ORDERS, SILVER_TABLES
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.joins import lookup
from tillwater.operators.versions import current_rows
from tillwater.session import map_concurrently
from tillwater.sources.lake import Lake
from tillwater.sources.sliced import open_slices
from tillwater.sources.store import Draft, Snapshot

log = logging.getLogger(__name__)

SIGN = "sign"

# The tombstone table of order ids deleted at the source, and the tables the deletes cascade to.
DELETED_ORDERS = "deleted_orders"
ORDER_CASCADE_TABLES = (ORDERS.name, ORDER_ITEMS.name)


def exclude_deleted_orders(
    df: DataFrame, table_name: str, silver: Snapshot
) -> DataFrame:
    if table_name not in ORDER_CASCADE_TABLES or DELETED_ORDERS not in silver:
        return df
    return lookup(df, silver.read(DELETED_ORDERS), ORDERS.key, "left_anti").select(
        df.columns
    )


def rebuild_silver(lake: Lake, tables: Sequence[Table] = SILVER_TABLES) -> None:
    """Rebuild Silver tables. Failures raise ``TableProcessingError`` after the rest publish."""
    snapshot = lake.silver.snapshot()

    def try_rebuild(table: Table) -> Exception | None:
        try:
            latest = current_rows(lake.history(table), table)
            lake.silver.publish(
                {table.name: exclude_deleted_orders(latest, table.name, snapshot)}
            )
        except Exception as error:
            return error
        log.info("Silver %s is published", table.name)
        return None

    results = zip(
        tables, map_concurrently(lake.spark, try_rebuild, tables), strict=True
    )
    if errors := {table.name: error for table, error in results if error is not None}:
        raise TableProcessingError(errors)


def merge_into_silver(
    draft: Draft, table: Table, updates: DataFrame, set_on_insert: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``updates`` into the Silver table without rereading Bronze.

    An incoming row replaces the entire existing row, and only if it is newer, so batches can be
    replayed or arrive out of order. Columns in ``set_on_insert`` keep their initial values.
    Returns the existing rows that the updates were compared with.
    """
    target = open_slices(draft, table.name, table.key, updates)
    merged = current_rows(target.rows.unionByName(updates), table)
    if set_on_insert:
        initial_df = target.rows.select(
            table.key, struct(*set_on_insert).alias("_first")
        )
        initial_values = coalesce("_first", struct(*set_on_insert))
        preserved = {name: initial_values[name] for name in set_on_insert}
        merged = (
            merged.join(initial_df, table.key, "left")
            .withColumns(preserved)
            .drop("_first")
        )
    target.replace(exclude_deleted_orders(merged, table.name, draft))
    return target.rows


def compute_merge_changes(
    existing: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Return a merge's changelog: new rows with ``sign`` 1 and the rows they replace with -1."""

    def to_signed_struct(df: DataFrame, sign: int, alias: str) -> DataFrame:
        row = struct(*updates.columns, lit(sign).cast("long").alias(SIGN))
        return df.select(table.key, row.alias(alias))

    def version_key(alias: str) -> Column:
        return struct(f"{alias}.{table.change_time}", f"{alias}.{LANDED_AT}")

    return (
        to_signed_struct(current_rows(updates, table), 1, "new")
        .join(to_signed_struct(existing, -1, "old"), table.key, "left")
        .where(isnull("old") | (version_key("new") > version_key("old")))
        .select(inline(array("new", "old")))
        .dropna(subset=SIGN)
    )
