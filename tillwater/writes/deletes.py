"""Apply deletes according to each foreign key's ON DELETE action: RESTRICT, CASCADE or SET NULL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, when

from tillwater.model.requests import DELETES
from tillwater.model.shop import children
from tillwater.model.spec import OnDelete, Table
from tillwater.operators.changes import OUTCOME, classify_deletes
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize
from tillwater.session import map_concurrently
from tillwater.sources.store import Snapshot, Store
from tillwater.writes.statements import TableReader, is_kind

REMOVED = "removed_rows"

# Per table, the ids of the rows to delete, each with the ``issued_at`` of its statement.
Deletions = Mapping[Table, DataFrame]


def apply_deletes(
    store: Store, parents: Sequence[Table], requests: DataFrame, read_table: TableReader
) -> Snapshot:
    """Apply the allowed deletes to ``parents``, validating all of them against the initial state.

    Parent tables, child tables and the list of removed rows are published atomically.
    """

    def materialize_deletes(table: Table) -> DataFrame:
        return materialize(get_allowed_deletes(table, requests, read_table))

    deletions = dict(
        zip(
            parents,
            map_concurrently(store.spark, materialize_deletes, parents),
            strict=True,
        )
    )
    tables = {
        table.name: df
        for table, df in compute_tables_after_deletes(deletions, read_table).items()
    }
    return store.publish(tables | {REMOVED: removed_rows(deletions, read_table)})


def validate_delete_requests(
    table: Table, requests: DataFrame, read_table: TableReader
) -> DataFrame:
    """Validate each delete statement for the table independently against RESTRICT constraints."""
    deletes = requests.where(is_kind(DELETES[table])).select(
        "write_id", "issued_at", table.key
    )
    referenced_keys = [
        read_table(child).select(col(foreign_key.name).alias(table.key))
        for child, foreign_key in children(table, OnDelete.RESTRICT)
    ]
    return classify_deletes(
        read_table(table), deletes.distinct(), table.key, referenced_keys
    )


def get_allowed_deletes(
    table: Table, requests: DataFrame, read_table: TableReader
) -> DataFrame:
    """Return the ids that can be deleted, each with the timestamp of its first delete statement."""
    return (
        validate_delete_requests(table, requests, read_table)
        .where(col(OUTCOME) == "allowed")
        .groupBy(table.key)
        .agg(min_by("issued_at", "write_id").alias("issued_at"))
    )


def compute_tables_after_deletes(
    deletions: Deletions, read_table: TableReader
) -> dict[Table, DataFrame]:
    """Return the new contents of each table affected by the deletions."""
    tables: dict[Table, DataFrame] = {}

    def read_current(table: Table) -> DataFrame:
        return tables[table] if table in tables else read_table(table)

    for parent, deleted in deletions.items():
        for table, column in _get_cascade_targets(parent):
            ids = deleted.select(col(parent.key).alias(column))
            tables[table] = lookup(read_current(table), ids, column, "left_anti")
        for table, foreign_key in children(parent, OnDelete.SET_NULL):
            ids = deleted.select(col(parent.key).alias(foreign_key.name), "issued_at")
            tables[table] = lookup(
                read_current(table), ids, foreign_key.name, "left"
            ).withColumns(
                {
                    foreign_key.name: when(isnull("issued_at"), col(foreign_key.name)),
                    table.change_time: coalesce("issued_at", table.change_time),
                }
            )
    return {table: df.select(table.columns) for table, df in tables.items()}


def removed_rows(deletions: Deletions, read_table: TableReader) -> DataFrame:
    """List every row removed directly or by cascade, with the deleted id that caused it."""
    return union_all(
        lookup(
            read_table(table),
            deleted.select(col(parent.key).alias(column)),
            column,
            "left_semi",
        ).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            col(column).alias("cause_id"),
        )
        for parent, deleted in deletions.items()
        for table, column in _get_cascade_targets(parent)
    )


def _get_cascade_targets(parent: Table) -> list[tuple[Table, str]]:
    """Return the parent and its CASCADE children, each with the column holding the parent id."""
    cascade_children = children(parent, OnDelete.CASCADE)
    return [
        (parent, parent.key),
        *((table, foreign_key.name) for table, foreign_key in cascade_children),
    ]
