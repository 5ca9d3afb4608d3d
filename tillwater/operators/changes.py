"""Set-based inserts, upserts, updates and deletes.

Operators take a target table and a DataFrame of changes ordered by the ``sequence`` column.
Changes are reduced to one row per key before joining to the target, so frequently changed keys do
not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillwater.functions.text import first_matching_condition
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup, mark_present

OUTCOME = "outcome"
LAST_CHANGE = "last_change"
CHANGES_APPLIED = "changes_applied"


def greatest_id(target: DataFrame, key: str) -> Column:
    """Return a scalar subquery for the maximum ID, which evaluates to 0 for an empty table."""
    return target.select(zeroifnull(F.max(key))).scalar()


def classify_inserts(
    target: DataFrame, changes: DataFrame, key: str, sequence: str
) -> DataFrame:
    """Check each insert for key conflicts and add an ``outcome`` column.

    The outcome is ``exists`` if the key is already in the target, ``repeat`` if an earlier change
    has the same key, and ``inserted`` otherwise. Null keys never conflict.
    """
    first_per_key = changes.groupBy(key).agg(F.min(sequence).alias("_first"))
    outcome = first_matching_condition(
        {"exists": col("_stored"), "repeat": col(sequence) > col("_first")}, "inserted"
    )
    joined = lookup(
        changes, mark_present(first_per_key, target, key, "_stored"), key, "left"
    )
    return joined.select(*changes.columns, outcome.alias(OUTCOME))


def insert_if_absent(
    target: DataFrame, changes: DataFrame, key: str, sequence: str
) -> DataFrame:
    """Append the first change for each new key to the target. Idempotent for non-null keys."""
    classified = classify_inserts(target, changes, key, sequence)
    return target.unionByName(
        classified.where(col(OUTCOME) == "inserted").select(target.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    sequence: str,
    columns: Sequence[str],
) -> DataFrame:
    """Update ``columns`` from each key's latest change, including nulls, and insert new keys.

    Other columns are unchanged, or null in inserted rows. Adds ``outcome`` (inserted, updated or
    kept), the ``changes_applied`` count, and the latest change as the ``last_change`` struct.
    """
    return _merge(target, changes, key, sequence, columns, "full")


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    sequence: str,
    columns: Sequence[str],
) -> DataFrame:
    """Update existing rows as ``upsert`` does, ignoring changes to keys not in the target."""
    return _merge(target, changes, key, sequence, columns, "left")


def replace_keys(
    target: DataFrame, affected_keys: DataFrame, key: str, replacements: DataFrame
) -> DataFrame:
    """Remove target rows whose key is in ``affected_keys`` and append ``replacements``."""
    return lookup(target, affected_keys.select(key), key, "left_anti").unionByName(
        replacements
    )


def set_change_time(
    merged: DataFrame, timestamp_field: str, column: str = "updated_at"
) -> DataFrame:
    """Set ``column`` to the latest change's ``timestamp_field`` on inserted and updated rows.

    The timestamp is set even if no value changed, and causes extraction to pick up these rows.
    """
    return merged.withColumn(
        column, coalesce(col(LAST_CHANGE)[timestamp_field], column)
    )


def classify_deletes(
    target: DataFrame,
    deletes: DataFrame,
    key: str,
    referencing_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Add ``outcome`` (unknown, blocked or allowed) and ``blocking_rows`` to each delete.

    A delete is blocked if the ``key`` column of any DataFrame in ``referencing_dfs`` references
    the target row.
    """
    all_keys = union_all(
        [
            target.select(key, lit(False).alias("blocks")),
            *(df.select(key, lit(True).alias("blocks")) for df in referencing_dfs),
        ]
    )
    existing_keys = (
        all_keys.groupBy(key)
        .agg(
            count_if("blocks").alias("blocking_rows"),
            bool_and("blocks").alias("_orphans"),
        )
        .where(~col("_orphans"))
    )
    blocking_count = col("blocking_rows")
    outcome = first_matching_condition(
        {"unknown": blocking_count.isNull(), "blocked": blocking_count > 0}, "allowed"
    )
    return lookup(deletes, existing_keys, key, "left").select(
        *deletes.columns,
        outcome.alias(OUTCOME),
        zeroifnull(blocking_count).alias("blocking_rows"),
    )


def _merge(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    sequence: str,
    columns: Sequence[str],
    how: str,
) -> DataFrame:
    latest_changes = changes.groupBy(key).agg(
        max_by(struct(*changes.columns), sequence).alias(LAST_CHANGE),
        count("*").alias(CHANGES_APPLIED),
    )
    change = col(LAST_CHANGE)
    has_change = change.isNotNull()
    update_exprs = {
        name: when(has_change, change[name]).otherwise(col(name)) for name in columns
    }
    outcome = first_matching_condition(
        {"inserted": isnull("_stored"), "updated": has_change}, "kept"
    )
    return (
        target.withColumn("_stored", lit(True))
        .join(latest_changes, key, how)
        .withColumns(update_exprs)
        .select(
            *target.columns,
            outcome.alias(OUTCOME),
            zeroifnull(CHANGES_APPLIED).alias(CHANGES_APPLIED),
            LAST_CHANGE,
        )
    )
