"""Resolve conflicts between a log's statements as if its transactions ran serially.

Every constraint is a condition on a counter: the number of rows with an id, with a unique value, or
with a foreign key that restricts deleting a parent. Each statement is therefore expanded into
counter entries. An entry can require its counter to be zero or nonzero, and can apply a delta.

Most counters never change, so their entries are checked directly. The rest are replayed in order
by ``tillwater.writes.replay``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwater.model.requests import (
    DELETES,
    KINDS,
    NEW_CUSTOMER,
    NEW_PRODUCT,
    RequestKind,
)
from tillwater.model.spec import Field, OnDelete, Table
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup, mark_present
from tillwater.scratch import materialize
from tillwater.writes.replay import COUNTER_KEY, COMMIT_ORDER, replay
from tillwater.writes.statements import PROBLEM, TableReader, is_kind, valid

# These inserts are skipped on a unique key conflict (ON CONFLICT DO NOTHING). Other inserts fail.
_SKIP_ON_CONFLICT = (NEW_CUSTOMER, NEW_PRODUCT)

# Only the tables that a log can delete from are tracked as parents; suppliers are not checked.
_PARENT_TABLES = {table.name for table in DELETES}
_OWNER_KEY = ["owner_counter", "owner_value"]


@dataclass(frozen=True)
class _CounterEntry:
    """A statement's precondition and delta (``moves``) on ``counter`` for the value in ``column``.

    If ``needs_rows`` is set and differs from ``count > 0``, the statement is skipped or fails.
    """

    counter: str
    column: str
    moves: int = 0
    needs_rows: bool | None = None
    complaint: str | None = None
    skips: bool = False

    def as_struct(self) -> Column:
        reason = f"{self.column}:{self.complaint}" if self.complaint else None
        return struct(
            lit(self.counter).alias("counter"),
            col(self.column).cast("string").alias("value"),
            lit(self.moves).cast("long").alias("moves"),
            lit(self.needs_rows).cast("boolean").alias("needs_rows"),
            lit(reason).cast("string").alias("complaint"),
            lit(self.skips).alias("skips"),
        )


def resolve_conflicts(statements: DataFrame, read_table: TableReader) -> DataFrame:
    """Add ``verdict``, ``reason`` and ``undone`` (transaction rolled back) to each statement.

    The verdict is applied, skipped or failed. Transactions run in ``commit_order`` and their
    statements in ``write_id`` order. One failed statement rolls back its whole transaction.
    """
    entries = materialize(_build_counter_entries(valid(statements), read_table))
    validation_errors = statements.select(
        "write_id", COMMIT_ORDER, PROBLEM, lit(False)
    ).dropna()
    failed_checks = entries.where(
        ~col("contested") & (col("needs_rows") != (col("opening") > 0))
    )
    known_violations = failed_checks.select(
        "write_id", COMMIT_ORDER, "complaint", "skips"
    ).union(validation_errors)
    return _with_verdicts(
        statements,
        known_violations.union(replay(entries.where("contested"), known_violations)),
    )


def _with_verdicts(statements: DataFrame, violations: DataFrame) -> DataFrame:
    """Derive each statement's verdict from its violations. Skips take precedence over failures."""
    is_skip = col("skips")
    reason = col("complaint")
    verdicts = violations.groupBy("write_id", COMMIT_ORDER).agg(
        when(bool_or(is_skip), "skipped").otherwise("failed").alias("verdict"),
        coalesce(F.min(when(is_skip, reason)), F.min(reason)).alias("reason"),
    )
    resolved = lookup(statements, verdicts, ["write_id", COMMIT_ORDER], "left").fillna(
        "applied", "verdict"
    )
    return mark_present(
        resolved, verdicts.where("verdict = 'failed'"), COMMIT_ORDER, "undone"
    )


def _build_counter_entries(statements: DataFrame, read_table: TableReader) -> DataFrame:
    """Return the entries for counters that any statement checks, with initial counts (``opening``).

    A counter is ``contested`` if one statement can change the value that another statement sees.
    """
    entry_array = coalesce(
        *(
            when(is_kind(kind), array(*map(_CounterEntry.as_struct, _entries(kind))))
            for kind in KINDS
        )
    )
    direct_entries = materialize(
        statements.select("write_id", COMMIT_ORDER, inline(entry_array)).dropna(
            subset="value"
        )
    )
    checked_keys = (
        direct_entries.dropna(subset="needs_rows").select(COUNTER_KEY).distinct()
    )
    tables = [
        table
        for table in dict.fromkeys(kind.table for kind in KINDS)
        if _get_counter_columns(table)
    ]
    contributions = materialize(
        lookup(
            union_all(
                _get_counter_contributions(table, read_table(table)) for table in tables
            ),
            checked_keys,
            COUNTER_KEY,
        )
        .groupBy(*COUNTER_KEY, *_OWNER_KEY)
        .count()
    )

    # A delete also subtracts what the row and its cascading children contributed to other counters.
    deletes = direct_entries.where(col("moves") < 0).select(
        "write_id", COMMIT_ORDER, *COUNTER_KEY
    )
    decrements = lookup(
        deletes.toDF("write_id", COMMIT_ORDER, *_OWNER_KEY),
        contributions.where(col("counter") != col("owner_counter")),
        _OWNER_KEY,
    ).select("write_id", COMMIT_ORDER, *COUNTER_KEY, (-col("count")).alias("moves"))
    entries = union_all([direct_entries, decrements], fill_missing=True)
    counter_stats = (
        union_all([entries, contributions], fill_missing=True)
        .groupBy(COUNTER_KEY)
        .agg(
            count("needs_rows").alias("checks"),
            zeroifnull(F.sum("count")).alias("opening"),
            ((count("write_id") > 1) & bool_or(col("moves") != 0)).alias("contested"),
        )
    )
    return lookup(
        entries, counter_stats.where(col("checks") > 0).drop("checks"), COUNTER_KEY
    )


def _entries(kind: RequestKind) -> list[_CounterEntry]:
    table = kind.table
    if kind.verb == "UPDATE":
        return [
            _CounterEntry(
                _row_counter_name(table.name), table.key, 0, True, "unknown", skips=True
            )
        ]
    if kind.verb == "DELETE":
        return [
            _CounterEntry(
                _row_counter_name(table.name),
                table.key,
                -1,
                True,
                "unknown",
                skips=True,
            ),
            _CounterEntry(
                _restrict_counter_name(table.name), table.key, 0, False, "in_use"
            ),
        ]
    entries = []
    for field in kind.inputs:
        if field.parent in _PARENT_TABLES:
            entries.append(
                _CounterEntry(
                    _row_counter_name(field.parent), field.name, 0, True, "unknown"
                )
            )
        if _restricts_delete(field):
            entries.append(
                _CounterEntry(_restrict_counter_name(field.parent), field.name, 1)
            )
        if field.unique and not field.parent:
            skip_on_conflict = kind in _SKIP_ON_CONFLICT
            entries.append(
                _CounterEntry(
                    _value_counter_name(table, field),
                    field.name,
                    1,
                    False,
                    "exists",
                    skip_on_conflict,
                )
            )
    return entries


def _get_counter_contributions(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per existing row and counter it contributes to.

    The owner key identifies the row whose deletion removes the contribution.
    """
    cascade_parents = (
        (f.parent, f.name) for f in table.fields if f.on_delete is OnDelete.CASCADE
    )
    owner_table, owner_id_column = next(cascade_parents, (table.name, table.key))
    counters = _get_counter_columns(table)
    values = (
        col(column).cast("string") for column in (owner_id_column, *counters.values())
    )
    return (
        df.select(lit(_row_counter_name(owner_table)), *values)
        .toDF(*_OWNER_KEY, *counters)
        .unpivot(_OWNER_KEY, None, *COUNTER_KEY)
        .dropna(subset="value")
    )


def _get_counter_columns(table: Table) -> dict[str, str]:
    """Map each counter that the table's rows contribute to onto the column holding its value."""
    counters = (
        {_row_counter_name(table.name): table.key}
        if table.name in _PARENT_TABLES
        else {}
    )
    for field in table.fields[1:]:
        if _restricts_delete(field):
            counters[_restrict_counter_name(field.parent)] = field.name
        elif field.unique and not field.parent:
            counters[_value_counter_name(table, field)] = field.name
    return counters


def _restricts_delete(field: Field) -> bool:
    return field.parent in _PARENT_TABLES and field.on_delete is OnDelete.RESTRICT


def _row_counter_name(table_name: str) -> str:
    return f"rows_of_{table_name}"


def _restrict_counter_name(table_name: str) -> str:
    return f"blockers_of_{table_name}"


def _value_counter_name(table: Table, field: Field) -> str:
    return f"{table.name}_with_{field.name}"
