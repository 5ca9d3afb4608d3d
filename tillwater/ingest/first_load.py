"""Initial full load of tables that have no history, regardless of their cursors.

Without it, a lake that imports existing cursors would never extract the rows that predate them.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from tillwater.errors import TableNotFoundError
from tillwater.model.spec import Table
from tillwater.session import map_concurrently
from tillwater.sources.bronze import Batch
from tillwater.sources.changes import ChangeSource
from tillwater.sources.cursors import Watermark
from tillwater.sources.lake import Lake

_MIN_CHANGE_TIME = datetime.min.replace(tzinfo=UTC)


def has_history(lake: Lake, table: Table) -> bool:
    return any(batch.row_count for batch in lake.bronze.batches(table).values())


def land_initial_loads(
    lake: Lake, source: ChangeSource, tables: Sequence[Table], run_time: datetime
) -> dict[str, Batch]:
    """Land one full-load batch for each table without history, leaving the cursors unchanged.

    A table that is missing or empty in the source is registered as empty.
    """
    new_tables = [table for table in tables if not has_history(lake, table)]
    cursors = lake.cursors.get(table.name for table in new_tables) if new_tables else {}

    def load_table(table: Table) -> Batch | None:
        try:
            rows = source.changes(table, _MIN_CHANGE_TIME)
        except TableNotFoundError:
            rows = None
        if rows is None:
            lake.bronze.declare(table)
            return None
        return lake.bronze.append(
            table, _batch_name(cursors[table.name]), rows, run_time
        )

    results = zip(
        new_tables, map_concurrently(lake.spark, load_table, new_tables), strict=True
    )
    return {table.name: batch for table, batch in results if batch}


def advance_cursors_after_initial_load(
    lake: Lake, tables: Sequence[Table], run_time: datetime
) -> None:
    """Set each cursor unchanged since its table's initial load to that load's latest change time.

    Positions come from Bronze, so this also completes a run that was interrupted after landing.
    """
    cursors = lake.cursors.get(table.name for table in tables)
    updated_cursors = {}
    for table in tables:
        cursor = cursors[table.name]
        batch = lake.bronze.batches(table).get(_batch_name(cursor))
        if batch and batch.latest_change:
            updated_cursors[table.name] = Watermark(
                batch.latest_change, cursor.runs + 1
            )
    lake.cursors.put(updated_cursors, run_time)


def _batch_name(cursor: Watermark) -> str:
    return f"full-before-run-{cursor.runs + 1:06d}"
