"""Recovery of Bronze and its cursors after an outage, a restore or a backdated write."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwater.ingest.extract import Extraction, store_cursors
from tillwater.model.spec import Table
from tillwater.scratch import materialized
from tillwater.sources.bronze import Batch, Bronze
from tillwater.sources.lake import Lake

log = logging.getLogger(__name__)


def replay_fallback(
    lake: Lake, fallback: Bronze, tables: Sequence[Table], run_time: datetime
) -> list[Extraction]:
    """Replay fallback batches into Bronze and advance their cursors, without reading the source.

    A batch is replayed only if it is still the cursor's next batch. This makes replays idempotent
    and skips batches that a later extraction has superseded.
    """
    cursors = lake.cursors.get(table.name for table in tables)
    replayed = []
    for table in tables:
        cursor = cursors[table.name]
        if cursor.next_batch in fallback.batches(table):
            rows = fallback.read(table, cursor.next_batch)
            batch = lake.bronze.append(table, cursor.next_batch, rows, run_time)
            replayed.append(Extraction(table.name, cursor, batch))
            log.info("%s: replayed %d rows", table.name, batch.row_count)
    store_cursors(lake, replayed, run_time)
    return replayed


def late_rows(
    source: DataFrame, history: DataFrame, table: Table, cursor: datetime
) -> DataFrame:
    """Return the source row versions that are older than the cursor and were never landed.

    Incremental extraction will never pick these rows up.
    """
    join_keys = [table.key, table.change_time]
    before_cursor = col(table.change_time) < cursor
    landed_versions = history.where(before_cursor).select(join_keys).distinct()
    return (
        source.where(before_cursor)
        .join(landed_versions, join_keys, "left_anti")
        .select(table.columns)
    )


def recover_late_rows(
    lake: Lake, table: Table, source: DataFrame, run_time: datetime
) -> Batch | None:
    """Land any late-arriving rows from ``source`` as one batch, leaving the cursor unchanged."""
    cursor = lake.cursors.position(table)
    with materialized(
        late_rows(source, lake.bronze.read(table), table, cursor)
    ) as late_arrivals:
        if late_arrivals.isEmpty():
            return None
        batch_name = f"late-{len(lake.bronze.batches(table)):06d}"
        batch = lake.bronze.append(table, batch_name, late_arrivals, run_time)
    log.info("%s: recovered %d late rows", table.name, batch.row_count)
    return batch


def repair_cursors(lake: Lake, tables: Sequence[Table], run_time: datetime) -> None:
    """Set each cursor to the latest change time in Bronze, even if that rewinds it."""
    cursors = lake.cursors.get(table.name for table in tables)
    repaired = {}
    for table in tables:
        batches = lake.bronze.batches(table).values()
        if change_times := [
            batch.latest_change for batch in batches if batch.latest_change
        ]:
            repaired[table.name] = replace(
                cursors[table.name], position=max(change_times)
            )
    lake.cursors.put(repaired, run_time)
