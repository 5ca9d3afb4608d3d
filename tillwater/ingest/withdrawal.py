"""Rollback of a bad Bronze load, so that its rows can be re-extracted."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, unix_micros

from tillwater.functions.times import from_micros, to_micros
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.frames import union_all
from tillwater.session import map_concurrently
from tillwater.sources.bronze import put_batch
from tillwater.sources.lake import Lake
from tillwater.sources.store import Draft


@dataclass(frozen=True)
class QuarantineStats:
    """Metrics for the rows removed from a table, collected during the quarantine write."""

    batches: Sequence[str] = ()
    oldest_change_micros: int | None = None
    least_id: int | None = None
    greatest_id: int | None = None


def quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table in the Bronze store. Silver builds never read it."""
    return f"{table.name}_withdrawn"


def quarantine_rows(
    lake: Lake,
    tables: Sequence[Table],
    start: datetime,
    end: datetime,
    run_time: datetime,
) -> dict[Table, QuarantineStats]:
    """Quarantine the rows landed in ``[start, end)`` and rewind the cursors to re-extract them.

    Cursors are committed before Bronze. If the job fails in between, rows are extracted twice,
    which is harmless, and a rerun still finds the bad rows. Only affected batches are rewritten.
    """
    in_bad_load = (col(LANDED_AT) >= start) & (col(LANDED_AT) < end)

    def write_quarantine(draft: Draft, table: Table) -> QuarantineStats:
        candidates = [
            lake.bronze.read(table, name)
            .where(in_bad_load)
            .withColumn("_batch", lit(name))
            for name, batch in lake.bronze.batches(table).items()
            if batch.latest_landing and batch.latest_landing >= start
        ]
        if not candidates:
            return QuarantineStats()
        observation = Observation()
        rows = union_all(candidates).observe(
            observation,
            collect_set("_batch").alias("batches"),
            unix_micros(F.min(table.change_time)).alias("oldest_change_micros"),
            F.min(table.key).alias("least_id"),
            F.max(table.key).alias("greatest_id"),
        )
        quarantine_table = quarantine_table_name(table)
        part = f"{len(draft.parts(quarantine_table)):06d}"
        draft.put_part_unless_empty(quarantine_table, part, rows.drop("_batch"))
        stats = QuarantineStats(**observation.get)
        if stats.batches:
            lineage = draft.notes(quarantine_table).get("taken_from", {})
            draft.annotate(
                quarantine_table, taken_from=lineage | {part: sorted(stats.batches)}
            )
        return stats

    def remove_bad_rows(draft: Draft, table: Table, batch_names: Sequence[str]) -> None:
        for name in batch_names:
            rows = draft.read(table.name, [name])
            put_batch(draft, table, name, rows.where(~in_bad_load.eqNullSafe(True)))

    with lake.bronze.store.draft() as draft:
        results = map_concurrently(
            lake.spark, lambda table: write_quarantine(draft, table), tables
        )
        table_stats = dict(zip(tables, results, strict=True))
        _rewind_cursors(lake, table_stats, run_time)
        map_concurrently(
            lake.spark,
            lambda t: remove_bad_rows(draft, t, table_stats[t].batches),
            tables,
        )
    return table_stats


def _rewind_cursors(
    lake: Lake, table_stats: dict[Table, QuarantineStats], run_time: datetime
) -> None:
    cursors = lake.cursors.get(table.name for table in table_stats)
    rewound = {}
    for table, stats in table_stats.items():
        cursor = cursors[table.name]
        oldest_micros = stats.oldest_change_micros
        if oldest_micros is not None and oldest_micros < to_micros(cursor.position):
            rewound[table.name] = replace(cursor, position=from_micros(oldest_micros))
    lake.cursors.put(rewound, run_time)
