"""Bronze layer: the raw history of every ingested batch."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from tillwater.functions.times import MICROSECOND, from_micros
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.conform import conform_to_schema
from tillwater.sources.store import Draft, Store


@dataclass(frozen=True)
class Batch:
    """Metrics for an ingested batch, collected at write time."""

    name: str
    row_count: int
    latest_change: datetime | None
    latest_landing: datetime | None


class Bronze:
    """Tables of named batches. Reusing a name overwrites that batch, so retries are idempotent."""

    def __init__(self, store: Store):
        self.store = store

    def read(self, table: Table, batch_name: str | None = None) -> DataFrame:
        """Read one or all batches, including duplicates. Empty if nothing has been ingested."""
        parts = None if batch_name is None else [batch_name]
        return self.store.snapshot().read_or_empty(
            table.name, table.landed_schema, parts
        )

    def batches(self, table: Table) -> dict[str, Batch]:
        """Return the ingested batches by name, reading only metadata."""
        batch_metadata = self.store.snapshot().notes(table.name).get("batches", {})
        return {
            name: _batch(name, *metrics)
            for name, metrics in sorted(batch_metadata.items())
        }

    def landing_time(
        self, table: Table, batch_name: str, run_time: datetime
    ) -> datetime:
        """Return ``run_time``, advanced past the ingestion times of other batches if necessary.

        Ingestion time is the tie-breaker between record versions, so it must be unique per batch.
        """
        others = [
            batch for batch in self.batches(table).values() if batch.name != batch_name
        ]
        ingestion_times = [
            batch.latest_landing for batch in others if batch.latest_landing
        ]
        return max([run_time, *(time + MICROSECOND for time in ingestion_times)])

    def append(
        self, table: Table, batch_name: str, df: DataFrame, run_time: datetime
    ) -> Batch:
        """Ingest source rows as the table's latest batch."""
        landed_at = lit(self.landing_time(table, batch_name, run_time))
        return self.append_stamped(
            table, batch_name, df.withColumn(LANDED_AT, landed_at)
        )

    def append_stamped(self, table: Table, batch_name: str, df: DataFrame) -> Batch:
        """Ingest rows that already have a ``landed_at`` column."""
        with self.store.draft() as draft:
            return put_batch(draft, table, batch_name, df)

    def adopt(self, table: Table, location: str, batch_name: str = "adopted") -> Batch:
        """Register Parquet files already in the Bronze schema as a batch, without copying them."""
        with self.store.draft() as draft:
            draft.link_part(table.name, batch_name, location, table.landed_schema)
            metrics = (
                draft.read(table.name, [batch_name]).agg(*_batch_metrics(table)).first()
            )
            return _record_batch(draft, table, batch_name, list(metrics))

    def declare(self, table: Table) -> None:
        """Register the table if missing, to mark it as empty rather than not yet extracted."""
        with self.store.draft() as draft:
            if table.name not in draft:
                draft.declare(table.name, table.landed_schema)


def put_batch(draft: Draft, table: Table, batch_name: str, df: DataFrame) -> Batch:
    """Stage a batch in a Bronze draft, to commit atomically with the draft's other changes."""
    # Sorted files have tight min/max statistics, so change-time filters can skip most of them.
    sorted_df = conform_to_schema(df, table, landed=True).sortWithinPartitions(
        table.change_time
    )
    observation = Observation()
    draft.put_part(
        table.name, batch_name, sorted_df.observe(observation, *_batch_metrics(table))
    )
    return _record_batch(draft, table, batch_name, list(observation.get.values()))


def _batch_metrics(table: Table) -> list[Column]:
    return [
        count("*").alias("row_count"),
        unix_micros(F.max(table.change_time)).alias("latest_change"),
        unix_micros(F.max(LANDED_AT)).alias("latest_landing"),
    ]


def _record_batch(draft: Draft, table: Table, batch_name: str, metrics: list) -> Batch:
    batch_metadata = draft.notes(table.name).get("batches", {})
    draft.annotate(table.name, batches=batch_metadata | {batch_name: metrics})
    return _batch(batch_name, *metrics)


def _batch(name: str, row_count: int, *times: int | None) -> Batch:
    return Batch(
        name,
        row_count,
        *(None if time is None else from_micros(time) for time in times)
    )
