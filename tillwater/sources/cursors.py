"""State table that tracks the extraction watermark of each source table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from tillwater.functions.times import EPOCH, from_micros, to_micros
from tillwater.model.spec import Table
from tillwater.operators.frames import literal_frame
from tillwater.sources.store import Store

STATE_TABLE = "etl_watermarks"
STATE_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("watermark_value", "timestamp")
    .add("last_run", "timestamp")
)


@dataclass(frozen=True)
class Watermark:
    """Extraction resumes at ``position`` (inclusive). ``runs`` counts completed extractions."""

    position: datetime = EPOCH
    runs: int = 0

    @property
    def next_batch(self) -> str:
        """The name of the next batch to extract.

        An extraction that fails before committing its watermark gets the same name on retry, so
        it overwrites its own batch. Two completed runs never share a name.
        """
        return f"run-{self.runs + 1:06d}-from-{to_micros(self.position)}"


class WatermarkStore:
    def __init__(self, store: Store):
        self.store = store

    def read(self) -> DataFrame:
        """Read the state table, which has one row per table with a watermark."""
        return self.store.snapshot().read_or_empty(STATE_TABLE, STATE_SCHEMA)

    def get(self, table_names: Iterable[str]) -> dict[str, Watermark]:
        """Return each table's watermark, defaulting to the Unix epoch if never extracted."""
        names = list(table_names)
        state_df = self.read().where(col("table_name").isin(names))
        micros = dict(
            state_df.select("table_name", unix_micros("watermark_value")).collect()
        )
        runs = self.store.snapshot().notes(STATE_TABLE).get("runs", {})
        return {
            name: Watermark(from_micros(micros.get(name, 0)), runs.get(name, 0))
            for name in names
        }

    def position(self, table: Table) -> datetime:
        return self.get([table.name])[table.name].position

    def put(self, watermarks: Mapping[str, Watermark], run_time: datetime) -> None:
        """Upsert the watermarks with ``run_time`` as ``last_run``. Other rows are unchanged."""
        if not watermarks:
            return
        rows = [
            (name, watermark.position, run_time)
            for name, watermark in watermarks.items()
        ]
        unchanged_df = self.read().where(~col("table_name").isin(list(watermarks)))
        state_df = unchanged_df.unionByName(
            literal_frame(self.store.spark, rows, STATE_SCHEMA)
        )
        with self.store.draft() as draft:
            runs = draft.notes(STATE_TABLE).get("runs", {})
            runs |= {name: watermark.runs for name, watermark in watermarks.items()}
            draft.replace(STATE_TABLE, state_df.coalesce(1))
            draft.annotate(STATE_TABLE, runs=runs)

    def adopt(self, location: str) -> None:
        """Bootstrap a new lake's watermarks from an external state table."""
        self.store.adopt(STATE_TABLE, location, STATE_SCHEMA)
