"""Source interface for incremental extraction."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from tillwater.functions.times import to_utc_instant
from tillwater.model.spec import Table


class ChangeSource(Protocol):
    def changes(self, table: Table, since: datetime) -> DataFrame | None:
        """Return the rows changed at or after ``since``, or None if there are none."""

    def describe(self, name: str) -> Table:
        """Infer the definition of an undeclared table from its source schema."""


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by DataFrames. Spark pushes the time predicate down to their scans."""

    read: Callable[[Table], DataFrame]

    def changes(self, table: Table, since: datetime) -> DataFrame | None:
        df, time_col = self.read(table), table.change_time
        df = df.where(
            to_utc_instant(df[time_col], df.schema[time_col].dataType) >= since
        )
        return None if df.isEmpty() else df

    def describe(self, name: str) -> Table:
        return Table.of_schema(name, self.read(Table(name, ())).schema)
