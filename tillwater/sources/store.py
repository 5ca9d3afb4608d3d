"""Atomic, manifest-based commits for plain Parquet tables.

Overwriting a Parquet directory deletes the old table before the new one exists. Instead, every
write goes to a new directory and becomes visible only once a versioned manifest references it::

    <root>/<table>/<write_id>/*.parquet
    <root>/_manifests/<version>.json

An interrupted job leaves the previous tables readable, and tables in one manifest are committed
atomically. Nothing is ever deleted. Only one application at a time may write to a store.
"""

import copy
import hashlib
import json
import posixpath
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillwater import scratch
from tillwater.errors import TableNotFoundError, TableExistsError, WriteConflictError
from tillwater.operators.frames import literal_frame
from tillwater.session import map_concurrently
from tillwater.sources import files, views

_MANIFESTS = "_manifests"
_CATALOG = "_catalog"
_PART = "part"
_WHOLE_TABLE_PART = "all"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")


@dataclass
class _ManifestEntry:
    """A table's schema, partition directories and writer-defined metadata in a manifest."""

    schema: dict = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(
        self, spark: SparkSession, root: str, entries: dict[str, _ManifestEntry]
    ):
        self.spark = spark
        self.root = root
        self._entries = entries

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def tables(self) -> list[str]:
        return sorted(name for name, entry in self._entries.items() if entry.schema)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entries[name].schema)

    def parts(self, name: str) -> list[str]:
        return sorted(self._entries[name].parts) if name in self else []

    def notes(self, name: str) -> dict:
        return dict(self._entries[name].notes) if name in self else {}

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's files do."""
        parts = self._entries[name].parts if name in self else {}
        return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()

    def folders(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return the directories of a table or selected partitions, for any Parquet reader."""
        if name not in self:
            raise TableNotFoundError(f"{self.root} has no table {name}")
        return [
            path if urlsplit(path).scheme else posixpath.join(self.root, path)
            for part, path in self._entries[name].parts.items()
            if parts is None or part in parts
        ]

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        paths = self.folders(name, parts)
        schema = self.schema(name)
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_or_empty(
        self, name: str, schema: StructType | str, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(name, parts)
            if name in self
            else literal_frame(self.spark, [], schema)
        )


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which others cannot see until commit."""

    def __init__(
        self, spark: SparkSession, root: str, entries: dict[str, _ManifestEntry]
    ):
        super().__init__(spark, root, entries)
        self.edited: dict[str, _ManifestEntry] = {}

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the whole table and clear its writer-defined metadata."""
        entry = _ManifestEntry(
            df.schema.jsonValue(), {_WHOLE_TABLE_PART: self._write(name, df)}
        )
        self._entries[name] = self.edited[name] = entry

    def put_part(self, name: str, part: str, df: DataFrame) -> None:
        """Add a partition to the table, overwriting any with the same name."""
        path = self._write(name, df)
        self._edit(name, df.schema).parts[part] = path

    def put_part_unless_empty(self, name: str, part: str, df: DataFrame) -> None:
        """Like ``put_part``, but leave the table unchanged if ``df`` is empty."""
        observation = Observation()
        path = self._write(name, df.observe(observation, count("*").alias("row_count")))
        if observation.get["row_count"]:
            self._edit(name, df.schema).parts[part] = path

    def put_parts(
        self, name: str, df: DataFrame, part_col: str, replaced: Collection[str]
    ) -> None:
        """Drop the ``replaced`` partitions and add one for each value of ``part_col``.

        That column only names the partitions and is not stored. All are written in a single pass.
        """
        path = self._write(name, df.withColumnRenamed(part_col, _PART), _PART)
        parts = self._edit(name, df.drop(part_col).schema).parts
        for part in replaced:
            parts.pop(part, None)
        for child in files.list_names(self.spark, posixpath.join(self.root, path)):
            column, _, part = child.partition("=")
            if column == _PART:
                parts[part] = posixpath.join(path, child)

    def link_part(
        self, name: str, part: str, location: str, schema: StructType
    ) -> None:
        """Register external Parquet files as a partition of the table, without copying them."""
        self._edit(name, schema).parts[part] = files.qualify_path(self.spark, location)

    def declare(self, name: str, schema: StructType) -> None:
        """Register a table and its schema without writing any rows."""
        self._edit(name, schema)

    def annotate(self, name: str, **metadata) -> None:
        """Set metadata that must be committed atomically with the table's data."""
        self._edit(name).notes.update(metadata)

    def _edit(self, name: str, schema: StructType | None = None) -> _ManifestEntry:
        entry = self.edited[name] = self._entries.setdefault(name, _ManifestEntry())
        if schema is not None:
            entry.schema = schema.jsonValue()
        return entry

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = posixpath.join(name, uuid.uuid4().hex)
        df.write.parquet(
            posixpath.join(self.root, path), partitionBy=list(partition_by)
        )
        return path


class Store:
    """A directory of tables on any file system Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._committing = threading.Lock()
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store on shared storage that is deleted on application exit."""
        return cls(spark, scratch.create_scratch_dir(spark))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._entries(self._newest()))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a transaction that commits atomically, and only if the block succeeds.

        Raises ``WriteConflictError`` if a concurrent commit has changed a table that it modifies.
        """
        base = self._entries(self._newest())
        draft = Draft(self.spark, self.root, copy.deepcopy(base))
        yield draft
        if not draft.edited:
            return
        with self._committing:
            version = self._newest()
            latest = self._entries(version)
            if conflicts := [
                name for name in draft.edited if latest.get(name) != base.get(name)
            ]:
                raise WriteConflictError(
                    f"another job has changed {conflicts} in {self.root}"
                )
            manifest = json.dumps(latest | draft.edited, default=asdict)
            files.create_text(self.spark, self._manifest(version + 1), manifest)
            self._point_views(
                Snapshot(self.spark, self.root, latest | draft.edited), draft.edited
            )

    def expose(self, database: str) -> None:
        """Expose the tables as ``database.table`` views, updated by every job that commits here.

        A view is updated just after its table's commit and shows the previous version until then.
        """
        with self.draft() as draft:
            draft.annotate(_CATALOG, database=database)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Atomically overwrite the tables and return the resulting snapshot."""
        with self.draft() as draft:
            map_concurrently(
                self.spark, lambda name: draft.replace(name, tables[name]), tables
            )
        return draft

    def adopt(self, name: str, location: str, schema: StructType) -> "Store":
        """Create a table from external Parquet files, which are read but never modified."""
        with self.draft() as draft:
            if name in draft:
                raise TableExistsError(f"{self.root} has a table {name} already")
            draft.link_part(name, _WHOLE_TABLE_PART, location, schema)
        return self

    def expired_folders(self, keep: int = 1) -> list[str]:
        """List directories unreferenced by the last ``keep`` snapshots, for the caller to delete.

        Only directories written by a store are listed. Delete them only while no job is writing.
        """
        latest_version = self._newest()
        referenced_segments = set()
        for version in range(max(latest_version - max(keep, 1), 0), latest_version):
            for entry in self._entries(version + 1).values():
                referenced_segments.update(
                    *(path.split("/") for path in entry.parts.values())
                )
        return [
            posixpath.join(self.root, name, write_id)
            for name in self._entries(latest_version)
            for write_id in files.list_names(
                self.spark, posixpath.join(self.root, name)
            )
            if _WRITE_ID_PATTERN.fullmatch(write_id)
            and write_id not in referenced_segments
        ]

    def _point_views(self, snapshot: Snapshot, edited: Collection[str]) -> None:
        if not (database := snapshot.notes(_CATALOG).get("database")):
            return
        sync_all = _CATALOG in edited or not self.spark.catalog.databaseExists(database)
        if sync_all:
            views.create_database(
                self.spark, database, posixpath.join(self.root, _CATALOG)
            )

        def sync_view(name: str) -> None:
            paths = snapshot.folders(name)
            schema = snapshot.schema(name)
            views.create_or_alter_view(self.spark, database, name, paths, schema)

        map_concurrently(
            self.spark,
            sync_view,
            (n for n in snapshot.tables() if sync_all or n in edited),
        )

    def _manifest(self, version: int) -> str:
        return posixpath.join(self.root, _MANIFESTS, f"{version:010d}.json")

    def _entries(self, version: int) -> dict[str, _ManifestEntry]:
        manifest = (
            json.loads(files.read_text(self.spark, self._manifest(version)))
            if version
            else {}
        )
        return {name: _ManifestEntry(**entry) for name, entry in manifest.items()}

    def _newest(self) -> int:
        """Find the latest manifest by exponential search, as versions are contiguous from 1."""
        version, step = self._last_seen, 1
        while step:
            if files.exists(self.spark, self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version
