"""The token store file format, and key lookups for training jobs that run without Spark.

==================  ==============================================================================
``shards/*.ids``    raw little-endian token ids for a range of documents, with no metadata
``index/*.mph``     for the keys of one hash partition: a minimal perfect hash function, then one
                    ``SLOT_DTYPE`` record per key with its fingerprint and the location of its ids
``manifest.json``   the id type and the list of committed files; written last
==================  ==============================================================================
"""

import json
import posixpath
import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from tillwater.llm.perfect_hash import PerfectHash
from tillwater.llm.words import splitmix64

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
LOCATION_COLUMNS = ("shard", "offset", "n_tokens")

_SPARK_HASH_SEED = 42


def create_file(
    root: str, folder: str, partition_id: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and output stream.

    Each task attempt gets a unique name, so retries never collide.
    """
    name = f"{folder}/{partition_id:05d}-{uuid.uuid4().hex}.{suffix}"
    filesystem, path = _resolve_path(root, name)
    filesystem.create_dir(posixpath.dirname(path))
    return name, filesystem.open_output_stream(path)


def open_file(root: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(root, name)
    return filesystem.open_input_file(path)


def write_index_part(root: str, part: int, entries: pa.Table) -> dict:
    """Write an index partition and return its manifest entry.

    ``entries`` holds distinct ``doc_id`` values with their ``LOCATION_COLUMNS``.
    """
    keys = entries["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = splitmix64(keys)
    for column in LOCATION_COLUMNS:
        slots[column][slot_indices] = entries[column].to_numpy()
    name, stream = create_file(root, "index", part, "mph")
    with stream:
        slots_offset = stream.write(perfect_hash.to_bytes())
        stream.write(slots.tobytes())
    return {"part": part, "file": name, "slots_at": slots_offset}


@dataclass(frozen=True)
class TokenFiles:
    """``files[doc_id]`` returns a document's token ids in two reads, regardless of store size."""

    root: str
    id_type: np.dtype
    n_parts: int
    shards: dict[int, dict]
    parts: dict[int, dict]
    _functions: dict[int, PerfectHash] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, root: str) -> "TokenFiles":
        with open_file(root, MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        shards = {entry["shard"]: entry for entry in manifest["shards"]}
        parts = {entry["part"]: entry for entry in manifest["index"]}
        return cls(
            root, np.dtype(manifest["id_type"]), manifest["n_parts"], shards, parts
        )

    def __getitem__(self, doc_id: int) -> np.ndarray:
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _SPARK_HASH_SEED)
        found_ids, slots = self.locate(
            int.from_bytes(digest, signed=True) % self.n_parts, key
        )
        if not len(found_ids):
            raise KeyError(doc_id)
        shard, offset, n_tokens = (int(slots[column][0]) for column in LOCATION_COLUMNS)
        with self.open_shard(shard) as file:
            return self.read_ids(file, offset, n_tokens)

    def locate(self, part: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``doc_ids`` in one index partition and return the ids found and their slots."""
        empty_result = doc_ids[:0], np.zeros(0, SLOT_DTYPE)
        if part not in self.parts:
            return empty_result
        slots_offset = self.parts[part]["slots_at"]
        with open_file(self.root, self.parts[part]["file"]) as file:
            if part not in self._functions:
                self._functions[part] = PerfectHash.from_bytes(
                    file.read_at(slots_offset, 0)
                )
            slot_indices = self._functions[part].slots(doc_ids.view(np.uint64))
            doc_ids, slot_indices = (
                doc_ids[slot_indices >= 0],
                slot_indices[slot_indices >= 0],
            )
            if not len(slot_indices):
                return empty_result
            low = int(slot_indices.min())
            high = int(slot_indices.max()) + 1
            data = file.read_at(
                (high - low) * SLOT_DTYPE.itemsize,
                slots_offset + low * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(data, SLOT_DTYPE)[slot_indices - low]
        is_match = slots["fingerprint"] == splitmix64(doc_ids.view(np.uint64))
        return doc_ids[is_match], slots[is_match]

    def open_shard(self, shard: int) -> pa.NativeFile:
        return open_file(self.root, self.shards[shard]["file"])

    def read_ids(
        self, shard_file: pa.NativeFile, offset: int, n_tokens: int
    ) -> np.ndarray:
        """Read ``n_tokens`` ids at token ``offset`` in a shard. Raises if the file is truncated."""
        id_bytes = self.id_type.itemsize
        data = shard_file.read_at(n_tokens * id_bytes, offset * id_bytes)
        return np.frombuffer(data, self.id_type, n_tokens)


def _resolve_path(root: str, name: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    location = re.sub(r"^file:/+", "/", posixpath.join(root, name))
    if "://" not in location:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
