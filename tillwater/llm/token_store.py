"""Write and read a corpus as shards of raw token ids with a minimal perfect hash index.

See ``token_files`` for the format. The store also includes ``contents``, a Parquet table listing
the stored documents, because the index holds fingerprints and cannot enumerate its keys.
"""

import json
import posixpath
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64

from tillwater.errors import TableExistsError
from tillwater.llm.rows import with_row_keys
from tillwater.llm.token_files import (
    MANIFEST_FILE,
    LOCATION_COLUMNS,
    TokenFiles,
    create_file,
    write_index_part,
)
from tillwater.llm.tokens import Encoder
from tillwater.llm.words import numbers, counts_to_offsets, slice_batches
from tillwater.sources import files

CONTENTS = "contents"
_LOCATIONS_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
_DOCUMENTS_PER_BATCH = 256


class TokenStore:
    """A committed token store on a file system Arrow supports: shared disk, HDFS, S3 or GCS."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = TokenFiles.open(files.qualify_path(spark, root))
        self.contents = spark.read.schema(_LOCATIONS_SCHEMA).parquet(
            posixpath.join(root, CONTENTS)
        )

    @classmethod
    def write(cls, docs: DataFrame, encoder: Encoder, root: str) -> "TokenStore":
        """Tokenize each row's full text and store the token ids in ascending ``doc_id`` order.

        Writes one shard per shuffle partition. Null or empty text is stored as just the EOS id.
        Rows with a null id come last and are not indexed. Rows with duplicate ids are all stored,
        in an order determined by their texts, and the index points to the first. Other columns are
        ignored, and empty input produces an empty store.

        Failed or retried tasks may leave orphan files, but the manifest lists only files from the
        attempts that Spark committed. Raises ``TableExistsError`` if ``root`` already holds a store.
        """
        spark = docs.sparkSession
        root = files.qualify_path(docs.sparkSession, root)
        if files.exists(spark, contents_path := posixpath.join(root, CONTENTS)):
            raise TableExistsError(f"{root} holds a token store already")
        locations = _write_shards(docs, encoder, root)
        locations.write.parquet(contents_path)
        contents = spark.read.schema(locations.schema).parquet(contents_path)

        sizes = sorted(
            contents.groupBy("shard", "file").agg(F.sum("n_tokens")).collect()
        )
        starts = accumulate((size for _, _, size in sizes), initial=0)
        shards = [
            {"shard": shard, "file": name, "start": start, "n_tokens": size}
            for (shard, name, size), start in zip(sizes, starts)
        ]
        n_parts = max(len(shards), 1)
        manifest = {
            "id_type": encoder.id_type,
            "n_parts": n_parts,
            "shards": shards,
            "index": _write_index(contents, n_parts, root),
        }
        files.create_text(
            spark, posixpath.join(root, MANIFEST_FILE), json.dumps(manifest, indent=1)
        )
        return cls(spark, root)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the indexed documents for the distinct ``doc_id`` values in ``keys``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, encoded
        as little-endian unsigned 32-bit integers.
        """
        return self._read(self._locate(keys))

    def documents(self) -> DataFrame:
        """Like ``fetch`` for all keys, plus the unindexed rows with null or duplicate ids."""
        unindexed = self.contents.join(
            _first_locations(self.contents), list(LOCATION_COLUMNS), "left_anti"
        )
        return self._read(self._locate(self.contents).unionByName(unindexed))

    def _locate(self, keys: DataFrame) -> DataFrame:
        store = self.files

        def locate_keys(part: tuple[pa.Scalar, ...], part_keys: pa.Table) -> pa.Table:
            doc_ids, slots = store.locate(
                part[0].as_py(), part_keys["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": doc_ids,
                    **{name: slots[name].copy() for name in LOCATION_COLUMNS},
                }
            )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        by_part = distinct_keys.withColumn(
            "part", _index_partition(store.n_parts)
        ).groupBy("part")
        return by_part.applyInArrow(locate_keys, _LOCATIONS_SCHEMA)

    def _read(self, locations: DataFrame) -> DataFrame:
        store = self.files

        def read_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            starts, ids = [], []
            batch_locations = zip(
                *(batch[name].to_pylist() for name in LOCATION_COLUMNS)
            )
            for shard, shard_locations in groupby(batch_locations, itemgetter(0)):
                with store.open_shard(shard) as file:
                    for _, offset, n_tokens in shard_locations:
                        starts.append(store.shards[shard]["start"] + offset)
                        ids.append(
                            store.read_ids(file, offset, n_tokens)
                            .astype("<u4")
                            .tobytes()
                        )
            n_tokens = batch["n_tokens"].cast(pa.int64())
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts,
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                    yield read_batch(batch.slice(start, _DOCUMENTS_PER_BATCH))

        # Locations are much smaller than the token ids, so AQE must not coalesce partitions by size.
        return (
            locations.repartition(max(len(store.shards), 1), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_partition, "doc_id long, start long, n_tokens long, ids binary"
            )
        )


def _write_shards(docs: DataFrame, encoder: Encoder, root: str) -> DataFrame:
    """Return each document's location and ``file``. Evaluating the result writes the shards."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = slice_batches(batches)
        if (first := next(remaining, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        name, stream = create_file(root, "shards", shard, "ids")
        with stream:
            for batch in chain([first], remaining):
                ids = encoder.encode(batch["text"])
                stream.write(b"".join(ids.to_pylist()))
                n_tokens = numbers(pc.binary_length(ids)) // encoder.id_bytes
                offsets = tokens_written + counts_to_offsets(n_tokens)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": n_tokens,
                        "file": pa.repeat(name, len(batch)),
                    }
                )

    sort_keys = [col("doc_id").asc_nulls_last(), "text_key"]
    return (
        with_row_keys(docs)
        .select("doc_id", "text_key", "text", spark_partition_id().alias("origin"))
        # Salt with the source partition id so duplicates of one row can spread across shards.
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_shard, f"{_LOCATIONS_SCHEMA}, file string")
    )


def _write_index(contents: DataFrame, n_parts: int, root: str) -> list[dict]:
    """Write one index file per hash partition, each with about as many keys as a shard."""

    def write_partition(part: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([write_index_part(root, part[0].as_py(), entries)])

    by_part = (
        _first_locations(contents)
        .withColumn("part", _index_partition(n_parts))
        .groupBy("part")
    )
    parts = by_part.applyInArrow(
        write_partition, "part long, file string, slots_at long"
    )
    return [part.asDict() for part in sorted(parts.collect())]


def _first_locations(contents: DataFrame) -> DataFrame:
    by_key = contents.where(col("doc_id").isNotNull()).groupBy("doc_id")
    return by_key.agg(F.min(struct(*LOCATION_COLUMNS)).alias("place")).select(
        "doc_id", "place.*"
    )


def _index_partition(n_parts: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_parts))
