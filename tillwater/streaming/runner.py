"""Run streaming jobs that apply each micro-batch to a store exactly once."""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwater.operators.frames import union_all
from tillwater.scratch import materialized
from tillwater.sources.store import Draft, Store

_PROGRESS = "_progress"
_STREAM_COLUMN = "_stream"

NamedDataFrames = Mapping[str, DataFrame]


def side_by_side(streams: NamedDataFrames) -> DataFrame:
    """Union several streams, with one struct column each, so that they share micro-batches."""
    tagged = (
        stream.select(lit(name).alias(_STREAM_COLUMN), struct("*").alias(name))
        for name, stream in streams.items()
    )
    return union_all(tagged, fill_missing=True)


def select_stream_rows(batch: DataFrame, name: str) -> DataFrame:
    """Return the named stream's rows from a ``side_by_side`` micro-batch.

    Each file of a materialized batch holds one stream. Filtering on the stream name lets the scan
    skip the other files, which a null check on the struct would not.
    """
    return batch.where(col(_STREAM_COLUMN) == name).select(f"{name}.*")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Spark's built-in deduplication would send every duplicate of a row to one task. This aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even when the batch is replayed.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains the ``output`` table.

    ``prepare`` combines the inputs into one stream and may use stateful operators. ``apply`` writes
    one micro-batch of that stream to a draft, which is published atomically with the batch id.
    """

    inputs: Mapping[str, StructType]
    output: str
    prepare: Callable[[NamedDataFrames], DataFrame]
    apply: Callable[[Draft, DataFrame], object]

    def start(
        self,
        store: Store,
        input_dir: str,
        files_per_batch: int | None = None,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start reading the ``<input_dir>/<input>`` directories, resuming from the last checkpoint.

        ``every`` is the trigger interval. If omitted, the query processes the available files and
        stops. The checkpoint is kept inside the store, so the two share a lifecycle.
        """
        progress_path = posixpath.join(_PROGRESS, self.output)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Even a skipped batch must be consumed, because that is what commits Spark's state.
            with materialized(
                batch, store.spark
            ) as materialized_batch, store.draft() as draft:
                if batch_id > draft.notes(progress_path).get("batch", -1):
                    self.apply(draft, materialized_batch)
                    draft.annotate(progress_path, batch=batch_id)

        read_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = {
            name: store.spark.readStream.schema(schema)
            .options(recursiveFileLookup=True, **read_options)
            .parquet(posixpath.join(input_dir, name))
            for name, schema in self.inputs.items()
        }
        writer = (
            self.prepare(streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", posixpath.join(store.root, progress_path))
            .foreachBatch(write_batch)
        )
        if every:
            return writer.trigger(
                processingTime=f"{every.total_seconds()} seconds"
            ).start()
        return writer.trigger(availableNow=True).start()

    def catch_up(
        self, store: Store, input_dir: str, files_per_batch: int | None = None
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(store, input_dir, files_per_batch).awaitTermination()
