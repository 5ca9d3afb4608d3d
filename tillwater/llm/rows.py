"""Helpers for joining per-document results back to input rows while shuffling minimal text."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwater.scratch import materialize
from tillwater.workers import ship_package

# Composite key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last.
KEY_COLUMNS = ["id_key", "text_key"]

BROADCAST_BYTES_CONF = "spark.tillwater.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Return the input ``row``, its ``doc_id``, ``KEY_COLUMNS`` and non-null, valid UTF-8 ``text``.

    The input columns are nested in the ``row`` struct to avoid name collisions. Rows with the same
    id and text share a key, and therefore get the same results.
    """
    _prepare_workers(docs.sparkSession)
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return docs.select(
        struct("*").alias("row"),
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(2**63 - 1)).alias("id_key"),
        xxhash64(doc_id, text).alias("text_key"),
        make_valid_utf8(coalesce(text, lit(""))).alias("text"),
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and delete the shuffle files used to compute it.

    Spark would otherwise keep them until garbage collection, so a job's peak disk usage would be
    the sum over its steps rather than that of the largest step.
    """
    with _shuffle_cleanup(df.sparkSession):
        return materialize(df)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the threshold.

    Larger inputs use a shuffle join, where Spark splits skewed keys. Spark's adaptive switch to a
    broadcast join would only happen after shuffling the other side, which is the corpus.
    """
    materialized = materialize_and_clean_shuffle(df)
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    total_bytes = materialized.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(materialized) if total_bytes <= max_bytes else materialized


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions in ``body`` use it."""
    return transform(array(value), body)[0]


def places(count: Column) -> Column:
    """Return an array of the indices from 0 up to but excluding ``count``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size unless already configured.

    The default batch size suits short rows. With documents, the JVM and Python would each hold
    hundreds of megabytes of off-heap memory.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Only the thread that enabled it disables it."""
    with _shuffle_cleanup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _shuffle_cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
