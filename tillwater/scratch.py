"""Scratch directories on shared storage, for results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwater.sources.files import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwater-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    scratch_dir = posixpath.join(
        get_checkpoint_dir(spark), f"tillwater-{uuid.uuid4().hex}"
    )
    filesystem, path = resolve_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to shared storage.

    Parquet is used rather than ``checkpoint()`` because it gives downstream steps column pruning
    and accurate size statistics for join planning.
    """
    return _write_and_read(
        rows, create_scratch_dir(rows.sparkSession), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on block exit, as long-running jobs require.

    The result is read back with the ``reader`` session, which defaults to that of ``rows``.
    """
    spark = reader or rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    try:
        yield _write_and_read(rows, scratch_dir, spark)
    finally:
        _remove_scratch_dir(spark, scratch_dir)


class IterationCheckpointer:
    """Checkpoints a loop. Each checkpoint deletes the previous one, so it must supersede it."""

    def __init__(self):
        self._folder = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_dir = self._folder
        self._folder = create_scratch_dir(spark)
        checkpointed_df = _write_and_read(rows, self._folder, spark)
        if previous_dir:
            _remove_scratch_dir(spark, previous_dir)
        return checkpointed_df


def _remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a directory created by ``create_scratch_dir``."""
    filesystem, path = resolve_path(spark, scratch_dir)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


def _write_and_read(
    rows: DataFrame, scratch_dir: str, reader: SparkSession
) -> DataFrame:
    path = posixpath.join(scratch_dir, "rows")
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)
