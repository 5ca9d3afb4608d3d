import sys
import zipimport
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import assert_true, col, udf

from tests.support import rows
from tillwater import scratch
from tillwater.errors import TableNotFoundError, TableExistsError, WriteConflictError
from tillwater.operators.frames import literal_frame
from tillwater.sources import files, sliced
from tillwater.sources.store import Store
from tillwater.workers import ship_package

NOTES_SCHEMA = "id bigint, note string"
SLICE_WIDTH = 2**sliced.INITIAL_SLICE_BITS


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    store.publish({"numbers": spark.range(2)})
    for _ in range(9):
        store.publish(
            {"numbers": store.read("numbers").withColumn("id", col("id") + 1)}
        )
    assert rows(Store(spark, store.root).read("numbers")) == [(9,), (10,)]


def test_failed_write_publishes_no_tables(spark, store):
    store.publish({"first": spark.range(1)})
    failing_df = spark.range(50).where(assert_true(col("id") < 49, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        store.publish({"first": spark.range(5), "second": failing_df})
    assert rows(store.read("first")) == [(0,)]
    with pytest.raises(TableNotFoundError):
        store.read("second")


def test_reads_have_snapshot_isolation(spark, store):
    old_df = store.publish({"numbers": spark.range(1)}).read("numbers")
    store.publish({"numbers": spark.range(3)})
    assert (old_df.count(), store.read("numbers").count()) == (1, 3)


def test_concurrent_writes_to_different_tables_both_commit(spark, store):
    with store.draft() as draft:
        draft.replace("first", spark.range(1))
        store.publish({"second": spark.range(2)})
    assert (store.read("first").count(), store.read("second").count()) == (1, 2)


def test_concurrent_writes_to_same_table_reject_later_commit(spark, store):
    with pytest.raises(WriteConflictError), store.draft() as stale_draft:
        stale_draft.replace("numbers", spark.range(1))
        Store(spark, store.root).publish({"numbers": spark.range(2)})
    assert store.read("numbers").count() == 2


def test_external_files_are_read_in_place_and_never_expire(spark, store):
    numbers_df = spark.range(3)
    external_path = f"{store.root}/numbers/older"
    numbers_df.write.parquet(external_path)
    assert (
        store.adopt("numbers", external_path, numbers_df.schema).read("numbers").count()
        == 3
    )
    with pytest.raises(TableExistsError):
        store.adopt("numbers", external_path, numbers_df.schema)
    store.publish({"numbers": numbers_df})
    assert store.expired_folders() == []


def test_only_folders_unreferenced_by_retained_snapshots_expire(spark, store):
    apply_note_changes(store, (1, "a"), (SLICE_WIDTH, "b"))
    apply_note_changes(store, (1, "A"))
    folders = [
        store.publish({"numbers": spark.range(n)}).folders("numbers")[0]
        for n in (1, 2, 3)
    ]
    assert store.expired_folders(keep=2) == folders[:1]
    assert store.expired_folders(keep=1) == sorted(folders[:2])


def apply_note_changes(store, *changes):
    """Upsert notes by id. A null note deletes the row."""
    changes_df = literal_frame(store.spark, changes, NOTES_SCHEMA)
    with store.draft() as draft:
        slices = sliced.open_slices(draft, "notes", "id", changes_df)
        unchanged_df = slices.rows.join(
            changes_df, slices.rows.id.eqNullSafe(changes_df.id), "left_anti"
        )
        slices.replace(unchanged_df.union(changes_df.dropna(subset="note")))


def test_merge_rewrites_only_affected_slices(store):
    apply_note_changes(
        store,
        (1, "a"),
        (2, "b"),
        (SLICE_WIDTH, "c"),
        (2 * SLICE_WIDTH, "d"),
        (None, "e"),
        (-(2**60), "f"),
    )
    before = set(store.snapshot().folders("notes"))
    apply_note_changes(store, (2, "B"), (2 * SLICE_WIDTH, None), (None, "E"))
    after = set(store.snapshot().folders("notes"))

    assert rows(store.read("notes"), "note") == [("B",), ("E",), ("a",), ("c",), ("f",)]
    assert (len(before), len(after), len(before & after)) == (4, 3, 2)


def test_first_merge_splits_unpartitioned_table_into_slices(spark, store):
    store.publish(
        {"notes": literal_frame(spark, [(1, "a"), (SLICE_WIDTH, "b")], NOTES_SCHEMA)}
    )
    apply_note_changes(store, (1, "A"))
    assert rows(store.read("notes")) == [(1, "A"), (SLICE_WIDTH, "b")]
    assert store.snapshot().parts("notes") == ["0", "1"]


def test_slices_widen_as_the_table_grows(store, monkeypatch):
    monkeypatch.setattr(sliced, "MAX_SLICES", 4)
    notes = [(i * SLICE_WIDTH, "a") for i in range(20)] + [(2**60, "b")]
    apply_note_changes(store, *notes[:4])
    apply_note_changes(store, *notes[4:])
    assert (rows(store.read("notes")), len(store.snapshot().parts("notes"))) == (
        notes,
        4,
    )


def test_deleting_last_row_preserves_schema(store):
    apply_note_changes(store, (1, "a"))
    apply_note_changes(store, (1, None))
    assert store.read("notes").dtypes == [("id", "bigint"), ("note", "string")]
    assert store.read("notes").isEmpty()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text(spark, str(tmp_path / "note"), "første")
    with pytest.raises(FileExistsError):
        files.create_text(spark, str(tmp_path / "note"), "second")
    assert files.read_text(spark, str(tmp_path / "note")) == "første"


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        data_file = Path(urlsplit(materialized_df.inputFiles()[0]).path)
        assert materialized_df.count() == 3
    checkpoint_dir = Path(urlsplit(scratch.get_checkpoint_dir(spark)).path)
    assert (
        data_file.is_relative_to(checkpoint_dir)
        and checkpoint_dir.exists()
        and not data_file.exists()
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {scratch.CHECKPOINT_DIR_KEY: "hdfs:///work"}
    configured_session = SimpleNamespace(sparkContext=cluster_context, conf=conf)
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    df = spark.range(1)
    paths = []
    for _ in range(3):
        df = checkpointer.store(df.withColumn("id", col("id") + 1))
        paths.append(Path(urlsplit(df.inputFiles()[0]).path))
    assert (rows(df), [path.exists() for path in paths]) == (
        [(3,)],
        [False, False, True],
    )


def test_exposed_table_reflects_commits_from_all_writers(spark, store):
    apply_note_changes(store, (1, "a"), (SLICE_WIDTH, "b"))
    store.expose("exposed")
    assert rows(spark.sql("SELECT note FROM exposed.notes")) == [("a",), ("b",)]
    apply_note_changes(Store(spark, store.root), (1, "A"))
    assert rows(spark.sql("SELECT note FROM exposed.notes")) == [("A",), ("b",)]
    apply_note_changes(store, (1, None), (SLICE_WIDTH, None))
    assert rows(spark.sql("SELECT note FROM exposed.notes")) == []


def test_shipped_package_is_importable_on_workers(spark):
    for _ in range(2):
        ship_package(spark)

    @udf("boolean")
    def is_importable() -> bool:
        importer = zipimport.zipimporter(SparkFiles.get("tillwater-source.zip"))
        return (
            importer.archive in sys.path and importer.find_spec("tillwater") is not None
        )

    assert spark.range(1).select(is_importable()).first()[0]
