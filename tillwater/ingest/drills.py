"""Recovery drills that simulate a failed extraction on a temporary lake and report the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwater.ingest.extract import Extractor
from tillwater.ingest.recovery import replay_fallback
from tillwater.model.shop import PAYMENTS, REVIEWS
from tillwater.model.spec import Table
from tillwater.operators.frames import literal_frame, union_all
from tillwater.sources import files
from tillwater.sources.bronze import Bronze
from tillwater.sources.export import EXPORT_TIME, Export
from tillwater.sources.lake import Lake
from tillwater.sources.store import Store


def extract_restart(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Interrupt a payments extraction before it commits its cursor, restart it, then run it again.

    Returns all Bronze rows by run. The restart overwrites the interrupted batch instead of
    duplicating it.
    """
    export = Export(spark, folder)
    interrupted_lake = Lake.temporary(spark).adopt_cursors(export)
    Extractor(interrupted_lake, export).land([PAYMENTS.name], run_time)

    lake = Lake(spark, interrupted_lake.root)
    for _ in range(2):
        Extractor(lake, export).run_or_raise([PAYMENTS.name], run_time)

    batches = [
        lake.bronze.read(PAYMENTS, name) for name in lake.bronze.batches(PAYMENTS)
    ]
    return union_all(
        batch.select(
            lit(run_number).alias("run_number"),
            "payment_id",
            "order_id",
            "payment_status",
            "amount",
            "updated_at",
        )
        for run_number, batch in enumerate(
            batches or [literal_frame(spark, [], PAYMENTS.schema)], 1
        )
    ).withColumn("final_cursor", lit(lake.cursors.position(PAYMENTS)))


def sink_fallback(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Extract reviews during a Bronze outage and return the fallback batch and unchanged cursor."""
    lake, fallback = _extract_during_outage(Export(spark, folder), REVIEWS, run_time)
    cursor = lit(lake.cursors.position(REVIEWS)).alias("cursor_after_failure")
    return fallback.read(REVIEWS).select(*REVIEWS.columns, cursor)


def extract_fallback_replay(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Extract reviews during a Bronze outage, then replay the fallback folder twice.

    Returns all Bronze rows, with the cursor position after the failure and after the replays.
    """
    lake, fallback = _extract_during_outage(Export(spark, folder), REVIEWS, run_time)
    cursor_after_failure = lake.cursors.position(REVIEWS)
    for _ in range(2):
        replay_fallback(lake, fallback, [REVIEWS], run_time)
    return lake.bronze.read(REVIEWS).select(
        *REVIEWS.columns,
        lit(cursor_after_failure).alias("cursor_after_failure"),
        lit(lake.cursors.position(REVIEWS)).alias("cursor_after_replay"),
    )


def _extract_during_outage(
    export: Export, table: Table, run_time: datetime
) -> tuple[Lake, Bronze]:
    """Extract into a new lake, simulating an outage by placing a file at the Bronze root path."""
    spark = export.spark
    lake = Lake.temporary(spark).adopt_cursors(export)
    fallback = Bronze(Store.temporary(spark))
    bronze_root = lake.bronze.store.root
    files.create_text(spark, bronze_root, "")
    Extractor(lake, export, fallback=fallback).run([table.name], run_time)
    filesystem, path = files.resolve_path(spark, bronze_root)
    filesystem.delete(path, False)
    return lake, fallback
