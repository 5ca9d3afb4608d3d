"""Bronze inspection and compaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tillwater.errors import RowCountMismatchError
from tillwater.functions.times import batch_label
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.sources.store import Store


def build_batch_manifest(histories: dict[Table, DataFrame]) -> DataFrame:
    """Return one row per table and batch, with its label, row count and change time range.

    ``replayed_rows`` counts rows whose version already landed in an earlier batch.
    ``late_rows`` counts rows older than the latest change time in the earlier batches.
    """
    batch_keys = ["table_name", LANDED_AT]
    rows = union_all(
        history.select(
            lit(table.name).alias("table_name"),
            LANDED_AT,
            col(table.key).alias("id"),
            col(table.change_time).alias("changed_at"),
        )
        for table, history in histories.items()
    )
    # A batch contains one version per ID, so both windows see at most one row per batch.
    prior_batches_window = (
        Window.partitionBy("table_name")
        .orderBy(LANDED_AT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    high_watermarks = (
        rows.groupBy(batch_keys)
        .agg(F.max("changed_at").alias("newest"))
        .select(
            *batch_keys, F.max("newest").over(prior_batches_window).alias("frontier")
        )
    )
    version_window = Window.partitionBy("table_name", "id", "changed_at")
    versions = (
        rows.groupBy(*batch_keys, "id", "changed_at")
        .agg(count("*").alias("copies"))
        .withColumn("replayed", col(LANDED_AT) > F.min(LANDED_AT).over(version_window))
    )
    is_late = col("changed_at") < col("frontier")
    return (
        lookup(versions, high_watermarks, batch_keys)
        .groupBy(batch_keys)
        .agg(
            batch_label(col("table_name"), LANDED_AT).alias("batch_label"),
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_ids"),
            F.min("changed_at").alias("min_updated_at"),
            F.max("changed_at").alias("max_updated_at"),
            F.sum(when(col("replayed"), col("copies")).otherwise(0)).alias(
                "replayed_rows"
            ),
            F.sum(when(is_late, col("copies")).otherwise(0)).alias("late_rows"),
        )
    )


def distinct_images(history: DataFrame, table: Table) -> DataFrame:
    """Deduplicate rows that differ only in ``landed_at``. The resulting Silver is unchanged."""
    return history.groupBy(table.columns).agg(
        F.max(LANDED_AT).alias(LANDED_AT),
        F.min(LANDED_AT).alias("first_landed_at"),
        count("*").alias("copies"),
    )


def compact(history: DataFrame, table: Table, target: Store) -> DataFrame:
    """Publish deduplicated rows to ``target`` after checking that they account for every input row.

    Sorting lets Spark size the output files from the data and gives each file a narrow ID range.
    """
    with target.draft() as draft:
        draft.replace(
            table.name, distinct_images(history, table).orderBy(table.key, LANDED_AT)
        )
        compacted = draft.read(table.name)
        actual, expected = compacted.select(
            zeroifnull(F.sum("copies")), history.select(count("*")).scalar()
        ).first()
        if actual != expected:
            raise RowCountMismatchError(
                f"compacted {table.name} accounts for {actual} of {expected} rows"
            )
    return compacted
