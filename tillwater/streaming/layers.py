"""Streaming jobs that maintain Silver and Gold from Bronze files, converging to a full rebuild."""

from operator import itemgetter

from pyspark.sql import DataFrame

from tillwater.model.spec import Table
from tillwater.plans.gold import GOLD_INPUTS, PRODUCT_PERFORMANCE
from tillwater.plans.gold_refresh import refresh_gold
from tillwater.plans.silver import merge_into_silver
from tillwater.sources.store import Draft
from tillwater.streaming.runner import StreamJob, select_stream_rows, side_by_side


def silver_stream(table: Table) -> StreamJob:
    """Build a job that merges each micro-batch into a Silver table."""
    return StreamJob(
        inputs={table.name: table.landed_schema},
        output=table.name,
        prepare=itemgetter(table.name),
        apply=lambda draft, batch_df: merge_into_silver(draft, table, batch_df),
    )


def gold_stream() -> StreamJob:
    """Build a job that incrementally updates product performance from orders, items and products."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        refresh_gold(
            draft,
            {table: select_stream_rows(batch_df, table.name) for table in GOLD_INPUTS},
        )

    inputs = {table.name: table.landed_schema for table in GOLD_INPUTS}
    return StreamJob(inputs, PRODUCT_PERFORMANCE, side_by_side, process_batch)
