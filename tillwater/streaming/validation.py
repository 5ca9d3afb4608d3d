"""Streaming validation of the application's write statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tillwater.functions.times import utc_hour
from tillwater.model.requests import REQUEST_SCHEMA
from tillwater.operators.frames import union_all
from tillwater.scratch import materialized
from tillwater.session import run_concurrently
from tillwater.sources.store import Draft
from tillwater.streaming.runner import NamedDataFrames, StreamJob
from tillwater.writes.statements import (
    PROBLEM,
    REJECTED,
    parse_statements,
    get_rejected_statements,
    valid,
)

REQUESTS = "write_requests"
ACCEPTED = "accepted_statements"
HOURLY_COUNTS = "statement_counts"

_GROUP_KEYS = ["issued_hour", "table_name", "verb"]
_COUNT_COLUMNS = ["valid_statements", "invalid_statements"]


def build_validation_job() -> StreamJob:
    """Build the job that writes accepted statements, rejections with reasons, and hourly counts."""
    return StreamJob(
        {REQUESTS: REQUEST_SCHEMA}, HOURLY_COUNTS, _validate_requests, _route_batch
    )


def _validate_requests(streams: NamedDataFrames) -> DataFrame:
    return parse_statements(streams[REQUESTS]).select(*REQUEST_SCHEMA.names, PROBLEM)


def _route_batch(draft: Draft, batch: DataFrame) -> None:
    part_name = f"{len(draft.parts(ACCEPTED)):010d}"
    with materialized(_filter_new_statements(draft, batch)) as statements:
        run_concurrently(
            draft.spark,
            lambda: draft.put_part(
                ACCEPTED, part_name, valid(statements).drop(PROBLEM)
            ),
            lambda: draft.put_part(
                REJECTED, part_name, get_rejected_statements(statements)
            ),
            lambda: draft.replace(
                HOURLY_COUNTS, _merge_hourly_counts(draft, statements)
            ),
        )


def _filter_new_statements(draft: Draft, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop statements that were already processed.

    Write ids increase over time, so the scan for duplicates can skip older files.
    """
    tables = (
        draft.read_or_empty(name, REQUEST_SCHEMA) for name in (ACCEPTED, REJECTED)
    )
    processed_ids = union_all(table.select("write_id") for table in tables)
    recent_ids = processed_ids.where(
        col("write_id") >= batch.select(F.min("write_id")).scalar()
    )
    return batch.distinct().join(recent_ids, "write_id", "left_anti")


def _merge_hourly_counts(draft: Draft, statements: DataFrame) -> DataFrame:
    is_valid = isnull(PROBLEM)
    increments = statements.select(
        utc_hour("issued_at"),
        "table_name",
        "verb",
        is_valid.cast("long"),
        (~is_valid).cast("long"),
    ).toDF(*_GROUP_KEYS, *_COUNT_COLUMNS)
    return (
        increments.unionByName(draft.read_or_empty(HOURLY_COUNTS, increments.schema))
        .groupBy(_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
