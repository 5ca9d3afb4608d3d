"""Replay a ledger of counter changes in commit order, processing segments in parallel.

The ledger is partitioned into *segments* of consecutive entries. Each task replays one segment
sequentially from assumed initial counts, resolving conflict chains of any length within it. A
running sum of the segments' deltas gives corrected initial counts, and segments whose assumptions
were wrong are replayed. A segment depends only on earlier ones, so this converges to the unique
serial result. The number of passes is one more than the maximum number of segment boundaries
crossed by a conflict chain.

A hot counter that every transaction touches does not force segments to merge: it produces one row
per segment.
"""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup, mark_present
from tillwater.operators.ranking import running_totals
from tillwater.scratch import IterationCheckpointer, materialize
from tillwater.workers import ship_package

COMMIT_ORDER = "commit_order"
COUNTER_KEY = ["counter", "value"]
STRETCH_ENTRIES = 50_000

# A block contains complete transactions and forms one segment, unless it is a single oversized
# transaction. That block is split into multiple segments, numbered by ``piece``.
_SEGMENT_KEY = ["block", "piece"]
_UNSPLIT_BLOCK = -1

# Each result row is a constraint violation, a segment's net change to a counter, or a failure
# marker for a segment of a split transaction.
_REPLAY_RESULT_SCHEMA = (
    "block long, piece long, write_id long, commit_order long, complaint string, skips boolean,"
    " counter string, value string, opening long, assumed long, moved long, failed boolean"
)


def replay(entries: DataFrame, known_violations: DataFrame) -> DataFrame:
    """Return the violations found by replaying ``entries``, accounting for ``known_violations``."""
    relevant_violations = lookup(
        known_violations,
        entries.select(COMMIT_ORDER).distinct(),
        COMMIT_ORDER,
        "left_semi",
    )
    ledger = materialize(
        _assign_segments(union_all([entries, relevant_violations], fill_missing=True))
    )
    result_checkpointer = IterationCheckpointer()
    count_checkpointer = IterationCheckpointer()
    results = result_checkpointer.store(
        _replay_segments(ledger.withColumn("count", col("opening")))
    )
    while True:
        initial_counts = count_checkpointer.store(_compute_initial_counts(results))
        stale_segments = (
            initial_counts.where(col("assumed") != col("count"))
            .select(_SEGMENT_KEY)
            .distinct()
        )
        if stale_segments.isEmpty():
            return results.where(isnotnull("write_id")).select(known_violations.columns)
        counts = initial_counts.select(*_SEGMENT_KEY, *COUNTER_KEY, "count")
        retry_entries = lookup(ledger, stale_segments, _SEGMENT_KEY).join(
            counts, [*_SEGMENT_KEY, *COUNTER_KEY], "left"
        )
        unchanged_results = lookup(results, stale_segments, _SEGMENT_KEY, "left_anti")
        results = result_checkpointer.store(
            unchanged_results.unionByName(_replay_segments(retry_entries))
        )


def _assign_segments(entries: DataFrame) -> DataFrame:
    statement_key = [COMMIT_ORDER, "write_id"]
    sizes = entries.groupBy(statement_key).count()
    slot = floor((col("end") - col("count")) / STRETCH_ENTRIES).alias("slot")
    slots = running_totals(sizes, statement_key, {"end": col("count")}).select(
        *statement_key, slot
    )
    is_oversized = (F.max("slot") - F.min("slot") > 1).cast("int")
    blocks = slots.groupBy(COMMIT_ORDER).agg(
        (2 * F.min("slot") + is_oversized).alias("block")
    )
    piece = (
        when(col("block") % 2 == 1, col("slot"))
        .otherwise(_UNSPLIT_BLOCK)
        .alias("piece")
    )
    segments = lookup(slots, blocks, COMMIT_ORDER).select(
        *statement_key, "block", piece
    )
    return entries.join(segments, statement_key)


def _compute_initial_counts(results: DataFrame) -> DataFrame:
    """Compute each segment's initial ``count`` per counter from the deltas of earlier segments.

    A failed transaction's deltas are visible only to later segments of the same transaction.
    """
    deltas = results.where(isnotnull("counter"))
    deltas = mark_present(deltas, results.where("failed"), "block", "undone")
    is_rolled_back = col("undone")
    delta = col("moved")
    preceding = Window.orderBy(*_SEGMENT_KEY).rowsBetween(Window.unboundedPreceding, -1)
    committed = F.sum(when(~is_rolled_back, delta)).over(
        preceding.partitionBy(*COUNTER_KEY)
    )
    uncommitted = F.sum(when(is_rolled_back, delta)).over(
        preceding.partitionBy(*COUNTER_KEY, "block")
    )
    count = col("opening") + zeroifnull(committed) + zeroifnull(uncommitted)
    return deltas.select(*_SEGMENT_KEY, *COUNTER_KEY, "assumed", count.alias("count"))


def _replay_segments(ledger: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_REPLAY_RESULT_SCHEMA))

    def replay_arrow_segment(segment: pa.Table) -> pa.Table:
        entries = sorted(segment.to_pylist(), key=itemgetter(COMMIT_ORDER, "write_id"))
        segment_key = {name: entries[0][name] for name in _SEGMENT_KEY}
        results = _replay_segment(
            entries, is_whole=segment_key["piece"] == _UNSPLIT_BLOCK
        )
        return pa.Table.from_pylist(
            [segment_key | result for result in results], schema
        )

    ship_package(ledger.sparkSession)
    return ledger.groupBy(_SEGMENT_KEY).applyInArrow(
        replay_arrow_segment, _REPLAY_RESULT_SCHEMA
    )


def _replay_segment(entries: list[dict], is_whole: bool) -> list[dict]:
    """Replay one segment's entries, given in commit order, and return its result rows.

    An entry without a counter is a known violation. ``is_whole`` is true when the segment contains
    complete transactions rather than part of a split one.
    """
    get_key = itemgetter(*COUNTER_KEY)
    deltas = Counter()
    results = []
    for _, transaction in groupby(entries, itemgetter(COMMIT_ORDER)):
        pending, failed = Counter(), False
        for _, rows in groupby(transaction, itemgetter("write_id")):
            statement_entries, violations = list(rows), []
            for entry in statement_entries:
                if entry["counter"] is None:
                    violations.append(entry)
                elif entry["needs_rows"] is not None:
                    count = (
                        entry["count"]
                        + deltas[get_key(entry)]
                        + pending[get_key(entry)]
                    )
                    if entry["needs_rows"] != (count > 0):
                        violations.append(entry)
                        results.append(entry | {"counter": None})
            if violations:
                failed |= not any(violation["skips"] for violation in violations)
            else:
                for entry in statement_entries:
                    pending[get_key(entry)] += entry["moves"]
        if not (failed and is_whole):
            deltas.update(pending)
        if failed and not is_whole:
            results.append({"failed": True})

    assumed_counts = {
        get_key(row): row["count"] for row in entries if row["needs_rows"] is not None
    }
    base_counts = {
        get_key(row): row["opening"] for row in entries if row["counter"] is not None
    }
    return results + [
        dict(
            zip(COUNTER_KEY, key),
            opening=base_count,
            assumed=assumed_counts.get(key),
            moved=deltas[key],
        )
        for key, base_count in base_counts.items()
    ]
