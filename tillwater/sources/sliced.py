"""Incremental updates by key, at a cost proportional to the change rather than the table size.

Tables are range-partitioned into slices on an integer or timestamp column. Ids are sequential and
most changes affect recent rows, so a batch touches few slices, and only those are rewritten. Within
them, only rows matching the batch's keys are processed; the rest are copied without a shuffle.
The ranges widen as the table grows, which bounds the partition count even for sparse keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tillwater.sources.store import Draft

# Initially, a slice covers the values that differ only in this many low-order bits.
INITIAL_SLICE_BITS = 20
MAX_SLICES = 1024
MAX_RANGES = 32

# A batch's keys are broadcast if they fit in this many rows, either as is or as bitmasks of 64
# consecutive ids. Otherwise the join with the stored rows falls back to a shuffle.
MAX_BROADCAST_KEYS = 2_000_000

# A task writes one file per slice it has rows for. Above this limit, rebalance changed rows first.
MAX_FILES_PER_TASK = 8
# Each revision can add a file to a slice, so compact the copied rows at this interval.
REVISIONS_PER_COMPACTION = 32

_SLICE = "_slice"


@dataclass(frozen=True)
class Slices:
    """Slices affected by a batch, split into ``rows`` matching its keys and all ``others``."""

    draft: Draft
    name: str
    column: str
    bits: int
    parts: list[str]
    recut: bool
    rows: DataFrame
    others: DataFrame

    def replace(self, rows: DataFrame) -> None:
        """Replace the matched rows with ``rows``. Each must have one of the batch's keys."""
        revision = self.draft.notes(self.name).get("revisions", 0) + 1
        slice_id = _slice_id(self.column, self.bits)
        changed = rows.withColumn(_SLICE, slice_id)
        copied = self.others.withColumn(_SLICE, slice_id)
        if self.recut or revision % REVISIONS_PER_COMPACTION == 0:
            output_df = changed.unionByName(copied).hint("rebalance", _SLICE)
        elif len(self.parts) > MAX_FILES_PER_TASK:
            output_df = changed.hint("rebalance", _SLICE).unionByName(copied)
        else:
            output_df = changed.unionByName(copied)
        self.draft.put_parts(self.name, output_df, _SLICE, self.parts)
        self.draft.annotate(
            self.name, slice_bits={self.column: self.bits}, revisions=revision
        )


def _slice_sizes(rows: DataFrame, column: str, bits: int) -> dict[int, int]:
    """Count rows per slice, collecting just enough to detect more than ``MAX_SLICES`` slices."""
    return dict(rows.groupBy(_slice_id(column, bits)).count().take(MAX_SLICES + 1))


def open_slices(
    draft: Draft,
    name: str,
    key: str,
    batch_df: DataFrame,
    by_time: tuple[str, timedelta] | None = None,
    slice_sizes: Callable[[DataFrame, str, int], dict[int, int]] = _slice_sizes,
) -> Slices:
    """Open the slices a batch affects. A new table starts empty, with the batch's schema.

    The table is partitioned by ``key``, unless ``by_time`` gives a timestamp column and a lookback.
    Then a batch row can affect stored rows with its key from its timestamp minus the lookback on.

    The whole table is opened if the ranges must widen or it was stored with a different layout.
    """
    column, lookback = by_time or (key, None)
    stored_bits = draft.notes(name).get("slice_bits", {}).get(column)
    bits = stored_bits or INITIAL_SLICE_BITS
    existing_slices = set(map(int, draft.parts(name))) if stored_bits else set()
    while True:
        row_counts = slice_sizes(batch_df, column, bits)
        if len(existing_slices | row_counts.keys()) <= MAX_SLICES:
            break
        bits, existing_slices = bits + 3, {
            slice_id >> 3 for slice_id in existing_slices
        }

    affected_slices = set(row_counts)
    if lookback is not None and affected_slices:
        (min_slice_id,) = batch_df.agg(F.min(_slice_id(column, bits, lookback))).first()
        affected_slices |= {
            slice_id for slice_id in existing_slices if slice_id >= min_slice_id
        }
    needs_repartition = name in draft and bits != stored_bits
    parts = (
        draft.parts(name) if needs_repartition else [str(s) for s in affected_slices]
    )
    stored_df = draft.read_or_empty(name, batch_df.schema, parts)

    matched_df, unmatched_df = _split_by_keys(
        stored_df, key, batch_df, sum(row_counts.values())
    )
    return Slices(
        draft, name, column, bits, parts, needs_repartition, matched_df, unmatched_df
    )


def open_slices_for_tables(
    draft: Draft, names: Sequence[str], key: str, batch_df: DataFrame
) -> list[Slices]:
    """Open slices of several tables, reusing the batch's row counts where partitioning matches."""
    cached_sizes = cache(_slice_sizes)
    return [
        open_slices(draft, name, key, batch_df, slice_sizes=cached_sizes)
        for name in names
    ]


def filter_by_keys(stored_df: DataFrame, key: str, batch_df: DataFrame) -> DataFrame:
    """Return rows matching the batch's keys, from a table not partitioned by that sequential id.

    The keys are reduced to a few range predicates, so the scan can skip files outside them.
    """
    range_stats = [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        count("*").alias("size"),
    ]
    for bits in range(INITIAL_SLICE_BITS, 64, 3):
        ranges = (
            batch_df.groupBy(_slice_id(key, bits))
            .agg(*range_stats)
            .take(MAX_RANGES + 1)
        )
        if len(ranges) <= MAX_RANGES:
            break
    in_range = reduce(
        or_, (col(key).between(r.low, r.high) for r in ranges), lit(False)
    )
    return _split_by_keys(
        stored_df.where(in_range), key, batch_df, sum(r.size for r in ranges)
    )[0]


def _split_by_keys(
    stored_df: DataFrame, key: str, batch_df: DataFrame, batch_size: int
) -> list[DataFrame]:
    """Split the stored rows into those that match a key in the batch and those that do not."""
    keys_df = batch_df.select(col(key).alias("_key"))
    join_condition = col(key).eqNullSafe(col("_key"))
    is_integral = all(
        isinstance(df.schema[key].dataType, IntegralType)
        for df in (stored_df, batch_df)
    )
    if batch_size <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    elif (
        is_integral
        and (masks_df := _id_bitmasks(batch_df, key)).count() <= MAX_BROADCAST_KEYS
    ):
        block, bit = _block_and_bit(key)
        keys_df = broadcast(masks_df)
        join_condition = (block == col("_block")) & (bit.bitwiseAND(col("_mask")) != 0)
    else:
        keys_df = keys_df.distinct()
    return [
        stored_df.join(keys_df, join_condition, how)
        for how in ("left_semi", "left_anti")
    ]


def _id_bitmasks(rows: DataFrame, key: str) -> DataFrame:
    """Encode ids as an exact bitmap: one ``_mask`` per non-empty ``_block``, one bit per id."""
    block, bit = _block_and_bit(key)
    return rows.groupBy(block.alias("_block")).agg(bit_or(bit).alias("_mask"))


def _block_and_bit(key: str) -> tuple[Column, Column]:
    """Return an id's block of 64 and its bit within it. Null maps to a reserved sentinel block."""
    value = col(key).cast("long")
    block = coalesce(shiftright(value, 6), lit(2**62))
    bit_offset = zeroifnull(value).bitwiseAND(63).cast("int")
    return block, call_function("shiftleft", lit(1).cast("long"), bit_offset)


def _slice_id(column: str, bits: int, lookback: timedelta | None = None) -> Column:
    value = col(column) - lookback if lookback else col(column)
    return shiftright(zeroifnull(value.cast("long")), bits)
