"""Pack documents into training sequences of several allowed lengths, using best-fit bin packing.

Documents are hash-partitioned into pools of a few thousand, and each pool is packed by one task.
That is large enough to fill almost all unused capacity, and keeps memory per task bounded.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillwater.llm.rows import KEY_COLUMNS, broadcast_if_small, with_row_keys
from tillwater.llm.tokens import Encoder
from tillwater.llm.words import counts_to_offsets, slice_batches
from tillwater.scratch import materialize

SEQUENCE_SCHEMA = (
    "sequence_id long, capacity long, n_tokens long, doc_ids array<long>, "
    "piece_starts array<long>, piece_lengths array<long>, token_ids array<int>"
)
_ROW_BYTES = 64


def training_costs(
    capacities: Iterable[int], fixed_tokens: int = 32, attention_parity: int = 24_576
) -> dict[int, float]:
    """Return the training cost of one sequence of each length, in units of linear per-token cost.

    Each sequence has an overhead of ``fixed_tokens``. Attention cost is quadratic in the sequence
    length, and equals the linear cost at a length of ``attention_parity``.
    """
    return {
        size: fixed_tokens + size + size**2 / attention_parity for size in capacities
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096))


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Encode all texts and pack them. ``costs`` maps each allowed sequence length to its cost.

    Returns one row per sequence: its ``capacity``, ``n_tokens``, unpadded ``token_ids`` and, for
    each piece in order, its document id, start offset in that document and length. Only documents
    longer than the largest capacity are split, into full-length pieces and a remainder. Every token
    of every row appears in exactly one sequence. The result is independent of input partitioning,
    unless the duplicates of a single row are enough to fill a pool.

    A null or empty text encodes to just the end-of-text token. Null and duplicate ids are passed
    through, other columns are ignored, and empty input produces no sequences.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "packing needs at least one capacity, and all must be positive"
        )
    id_type = np.dtype(encoder.id_type)
    max_piece_bytes = max(costs) * encoder.id_bytes

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            pieces = [
                (
                    row_index,
                    start // id_type.itemsize,
                    token_ids[start : start + max_piece_bytes],
                )
                for row_index, token_ids in enumerate(
                    encoder.encode(batch["text"]).to_pylist()
                )
                for start in range(0, len(token_ids), max_piece_bytes)
            ]
            row_indices, starts, token_ids = map(pa.array, zip(*pieces))
            doc_keys = batch.select(["doc_id", "lot"]).take(row_indices)
            yield doc_keys.append_column("start", starts).append_column(
                "ids", token_ids
            )

    def pack_group(group_key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_pool(group_key[0].as_py(), pieces, costs, id_type)

    rows, n_pools = _with_partition_keys(docs, pool_bytes)
    return (
        rows.mapInArrow(
            encode_and_split, "doc_id long, lot long, start long, ids binary"
        )
        .withColumn("pool", pmod(xxhash64("lot", "start"), lit(n_pools)).cast("int"))
        # Hash partitioning would give some tasks several pools, buffered while the first is written.
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack pieces of the given lengths into bins, returning each bin's capacity and piece indices.

    In order of decreasing length, each piece goes into the open bin with the tightest fit. If none
    fits, a new bin is opened at the capacity with the lowest cost per token, given how well the
    remaining pieces could fill it. Finally, each bin gets the cheapest capacity that fits its load.
    """
    order = sorted(range(len(lengths)), key=lengths.__getitem__)
    remaining_lengths = [lengths[piece] for piece in order]
    capacities = sorted(costs)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    while order:
        piece, length = order.pop(), remaining_lengths.pop()
        if (best_fit := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space = _choose_bin_capacity(length, remaining_lengths, costs)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(piece)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))

    def find_cheapest_capacity(pieces: list[int]) -> int:
        load = sum(lengths[piece] for piece in pieces)
        return min(capacities[bisect_left(capacities, load) :], key=costs.__getitem__)

    return [(find_cheapest_capacity(pieces), pieces) for pieces in bins]


def _choose_bin_capacity(
    length: int, remaining_lengths: list[int], costs: Mapping[int, float]
) -> int:
    def cost_per_token(size: int) -> float:
        free_space = size - length
        index = len(remaining_lengths)
        while (index := bisect_right(remaining_lengths, free_space, hi=index) - 1) >= 0:
            free_space -= remaining_lengths[index]
        return costs[size] / (size - free_space)

    return min((size for size in sorted(costs) if size >= length), key=cost_per_token)


def _with_partition_keys(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a partition key (``lot``) for pool assignment, and the number of pools.

    Duplicate rows share a key, unless their total size exceeds a pool, in which case it is salted.
    """
    rows = with_row_keys(docs)
    size_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("weight")
    key_sizes = materialize(
        rows.groupBy(*KEY_COLUMNS).agg(size_bytes, count("*").alias("repeats"))
    )
    total_bytes = key_sizes.agg(F.sum("weight")).first()[0] or 1
    skewed_keys = key_sizes.where((col("weight") > pool_bytes) & (col("repeats") > 1))
    salt = when(col("repeats").isNotNull(), monotonically_increasing_id())
    keyed_rows = rows.join(broadcast_if_small(skewed_keys), KEY_COLUMNS, "left").select(
        "doc_id", xxhash64(*KEY_COLUMNS, salt).alias("lot"), "text"
    )
    return keyed_rows, math.ceil(total_bytes / pool_bytes)


def _pack_pool(
    pool_id: int, pieces: pa.Table, costs: Mapping[int, float], id_type: np.dtype
) -> pa.Table:
    pieces = pieces.sort_by([("lot", "ascending"), ("start", "ascending")])
    lengths = (
        pc.binary_length(pieces["ids"]).to_numpy().astype(np.int64) // id_type.itemsize
    )
    capacities, bins = zip(*best_fit_decreasing(lengths.tolist(), costs))
    order = np.concatenate(bins)
    pieces = pieces.take(order)
    lengths = lengths[order]
    piece_offsets = counts_to_offsets([len(bin_pieces) for bin_pieces in bins])
    token_offsets = counts_to_offsets(lengths)[piece_offsets]
    token_ids = np.frombuffer(b"".join(pieces["ids"].to_pylist()), id_type).astype(
        np.int32
    )
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(len(bins)),
            "capacity": list(capacities),
            "n_tokens": np.diff(token_offsets),
            "doc_ids": pa.ListArray.from_arrays(
                piece_offsets, pieces["doc_id"].combine_chunks()
            ),
            "piece_starts": pa.ListArray.from_arrays(
                piece_offsets, pieces["start"].to_numpy()
            ),
            "piece_lengths": pa.ListArray.from_arrays(piece_offsets, lengths),
            "token_ids": pa.ListArray.from_arrays(token_offsets, token_ids),
        }
    )
