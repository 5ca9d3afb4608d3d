"""Word shingle sets and Jaccard comparison with prefix filtering under several global orderings.

A shingle is encoded as a 64-bit token: six high bits that decrease with its length, then 58 hash
bits. Sorting tokens thus puts the longest shingles first, which two texts are least likely to
share by chance.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.words import (
    Words,
    numbers,
    counts_to_offsets,
    splitmix64,
    window_hashes,
)

# Extra prefix length beyond the minimum that guarantees overlap for similar sets. Prefixes must
# then share several tokens, which prunes matches due to a chance shingle or a quoted passage.
MARGIN_PERCENT, MARGIN_TOKENS = 2, 2

NUM_COUNTERS = 1 << 20
_TOKENS_PER_MATMUL = 4096


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``shingle_words``-word shingles reach ``percent`` Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or self.n_orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range")

    def rest(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return the suffix length for each set size, which is below the overlap any match needs."""
        return np.maximum(
            sizes * (self.percent - MARGIN_PERCENT) // 100 - MARGIN_TOKENS, 0
        )

    def prefix(
        self, tokens: np.ndarray, order: int, crowding: np.ndarray
    ) -> np.ndarray:
        """Return a set's prefix tokens under the given global ordering.

        Every ordering puts frequent shingles last, using the frequency levels in ``crowding``. To
        break ties, order 0 puts long shingles first and each other order uses its own permutation.
        Under any ordering, the overlap of two sets is at most their prefix overlap plus the longer
        suffix length (``rest``).
        """
        if order:
            tokens = tokens[np.argsort(splitmix64(tokens, order))]
        by_frequency = np.argsort(crowding[counter_index(tokens)], kind="stable")
        return tokens[by_frequency[: len(tokens) - self.rest(len(tokens))]]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle tokens in ascending order.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = counts_to_offsets(
        numbers(pc.binary_length(words.vocabulary))[words.codes]
    )

    def encode_shingles(start: int, stop: int, width: int) -> np.ndarray:
        hashed = splitmix64(window_hashes(hashes[start:stop], range(width)))
        lengths = (
            byte_offsets[start + width :][: len(hashed)]
            - byte_offsets[start:][: len(hashed)]
        )
        return (63 - np.minimum(lengths, 63)).astype(np.uint64) << 58 | hashed >> 6

    all_tokens = encode_shingles(0, len(hashes), shingle_words)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start < shingle_words:
            yield encode_shingles(start, stop, max(stop - start, 1))
        else:
            sorted_tokens = np.sort(all_tokens[start : stop - shingle_words + 1])
            yield sorted_tokens[
                np.concatenate(([True], sorted_tokens[1:] != sorted_tokens[:-1]))
            ]


def counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens & (NUM_COUNTERS - 1)).astype(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize each counter's excess over the median on a logarithmic scale."""
    return np.ceil(4 * np.log2(1 + np.maximum(counts - np.median(counts), 0))).astype(
        np.uint8
    )


def links(
    left: Sequence[np.ndarray],
    right: Sequence[np.ndarray],
    crowding: np.ndarray,
    config: Similarity,
) -> np.ndarray:
    """Return the adjacency matrix of similar sets. If ``left is right``, each pair appears once.

    Candidate pairs must pass a length filter and then a prefix filter under each ordering. Sets
    with no candidates left are pruned; the remaining pairs are verified against the full sets.
    """
    sets = list(left) if left is right else [*left, *right]
    right_offset = len(sets) - len(right)
    sizes = np.array([len(token_set) for token_set in sets])
    left_sizes = sizes[: len(left), None]
    right_sizes = sizes[None, right_offset:]

    def count_overlaps(
        candidates: np.ndarray, subset_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Count the tokens each candidate pair shares after applying ``subset_fn`` to both sets."""
        counts = np.zeros(candidates.shape, np.int64)
        rows = np.flatnonzero(candidates.any(1))
        columns = np.flatnonzero(candidates.any(0))
        if len(rows):
            active = np.union1d(rows, columns + right_offset)
            indices = active.searchsorted(rows), active.searchsorted(
                columns + right_offset
            )
            counts[np.ix_(rows, columns)] = _intersection_sizes(
                [subset_fn(sets[i]) for i in active], *indices
            )
        return counts

    candidates = 100 * np.minimum(
        left_sizes, right_sizes
    ) >= config.percent * np.maximum(left_sizes, right_sizes)
    if left is right:
        candidates = np.triu(candidates, 1)
    min_overlap = -(
        -config.percent * (left_sizes + right_sizes) // (100 + config.percent)
    )
    min_prefix_overlap = min_overlap - config.rest(np.maximum(left_sizes, right_sizes))
    for order in range(config.n_orders):
        prefix = partial(config.prefix, order=order, crowding=crowding)
        candidates &= count_overlaps(candidates, prefix) >= min_prefix_overlap
    return candidates & (
        count_overlaps(candidates, lambda tokens: tokens) >= min_overlap
    )


def min_reachable_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable id for each node on both sides of an adjacency matrix."""
    unreachable = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], unreachable).min(0)
        )
        next_left = np.minimum(
            left, np.where(adjacency, right[None, :], unreachable).min(1)
        )
        if (next_left == left).all():
            return left, right
        left = next_left


def _intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``rows`` and ``columns``."""
    tokens = np.concatenate(sets)
    by_token = np.argsort(tokens)
    tokens = tokens[by_token]
    set_ids = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])[
        by_token
    ]
    equals_prev = np.concatenate(([False], tokens[1:] == tokens[:-1], [False]))
    is_shared = equals_prev[:-1] | equals_prev[1:]
    set_ids = set_ids[is_shared]
    token_ids = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    n_tokens = token_ids.max(initial=-1) + 1
    for start in range(0, n_tokens, _TOKENS_PER_MATMUL):
        low, high = token_ids.searchsorted([start, start + _TOKENS_PER_MATMUL])
        incidence = np.zeros(
            (len(sets), min(n_tokens - start, _TOKENS_PER_MATMUL)), np.float32
        )
        incidence[set_ids[low:high], token_ids[low:high] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
