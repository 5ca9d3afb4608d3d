import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tillwater.llm import queries
from tillwater.llm.packing import best_fit_decreasing, pack_documents, training_costs

COSTS = training_costs((16, 32, 64), fixed_tokens=1, attention_parity=256)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_packs_each_piece_once_using_smallest_sufficient_capacity(lengths):
    bins = best_fit_decreasing(lengths, COSTS)
    assert sorted(piece for _, pieces in bins for piece in pieces) == list(
        range(len(lengths))
    )
    for capacity, pieces in bins:
        assert capacity == min(
            size for size in COSTS if size >= sum(lengths[i] for i in pieces)
        )


def test_assigns_piece_to_best_fitting_bin():
    assert best_fit_decreasing([12, 10, 9, 1], {20: 1}) == [(20, [0]), (20, [1, 2, 3])]


def test_selects_new_bin_capacity_by_cost():
    assert [size for size, _ in best_fit_decreasing([8] * 4, {8: 8, 16: 20})] == [8] * 4
    assert [size for size, _ in best_fit_decreasing([8] * 4, {8: 8, 16: 12})] == [
        16
    ] * 2
    # Three pieces of length 5 need less padding in one large bin than in three small ones.
    assert [size for size, _ in best_fit_decreasing([5] * 3, {8: 8, 16: 20})] == [16]


def test_downsizes_underfilled_bin():
    assert best_fit_decreasing([10, 10, 6], {10: 11, 16: 16}) == [
        (16, [1, 2]),
        (10, [0]),
    ]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    lengths = (
        np.random.default_rng(1)
        .lognormal(2.3, 0.9, 3000)
        .clip(1, 64)
        .astype(int)
        .tolist()
    )
    mixed, max_only = (
        best_fit_decreasing(lengths, costs) for costs in (COSTS, {64: COSTS[64]})
    )
    assert sum(COSTS[size] for size, _ in mixed) < 0.97 * COSTS[64] * len(max_only)


def test_packs_every_token_once_for_edge_case_long_and_skewed_rows(
    spark, no_broadcasts
):
    rng = random.Random(7)
    encoder = queries.word_encoder()
    rows = [(n, random_text(rng, rng.randint(1, 30))) for n in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (300, random_text(rng, 5000)),
        *[(301, "a hot row")] * 500,
    ]
    sequences = pack_documents(
        documents(spark, rows), encoder, COSTS, pool_bytes=10_000
    ).collect()

    actual = Counter()
    for row in sequences:
        assert (
            row.n_tokens == len(row.token_ids) == sum(row.piece_lengths) <= row.capacity
        )
        pieces = np.split(row.token_ids, np.cumsum(row.piece_lengths)[:-1])
        actual.update(zip(row.doc_ids, row.piece_starts, map(tuple, pieces)))
    encoded = encoder.encode(pa.array([text or "" for _, text in rows])).to_pylist()
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 64]))
        for (doc_id, _), ids in zip(
            rows, (np.frombuffer(buffer, "<u2") for buffer in encoded)
        )
        for start in range(0, len(ids), 64)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences if 301 in row.doc_ids}) > 5


def test_handles_empty_input_and_rejects_empty_capacities(spark):
    assert pack_documents(documents(spark, []), queries.word_encoder()).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(documents(spark, []), queries.word_encoder(), {})


def test_corpus_packing_is_efficient_and_independent_of_partitioning(spark, corpus):
    sequences = queries.packed_sequences(spark, corpus).drop("token_ids").collect()
    assert sum(row.n_tokens for row in sequences) > 0.97 * sum(
        row.capacity for row in sequences
    )
    assert len({row.capacity for row in sequences}) > 1
    repartitioned = queries.table(spark, corpus, "documents").repartition(5)
    repacked = (
        pack_documents(repartitioned, queries.word_encoder())
        .drop("token_ids")
        .collect()
    )
    assert sorted(repacked) == sorted(sequences)
