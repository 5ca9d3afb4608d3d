import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_preserves_columns,
    documents,
    random_words,
    random_text,
    split_words,
)
from tillwater.llm import jaccard, queries, shingles
from tillwater.llm.shingles import NUM_COUNTERS, Similarity


def brute_force_jaccard_join(rows: list[tuple], similarity: Similarity) -> Counter:
    """Compute the expected Jaccard join result by comparing every pair of documents."""

    def to_shingles(text: str | None) -> set:
        words = split_words(ascii_lower(text))
        width = min(similarity.shingle_words, len(words))
        return {
            " ".join(words[i : i + width])
            for i in range(len(words) - width + 1)
            if width
        }

    sets = [to_shingles(text) for _, text in rows]
    components = [{idx} for idx in range(len(rows))]
    degrees = Counter()
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if 100 * min(len(left), len(right)) < similarity.percent * max(
            len(left), len(right), 1
        ):
            continue
        overlap = len(left & right)
        if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
            degrees.update((i, j))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    min_ids = [
        min({rows[idx][0] for idx in members} - {None}, default=None)
        for members in components
    ]
    return Counter(
        (row[0], len(sets[idx]), min_ids[idx], degrees[idx])
        for idx, row in enumerate(rows)
    )


def generate_near_duplicates(
    rng: random.Random, length: int, count: int, drift: bool
) -> list[str]:
    """Generate near-duplicates of one text. With ``drift``, derive each from the previous one."""
    original, texts = random_words(rng, length), []
    for _ in range(count):
        words = original if drift else list(original)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng, rng.randint(len(words) < 3, 1)
            )
        texts.append(rng.choice([" ", "\n "]).join(words))
    return texts


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(1, 50, n_orders=5)]
)
def test_clusters_chains_and_edge_case_rows_match_brute_force(
    spark, monkeypatch, no_broadcasts, similarity
):
    monkeypatch.setattr(jaccard, "CELL_SETS", 16)
    rng = random.Random(10)
    texts = generate_near_duplicates(
        rng, 100, 150, drift=False
    ) + generate_near_duplicates(rng, 120, 40, drift=True)
    texts += [
        text
        for length in range(1, 80, 4)
        for text in generate_near_duplicates(rng, length, 4, drift=False)
    ]
    texts += [
        *generate_near_duplicates(rng, 30_000, 3, drift=False),
        "ÉCOLE Two",
        "ÉCOLE two",
        "école two",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    actual = jaccard.jaccard_join(documents(spark, rows), similarity).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(rows, similarity)


def test_extra_orderings_prune_candidates_without_false_negatives():
    rng = np.random.default_rng(11)
    universe = np.sort(rng.integers(0, 2**63, 30, np.uint64))
    sets = [universe[rng.random(30) < 0.75] for _ in range(80)]
    frequencies = rng.integers(0, 2, NUM_COUNTERS, np.uint8)
    similarity = Similarity(1, 80, n_orders=8)

    def find_candidates(order: int) -> set:
        prefixes = [{*similarity.prefix(hashes, order, frequencies)} for hashes in sets]
        return {
            (i, j)
            for i, j in combinations(range(80), 2)
            if len(prefixes[i] & prefixes[j]) > 1
        }

    similar_pairs = {
        (i, j)
        for i, j in combinations(range(80), 2)
        if 100 * len({*sets[i]} & {*sets[j]}) >= 80 * len({*sets[i]} | {*sets[j]})
    }
    assert (
        set()
        < similar_pairs
        < set.intersection(*map(find_candidates, range(8)))
        < find_candidates(0)
    )
    assert {
        *zip(*shingles.links(sets, sets, frequencies, similarity).nonzero())
    } == similar_pairs


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rng = random.Random(12)
    words = random_words(rng, 104)
    other_words = random_words(rng, 104)
    repeated = random_text(rng, 30)
    at_threshold = [(2, " ".join(words)), (1, " ".join(words[:84]))]
    below_threshold = [(3, " ".join(other_words)), (4, " ".join(other_words[:83]))]
    duplicates = [(None, repeated), (6, repeated.upper()), (5, repeated), (5, repeated)]
    null_or_empty = [(7, None), (8, ""), (8, "")]
    docs = documents(spark, at_threshold + below_threshold + duplicates + null_or_empty)
    deduped = jaccard.drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped.collect()) == [1, 3, 4, 5, 7, 8, 8]
    assert_preserves_columns(deduped)


def test_dedup_of_large_sparse_clusters_matches_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard, "CELL_SETS", 8)
    rng = random.Random(13)
    similarity = Similarity(3, 90)
    texts = generate_near_duplicates(
        rng, 70, 200, drift=False
    ) + generate_near_duplicates(rng, 200, 80, drift=True)
    texts += generate_near_duplicates(rng, 150, 100, drift=False) + [
        random_text(rng, 40) for _ in range(20)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    deduped = jaccard.drop_near_duplicates(documents(spark, rows), similarity).collect()
    expected_ids = {
        component for _, _, component, _ in brute_force_jaccard_join(rows, similarity)
    }
    assert sorted(row.doc_id for row in deduped) == sorted(expected_ids)


def test_dedup_of_large_cluster_compares_about_one_tile_per_cell(spark, monkeypatch):
    original_compare = jaccard._compare
    tile_counts = []

    def compare_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(jaccard, "CELL_SETS", 16)
    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    base_text = random_text(random.Random(14), 100)
    n_cells = 100
    rows = [(n, f"{base_text} copy{n}") for n in range(16 * n_cells)]
    deduped = jaccard.drop_near_duplicates(documents(spark, rows)).collect()
    assert [row.doc_id for row in deduped] == [0]
    assert sum(tile_counts) < 2 * n_cells


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.jaccard_join(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force(spark, corpus, corpus_rows):
    actual = queries.near_duplicate_classes(spark, corpus).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(
        corpus_rows, Similarity(3, 90)
    )
