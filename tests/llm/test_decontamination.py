"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    random_words,
    random_text,
)
from tillwater.llm import decontamination, queries
from tillwater.llm.decontamination import OverlapConfig
from tillwater.operators.frames import literal_frame


def benchmark(spark, rows):
    return literal_frame(spark, rows, "item_id long, text string")


def brute_force_overlaps(docs: list[list[str]], items: list[list[str]]) -> Counter:
    """Compute the expected overlaps by checking every window of every document-item alignment."""
    overlaps = Counter()
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            window, max_mismatches = (
                (13, 2) if len(item) >= 13 else (max(len(item), 7), 0)
            )
            for offset in range(-len(item), len(doc)):
                span = range(max(offset, 0), min(offset + len(item), len(doc)))
                matched = set()
                for start in range(span.start, span.stop - window + 1):
                    hits = [
                        n
                        for n in range(start, start + window)
                        if doc[n] == item[n - offset]
                    ]
                    matched.update(hits if len(hits) >= window - max_mismatches else ())
                if matched:
                    overlaps[
                        doc_id, item_id, min(matched), max(matched), len(matched)
                    ] += 1
    return overlaps


@pytest.mark.parametrize("block_bits", [decontamination.MAX_BLOCK_BITS, 1])
def test_overlaps_match_brute_force_at_any_filter_saturation(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BITS", block_bits)
    rng = random.Random(13)
    items = [random_words(rng, length) for length in (3, 6, 7, 12, 13, 20, 40)]
    items += [items[-1], ["la"] * 15]
    docs = []
    for _ in range(80):
        doc = random_words(rng, rng.choice([0, 1, 30]))
        for item in rng.choices(items, k=2):
            mutation_rate, excerpt = (
                rng.choice([0, 0.1, 0.25]),
                item[rng.choice([0, 0, 5]) :],
            )
            doc += [
                word if rng.random() >= mutation_rate else "other" for word in excerpt
            ]
            doc += random_words(rng, rng.choice([0, 2, 30]))
        docs.append(doc)
    overlaps = decontamination.find_overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert (
        Counter(map(tuple, overlaps.collect()))
        == brute_force_overlaps(docs, items)
        != Counter()
    )


def test_flags_reformatted_and_embedded_passages_but_not_edge_case_rows(
    spark, no_broadcasts
):
    rng = random.Random(14)
    words = [*random_words(rng, 15), "été"]
    item = " ".join(words)
    contaminated = [
        (1, ", — ".join(words).upper()),
        (2, f"{random_text(rng, 400_000)} {item}"),
        (None, item),
    ]
    contaminated += [(3, item)] * 40
    item_halves = [(4, " ".join(words[:8])), (5, " ".join(words[8:]))]
    docs = documents(spark, contaminated + item_halves + EDGE_CASE_ROWS)
    items = benchmark(spark, [(None, item), (None, item), (2, None), (3, "")])

    flags = decontamination.flag_contaminated(docs, items).collect()
    assert Counter(map(tuple, flags)) == Counter(
        [(doc_id, True, 1, 16) for doc_id, _ in contaminated]
        + [(doc_id, False, 0, 0) for doc_id, _ in item_halves + EDGE_CASE_ROWS]
    )
    clean_df = decontamination.drop_contaminated(docs, items)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        item_halves + EDGE_CASE_ROWS
    )
    assert_preserves_columns(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "one two three four five six seven eight")]
    flag = decontamination.flag_contaminated
    assert flag(documents(spark, []), benchmark(spark, rows)).collect() == []
    assert flag(documents(spark, rows), benchmark(spark, [])).collect() == [
        (1, False, 0, 0)
    ]


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("1111111",))


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus, corpus_rows):
    items = [row.text for row in queries.table(spark, corpus, "benchmark").collect()]
    full_match_ids = {
        doc_id for doc_id, text in corpus_rows if any(item in text for item in items)
    }
    parts = [item[i : i + 40] for item in items for i in range(0, len(item) - 40, 20)]
    partial_match_ids = {
        doc_id for doc_id, text in corpus_rows if any(part in text for part in parts)
    }
    flags = queries.benchmark_leaks(spark, corpus).collect()
    assert len(flags) == len(corpus_rows)
    assert (
        set()
        < full_match_ids
        <= {row.doc_id for row in flags if row.contaminated}
        <= partial_match_ids
    )
