"""End-to-end tests on a synthetic corpus with injected toxicity, duplicates and contamination."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, random_text
from tillwater.llm.queries import word_encoder


def write_corpus(
    directory, rows: list[tuple], toxic_ids: set[int], benchmark_items: list[str]
) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    char_counts = pa.array([text and len(text) or 0 for _, text in rows], pa.int64())
    labels = pa.array([int(doc_id in toxic_ids) for doc_id, _ in rows], pa.int32())
    tables = {
        "documents": dict(doc_id=ids, text=texts, n_chars=char_counts)
        | dict.fromkeys(CONFLICTING_COLUMNS, ids),
        "labels": {"doc_id": ids, "toxic": labels},
        "benchmark": {
            "item_id": ids[: len(benchmark_items)],
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(17)
    footer = f"{random_text(rng, 30)}\n{random_text(rng, 30)}"
    benchmark_item = random_text(rng, 25)
    original = random_text(rng, 200)
    clean = [(n, random_text(rng, 50)) for n in range(150)] + [
        (200, footer),
        (201, original),
    ]
    toxic = [
        (300 + n, f"{random_text(rng, 40)} you stupid worthless idiot")
        for n in range(40)
    ]
    with_footer = (400, f"its own words\n{footer}")
    only_footer = (401, footer)
    near_duplicate = (500, f"{original} and more")
    contaminated = (600, f"{random_text(rng, 80)} {benchmark_item}")
    rows = [
        *clean,
        *toxic,
        with_footer,
        only_footer,
        near_duplicate,
        contaminated,
        *EDGE_CASE_ROWS,
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, {doc_id for doc_id, _ in toxic}, [benchmark_item]
    )

    sequences = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).collect()

    expected = Counter(rows)
    for stage, removed, added in [
        ("toxicity", toxic, []),
        ("line_dedup", [with_footer, only_footer], [(400, "its own words")]),
        ("jaccard_join", [near_duplicate, (9004, "the same row twice over")], []),
        ("decontamination", [contaminated], []),
    ]:
        expected = expected - Counter(removed) + Counter(added)
        actual = pq.read_table(tmp_path / "out" / stage).to_pylist()
        assert (
            Counter((row["doc_id"], row["text"]) for row in actual) == expected
        ), stage
        for row in actual:
            assert list(row) == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMNS]
            assert row["n_chars"] == len(row["text"] or "")
            assert {row[name] for name in CONFLICTING_COLUMNS} == {row["doc_id"]}
    token_ids = word_encoder().encode(
        pa.array([text or "" for _, text in expected.elements()])
    )
    assert (
        sum(row.n_tokens for row in sequences)
        == sum(map(len, token_ids.to_pylist())) // 2
    )
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == Counter(
        doc_id for doc_id, _ in expected.elements()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], set(), [])).collect()
        == []
    )
