import random
import re
from collections import Counter
from itertools import pairwise

import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    random_text,
)
from tillwater.llm import queries
from tillwater.llm.line_dedup import remove_repeated_chunks


def brute_force_line_dedup(rows: list[tuple]) -> Counter:
    """Deduplicate the corpus in doc id order, tracking the chunks and long lines already seen."""

    def group_lines(text: str | None) -> list[list[str]]:
        groups = []
        for line in (text or "").split("\n"):
            if groups and not line.strip(" \t\r"):
                groups[-1].append(line)
            else:
                groups.append([line])
        return groups

    def rolling_hash(pair: tuple[str, str]) -> int:
        first, second = (xxhash.xxh64_intdigest(line.encode(), 42) for line in pair)
        return ((first << 1 | first >> 63) % 2**64 ^ second) ^ 2**63

    line_pairs = {
        row: list(pairwise(group[0] for group in group_lines(row[1]))) for row in rows
    }
    counts = Counter(
        pair for row in rows for pair in line_pairs[row] if pair[0].strip()
    )
    seen, results = set(), {}
    for row in sorted(line_pairs, key=lambda row: (row[0] is None, row[0] or 0)):
        hashes = {
            i: rolling_hash(pair)
            for i, pair in enumerate(line_pairs[row])
            if counts[pair] > 1
        }
        output_lines, chunk = [], []
        for i, group in enumerate(group_lines(row[1])):
            chunk.append(group)
            if i not in hashes or hashes[i] < min(
                hashes.get(i - 1, -1), hashes.get(i + 1, -1)
            ):
                chunk_key = tuple(lines[0] for lines in chunk)
                for lines in chunk:
                    if (len(chunk) == 1 or chunk_key not in seen) and lines[
                        0
                    ] not in seen:
                        output_lines += lines
                    if len(re.findall(r"\S+", lines[0], re.ASCII)) > 50:
                        seen.add(lines[0])
                seen.add(chunk_key)
                chunk = []
        results[row] = (row[0], row[1] and "\n".join(output_lines))
    return Counter(results[row] for row in rows)


def texts(result) -> Counter:
    return Counter(map(tuple, result.select("doc_id", "text").collect()))


def test_removes_entire_duplicate_passage_at_any_offset(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for length in (2, 3, 7, 40):
        passage = [random_text(rng, 9) for _ in range(length)]
        for offset in range(6):
            before, after = (
                [random_text(rng, 6) for _ in range(count)]
                for count in (offset, offset % 3)
            )
            full_text = "\n".join([*before, *passage, *after])
            expected.append(
                (len(rows), "\n".join(before + after) if offset else full_text)
            )
            rows.append((len(rows), full_text))
    shared_line_rows = [
        (100 + n, f"a shared line\n\n{random_text(rng, 5)}\n") for n in range(3)
    ]
    result = remove_repeated_chunks(documents(spark, rows + shared_line_rows))
    assert texts(result) == Counter(expected + shared_line_rows)
    assert_preserves_columns(result)


def test_removes_duplicate_lines_longer_than_fifty_words(spark):
    rng = random.Random(5)
    long_line = random_text(rng, 51)
    short_line = random_text(rng, 50)
    caption = random_text(rng, 4)
    cases = [
        (f"a\n{long_line}\n{caption}\nb\n{short_line}", None, 0, 0),
        (f"c\n{long_line}\n\nd\n{short_line}", f"c\nd\n{short_line}", 1, 1),
        (f"e\n{long_line}\n{caption}\nf\n{long_line}", "e\nf", 2, 3),
        (long_line, "", 1, 1),
        (f"{long_line} altered", None, 0, 0),
    ]
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    actual = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [
        (row.text, row.n_chunks_removed, row.n_lines_removed) for row in actual
    ] == [
        (text if expected is None else expected, *counts)
        for text, expected, *counts in cases
    ]


def test_edge_case_rows_and_frequent_passages_match_brute_force(spark, no_broadcasts):
    rng = random.Random(4)
    lines = [random_text(rng, 3) for _ in range(7)] + [
        "",
        " ",
        "é😀\r",
        random_text(rng, 60),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for n in range(200)
    ]
    rows += [(300 + n, "one\nhot\npassage") for n in range(100)]
    rows += [(None, "one\nhot\npassage\nand more"), rows[0], rows[50], *EDGE_CASE_ROWS]
    rows.append((500, "\n".join([random_text(rng, 2) for _ in range(10_000)] * 2)))
    assert texts(
        remove_repeated_chunks(documents(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_corpus_matches_brute_force_and_preserves_distinct_lines(
    spark, corpus, corpus_rows
):
    def distinct_lines(rows) -> set[str]:
        return {line for _, text in rows for line in text.split("\n") if line.strip()}

    actual = texts(queries.deduplicated_texts(spark, corpus))
    assert actual == brute_force_line_dedup(corpus_rows) != Counter(corpus_rows)
    assert distinct_lines(actual) == distinct_lines(corpus_rows)
