"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwater.operators.frames import literal_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id_key text_key count place hash chunks removed digest prefix features score label "
    "prediction probability kept words lot pool leads original"
).split()

# Null, empty and blank texts, null and duplicate ids, duplicate rows, and non-ASCII text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice over"),
    (9004, "the same row twice over"),
    (9005, "one id"),
    (9005, "and two texts"),
    (-(2**63), "ÄÖÜ İstanbul ΟΔΟΣ 漢字 😀 e\u0301 a\u00a0b c\u2028d \x00 \x1c"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    df = literal_frame(spark, rows, "doc_id long, text string").coalesce(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def assert_preserves_columns(result: DataFrame) -> None:
    """Assert that the conflicting columns keep their original order and values."""
    assert result.columns[: len(CONFLICTING_COLUMNS) + 2] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert {tuple(row) for row in result.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }
