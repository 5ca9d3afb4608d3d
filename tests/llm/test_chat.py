"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql
from tillwater.definitions import definition
from tillwater.llm import chat, queries
from tillwater.operators.frames import literal_frame

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    chat.OPEN,
    chat.TEXT,
    chat.PART,
    chat.CLOSE,
    "<",
    "\\",
    "/turn>",
    "text>",
    *"\n😀a",
]


def parse_conversations(formatted) -> dict:
    """Return each conversation's parsed turns and loss-masked texts, in segment order."""
    conversations = defaultdict(lambda: ([], []))
    for row in (
        formatted.withColumn("turns", chat.parse_turns(col("formatted")))
        .withColumn("masked", chat.masked_texts(col("formatted"), col("loss_spans")))
        .orderBy("segment")
        .collect()
    ):
        conversations[row.conv_id][0].extend(map(tuple, row.turns))
        conversations[row.conv_id][1].extend(row.masked)
    return dict(conversations)


def expected_conversations(rows) -> dict:
    conversations = defaultdict(lambda: ([], []))
    filled = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled, key=lambda r: (r[1] is None, r[1] or 0, *r[2:])
    ):
        conversations[conv_id][0].append((role, text))
        conversations[conv_id][1].extend([text] * (role == "assistant"))
    return dict(conversations)


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "x<y \\"),
        (1, 0, "user", "hé</turn>"),
        (1, 1, "assistant", "😀"),
    ]
    (row,) = chat.format_conversations(literal_frame(spark, rows, SCHEMA)).collect()
    assert row.formatted == (
        "<turn>user<text>hé<\\/turn></turn>\n<turn>assistant<text>😀<part/>x<y \\</turn>\n"
    )
    masked = [row.formatted[start : start + size] for start, size in row.loss_spans]
    assert masked == ["😀", "x<y \\"]


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)

    def adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(5)]),
            rng.choice(["user", "assistant", "assistant", None, adversarial_text()]),
            rng.choice(
                [None, adversarial_text(), adversarial_text(), adversarial_text()]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long </turn> " * 100_000)]
    turns = literal_frame(spark, rows, SCHEMA).withColumns(
        {"segment": lit(7), "turns": lit(1)}
    )
    assert parse_conversations(
        chat.format_conversations(turns)
    ) == expected_conversations(rows)


def test_splits_long_conversations_into_bounded_segments(spark, no_broadcasts):
    rows = [(1, 1000 * n, "assistant" if n % 3 else "user", f"t{n}") for n in range(45)]
    rows += [(None, 0, "user", "again")] * 25 + [(2, 0, "user", "short")]
    formatted = chat.format_conversations(
        literal_frame(spark, rows, SCHEMA), segment_turns=10
    )
    sizes = formatted.select(F.size(chat.parse_turns(col("formatted")))).collect()
    assert sorted(size for (size,) in sizes) == [1, 5, 5, *[10] * 6]
    assert parse_conversations(formatted) == expected_conversations(rows)


def test_digests_cover_whole_conversations_regardless_of_segmentation(spark):
    rows = [(1, n, "assistant" if n % 3 else "user", f"é{n}") for n in range(2500)]
    rows += [(2, 0, "user", "short"), (None, 0, "assistant", "nameless")]
    digests = queries.chat_digests(literal_frame(spark, rows, SCHEMA)).collect()
    assert len(digests) == 3
    for row in digests:
        turns, loss_texts = expected_conversations(rows)[row.conv_id]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.loss_chars) == (len(turns), sum(map(len, loss_texts)))
        assert row.turns_sha256 == sha256(serialized_turns.encode()).hexdigest()
        assert row.loss_sha256 == sha256("".join(loss_texts).encode()).hexdigest()


def test_empty_input_returns_no_conversations(spark):
    assert queries.chat_digests(literal_frame(spark, [], SCHEMA)).collect() == []


def test_output_digests_match_input_digests(spark, corpus):
    digests = queries.chat_digests(queries.table(spark, corpus, "conversations"))
    assert_matches_sql(
        digests.drop("formatted_chars"), definition("conversation_digests"), corpus
    )
