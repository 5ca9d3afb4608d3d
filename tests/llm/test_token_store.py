import os
import random
import zlib
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tillwater.errors import TableExistsError
from tillwater.llm import queries
from tillwater.llm.__main__ import main
from tillwater.llm.perfect_hash import PerfectHash
from tillwater.llm.token_files import TokenFiles, create_file
from tillwater.llm.token_store import TokenStore
from tillwater.llm.tokens import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u0301\u030c'sSJΣİ1!.,é😀",
    "'ll",
    " Word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|Endoftext|>"]


@dataclass
class ReferenceEncoder:
    """Compute expected token IDs by calling the ``tokenizers`` library directly."""

    name: str
    end_id: int

    def __post_init__(self):
        self.tokenizer = Tokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], self.name))
        )

    def __call__(self, text: str | None) -> list[int]:
        return [
            *self.tokenizer.encode(text or "", add_special_tokens=False).ids,
            self.end_id,
        ]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return queries.word_encoder()


@pytest.fixture(scope="module")
def encode() -> ReferenceEncoder:
    return ReferenceEncoder("word_bpe_49k.json", 2)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in actual] == [
        *map(encode, texts)
    ]


def test_byte_level_encoder_supports_32_bit_ids_and_rejects_per_word_mode():
    byte_encoder = Encoder.from_file("byte_bpe_50k.json", 70_000)
    text = "two  spaces\n"
    (ids,) = byte_encoder.encode(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == ReferenceEncoder(
        "byte_bpe_50k.json", 70_000
    )(text)
    with pytest.raises(ValueError, match="word by word"):
        Encoder.from_file("byte_bpe_50k.json", 0, word_by_word=True)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1000


def test_hash_function_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([7, 3, 7], np.uint64))


def test_store_round_trips_rows_in_order_and_supports_key_lookup(
    spark, tmp_path, encoder, encode, many_partitions
):
    rng = random.Random(6)
    regular_rows = [
        (rng.getrandbits(60), random_text(rng, rng.randint(1, 30))) for _ in range(300)
    ]
    rows = [
        *regular_rows,
        *EDGE_CASE_ROWS,
        *[(5, "a hot row")] * 150,
        (6, random_text(rng, 30_000)),
    ]
    root = str(tmp_path / "a store")
    store = TokenStore.write(documents(spark, rows), encoder, root)
    # Simulate an orphan file left by a failed task attempt.
    with create_file(root, "shards", 0, "ids")[1] as orphan_file:
        orphan_file.write(b"\xff" * 9)

    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4") for row in actual]
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(actual, ids)
    ) == Counter((doc_id, *encode(text)) for doc_id, text in rows)
    keys = [row.doc_id for row in actual]
    assert keys == [*sorted(keys[:-2]), None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    files = TokenFiles.open(root)
    shards = [
        np.fromfile(Path(root, shard["file"]), "<u2") for shard in files.shards.values()
    ]
    assert len(shards) > 1 and (np.concatenate(shards) == np.concatenate(ids)).all()
    assert all(files[doc_id].tolist() == encode(text) for doc_id, text in regular_rows)
    assert files[9005].tolist() == ids[keys.index(9005)].tolist()
    for missing_key in range(100, 300):
        with pytest.raises(KeyError):
            files[missing_key]
    lookup_df = documents(spark, [(9002, None), (9002, None), (77, None), (None, None)])
    assert [(row.doc_id, row.n_tokens) for row in store.fetch(lookup_df).collect()] == [
        (9002, 1)
    ]
    with pytest.raises(TableExistsError):
        TokenStore.write(lookup_df, encoder, root)


def test_empty_store_has_no_documents(spark, tmp_path, encoder):
    store = TokenStore.write(documents(spark, []), encoder, str(tmp_path))
    assert store.documents().collect() == []
    with pytest.raises(KeyError):
        store.files[1]


def test_cli_writes_token_store_and_digests(
    spark, tmp_path, corpus, corpus_rows, encode
):
    expected, offset = [], 0
    for doc_id, text in sorted(corpus_rows):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    main(["stored_token_digests", corpus, str(tmp_path)], spark)
    digests_df = spark.read.parquet(str(tmp_path / "stored_token_digests"))
    assert sorted(map(tuple, digests_df.collect())) == expected
    assert (TokenFiles.open(str(tmp_path / "tokens"))[doc_id] == ids).all()
