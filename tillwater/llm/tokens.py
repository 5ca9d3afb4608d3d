"""Encode texts as token ids using a ``tokenizers`` tokenizer file."""

import os
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwater.llm.words import Words, numbers, counts_to_offsets

# Size limit of each Python worker's word-to-token-ids cache. An entry takes about 35 bytes.
MAX_CACHED_WORDS = 1_200_000

_WORDS_PER_CALL = 100
_PROBE_TEXT = "One  Word,\nand\tit's Another... É 42!"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer serialized with the job, so executors do not need the tokenizer file."""

    definition: str = field(repr=False, compare=False)
    end_id: int
    id_type: str
    word_by_word: bool
    identity: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        directory: str | None = None,
        word_by_word: bool = False,
    ) -> "Encoder":
        """Load a tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Set ``word_by_word`` if the tokenizer ignores case and whitespace and splits letters from
        punctuation. Token ids are then computed and cached per word, which gives the same result
        several times faster.
        """
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        tokenizer = _load_tokenizer(definition)
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        caching_tokenizer = _CachingTokenizer(tokenizer, id_type)
        probe = pa.array([_PROBE_TEXT])
        if word_by_word and caching_tokenizer.word_by_word(
            probe
        ) != caching_tokenizer.of_whole(probe):
            raise ValueError(f"{filename} cannot be applied word by word")
        return cls(definition, end_id, id_type, word_by_word)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text without truncation, append ``end_id`` and pack as ``id_type``."""
        tokenizer = _get_worker_tokenizer(self)
        packed_ids = (
            tokenizer.word_by_word(texts)
            if self.word_by_word
            else tokenizer.of_whole(texts)
        )
        return pc.binary_join_element_wise(
            packed_ids, tokenizer.packed([self.end_id]), b""
        )


class _CachingTokenizer:
    """A tokenizer wrapper that caches packed token ids per word."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self.tokenizer = tokenizer
        self.id_type = np.dtype(id_type)
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.binary())
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True

    def packed(self, ids: Sequence[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()

    def of_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self.packed, self._encode(texts.to_pylist())), pa.binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.split(_prenormalize_texts(texts))
        ids_per_word = self._of_words(words.vocabulary).take(words.codes)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids_per_word), b""
        )

    def _of_words(self, vocabulary: pa.Array) -> pa.Array:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
        # Build the hash table on the requested words (the smaller side) and probe with the cache.
        vocab_indices = pc.index_in(self.known, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[numbers(vocab_indices.drop_null())] = np.flatnonzero(
            numbers(vocab_indices.is_valid())
        )

        is_miss = cache_indices < 0
        is_alpha = numbers(pc.utf8_is_alpha(vocabulary))
        alpha_misses = np.flatnonzero(is_miss & is_alpha)
        other_misses = np.flatnonzero(is_miss & ~is_alpha)
        ids = [
            *self._learn(vocabulary.take(alpha_misses), True),
            *self._learn(vocabulary.take(other_misses), False),
        ]
        misses = np.concatenate((alpha_misses, other_misses))
        cache_indices[misses] = len(self.known) + np.arange(len(misses))
        self.known = pa.concat_arrays([self.known, vocabulary.take(misses)])
        self.known_ids = pa.concat_arrays([self.known_ids, pa.array(ids, pa.binary())])
        return self.known_ids.take(cache_indices)

    def _learn(self, words: pa.Array, is_alpha: bool) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        Encoding alphabetic words as one joined string is twice as fast, but requires exactly one
        end-of-word token per word. Otherwise, fall back to pretokenized input.
        """
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            ids = np.array(
                self._encode([" ".join(batch)])[0] if is_alpha else [], self.id_type
            )
            word_ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(word_ends) != len(batch):
                encoding = self.tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                ids = encoding.ids
                word_ends = np.searchsorted(
                    encoding.word_ids, range(len(batch)), "right"
                )
            packed, byte_offsets = self.packed(ids), [
                0,
                *(word_ends * self.id_type.itemsize).tolist(),
            ]
            yield from [packed[low:high] for low, high in pairwise(byte_offsets)]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _prenormalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off punctuation, so ``Word,`` becomes ``word ,``.

    Only ASCII characters adjacent to ASCII are changed, so combining accents are never displaced.
    """
    data = np.frombuffer(
        bytearray().join(numbers(texts.cast(pa.large_binary()))), np.uint8
    )
    offsets = counts_to_offsets(numbers(pc.binary_length(texts)))

    def is_in(characters: str, byte_values: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))[byte_values]

    upper_positions = np.flatnonzero(is_in(string.ascii_uppercase, data[1:-1])) + 1
    is_word_start = is_in(string.whitespace, data[upper_positions - 1]) & (
        data[upper_positions + 1] < 128
    )
    data[upper_positions[is_word_start]] += ord("a") - ord("A")
    punct_positions = np.flatnonzero(is_in(".,;:!?#$%&*", data[1:])) + 1
    punct_positions = punct_positions[
        is_in(string.ascii_letters, data[punct_positions - 1])
    ]
    buffers = offsets + punct_positions.searchsorted(offsets), np.insert(
        data, punct_positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_worker_tokenizer(encoder: Encoder) -> _CachingTokenizer:
    """Return this Python worker's tokenizer, cached across the tasks of a job."""
    return _CachingTokenizer(_load_tokenizer(encoder.definition), encoder.id_type)
