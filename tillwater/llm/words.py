"""Flat-array representation of the words in a batch of texts, for Arrow batch operators."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take about 20x the size of the text, so batches are processed in slices.
SLICE_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_bounds(texts: pa.Array) -> Iterator[slice]:
    """Return slices of ``texts`` covering about ``SLICE_BYTES`` each, without splitting a text."""
    byte_offsets = counts_to_offsets(numbers(pc.binary_length(texts)))[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into non-empty batches with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        yield from (batch[bounds] for bounds in slice_bounds(batch["text"]))
    # Python workers are reused across tasks, so release this task's unused memory.
    pa.default_memory_pool().release_unused()


def numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_RATIO) % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per full sliding window, combining the word hashes at ``offsets`` in it."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + n_windows]
    return combined


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and remove everything except letters, combining marks and digits."""
    trimmed = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(trimmed, needs_cleaning, cleaned)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Values that depend only on the
    word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        """Build from one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = counts_to_offsets(numbers(word_lists.value_lengths()))
        return cls(
            encoded.dictionary, numbers(encoded.indices), offsets
        )._without_empty()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = numbers(self.vocabulary.cast(pa.large_binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.diff(counts_to_offsets(numbers(values)[self.codes])[self.offsets])

    def tally(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words per text. ``selection`` is a mask or an array of positions."""
        return np.bincount(self.owners[selection], minlength=len(self))

    def distinct(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, code and count of each distinct (text, word) in ``selection``."""
        pairs = self.owners[selection] << 32 | self.codes[selection]
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry replaced, dropping words that become empty."""
        encoded = replacements.dictionary_encode()
        codes = numbers(encoded.indices)[self.codes]
        return Words(encoded.dictionary, codes, self.offsets)._without_empty()

    def of_texts(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by ``mask``."""
        return Words(
            self.vocabulary,
            self.codes[mask[self.owners]],
            counts_to_offsets(self.counts[mask]),
        )

    def _without_empty(self) -> "Words":
        is_non_empty = (numbers(pc.binary_length(self.vocabulary)) > 0)[self.codes]
        return Words(
            self.vocabulary,
            self.codes[is_non_empty],
            counts_to_offsets(is_non_empty)[self.offsets],
        )
