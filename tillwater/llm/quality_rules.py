"""Text quality metrics and the default rules based on them.

A metric takes a batch of ``Texts`` and returns one integer per text. Words are delimited by ASCII
whitespace, and lengths are in code points.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.words import Words, numbers, splitmix64, window_hashes

REPEAT_WINDOW = 8

Metric = Callable[["Texts"], np.ndarray]


class Texts:
    """A batch of texts. ``texts[metric]`` computes a metric on first access and caches it."""

    def __init__(self, values: pa.Array, cache: dict | None = None):
        self.values = values
        self._known = cache or {}

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, metric: Callable):
        if metric not in self._known:
            self._known[metric] = metric(self)
        return self._known[metric]

    def where(self, mask: np.ndarray) -> "Texts":
        """Return the texts selected by ``mask``, along with their cached metrics."""
        cache = {
            metric: value.of_texts(mask) if isinstance(value, Words) else value[mask]
            for metric, value in self._known.items()
        }
        return Texts(self.values.filter(mask), cache)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Texts], np.ndarray]


def words(texts: Texts) -> Words:
    return Words.split(texts.values)


def lines(texts: Texts) -> Words:
    """Split each text into its non-blank lines."""
    all_lines = Words.of_lists(pc.split_pattern(texts.values, "\n"))
    return all_lines.respelled(
        pc.if_else(pc.ascii_is_space(all_lines.vocabulary), "", all_lines.vocabulary)
    )


def n_words(texts: Texts) -> np.ndarray:
    return texts[words].counts


def word_chars(texts: Texts) -> np.ndarray:
    return texts[words].total(pc.utf8_length(texts[words].vocabulary))


def n_symbols(texts: Texts) -> np.ndarray:
    return numbers(pc.count_substring_regex(texts.values, "[#*$%&|<>]")).astype(
        np.int64
    )


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count the lines that duplicate an earlier line in the same text."""
    text_indices, _, _ = texts[lines].distinct()
    return texts[lines].counts - np.bincount(text_indices, minlength=len(texts))


def dup_line_chars(texts: Texts) -> np.ndarray:
    text_indices, codes, counts = texts[lines].distinct()
    dup_chars = numbers(pc.utf8_length(texts[lines].vocabulary))[codes] * (counts - 1)
    return np.bincount(text_indices, dup_chars, len(texts)).astype(np.int64)


def n_chars(texts: Texts) -> np.ndarray:
    return numbers(pc.utf8_length(texts.values)).astype(np.int64)


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that repeat within a text."""
    tokenized = texts[words]
    offsets = np.arange(REPEAT_WINDOW)
    # Include the text index in each word key so that n-grams never match across texts.
    word_keys = (tokenized.owners << 32 | tokenized.codes).astype(np.uint64)
    candidates = _duplicate_positions(window_hashes(splitmix64(word_keys), offsets))
    ngrams = (
        word_keys[candidates[:, None] + offsets].view(f"V{8 * REPEAT_WINDOW}").ravel()
    )
    covered = np.zeros(len(word_keys), bool)
    covered[candidates[_duplicate_positions(ngrams)][:, None] + offsets] = True
    return tokenized.tally(covered)


def n_stutters(texts: Texts) -> np.ndarray:
    """Count the words that duplicate the immediately preceding word."""
    tokenized = texts[words]
    return tokenized.tally(
        np.flatnonzero(
            (np.diff(tokenized.codes) == 0) & (np.diff(tokenized.owners) == 0)
        )
    )


def n_capital_words(texts: Texts) -> np.ndarray:
    return texts[words].total(pc.utf8_is_upper(texts[words].vocabulary))


def n_letterless_words(texts: Texts) -> np.ndarray:
    return texts[words].total(
        pc.invert(pc.match_substring_regex(texts[words].vocabulary, r"\pL"))
    )


def top_word_count(texts: Texts) -> np.ndarray:
    """Count the occurrences of each text's most frequent word."""
    text_indices, _, counts = texts[words].distinct()
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return max_counts


def max_percent_rule(
    name: str, numerator: Metric, percent: int, denominator: Metric
) -> Rule:
    """Build a rule that rejects a text if ``numerator / denominator`` exceeds ``percent`` percent."""
    return Rule(
        name, lambda texts: 100 * texts[numerator] > percent * texts[denominator]
    )


def _duplicate_positions(values: np.ndarray) -> np.ndarray:
    """Return the positions of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return np.flatnonzero(counts[inverse] > 1)


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

DEFAULT_RULES = (
    Rule("too_short", lambda texts: texts[n_words] < MIN_WORDS),
    max_percent_rule("repeated_passages", n_repeat_words, MAX_REPEAT_PERCENT, n_words),
    max_percent_rule("repeated_lines", dup_line_chars, 30, n_chars),
    max_percent_rule("one_word_dominates", top_word_count, 40, n_words),
    max_percent_rule("stutter", n_stutters, 30, n_words),
    max_percent_rule("symbols", n_symbols, 5, n_chars),
    max_percent_rule("capitals", n_capital_words, 50, n_words),
    max_percent_rule("few_letters", n_letterless_words, 35, n_words),
    Rule("overlong_words", lambda texts: texts[word_chars] > 15 * texts[n_words]),
)
