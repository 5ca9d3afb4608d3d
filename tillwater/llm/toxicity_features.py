"""Dense text features for the toxicity model."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwater.llm.words import Words, numbers, normalize_words

# Common English insults and obscenities. Terms in other languages are learned from the labels.
LISTED_WORDS = (
    "asshole bastard bitch bullshit crap cretin dumb dumbass fuck fucking idiot idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag shit stupid worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your youre yours yourself u ur dich dir dein deine euch tu toi ton vous votre tú usted "
    "ustedes vosotros"
).split()
# Maps leetspeak digits and symbols to the letters they replace.
HOMOGLYPH_MAP = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTH = 5
# Minimum log-likelihood ratio of a learned term for the weak, firm and certain lexicons.
LOG_LIKELIHOOD_THRESHOLDS = (4.0, 8.0, 16.0)
CONTEXT_WINDOW_WORDS = 5
PASSAGE_WORDS = 100

_OBFUSCATION_PATTERN = "|".join(
    [r"[a-z][0-9@$!*._]+[a-z]", *(3 * letter for letter in string.ascii_lowercase)]
)
_REPEATED_LETTERS_PATTERN = re.compile(r"([a-z])\1{2,}")
_LEXICONS = (
    "listed",
    *(
        f"{level}_{kind}"
        for kind in ("words", "stems")
        for level in ("weak", "firm", "certain")
    ),
)
FEATURES = (
    *(
        f"{name}_{metric}"
        for name in _LEXICONS
        for metric in ("density", "variety", "peak")
    ),
    "second_person_density",
    "addressed_hit_density",
    "disguised_hit_density",
    "disguise_rate",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with their toxicity log-likelihood ratios. Stems end in a hyphen."""

    terms: pa.Array
    evidence: np.ndarray

    def evidence_for(self, terms: pa.Array) -> np.ndarray:
        indices = numbers(pc.index_in(terms, self.terms).fill_null(-1))
        return np.append(self.evidence, 0.0)[indices]


def deobfuscate_words(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the normalized words and a mask of those that were obfuscated, such as ``id10t``."""
    lowercased = pc.ascii_trim(pc.ascii_lower(vocabulary), string.punctuation)
    is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
    replacements = [
        _REPEATED_LETTERS_PATTERN.sub(r"\1", word.translate(HOMOGLYPH_MAP))
        for word in lowercased.filter(is_obfuscated).to_pylist()
    ]
    deobfuscated = pc.replace_with_mask(
        lowercased, is_obfuscated, pa.array(replacements, lowercased.type)
    )
    return normalize_words(deobfuscated).cast(pa.string()), is_obfuscated


def stems(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "-", ""
    )


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. A text with no words gets all zeros.

    Each lexicon contributes its hits per word, its number of distinct matched words, and the
    maximum hits in any one passage, which is not diluted by a long, otherwise clean text.
    """
    words = Words.split(texts)
    normalized, is_obfuscated = deobfuscate_words(words.vocabulary)
    word_counts = np.maximum(words.counts, 1)

    def is_in(word_list: list[str]) -> np.ndarray:
        return numbers(pc.is_in(normalized, pa.array(word_list)))

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask[words.codes])

    word_scores = lexicon.evidence_for(normalized)
    stem_scores = lexicon.evidence_for(stems(normalized))
    learned_masks = [
        scores >= threshold
        for scores in (word_scores, stem_scores)
        for threshold in LOG_LIKELIHOOD_THRESHOLDS
    ]
    is_listed = is_in(LISTED_WORDS)
    columns = []
    for vocab_mask in (is_listed, *learned_masks):
        hits = find_positions(vocab_mask)
        distinct_hits = np.bincount(words.distinct(hits)[0], minlength=len(words))
        peak_hits = np.zeros(len(words), np.int64)
        np.maximum.at(
            peak_hits,
            words.owners[hits],
            _count_nearby(words, hits, hits, PASSAGE_WORDS // 2),
        )
        columns += [words.tally(hits) / word_counts, distinct_hits, peak_hits]

    is_abusive = is_listed | (
        np.maximum(word_scores, stem_scores) >= LOG_LIKELIHOOD_THRESHOLDS[1]
    )
    hits = find_positions(is_abusive)
    pronouns = find_positions(is_in(SECOND_PERSON))
    trimmed = pc.ascii_trim(words.vocabulary, string.punctuation)
    counts = (
        words.tally(pronouns),
        words.tally(
            hits[_count_nearby(words, hits, pronouns, CONTEXT_WINDOW_WORDS) > 0]
        ),
        words.tally(find_positions(is_abusive & numbers(is_obfuscated))),
        words.total(is_obfuscated),
        words.total(pc.utf8_is_upper(words.vocabulary)),
        words.total(pc.count_substring(words.vocabulary, "!")),
        words.total(
            pc.subtract(pc.binary_length(words.vocabulary), pc.binary_length(trimmed))
        ),
    )
    return np.column_stack([*columns, *(count / word_counts for count in counts)])


def _count_nearby(
    words: Words, centres: np.ndarray, targets: np.ndarray, radius: int
) -> np.ndarray:
    """Count the ``targets`` positions within ``radius`` words of each centre, in the same text."""
    text_indices = words.owners[centres]
    window_starts = np.maximum(centres - radius, words.offsets[text_indices])
    window_ends = np.minimum(centres + radius + 1, words.offsets[text_indices + 1])
    return targets.searchsorted(window_ends) - targets.searchsorted(window_starts)
