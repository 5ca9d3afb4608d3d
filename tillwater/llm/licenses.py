"""Detect licence notices with a positional index of rare words, using only Spark expressions.

The index holds each template's words with the highest inverse document frequency (IDF), along with
their positions. Each occurrence of such a word in a document votes for a template and an implied
start offset. Where enough votes agree on an offset, the key phrases are verified word by word.

The index is a literal in the query plan, so the scan only shuffles the template word counts.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    array_union,
    exists,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillwater.llm.license_templates import (
    NORMALIZE_FROM,
    NORMALIZE_TO,
    TEMPLATES,
    LicenseTemplate,
)
from tillwater.llm.rows import with_row_keys, let

_INDEX_SCHEMA = (
    "map<string,array<struct<template:int,place:int,weight:double,is_anchor:boolean>>>"
)
_TEMPLATES_SCHEMA = (
    "array<struct<label:string,phrases:array<struct<place:int,words:array<string>>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 8,
    min_score: float = 0.6,
    slack: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all licence ``matches``, ordered by position.

    A match has the zero-based position of its first key phrase (``word``), its ``template`` index,
    a ``label`` and a ``score``: the IDF-weighted fraction of the template's ``rare_words`` found at
    their expected positions. Words and subsequent key phrases may be offset by up to ``slack``
    positions, which allows for inserted names and comment markers.

    Null and empty texts have no words and no matches. Null and duplicate ids are passed through,
    and other columns are ignored.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    texts = with_row_keys(docs).select("doc_id", "text")
    index = build_positional_index(
        templates, compute_idf(texts, vocabulary), rare_words
    )
    template_records = [
        {
            "label": template.label,
            "phrases": [{"place": p, "words": w} for p, w in template.key_phrases],
        }
        for template in templates
    ]
    templates_literal = _typed_literal(template_records, _TEMPLATES_SCHEMA)
    # Upper bound on the number of votes between two agreeing votes in the sorted array.
    window_radius = (rare_words + 1) * (slack + 1)

    def find_matches(words: Column, votes: Column) -> Column:
        def match_anchor(vote: Column, vote_index: Column) -> Column:
            template = templates_literal[vote.template]
            nearby_votes = F.slice(
                votes,
                greatest(vote_index - window_radius, lit(0)) + 1,
                2 * window_radius + 1,
            )
            candidate = struct(
                (vote.start + template.phrases[0].place).alias("word"),
                vote.template.alias("template"),
                template.label.alias("label"),
                _alignment_score(vote, nearby_votes, slack).alias("score"),
            )

            def verify_match(match: Column) -> Column:
                has_phrases = _has_phrases(words, vote.start, template.phrases, slack)
                return when((match.score >= min_score) & has_phrases, match)

            return when(vote.is_anchor, let(candidate, verify_match))

        return sort_array(array_compact(transform(votes, match_anchor)))

    def scan_document(words: Column) -> Column:
        matches = let(
            _alignment_votes(words, index), lambda votes: find_matches(words, votes)
        )
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return texts.select(
        "doc_id", inline(transform(array(_tokenize_text()), scan_document))
    )


def compute_idf(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over all texts."""
    # Add an empty-string sentinel to every text, so that its count is the total number of texts.
    distinct_words = array_union(
        F.filter(_tokenize_text(), lambda word: word.isin(*vocabulary)), lit([""])
    )
    doc_freqs = dict(
        texts.select(explode(distinct_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def build_positional_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], rare_words: int
) -> dict[str, list[dict]]:
    """Map each indexed word to its postings. The weights of a template's postings sum to 1.

    Each template has one anchor posting: the rarest word of its first key phrase. Every match
    contains that word, so searching only around anchors finds each match exactly once.
    """
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = template.words
        positions_by_idf = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        start, phrase = template.key_phrases[0]
        anchor = next(
            pos for pos in positions_by_idf if start <= pos < start + len(phrase)
        )
        indexed_positions = sorted({anchor, *positions_by_idf[:rare_words]})
        total_idf = sum(idf[words[pos]] for pos in indexed_positions)
        for pos in indexed_positions:
            weight = idf[words[pos]] / total_idf
            index[words[pos]].append(
                {
                    "template": template_id,
                    "place": pos,
                    "weight": weight,
                    "is_anchor": pos == anchor,
                }
            )
    return dict(index)


def _tokenize_text() -> Column:
    return array_remove(split(translate("text", NORMALIZE_FROM, NORMALIZE_TO), " "), "")


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _alignment_votes(words: Column, index: dict[str, list[dict]]) -> Column:
    """Return the postings of a text's indexed words, sorted by ``template`` and implied ``start``."""
    postings = _typed_literal(index, _INDEX_SCHEMA)

    def get_word_votes(word: Column, pos: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            posting_fields = (
                posting[name].alias(name) for name in ("place", "weight", "is_anchor")
            )
            start = (pos - posting.place).alias("start")
            return struct(posting.template.alias("template"), start, *posting_fields)

        return when(word.isin(*index), transform(postings[word], build_vote))

    return sort_array(flatten(array_compact(transform(words, get_word_votes))))


def _alignment_score(vote: Column, nearby_votes: Column, slack: int) -> Column:
    """Sum the weights of the template's postings whose start is within ``slack`` of ``vote``'s."""

    def is_aligned(other: Column) -> Column:
        return (other.template == vote.template) & (
            F.abs(other.start - vote.start) <= slack
        )

    postings = transform(
        F.filter(nearby_votes, is_aligned), lambda other: other.dropFields("start")
    )
    weights = array_distinct(postings).weight
    return F.round(
        aggregate(weights, lit(0.0), lambda total, weight: total + weight), 6
    )


def _has_phrases(words: Column, start: Column, phrases: Column, slack: int) -> Column:
    """Check that the first key phrase is at its exact position and the rest are within ``slack``."""

    def matches_phrase(phrase: Column, phrase_index: Column) -> Column:
        tolerance = when(phrase_index == 0, 0).otherwise(slack)
        return exists(
            sequence(
                start + phrase.place - tolerance, start + phrase.place + tolerance
            ),
            lambda pos: (pos >= 0)
            & (F.slice(words, pos + 1, size(phrase.words)) == phrase.words),
        )

    return array_min(transform(phrases, matches_phrase))
