import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    random_text,
    split_words,
)
from tillwater.llm import quality_rules, queries
from tillwater.llm.quality import Profile, evaluate_quality, profile_rules, run_cascade
from tillwater.llm.quality_rules import DEFAULT_RULES, Rule, Texts, n_words

REPORT_METRICS = (
    n_words,
    quality_rules.word_chars,
    quality_rules.n_symbols,
    quality_rules.n_dup_lines,
    quality_rules.n_repeat_words,
)


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_cascade_matches_brute_force_metrics_and_full_rule_evaluation(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "<é😀> ", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 70)))) for n in range(300)
    ]
    rows += [(300 + n, random_text(rng, 18 + n)) for n in range(5)]
    rows += [
        *EDGE_CASE_ROWS,
        (400, random_text(rng, 200_000) + " x" * 9),
        (401, random_text(rng, 200_000)),
    ]
    texts = Texts(pa.array([text or "" for _, text in rows]))
    rejected = np.any([rule.rejects(texts) for rule in DEFAULT_RULES], axis=0)
    result_df = evaluate_quality(
        documents(spark, rows), report=REPORT_METRICS, sample_size=50
    ).drop("rejected_by")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, *brute_force_metrics(text), not is_rejected)
        for (doc_id, text), is_rejected in zip(rows, rejected)
    )


def test_each_default_rule_rejects_low_quality_text_and_accepts_prose():
    rng = random.Random(9)
    words = random_words(rng, 60)
    # One synthetic low-quality text per rule.
    low_quality_texts = {
        "too_short": random_text(rng, 19),
        "repeated_passages": " ".join(words + words[:20]),
        "repeated_lines": "\n".join(f"a rather long menu\n{word}" for word in words),
        "one_word_dominates": " buy ".join(words),
        "stutter": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "few_letters": " ".join(f"{n} {word}" for n, word in enumerate(words)),
        "overlong_words": " ".join(word * 4 for word in words),
    }
    for rule in DEFAULT_RULES:
        rejected = rule.rejects(
            Texts(pa.array([low_quality_texts[rule.name], " ".join(words)]))
        )
        assert rejected.tolist() == [True, False], rule.name


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, len) for name in ("slow", "shadowed", "rare", "best")]
    profile = Profile(
        {"slow": 100.0, "shadowed": 1.0, "rare": 1.0, "best": 1.0},
        {
            frozenset({"best", "shadowed"}): 30,
            frozenset({"best"}): 1,
            frozenset({"slow"}): 60,
            frozenset({"rare"}): 2,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "best",
        "rare",
        "slow",
        "shadowed",
    ]


def test_profiling_defers_expensive_rule_and_cascade_skips_rejected_texts(spark):
    def expensive_predicate(texts: Texts) -> np.ndarray:
        sum(range(10_000_000))
        return texts[n_words] < 3

    def guarded_predicate(texts: Texts) -> np.ndarray:
        if (texts[n_words] < 2).any():
            raise ValueError("a rejected text got through")
        return texts[n_words] < 3

    docs_df = documents(spark, [(1, "a"), (2, "a b"), (3, "a b c")], partitions=1)
    cheap_rule = Rule("cheap", lambda texts: texts[n_words] < 2)
    rules = [Rule("costly", expensive_predicate), cheap_rule]
    assert profile_rules(docs_df, rules, [n_words]).order(rules)[0] is cheap_rule
    actual = run_cascade(
        docs_df, [cheap_rule, Rule("fussy", guarded_predicate)]
    ).collect()
    assert [row.rejected_by for row in actual] == ["cheap", "fussy", None]


def test_empty_table_produces_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_corpus_metrics_are_exact_and_verdicts_agree_with_labels(
    spark, corpus, corpus_rows
):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    for doc_id, text in corpus_rows:
        word_count, *_, repeat_count = metrics = brute_force_metrics(text)
        assert verdicts[doc_id][1:7] == (
            *metrics,
            word_count < 20 or 100 * repeat_count > 30 * word_count,
        )
        assert not (verdicts[doc_id].base_failed and verdicts[doc_id].kept)
    labels = queries.table(spark, corpus, "labels").collect()
    labelled_verdicts = [(verdicts[row.doc_id], row.quality) for row in labels]
    assert (
        np.mean(
            [
                row.kept == label
                for row, label in labelled_verdicts
                if not row.base_failed
            ]
        )
        > 0.97
    )
