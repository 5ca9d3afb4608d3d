"""Tests for license detection. The notices are synthetic; some are altered standard notices."""

import random
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_matches_sql
from tillwater.definitions import definition
from tillwater.llm import queries
from tillwater.llm.license_templates import FAMILY_NAMES, LicenseTemplate, tokenize
from tillwater.llm.licenses import scan_licenses

NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)


def test_license_name_occurrences_match_brute_force(spark):
    rng = random.Random(5)
    words = [
        "GNU General",
        "public",
        "License",
        "apache",
        "MIT",
        "cc",
        "by",
        "é",
        "mit\u00a0",
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice(words) + rng.choice(" -_\n\x00")
                for _ in range(rng.randint(1, 90))
            ),
        )
        for n in range(300)
    ]
    rows += [
        (400, f"{random_text(rng, 100_000)} MIT license"),
        (401, "cc by " * 3000),
        *EDGE_CASE_ROWS,
    ]

    def brute_force_scan(doc_id: int | None, text: str | None) -> tuple:
        tokens = tokenize(text or "")
        occurrences = [
            (pos, name.label)
            for name, phrase in ((name, name.words) for name in FAMILY_NAMES)
            for pos in range(len(tokens))
            if tokens[pos : pos + len(phrase)] == phrase
        ]
        return doc_id, len(tokens), tuple(sorted(occurrences))

    actual = scan_licenses(documents(spark, rows), FAMILY_NAMES).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.word, match.label) for match in row.matches),
        )
        for row in actual
    ) == Counter(brute_force_scan(*row) for row in rows)


def test_notice_match_requires_key_phrases_and_most_rare_words_aligned(spark):
    texts = {
        "verbatim": f"// two words {NOTICE}",
        "inserted": NOTICE.replace("with or", "whether that be with or"),
        "replaced": NOTICE.replace("following", "listed"),
        "negated": NOTICE.replace("are permitted", "are not permitted"),
        "scattered": NOTICE.replace("with or", "filler " * 20),
        "only_phrases": "Redistribution and use in source and binary forms a b c d are permitted",
    }
    # Background rows make the key-phrase words frequent, so the notice's other words count as rare.
    background = [
        (None, "permitted are forms binary and source in use redistribution")
    ] * 50
    result = scan_licenses(
        documents(spark, [*enumerate(texts.values()), *background])
    ).dropna()
    matches = {list(texts)[row.doc_id]: row.matches for row in result.collect()}
    assert [(m.word, m.label, m.score) for m in matches["verbatim"]] == [
        (2, "bsd", 1.0)
    ]
    assert [match.score for match in matches["inserted"]] == [1.0]
    assert 0.6 < matches["replaced"][0].score < 1
    assert matches["negated"] == matches["scattered"] == matches["only_phrases"] == []


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("vague", "no braces here")


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_corpus_license_names_match_reference_sql(spark, corpus):
    findings = queries.license_findings(spark, corpus)
    assert_matches_sql(
        findings.drop("labels", "score"), definition("license_names"), corpus
    )
    labelled = findings.where("n_base > 0").collect()
    assert all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")} for row in labelled
    )
    assert any("apache-2.0" in row.labels for row in labelled)
