"""Tests for URL filtering. All URLs are synthetic test data."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit, when

from tests.llm.support import ascii_lower
from tests.support import assert_matches_sql
from tillwater.definitions import definition
from tillwater.llm import queries, urls
from tillwater.operators.frames import literal_frame

RULES = [
    ("allow", "test", "/", 0),
    ("block", "Shop.test", "/en", 0),
    ("allow", "www.shop.test", "/en/", 0),
    ("allow", "a.invalid", "/x", 0),
    ("block", "a.invalid", "/x", 0),
    ("block", "*^bet^*", None, 1),
    ("block", "*", "*.exe^", 2),
    ("block", "*", "/e*x", None),
    ("block", "b.invalid", "/a+(b)[", 0),
    ("block", "b.invalid", "/a+(b)[", 0),
    (None, "test", "/", 9),
    ("block", None, "/", 9),
]


def brute_force(url: str | None) -> tuple:
    """Classify a URL by evaluating every rule, without an index."""

    def to_regex(pattern: str) -> str:
        metacharacters = {"*": ".*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        return "".join(metacharacters.get(char, re.escape(char)) for char in pattern)

    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + tail
    matching_rules = [
        (
            priority or 0,
            len(rule := rule_host.lower() + (rule_path or "")),
            verdict,
            rule,
        )
        for verdict, rule_host, rule_path, priority in RULES
        if verdict and rule_host
        if re.fullmatch(rf"(?s)(.*\.)?{to_regex(rule_host.lower())}", host)
        if re.match(f"(?s){to_regex(rule_path or '')}", path)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def test_indexed_rule_lookup_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(2)
    host_labels = [
        "www",
        "shop",
        "myshop",
        "SHOP",
        "bet",
        "alphabet",
        "my-bet",
        "a",
        "b",
        "É",
        "",
    ]
    path_segments = [
        "en",
        "english",
        "EN",
        "x",
        "a+(b)[",
        "run.exe",
        "run.exec",
        "",
        "\n",
        "://",
    ]
    input_urls = [
        f"https://{'.'.join(rng.choices(host_labels, k=rng.randint(1, 2)))}."
        f"{rng.choice(['test', 'invalid', 'test:80'])}"
        f"{''.join('/' + segment for segment in rng.choices(path_segments, k=rng.randint(0, 2)))}"
        f"{rng.choice(['', '?to=/en/', '#run.exe'])}"
        for _ in range(4000)
    ]
    input_urls += [
        None,
        None,
        "",
        "shop.test/en",
        "://",
        "x://www.shop.test/en/" + "y/" * 50_000,
    ]
    conflicting_columns = {"host": lit("h"), "token": lit("t")}
    pages_df = literal_frame(spark, zip(input_urls), "url string").withColumns(
        conflicting_columns
    )
    actual = urls.classify_urls(
        pages_df, literal_frame(spark, RULES, urls.RULE_SCHEMA)
    ).collect()
    assert Counter(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in actual
    ) == Counter(map(brute_force, input_urls))
    assert {row.token for row in actual} == {"t"}
    assert len({row.rule for row in actual}) == 9


def test_rule_is_indexed_by_its_least_frequent_complete_token(spark):
    rules = [("block", "shop.test", "/en/sale", 0), ("block", "*op*", "/x", 0)]
    tokens_df = literal_frame(
        spark, [("test",)] * 3 + [("en",)] * 2 + [("shop",)], "token string"
    )
    index_df = urls.build_rule_index(
        literal_frame(spark, rules, urls.RULE_SCHEMA), tokens_df
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == {"shop.test/en/sale": "shop", "*op*/x": ""}


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    pages_df = literal_frame(spark, [("http://a.test/",)], "url string")
    rules_df = literal_frame(spark, RULES, urls.RULE_SCHEMA)
    assert (
        urls.classify_urls(pages_df, rules_df.limit(0), urls.BLOCK).first().verdict
        == urls.BLOCK
    )
    assert urls.classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_site_verdicts_match_reference_sql(spark, corpus):
    site_verdict = when(col("rule").isNotNull(), col("verdict"))
    verdicts_df = (
        queries.url_verdicts(spark, corpus)
        .withColumn("verdict", site_verdict)
        .drop("pattern")
    )
    assert_matches_sql(verdicts_df, definition("site_verdicts"), corpus)
