"""URL filtering with allow and block rules, using only native Spark expressions.

A rule has a ``host`` and a ``path`` pattern. It matches that host and its subdomains, and matches
the path by prefix. In both patterns, ``*`` matches any characters and ``^`` matches a token
boundary, where a token is a run of ASCII letters and digits.

To avoid a cross join of rules and URLs, each rule is indexed by whichever of its literal tokens
appears in the fewest URLs, and URLs are joined to candidate rules on that token. A rule with no
literal token is indexed by the empty token, which is added to every URL.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    zeroifnull,
)

from tillwater.llm.rows import broadcast_if_small
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string, priority int"

_ALNUM = "A-Za-z0-9"
_TOKEN_BOUNDARY = f"(?:(?<![{_ALNUM}])|(?![{_ALNUM}]))"
_LITERAL_TOKEN = rf"(?<![{_ALNUM}*])[{_ALNUM}]++(?!\*)"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` to rows with a ``url``.

    ``rules`` follows ``RULE_SCHEMA``. Among matching rules, the highest priority wins, then the
    longest pattern, then block over allow. If no rule matches, ``rule`` and ``priority`` are null
    and the verdict is ``default``. Rules without a host or verdict are ignored; a null path
    matches every path and a null priority counts as 0.

    A URL that is null or has no ``://`` gets an empty host and path. Each input row, including
    duplicates, yields one output row. Added columns replace input columns of the same name.
    """
    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    tokens = regexp_extract_all(concat_ws(" ", "host", "path"), lit(f"[{_ALNUM}]+"), 0)
    url_tokens = materialize(parsed.select("host", "path").distinct()).withColumn(
        "token", explode(array_union(tokens, array(lit(""))))
    )
    best_matches = (
        url_tokens.join(build_rule_index(rules, url_tokens), "token")
        .where(regexp_like("host", "host_regex") & regexp_like("path", "path_regex"))
        .groupBy("host", "path")
        .agg(
            F.max(struct("priority", length("rule"), "verdict", "rule")).alias("winner")
        )
    )
    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "priority": col("winner.priority"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    passthrough_cols = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return lookup(parsed, best_matches, ["host", "path"], "left").select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Compile each rule to regexes and index it by its least frequent ``token`` in the URLs."""
    host = _ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    # Paths match by prefix, so a trailing token may be only part of a URL token.
    literal_tokens = regexp_extract_all(
        concat(host, lit(" "), path, lit("*")), lit(_LITERAL_TOKEN), 0
    )
    compiled_rule = struct(
        concat(host, path).alias("rule"),
        "verdict",
        zeroifnull("priority").alias("priority"),
        concat(lit(r"(?s)(?:\A|\.)"), _pattern_to_regex(host), lit(r"\z")).alias(
            "host_regex"
        ),
        concat(lit(r"(?s)\A"), _pattern_to_regex(path)).alias("path_regex"),
    )
    rule_tokens = (
        rules.dropna(subset=["host", "verdict"])
        .select(
            compiled_rule.alias("compiled"),
            explode_outer(literal_tokens).alias("token"),
        )
        .fillna({"token": ""})
    )
    frequencies = (
        url_tokens.join(
            broadcast_if_small(rule_tokens.select("token").distinct()),
            "token",
            "left_semi",
        )
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    rarest_token = min_by("token", struct(zeroifnull("urls"), "token")).alias("token")
    index = (
        lookup(rule_tokens, frequencies, "token", "left")
        .groupBy("compiled")
        .agg(rarest_token)
    )
    row_bytes = 64 + 2 * octet_length(concat("host_regex", "path_regex"))
    return broadcast_if_small(index.select("token", "compiled.*"), row_bytes)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("*"), lit(".*")), lit("^"), lit(_TOKEN_BOUNDARY)
    )
