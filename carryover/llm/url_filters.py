"""Filter URLs against any number of rules without evaluating every rule on every URL.

Each rule is a regular expression, indexed by one literal token that every matching URL must contain:
the one that is rarest among the input URLs. An equi-join on a URL's tokens finds its few candidate
rules, and only those are evaluated. The implementation uses only Spark's built-in functions.

Rules are a DataFrame (rule, verdict, priority, regex, tokens), created by `build_site_rules` and
`build_pattern_rules` and unioned as needed. They match against a URL's address: its host, path and query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    when,
)

from carryover.functions.text import ascii_lower
from carryover.llm.corpus import text_or_empty, unwrap_row, wrap_row
from carryover.operators.joins import lookup, materialize_with_join_hint
from carryover.operators.reshape import aggregate

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# Skip text adjacent to a wildcard, since it may be only part of a URL token.
_WHOLE_TOKEN_PATTERN = f"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])"
# Rules with no whole token are indexed under this one, so they are evaluated against every URL.
_CATCH_ALL_TOKEN = ""
_CATCH_ALL_SALT_BUCKETS = 256
_DOMAIN_START_PATTERN = r"\A(?:[^/?]*\.)?"
_HOST_END_PATTERN = "(?![^/?])"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from (host, path, verdict) rows, each named by its concatenated host and path.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. Longer
    rules take priority over shorter ones, and all site rules take priority over pattern rules.
    A null path is treated as empty.
    """
    host = ascii_lower(col("host"))
    path = text_or_empty("path")
    name = concat(host, path)
    regex = concat(
        lit(_DOMAIN_START_PATTERN),
        _escape_regex(host),
        lit(_HOST_END_PATTERN),
        _escape_regex(path),
    )
    return _build_rules(
        sites, name, length(name), regex, concat(host, lit("/"), path, lit("*"))
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build case-insensitive rules from (pattern, verdict) rows, which may match anywhere in the address.

    `*` matches any text, and `^` matches either end of the address or any character other than an ASCII
    letter or digit. A leading `||` anchors a pattern to the start of the host or one of its labels, and a
    trailing `|` anchors it to the end. 'allow' patterns are exceptions and take priority over other patterns.
    """
    pattern = col("pattern")
    domain_anchored = pattern.startswith("||")
    end_anchored = pattern.rlike(r"\A(?>(?:\|\|)?).*\|\z")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body_regex = replace(
        replace(_escape_regex(body, "*^"), lit("*"), lit(".*")),
        lit("^"),
        lit(_SEPARATOR_PATTERN),
    )
    regex = concat_ws(
        "",
        lit("(?is)"),
        when(domain_anchored, _DOMAIN_START_PATTERN),
        body_regex,
        when(end_anchored, r"\z"),
    )
    glob = concat_ws("", when(~domain_anchored, "*"), body, when(~end_anchored, "*"))
    return _build_rules(
        patterns,
        pattern,
        when(col("verdict") == "allow", -1).otherwise(-2),
        regex,
        glob,
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the highest-priority matching `rule` and its `verdict` to each row, based on `url`.

    The host runs from the first '://' to the next '/', '?', '#' or the end, with A-Z lowercased. The
    path runs from there to '?', '#' or the end. Both are empty if the URL is null or lacks '://'. If no
    rule matches, `rule` is null and the verdict is `default`. Priority ties go to 'block' over 'allow',
    then to the rule name that sorts last. Rules without a name or a verdict are ignored.
    Duplicate rows are preserved, and other columns pass through unless they share an output column's name.
    URLs are never truncated, and empty input produces empty output.
    """
    host, path, query = (
        regexp_extract(text_or_empty("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed = wrap_row(
        pages, host.alias("host"), path.alias("path"), query.alias("query")
    )
    parsed = parsed.withColumn("host", ascii_lower(col("host")))
    parsed = parsed.withColumn("address", concat("host", "path", "query"))
    tokens = _tokens(col("address"), _TOKEN_PATTERN)
    index, join_hint = materialize_with_join_hint(
        index_rules(rules, parsed.select(explode(tokens).alias("token")))
    )
    if not index.filter(col("token") == _CATCH_ALL_TOKEN).isEmpty():
        # Every URL joins on the catch-all token, so salt it to avoid skew. The salts can't collide with real tokens.
        salted_tokens = lit([f"#{salt}" for salt in range(_CATCH_ALL_SALT_BUCKETS)])
        join_keys = when(col("token") == _CATCH_ALL_TOKEN, salted_tokens).otherwise(
            array("token")
        )
        index, join_hint = materialize_with_join_hint(
            index.withColumn("token", explode(join_keys))
        )
        tokens = array_append(
            tokens, get(salted_tokens, pmod(F.hash("address"), _CATCH_ALL_SALT_BUCKETS))
        )

    url_tokens = parsed.select("address", explode(tokens).alias("token"))
    matches = url_tokens.join(index.hint(join_hint), "token").filter(
        regexp_like("address", "regex")
    )
    best_matches = aggregate(
        matches, ["address"], winner="max(struct(priority, verdict, rule))"
    )
    return unwrap_row(
        lookup(parsed, best_matches, ["address"]),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its `token` that occurs least often in `url_tokens`."""
    rule_columns = ["rule", "verdict", "priority", "regex"]
    rule_tokens = rules.select(
        *rule_columns, explode_outer("tokens").alias("token")
    ).fillna(_CATCH_ALL_TOKEN, "token")
    vocabulary, join_hint = materialize_with_join_hint(
        rule_tokens.select("token").distinct()
    )
    token_counts = aggregate(
        url_tokens.join(vocabulary.hint(join_hint), "token", "left_semi"),
        ["token"],
        n_urls="count(*)",
    )
    rarest_token_sql = (
        "min_by(token, struct(coalesce(n_urls, 0), -length(token), token))"
    )
    return aggregate(
        lookup(rule_tokens, token_counts, ["token"]),
        rule_columns,
        token=rarest_token_sql,
    )


def _build_rules(
    source: DataFrame, name: Column, priority: Column, regex: Column, glob: Column
) -> DataFrame:
    """Build the rules table. Tokens come from `glob`, the rule's literal text with `*` as a wildcard."""
    rules = source.select(
        name.alias("rule"),
        "verdict",
        priority.alias("priority"),
        regex.alias("regex"),
        _tokens(glob, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )
    return rules.dropna(subset=["rule", "verdict"])


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(pattern), 0))


def _escape_regex(text: Column, exempt_chars: str = "") -> Column:
    """Escape `text` for use in a regular expression, leaving `exempt_chars` unescaped."""
    return regexp_replace(text, f"[^A-Za-z0-9{exempt_chars}]", r"\\$0")
