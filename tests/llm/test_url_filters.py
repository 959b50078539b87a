"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from carryover.llm.url_filters import (
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.support import (
    fold_case,
    uses_python_worker,
    assert_same_multiset,
    with_clashing_columns,
)
from tests.support.folders import make_df


def parts(url: str | None) -> tuple[str, str, str]:
    address = (url or "").partition("://")[2].partition("#")[0]
    location, query_separator, query = address.partition("?")
    host, slash, path = location.partition("/")
    return fold_case(host), slash + path, query_separator + query


def matches_pattern(address: str, pattern: str) -> bool:
    body = pattern.removeprefix("||")
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    regex = "".join(
        wildcards.get(char, re.escape(char))
        for char in fold_case(body.removesuffix("|"))
    )
    match = re.compile(regex + r"\Z" * body.endswith("|"), re.DOTALL).match
    host = re.split("[/?]", address)[0]
    label_starts = [0, *(pos + 1 for pos, char in enumerate(host) if char == ".")]
    return any(
        match(fold_case(address), start)
        for start in (label_starts if body != pattern else range(len(address) + 1))
    )


def reference_verdict(url, sites, patterns):
    host, path, query = parts(url)
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for site, prefix, verdict in sites
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    address = host + path + query
    matching_rules += [
        (-1 - (verdict != "allow"), verdict, rule)
        for rule, verdict in patterns
        if matches_pattern(address, rule)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


def make_rules_df(spark, sites, patterns):
    site_rules_df = build_site_rules(
        make_df(spark, sites, "host string, path string, verdict string")
    )
    return site_rules_df.unionByName(
        build_pattern_rules(make_df(spark, patterns, "pattern string, verdict string"))
    )


def judged(spark, urls, sites, patterns):
    pages_df = with_clashing_columns(
        make_df(spark, [(url,) for url in urls], "url string")
    )
    results = []
    columns = ["url", "host", "path", "rule", "verdict"]
    rules_df = make_rules_df(spark, sites, patterns)
    assert not uses_python_worker(
        spark,
        lambda: results.extend(
            apply_url_rules(pages_df, rules_df).select(*columns).collect()
        ),
    )
    return results


def test_indexed_rule_lookup_matches_brute_force(either_session):
    rng = random.Random(1)
    verdicts = ["allow", "block"]

    def random_string(choices: str, max_tokens: int) -> str:
        return "".join(rng.choices(choices.split(), k=rng.randrange(max_tokens + 1)))

    def random_host() -> str:
        return random_string("a. b. ab.", 2) + rng.choice("cd")

    def random_pattern() -> str:
        return (
            random_string("||", 1)
            + random_string("a b ab / . ^ * = é", 4)
            + random_string("c/ .d ^b= -a", 2)
            + "b"
            + random_string("|", 1)
        )

    urls = [
        f"http://{random_string('B.', 1)}{random_host()}{random_string('/a /b b /A . - ? = # é *', 7)}"
        for _ in range(2_000)
    ]
    sites = {
        (random_host(), "/" + random_string("a b / . *", 3), rng.choice(verdicts))
        for _ in range(25)
    }
    patterns = {(random_pattern(), rng.choice(verdicts)) for _ in range(80)}
    expected = [reference_verdict(url, sites, patterns) for url in urls]
    assert len({rule for _, _, _, rule, _ in expected}) > 15
    assert_same_multiset(
        judged(either_session, urls, list(sites), list(patterns)), expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    sites = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("org", None, "block"),
        (None, "/", "block"),
    ]
    long_url = "https://example.net/en/" + "a/" * 100_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.com/?to=http://b.net/", "a.com", "/", None, "allow"),
        (
            "HTTP://WWW.ÉX.Example.NET/en/X?q#f",
            "www.Éx.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://a\n.org?x", "a\n.org", "", "org", "block"),
        (long_url, "example.net", long_url[19:], "example.net/en/", "allow"),
    ]
    assert_same_multiset(
        judged(
            spark, [row[0] for row in expected], sites, [(None, "block"), ("a", None)]
        ),
        expected,
    )


def test_handles_empty_pages_and_empty_rules(spark):
    assert judged(spark, [], [("net", "/", "block")], []) == []
    assert_same_multiset(
        judged(spark, ["http://a.net/"], [], []),
        [("http://a.net/", "a.net", "/", None, "allow")],
    )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules_df = make_rules_df(
        spark,
        [("shop.example.com", "/en/to", "block")],
        [("/ads/*banner", "block"), ("track", "block")],
    )
    tokens_df = make_df(
        spark,
        list(zip("com com com example example en en shop ads".split())),
        "token string",
    )
    token_by_rule = dict(
        index_rules(rules_df, tokens_df).select("rule", "token").collect()
    )
    assert token_by_rule == {
        "shop.example.com/en/to": "shop",
        "/ads/*banner": "ads",
        "track": "",
    }
