"""Tests for logic shared by both similarity joins: covering keys for sets without rare tokens, and pivot salting."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from carryover.llm import linking
from carryover.llm.covering import build_covering_index, parts_fit
from carryover.llm.fingerprints import fingerprint_documents
from carryover.llm.jaccard_join import find_jaccard_components
from tests.llm.support import make_corpus_df
from tests.support.folders import make_df


@pytest.mark.parametrize(
    ("ratio", "n_sets"), [("0.8", 100), ("0.9", 10**5), ("0.4", 5_000)]
)
def test_sets_at_threshold_boundary_share_a_covering_key(spark, ratio, n_sets):
    rng = random.Random(1)
    ratio = Fraction(ratio)
    sets = []
    for n_common in [*range(1, 120), 500] * 2:
        n_differing = int(n_common / ratio) - n_common
        tokens = [rng.randrange(-(2**63), 2**63) for _ in range(n_common + n_differing)]
        split = rng.choice([0, n_differing // 2])
        sets += [tokens[: n_common + split], tokens[split:]]
    sets_df = make_df(spark, list(enumerate(sets)), "group long, tokens array<long>")
    index_df = build_covering_index(
        sets_df.selectExpr("*", "group AS label"), ratio, n_sets
    )
    partners = index_df.filter("group % 2 = 1").selectExpr(
        "key", "group - 1 AS group", "profile AS other"
    )
    candidates = index_df.join(partners, ["key", "group"]).filter(
        parts_fit(col("profile"), col("other"))
    )
    assert candidates.select("group").distinct().count() == len(sets) // 2


@pytest.mark.parametrize(
    "join",
    [
        fingerprint_documents,
        lambda docs: find_jaccard_components(docs, 1, 0.8, group_sets=16),
    ],
)
def test_templated_pages_generate_few_candidate_pairs(spark, monkeypatch, join):
    """Each of 40 fields has one of four values, so no token is rare. Every tenth page has a near-duplicate."""
    rng = random.Random(2)
    n_pages = 2_000
    candidate_counts = []
    original_meetings = linking._meetings
    pages = {
        index: [f"the f{field}v{rng.randrange(4)} is set" for field in range(40)]
        for index in range(n_pages)
    }
    pages |= {n_pages + index: pages[index][:-2] for index in range(0, n_pages, 10)}

    def spy_meetings(*args):
        candidate_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(linking, "_meetings", spy_meetings)
    actual = join(
        make_corpus_df(
            spark, [(index, " ".join(page)) for index, page in pages.items()]
        )
    ).collect()
    assert {row.doc_id: row[2] for row in actual} == {
        index: index % n_pages for index in pages
    }
    assert sum(candidate_counts) < n_pages**2 / 2 / 20


def test_pivot_is_replicated_once_per_salt_bucket(spark):
    pairs = spark.range(1, 3_000).selectExpr(
        "least(id, 1500) AS first", "if(id < 1500, 1500, id + 1) AS second"
    )
    pivots, partners = linking.partition_by_pivot(
        pairs, spark.range(4_000).selectExpr("id AS group", "-id AS content")
    )
    bucket_sizes = Counter(
        (row.pivot, row.salt, -row.pivot) for row in partners.collect()
    )
    assert sorted(bucket_sizes) == sorted(pivots.collect())
    assert bucket_sizes.total() == 2_999 and max(bucket_sizes.values()) < 100
