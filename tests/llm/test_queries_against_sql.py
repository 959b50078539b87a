"""Check that queries with a SQL equivalent return the same rows as the reference SQL."""

from __future__ import annotations

import pytest

from carryover.llm import queries
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df
from tests.support.compare import assert_same_rows, run_named_sql
from tests.support.folders import make_df


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """A synthetic data directory of edge-case texts and URLs, each with a unique ID."""
    data_dir = tmp_path_factory.mktemp("odd")
    urls = [
        None,
        "",
        "a.net/",
        "://",
        "http://A.NET",
        "x://a.org/fr/?://b.net/",
        "http://ads.com/#casino",
    ]
    make_corpus_df(
        spark, list(enumerate(text for _, text in EDGE_CASE_ROWS))
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, list(enumerate(urls)), "page_id long, url string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.url_verdicts,
        queries.repeated_spans,
        queries.similar_documents,
    ],
)
def test_query_matches_reference_sql(request, spark, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_named_sql(data_dir, query.__name__))
