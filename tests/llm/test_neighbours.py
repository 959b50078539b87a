from __future__ import annotations

import pytest
from pyspark.sql.functions import length

from carryover.llm.neighbours import with_next_row
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    assert_same_multiset,
    with_clashing_columns,
)


@pytest.mark.parametrize("n_rows", [0, 1, None])
def test_next_row_is_ordered_by_id_then_text_and_wraps_around(either_session, n_rows):
    rows = (
        [(index // 3, f"text {-index}") for index in range(200)]
        + EDGE_CASE_ROWS
        + [(2**60 + 1, "long " * 200_000)] * 9
    )
    sorted_rows = sorted(
        (doc_id is None, doc_id, text or "") for doc_id, text in rows[:n_rows]
    )
    actual_df = with_next_row(
        with_clashing_columns(make_corpus_df(either_session, rows[:n_rows])),
        size=length("text"),
    )
    next_texts = (text for _, _, text in sorted_rows[1:] + sorted_rows[:1])
    expected = (
        (doc_id, text, len(text), (next_text, len(next_text)))
        for (_, doc_id, text), next_text in zip(sorted_rows, next_texts)
    )
    assert_same_multiset(actual_df.collect(), expected)
