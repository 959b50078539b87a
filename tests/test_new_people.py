"""Tests that new person rows are joined to existing target rows without being shuffled."""

from __future__ import annotations

import pytest

from carryover.operators import joins
from carryover.plans.people import natural_person_rows
from carryover.runtime.scratch import materialize
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df
from tests.support.metrics import track_shuffle_read_rows


@pytest.mark.parametrize("first_new", [0, 3, 9])
def test_lookup_by_id_result_is_independent_of_first_new_id(either_session, first_new):
    df = make_df(
        either_session, list(enumerate([1, 2, 3, 3, 4, None])), "n long, id long"
    )
    lookup_df = make_df(
        either_session,
        [(1, "old"), (3, "stray"), (None, "lost")],
        "id long, label string",
    )
    joined_df = joins.lookup_by_id(df, lookup_df, "id", first_new)
    assert collect_sorted_tuples(joined_df, "n", "label") == list(
        enumerate(["old", None, "stray", "stray", None, None])
    )
    assert collect_sorted_tuples(
        joins.lookup_by_id(df, lookup_df, "id", first_new, "left_anti"), "n"
    ) == [(1,), (4,), (5,)]


def test_only_namesakes_of_people_with_missing_sex_are_shuffled(spark):
    name_exprs = ("'a' AS first_name", "string(id) AS last_name")
    new_people_df = spark.range(2, 10_002).selectExpr(
        "id AS src_row", *name_exprs, "'F' AS sex", "id AS idpessoa"
    )
    pessoa_df = make_df(
        spark,
        [(1, "a", "77")],
        "idpessoa long, nomefantasia string, nomecompleto string",
    )
    orphan_df = make_df(spark, [(3, "M")], "idpessoa long, sexo string")
    with track_shuffle_read_rows(spark) as shuffle_row_counts:
        result_df = materialize(
            natural_person_rows(new_people_df, pessoa_df, orphan_df)
        )
    assert sum(shuffle_row_counts) < 100
    assert result_df.count() == 10_000
    assert collect_sorted_tuples(result_df.filter("idpessoa < 5")) == [
        (1, "F"),
        (2, "F"),
        (4, "F"),
    ]
