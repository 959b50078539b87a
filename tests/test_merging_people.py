"""Test the shuffle cost of merging for the rows of people who have no duplicate."""

from __future__ import annotations

from carryover.operators.reshape import append_rows
from carryover.repairs.people import merge_people
from carryover.runtime.scratch import materialize
from carryover.sources.target import Target
from tests.support.compare import collect_sorted_tuples
from tests.support.metrics import track_shuffle_read_rows


def test_contacts_of_people_without_duplicates_are_shuffled_once(cramped):
    tables, people_df, n_contacts = (
        Target.of(cramped, {}).open(),
        cramped.range(20),
        10_000,
    )
    # People 0 and 1 are duplicates of each other and have the same contact.
    name_expr = "string(greatest(id, 1)) AS nomecompleto"
    owner_expr = "if(id < 2, id, 2 + id % 18) AS idpessoa"
    new_rows = {
        "pessoa": people_df.selectExpr(
            "id AS idpessoa", "'a' AS nomefantasia", name_expr
        ),
        "login": people_df.selectExpr("id AS idlogin", "'a' AS login"),
        "pessxformacntt": cramped.range(n_contacts).selectExpr(
            "id AS idpessxformacntt", owner_expr
        ),
    }
    tables |= {table: append_rows(tables[table], df) for table, df in new_rows.items()}
    with track_shuffle_read_rows(cramped) as shuffle_rows:
        contacts_df = materialize(merge_people(tables)["pessxformacntt"])
    assert sum(shuffle_rows) < 1.1 * n_contacts
    assert contacts_df.count() == n_contacts - 1
    assert collect_sorted_tuples(
        contacts_df.filter("idpessoa < 2"), "idpessxformacntt", "idpessoa"
    ) == [(0, 0)]
