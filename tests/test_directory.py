"""The index has a few entries per person, each bounded in size regardless of the person's row count."""

from __future__ import annotations

from carryover.operators.reshape import append_rows
from carryover.plans.directory import build_index_entries
from carryover.sources.target import Target
from tests.support.compare import collect_sorted_tuples

N_PEOPLE = 100


def build_entries_with_contacts(spark, n_contacts: int, owner_expr: str):
    tables, people_df = Target.of(spark, {}).open(), spark.range(N_PEOPLE)
    new_rows = {
        "pessoa": people_df.selectExpr(
            "id AS idpessoa", "'a' AS nomefantasia", "string(id) AS nomecompleto"
        ),
        "pessoafisica": people_df.toDF("idpessoa"),
        "cli": people_df.toDF("idcli"),
        "login": people_df.toDF("idlogin"),
        "mov": people_df.toDF("idcli"),
        "pessxformacntt": spark.range(n_contacts).selectExpr(
            "id AS idpessxformacntt", f"{owner_expr} AS idpessoa"
        ),
    }
    tables |= {name: append_rows(tables[name], df) for name, df in new_rows.items()}
    return build_index_entries(tables, tables, N_PEOPLE, 1)


def test_rows_are_aggregated_into_two_entries_per_person(spark):
    assert (
        build_entries_with_contacts(spark, 5 * N_PEOPLE, "id div 5").count()
        == 2 * N_PEOPLE
    )


def test_skewed_contacts_are_split_across_entries(spark):
    sizes_df = build_entries_with_contacts(spark, 5_000, "7L").selectExpr(
        "array_size(pessxformacntt) AS n"
    )
    assert collect_sorted_tuples(sizes_df, "max(n)", "sum(n)") == [(1_024, 5_000)]
