"""Match exported customers against existing target records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carryover.operators.joins import lookup, lookup_by_name
from carryover.operators.ordering import distinct_first_seen
from carryover.operators.patterns import aggregate_matches
from carryover.operators.reshape import aggregate
from carryover.plans.documents import get_existing_documents
from carryover.plans.geography import find_place
from carryover.plans.migration import Migration
from carryover.plans.people import select_existing_people
from carryover.runtime.scratch import materialize
from carryover.runtime.threads import run_concurrently
from carryover.schema import NAME_COLUMNS, PLACE_COLUMNS


def match_existing_people(
    customers: DataFrame, target: Mapping[str, DataFrame]
) -> DataFrame:
    """Match each customer to existing people by username and taxpayer number, and count same-name people."""
    logins = target["login"].selectExpr("login", "idlogin AS login_holder")
    tax_ids = get_existing_documents(target["identfpess"], "cpf").withColumnRenamed(
        "idpessoa", "cpf_holder"
    )
    name_counts = aggregate(
        select_existing_people(target["pessoa"]), NAME_COLUMNS, namesakes="count(*)"
    )
    return (
        customers.selectExpr("src_row", "username", "cpf", *NAME_COLUMNS)
        .transform(lookup_by_name, "username", logins, "login", "login_holder")
        .transform(lookup_by_name, "cpf", tax_ids, "cpf", "cpf_holder")
        .transform(lookup, name_counts, NAME_COLUMNS)
        .selectExpr(
            "src_row",
            "login_holder",
            "cpf_holder",
            "coalesce(namesakes, 0) AS n_namesakes",
            "coalesce(login_holder, cpf_holder, namesakes) IS NULL AS is_new",
        )
    )


def match_existing_places(
    customers: DataFrame, target: Mapping[str, DataFrame]
) -> DataFrame:
    """Match each distinct (state, city, neighbourhood) in the export to the target's places by name."""
    places = target["unidgeo"]
    return (
        distinct_first_seen(customers, PLACE_COLUMNS, "src_row")
        .selectExpr(*PLACE_COLUMNS, "n_rows AS n_customers", "first_row")
        .transform(find_place, "state", places, target["uf"])
        .transform(find_place, "city", places, target["locd"])
        .transform(
            find_place, "neighbourhood", places, target["bairro"], ignore_case=True
        )
    )


def match_name_patterns(migration: Migration) -> DataFrame:
    """Find the people each customer's name and login would match if `%` and `_` were treated as wildcards.

    The migration uses exact matching, but a LIKE search in the target does not.
    """
    customers, all_people = migration.together("final_logins", "everyone")
    people = all_people.selectExpr(
        "idpessoa", "first_name AS nomefantasia", "last_name AS nomecompleto"
    )
    name_keys = {"first_name": "nomefantasia", "last_name": "nomecompleto"}
    login_keys = {**name_keys, "login": "held"}

    def find_name_matches() -> DataFrame:
        candidates = people.selectExpr(
            "*", "1L AS n_matches", "idpessoa AS first_match"
        )
        return materialize(
            aggregate_matches(
                customers, candidates, name_keys, n_matches="sum", first_match="min"
            )
        )

    def find_login_matches() -> DataFrame:
        logins = migration.table("login").selectExpr(
            "idlogin AS idpessoa", "login AS held", "idlogin AS login_match"
        )
        return materialize(
            aggregate_matches(
                customers,
                people.join(logins, "idpessoa"),
                login_keys,
                login_match="min",
            )
        )

    name_matches, login_matches = run_concurrently(
        migration.spark, find_name_matches, find_login_matches
    )
    name_matches = lookup(
        name_matches,
        aggregate(all_people, NAME_COLUMNS, n_exact="count(*)"),
        NAME_COLUMNS,
    )
    matched = lookup(
        lookup(customers, name_matches, NAME_COLUMNS), login_matches, list(login_keys)
    )
    return matched.selectExpr(
        "src_row", "n_matches", "n_exact", "first_match", "login_match"
    )
