"""Audits for records that name-based matching links to the wrong person or place."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carryover.operators.filters import keep_present
from carryover.operators.joins import exclude_existing, lookup
from carryover.operators.reshape import aggregate
from carryover.plans.geography import find_place
from carryover.plans.migration import Migration
from carryover.plans.people import filter_free_access_customers
from carryover.schema import NAME_COLUMNS


def duplicate_logins(migration: Migration) -> DataFrame:
    """Find logins shared by multiple people after the load, which would violate a unique index."""
    existing_logins = migration.target["login"].selectExpr(
        "idlogin", "login", "true AS is_existing"
    )
    logins = existing_logins.unionByName(
        migration.login_rows.selectExpr("*", "false AS is_existing")
    )
    login_counts = aggregate(
        keep_present(logins, "login"),
        ["login"],
        n_holders="count(*)",
        n_existing="count_if(is_existing)",
        first_holder="min(idlogin)",
        last_holder="max(idlogin)",
    )
    return login_counts.filter("n_holders > 1")


def crossed_namesakes(migration: Migration) -> DataFrame:
    """Find customers whose contacts and limit go to a person other than the one created from their row."""
    resolved = keep_present(migration.pools.resolved, "idpessoa")
    matched_people = aggregate(resolved, ["idpessoa"], n_sharing="count(*)").join(
        migration.table("pessoafisica"), "idpessoa", "left"
    )
    created_people = migration.new_people.selectExpr(
        "src_row", "idpessoa AS own_person", "sex"
    )
    mismatches = resolved.join(created_people, "src_row").filter(
        "idpessoa <> own_person"
    )
    return lookup(mismatches, matched_people, ["idpessoa"]).selectExpr(
        "src_row",
        "login",
        "own_person",
        "idpessoa AS resolved_person",
        "is_existing",
        "n_sharing",
        "NOT sex <=> sexo AS sex_differs",
    )


def free_access_spillover(migration: Migration) -> DataFrame:
    """Find clients who gain free access only because they share a name with a customer who has it."""
    free_customers = filter_free_access_customers(migration.customers)
    free_names = aggregate(
        free_customers, NAME_COLUMNS, n_sources="count(*)", first_source="min(src_row)"
    )
    entitled_ids = migration.pools.resolved.join(
        free_customers, "src_row", "left_semi"
    ).select("idpessoa")
    already_free_ids = (
        migration.target["cli"].filter("bfree = 1").selectExpr("idcli AS idpessoa")
    )
    name_matches = lookup(migration.everyone, free_names, NAME_COLUMNS, "inner")
    unintended_grants = exclude_existing(
        name_matches, entitled_ids.union(already_free_ids), ["idpessoa"]
    )
    return unintended_grants.selectExpr(
        "idpessoa AS idcli",
        "first_name AS nomefantasia",
        "last_name AS nomecompleto",
        "n_sources",
        "first_source",
    )


def misplaced_cities(migration: Migration) -> DataFrame:
    """Find cities in the export whose contacts are linked to a city of the same name in another state."""
    cities = migration.table("locd")
    return (
        aggregate(migration.customers, ["state", "city"], n_customers="count(*)")
        .transform(find_place, "city", migration.places, cities)
        .transform(lookup, cities, ["idlocd"])
        .transform(lookup, migration.table("uf"), ["iduf"])
        .filter("NOT sigla <=> state")
        .selectExpr("state", "city", "idlocd", "sigla AS linked_state", "n_customers")
    )


def misattached_addresses(migration: Migration) -> DataFrame:
    """Find address details linked to a contact other than the address they describe."""
    return migration.attached_addresses.filter(
        "attached_contact <> address_contact"
    ).selectExpr(
        "src_row",
        "idpessoa",
        "attached_contact",
        "attached_type",
        "attached_is_existing",
        "address_contact",
    )
