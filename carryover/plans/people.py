"""Build the person, natural person, client and tariff tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from carryover.functions.money import parse_amount
from carryover.operators.filters import filter_value, keep_present
from carryover.operators.joins import (
    keep_members,
    lookup,
    lookup_by_id,
    bloom_prefilter,
)
from carryover.operators.ordering import assign_next_ids, first_per_key, get_min_id
from carryover.operators.reshape import aggregate
from carryover.plans.cleaning import FREE_ACCESS
from carryover.plans.stamps import stamp_audit
from carryover.schema import NAME_COLUMNS

# Default column values for a new person (natural person, no flags) and a new client.
_NEW_PERSON_DEFAULTS = ("'F' AS tipo", "0 AS flags")
_NEW_CLIENT_DEFAULTS = ("1 AS sitppgcli", "2 AS flags")


def assign_person_ids(customers: DataFrame, pessoa: DataFrame) -> DataFrame:
    """Assign a new person id to each customer in source row order: (src_row, first_name, last_name, sex, idpessoa).

    Repeated rows and customers with the same name are not deduplicated.
    """
    return assign_next_ids(
        pessoa, customers.selectExpr("src_row", *NAME_COLUMNS, "sex"), ["src_row"]
    )


def select_existing_people(pessoa: DataFrame) -> DataFrame:
    """Select the target's people using the export's column names: (idpessoa, first_name, last_name)."""
    return pessoa.selectExpr(
        "idpessoa", "nomefantasia AS first_name", "nomecompleto AS last_name"
    )


def union_people(pessoa: DataFrame, new_people: DataFrame) -> DataFrame:
    """Union existing and new people: (idpessoa, first_name, last_name, is_existing)."""
    existing = select_existing_people(pessoa).selectExpr("*", "true AS is_existing")
    return existing.unionByName(
        new_people.selectExpr("idpessoa", *NAME_COLUMNS, "false AS is_existing")
    )


def person_rows(new_people: DataFrame, run_time: datetime) -> DataFrame:
    """Build the new `pessoa` rows."""
    name_exprs = ("first_name AS nomefantasia", "last_name AS nomecompleto")
    return stamp_audit(
        new_people.selectExpr("idpessoa", *name_exprs, *_NEW_PERSON_DEFAULTS), run_time
    )


def natural_person_rows(
    new_people: DataFrame, pessoa: DataFrame, pessoafisica: DataFrame
) -> DataFrame:
    """Build the new `pessoafisica` rows.

    New people take `sex` from their own source row. Existing people without a `pessoafisica` row
    are backfilled from the first export row with the same name, if there is one.
    """
    people_to_backfill = select_existing_people(pessoa).join(
        pessoafisica, "idpessoa", "left_anti"
    )
    first_per_name = first_per_key(
        bloom_prefilter(new_people.drop("idpessoa"), people_to_backfill, NAME_COLUMNS),
        NAME_COLUMNS,
        ["src_row"],
    )
    backfilled = lookup(people_to_backfill, first_per_name, NAME_COLUMNS, "inner")
    min_new_id = get_min_id(new_people, "idpessoa")
    new_rows = lookup_by_id(
        new_people, pessoafisica.select("idpessoa"), "idpessoa", min_new_id, "left_anti"
    )
    return new_rows.unionByName(backfilled).selectExpr("idpessoa", "sex AS sexo")


def build_client_rows(people: DataFrame, cli: DataFrame) -> DataFrame:
    """Build a new `cli` row for each person, existing or new, who isn't a client yet."""
    return people.selectExpr("idpessoa AS idcli", *_NEW_CLIENT_DEFAULTS).join(
        cli, "idcli", "left_anti"
    )


def filter_free_access_customers(customers: DataFrame) -> DataFrame:
    """Return the customers whose account type exactly matches `FREE_ACCESS`."""
    return filter_value(customers, "account_type", FREE_ACCESS)


def flag_free_access(
    clients: DataFrame, people: DataFrame, customers: DataFrame
) -> DataFrame:
    """Set `bfree` for every client whose name matches a free-access customer, even if they are different people."""
    free_customers = filter_free_access_customers(customers)
    free_clients = keep_members(
        bloom_prefilter(people, free_customers, NAME_COLUMNS),
        free_customers,
        NAME_COLUMNS,
    ).selectExpr("idpessoa AS idcli", "1 AS granted")
    return (
        clients.join(free_clients, "idcli", "left")
        .withColumn("bfree", coalesce("granted", "bfree"))
        .drop("granted")
    )


def set_debit_limits(
    clients: DataFrame, resolved: DataFrame, customers: DataFrame
) -> DataFrame:
    """Set `limdeb` to the last parseable limit, in login order, among the customers that resolve to each client."""
    parsed_limits = keep_present(
        customers.select("src_row", parse_amount("debit_limit").alias("stated")),
        "stated",
    )
    client_limits = (
        keep_present(resolved, "idpessoa")
        .join(parsed_limits, "src_row")
        .withColumnRenamed("idpessoa", "idcli")
    )
    latest_limits = aggregate(
        client_limits, ["idcli"], stated="max_by(stated, login_order)"
    )
    return (
        clients.join(latest_limits, "idcli", "left")
        .withColumn("limdeb", coalesce("stated", "limdeb"))
        .drop("stated")
    )


def set_hourly_rate(tariffs: DataFrame, rate: float) -> DataFrame:
    """Overwrite the price of every tariff."""
    return tariffs.withColumn("valor", lit(float(rate)))
