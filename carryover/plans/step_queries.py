"""Diagnostic queries that each apply a single migration rule or operator to a data directory.

They show a step's input next to its output, to help trace how a published value was derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.accounts.versions import get_follow_up_versions
from carryover.dataset import Dataset
from carryover.operators import filters, joins, ordering, patterns, reshape
from carryover.plans import cleaning, logins, people
from carryover.schema import (
    CONTACT_TYPES,
    DOCUMENT_TYPES,
    ENTRY_TYPES,
    EXPORT_COLUMNS,
    NAME_COLUMNS,
    PLACE_COLUMNS,
)
from carryover.sources.target import summarize_tables

_SEQUENCE_TABLES = (
    "pessoa",
    "unidgeo",
    "mov",
    "datapessoa",
    "identfpess",
    "pessxformacntt",
)


def scan_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next id in each of the target's six id sequences."""
    table_stats = summarize_tables(
        Dataset(spark, data_dir).target.only(*_SEQUENCE_TABLES).open()
    )
    return table_stats.filter(f"table_name IN {_SEQUENCE_TABLES!r}").selectExpr(
        "table_name", "max_id + 1 AS next_id"
    )


# Filtering


def keep_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that have a username, which excludes titles, totals and blank rows."""
    return filters.keep_present(Dataset(spark, data_dir).export, "username").select(
        "src_row", "name", "username"
    )


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows whose username does not match the column header."""
    df = filters.drop_header_rows(
        Dataset(spark, data_dir).export, "username", cleaning.HEADER_LABEL
    )
    return df.select("src_row", "name", "username")


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a positive balance, which qualifies for a ledger entry."""
    return filters.keep_positive(Dataset(spark, data_dir).valued, "balance").select(
        "src_row", "username", "balance"
    )


def filter_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose account type exactly matches the free-access type."""
    return people.filter_free_access_customers(
        Dataset(spark, data_dir).customers
    ).select("src_row", "username", *NAME_COLUMNS)


# Cleaning


def strip_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 36 columns of each customer with apostrophes removed and no other changes."""
    return _load_sanitized_customers(spark, data_dir).selectExpr(
        "src_row", *EXPORT_COLUMNS
    )


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full name with the first name and remainder stored in the target."""
    return cleaning.split_name(
        _load_sanitized_customers(spark, data_dir).select("src_row", "name")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's state, city and neighbourhood, with defaults for missing values."""
    return filters.fill_defaults(
        _load_sanitized_customers(spark, data_dir).select("src_row", *PLACE_COLUMNS),
        cleaning.PLACE_DEFAULTS,
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's raw and uppercased values."""
    return cleaning.normalize_state(
        _load_sanitized_customers(spark, data_dir).selectExpr(
            "src_row", "state AS written", "state"
        )
    )


def normalize_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each username's raw and trimmed values."""
    df = _load_sanitized_customers(spark, data_dir).selectExpr(
        "src_row", "username AS written", "username"
    )
    return cleaning.normalize_username(df)


def pick_guardian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's parents and the guardian selected for the target."""
    return cleaning.pick_guardian(
        _load_sanitized_customers(spark, data_dir).select("src_row", "father", "mother")
    )


def normalize_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth date as a raw string, as a parsed date and in the target's format."""
    return cleaning.normalize_birth_date(
        _load_sanitized_customers(spark, data_dir).select("src_row", "birth_raw")
    )


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening balance with the hours, prepaid amount and debt it is computed from."""
    return Dataset(spark, data_dir).valued.select(
        "src_row", "time_hours", "prepaid", "owed", "balance"
    )


def courtesy_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courtesy credit with the promotional time it is computed from."""
    return Dataset(spark, data_dir).valued.select(
        "src_row", "promo_credit", "promo_hours", "courtesy"
    )


# Ordering and logins


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the person created from each customer row."""
    return Dataset(spark, data_dir).migration.new_people.select("src_row", "idpessoa")


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns of new people and places. Only people are also marked as updated."""
    person_rows, place_rows = Dataset(spark, data_dir).migration.together(
        "person_rows", "place_rows"
    )
    audit_columns = ("idinc", "dhinc", "idalt", "dhalt")
    return person_rows.selectExpr(
        "'pessoa' AS table_name", "idpessoa AS row_id", *audit_columns
    ).union(place_rows.selectExpr("'unidgeo'", "idunidgeo", *audit_columns))


def order_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's position in login order, the tiebreaker used throughout the load."""
    return logins.order_by_username(
        Dataset(spark, data_dir).customers.select("src_row", "username")
    )


def rename_reserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each username with its requested login, which differs for the reserved name."""
    customers = Dataset(spark, data_dir).customers
    return customers.select(
        "src_row", "username", logins.rename_reserved("username").alias("wanted")
    )


def suffix_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final login and whether it was suffixed as a duplicate of the previous one."""
    final_logins = logins.suffix_duplicates(order_by_username(spark, data_dir))
    return final_logins.select(
        "src_row",
        "login",
        (final_logins.login != logins.rename_reserved("username")).alias("marked"),
    )


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's distinct (state, city) pairs with the first row and row count of each."""
    return ordering.distinct_first_seen(
        Dataset(spark, data_dir).customers, ["state", "city"], "src_row"
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's first ledger entry in the target, which blocks an opening balance."""
    entries = filters.keep_present(Dataset(spark, data_dir).target["mov"], "idcli")
    return ordering.first_per_key(
        entries.select("idcli", "idmov", "sitpopmov", "valor"), ["idcli"], ["idmov"]
    )


# Joins and matching


def exclude_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose username is not already a login in the target."""
    data = Dataset(spark, data_dir)
    existing_logins = data.target["login"].selectExpr("login AS username")
    return joins.exclude_existing(
        data.customers.select("src_row", "username"), existing_logins, ["username"]
    )


def keep_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's people whose name appears in the export and who may therefore be affected by the load."""
    data = Dataset(spark, data_dir)
    return joins.keep_members(
        people.select_existing_people(data.target["pessoa"]),
        data.customers,
        NAME_COLUMNS,
    )


def pair_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the target's people who have no login with the customers whose logins they will be assigned."""
    data = Dataset(spark, data_dir)
    holders = data.target["login"].selectExpr("idlogin AS idpessoa")
    without_login = people.select_existing_people(data.target["pessoa"]).join(
        holders, "idpessoa", "left_anti"
    )
    customers = data.customers.select(*NAME_COLUMNS, "username", "src_row")
    return joins.pair_by_rank(
        customers, without_login, NAME_COLUMNS, ["username", "src_row"], ["idpessoa"]
    )


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer's city, case-insensitively, to the target's first place of any type with that name."""
    data = Dataset(spark, data_dir)
    cities = data.customers.select("src_row", "city")
    return joins.lookup_by_name(
        cities, "city", data.target["unidgeo"], "nome", "idunidgeo", ignore_case=True
    )


def match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames that match target logins when treated as wildcard patterns, with match counts."""
    data = Dataset(spark, data_dir)
    existing_logins = data.target["login"].selectExpr(
        "login", "1L AS n_matches", "idlogin AS first_match"
    )
    return patterns.aggregate_matches(
        data.customers,
        existing_logins,
        {"username": "login"},
        n_matches="sum",
        first_match="min",
    )


# Reshaping


def unpivot_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each customer's non-empty contact values into rows with the target's type codes."""
    customers = Dataset(spark, data_dir).customers
    return reshape.unpivot_typed(
        customers, ["src_row"], CONTACT_TYPES, "idformacntt", "referencia"
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the customers from the export and the follow-up lines. Follow-up rows have no `src_row`."""
    data = Dataset(spark, data_dir)
    export_customers = data.customers.select("src_file", "src_row", "code", "username")
    return reshape.append_rows(
        export_customers, get_follow_up_versions(data.lines.distinct())
    )


# Partial table outputs


def flag_free_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `cli` with missing clients inserted and free access flagged, but debit limits unchanged."""
    return Dataset(spark, data_dir).migration.flagged_clients


def set_debit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `cli` with missing clients inserted and debit limits updated, but free access unchanged."""
    migration = Dataset(spark, data_dir).migration
    pools, clients = migration.together("pools", "enrolled_clients")
    return people.set_debit_limits(clients, pools.resolved, migration.customers)


def build_balance_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balances that the load inserts into `mov`."""
    return (
        Dataset(spark, data_dir)
        .migration.added("mov")
        .filter(f"sitpopmov = {ENTRY_TYPES['balance']}")
    )


def build_courtesy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courtesy credits that the load inserts into `mov`."""
    return (
        Dataset(spark, data_dir)
        .migration.added("mov")
        .filter(f"sitpopmov = {ENTRY_TYPES['courtesy']}")
    )


def build_identity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity cards (RG) that the load inserts into `identfpess`."""
    return (
        Dataset(spark, data_dir)
        .migration.added("identfpess")
        .filter(f"sitpidentf = {DOCUMENT_TYPES['rg']}")
    )


def build_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax ids (CPF) that the load inserts into `identfpess`."""
    return (
        Dataset(spark, data_dir)
        .migration.added("identfpess")
        .filter(f"sitpidentf = {DOCUMENT_TYPES['cpf']}")
    )


def _load_sanitized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_apostrophes(
        cleaning.keep_customers(Dataset(spark, data_dir).export)
    )
