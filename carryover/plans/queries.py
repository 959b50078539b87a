"""Predefined queries for the stages and output tables of a data directory's standard load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.dataset import Dataset
from carryover.plans import documents, logins, people, valuation
from carryover.plans.resolution import count_holders
from carryover.schema import NAME_COLUMNS

_CUSTOMER_COLUMNS = """
    src_row code username name first_name last_name account_type sex state city neighbourhood
    guardian birth_date birth_text rg cpf phone address email mobile
    """.split()


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with headers dropped, text cleaned, names split, places defaulted and dates parsed."""
    return Dataset(spark, data_dir).customers.selectExpr(*_CUSTOMER_COLUMNS)


def duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prepaid and promotional duration in hours, along with its source format."""
    return valuation.duration_hours(Dataset(spark, data_dir).customers)


def value_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's opening balance and courtesy credit as monetary amounts."""
    valued_customers = Dataset(spark, data_dir).valued
    return valued_customers.selectExpr(
        "src_row",
        "username",
        *NAME_COLUMNS,
        "time_hours",
        "promo_hours",
        "balance",
        "courtesy",
    )


def final_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's rank by username and login, with reserved and duplicate names suffixed."""
    return logins.final_logins(Dataset(spark, data_dir).customers).select(
        "src_row", "login_order", "username", "login"
    )


def resolve_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each customer, the number of people matching on name and login, and the first match."""
    return count_holders(Dataset(spark, data_dir).migration.pools)


def claim_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner of each tax id and the rejection reason for every other claim."""
    dataset = Dataset(spark, data_dir)
    return documents.claim_tax_ids(
        dataset.customers, dataset.migration.pools, dataset.target["identfpess"]
    )


def set_hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `vrfxtabhora` after the load, with every tariff set to the migration's rate."""
    dataset = Dataset(spark, data_dir)
    return people.set_hourly_rate(dataset.target["vrfxtabhora"], dataset.load.rate)


def build_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `pessoa` after the load, with one new person per customer and ids in source row order."""
    return Dataset(spark, data_dir).migration.table("pessoa")


def build_natural_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `pessoafisica` after the load, with the sex of new people added and missing rows backfilled by name."""
    return Dataset(spark, data_dir).migration.table("pessoafisica")


def build_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `cli` after the load, with missing clients added, free access flagged and debit limits updated."""
    return Dataset(spark, data_dir).migration.table("cli")


def build_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `login` after the load, with each final login assigned to the first same-named person without one."""
    return Dataset(spark, data_dir).migration.table("login")


def build_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `unidgeo` after the load, with the distinct states, cities and neighbourhoods in one id sequence."""
    return Dataset(spark, data_dir).migration.table("unidgeo")


def build_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `uf` after the load, with every place whose name matches a state in the export."""
    return Dataset(spark, data_dir).migration.table("uf")


def build_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `locd` after the load, with one place per (state, city), linked to its state."""
    return Dataset(spark, data_dir).migration.table("locd")


def build_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `bairro` after the load, with one place per (city, neighbourhood), linked by city name."""
    return Dataset(spark, data_dir).migration.table("bairro")


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `mov` after the load, with at most one opening balance and one courtesy credit per person."""
    return Dataset(spark, data_dir).migration.table("mov")


def build_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `datapessoa` after the load, with each birth date assigned to a matching person who had no date."""
    return Dataset(spark, data_dir).migration.table("datapessoa")


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `identfpess` after the load, with identity cards and tax ids in one id sequence."""
    return Dataset(spark, data_dir).migration.table("identfpess")


def build_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `pessxformacntt` after the load, with the five contact columns unpivoted by type and linked to a city."""
    return Dataset(spark, data_dir).migration.table("pessxformacntt")


def build_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `endereco` after the load, with each address's neighbourhood on the person's first unassigned contact."""
    return Dataset(spark, data_dir).migration.table("endereco")
