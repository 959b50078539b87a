"""Dependency graph of the migration steps::

customers ─┬─ new people ─┬─ natural persons, clients
           ├─ logins ─────┴─ pools ─┬─ ledger, birth dates, documents, debit limits
           │                        └─ contacts ─ addresses
           └─ places ─ states ─ cities ─ neighbourhoods (for contacts and addresses)
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from carryover.operators.crowding import KeySkew
from carryover.operators.ordering import get_max_id
from carryover.operators.reshape import append_rows
from carryover.plans import contacts, documents, geography, ledger, logins, people
from carryover.plans.resolution import HolderPools, build_holder_pools
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize
from carryover.runtime.threads import map_concurrently, shared_step
from carryover.schema import (
    AMOUNT_COLUMNS,
    CONTACT_TYPES,
    DOCUMENT_TYPES,
    DURATION_COLUMNS,
    NAME_COLUMNS,
    PLACE_COLUMNS,
    TARGET_SCHEMAS,
    TARGET_TABLES,
    get_key_column,
)
from carryover.settings import Load
from carryover.sources.target import Target, get_extra_columns

# Maps each append-only table to the step that produces its new rows.
_APPENDED_ROWS_ATTRS = {
    "pessoa": "person_rows",
    "pessoafisica": "natural_person_rows",
    "login": "login_rows",
    "unidgeo": "place_rows",
    "uf": "state_rows",
    "locd": "city_rows",
    "bairro": "neighbourhood_rows",
    "mov": "ledger_rows",
    "datapessoa": "birth_date_rows",
    "identfpess": "document_rows",
    "pessxformacntt": "contact_rows",
    "endereco": "address_rows",
}
# Maps each table whose existing rows can be updated to the step that produces the full table.
_REWRITTEN_TABLE_ATTRS = {"cli": "clients", "vrfxtabhora": "tariffs"}

APPEND_ONLY_TABLES = frozenset(_APPENDED_ROWS_ATTRS)

# The cleaned customer columns that a load and its reports read.
STAGED_COLUMNS = (
    *(
        "src_row",
        "code",
        "username",
        *NAME_COLUMNS,
        "sex",
        "account_type",
        "birth_date",
    ),
    *(
        *PLACE_COLUMNS,
        *AMOUNT_COLUMNS,
        *DURATION_COLUMNS,
        *DOCUMENT_TYPES,
        *CONTACT_TYPES,
    ),
)


def stage_customers(customers: DataFrame) -> DataFrame:
    """Materialize `STAGED_COLUMNS`, so the steps of a full load don't each re-read and clean the export."""
    return materialize(customers.select(*STAGED_COLUMNS))


class Migration:
    """A single load of cleaned customers into a read-only target.

    Steps are evaluated lazily and cached, so requesting one table or report runs only the steps
    it depends on. Steps can be accessed from multiple threads. They read `target`, which contains
    only the declared columns; `before` also includes any extra columns.

    `stage` materializes the customers first, which is worthwhile when building many tables.
    `loaded_places` (kind, parent, nome) holds the places added by earlier batches of the same load.
    `last_ids` gives each table's id high-water mark, including used ids that aren't visible in the target.
    """

    def __init__(
        self,
        customers: DataFrame,
        target: Mapping[str, DataFrame],
        load: Load,
        loaded_places: DataFrame | None = None,
        stage: bool = False,
        last_ids: Mapping[str, int] | None = None,
    ):
        self.spark = customers.sparkSession
        self._source, self._stage = customers, stage
        self.before = Target.of(self.spark, target)
        self.target = self.before.declared()
        self.load = load
        self.loaded_places = loaded_places
        self._last_ids = last_ids or {}

    def tables(self) -> dict[str, DataFrame]:
        """Return all 14 post-load tables."""
        return map_concurrently(self.spark, self.table, TARGET_TABLES)

    def table(self, name: str) -> DataFrame:
        """Return one full post-load table. Extra columns keep their values and are null in new rows."""
        if name in _APPENDED_ROWS_ATTRS:
            return append_rows(self.before[name], self._new_cells(name))
        rewritten, (key, *declared_cols) = (
            getattr(self, _REWRITTEN_TABLE_ATTRS[name]),
            TARGET_SCHEMAS[name].names,
        )
        extras_df = self.before[name].drop(*declared_cols)
        return (
            rewritten.join(extras_df, key, "left")
            if extras_df.columns != [key]
            else rewritten
        )

    def added(self, name: str) -> DataFrame:
        """Return only the new rows of one of the `APPEND_ONLY_TABLES`."""
        return append_rows(self.before[name].limit(0), self._new_cells(name))

    def _new_cells(self, name: str) -> DataFrame:
        """Return a table's new rows without intermediate columns, which could collide with extra target columns."""
        new_rows = getattr(self, _APPENDED_ROWS_ATTRS[name])
        return new_rows.drop(*get_extra_columns(name, new_rows.columns))

    def changed(self, name: str) -> DataFrame:
        """Return the inserted and updated rows of any table."""
        if name in _APPENDED_ROWS_ATTRS:
            return self.added(name)
        key, *declared_cols = TARGET_SCHEMAS[name].names
        previous_rows = self.target[name].select(
            key, struct(*declared_cols).alias("_earlier")
        )
        joined = self.table(name).join(previous_rows, key, "left")
        return joined.filter(~struct(*declared_cols).eqNullSafe(col("_earlier"))).drop(
            "_earlier"
        )

    def together(self, *steps: str) -> list[Any]:
        """Evaluate independent steps concurrently and return their results."""
        return list(
            map_concurrently(
                self.spark, lambda step: getattr(self, step), steps
            ).values()
        )

    def _used_ids(self, name: str) -> DataFrame:
        """Return a table's keys, plus its id high-water mark if one was given."""
        ids = self.target[name].select(get_key_column(name))
        if name not in self._last_ids:
            return ids
        return ids.union(
            self.spark.range(1, numPartitions=1).select(lit(self._last_ids[name]))
        )

    @shared_step
    def properties(self) -> dict[str, Any]:
        """Load metadata stored with the snapshot. This load's ledger entries have ids above `last_earlier_entry`."""
        max_entry_id = get_max_id(self._used_ids("mov"))
        return {
            "rate": self.load.rate,
            "run_time": self.load.run_time.isoformat(),
            "last_earlier_entry": max_entry_id,
        }

    @shared_step
    def customers(self) -> DataFrame:
        """The customers, staged if requested. The two critical-path sorts read the source directly while staging runs."""
        return stage_customers(self._source) if self._stage else self._source

    @shared_step
    def valued(self) -> DataFrame:
        return value_credits(self.customers, self.load.rate)

    @shared_step
    def tariffs(self) -> DataFrame:
        return people.set_hourly_rate(self.target["vrfxtabhora"], self.load.rate)

    # People

    @shared_step
    def new_people(self) -> DataFrame:
        return people.assign_person_ids(self._source, self._used_ids("pessoa"))

    @shared_step
    def everyone(self) -> DataFrame:
        return people.union_people(self.target["pessoa"], self.new_people)

    @shared_step
    def person_rows(self) -> DataFrame:
        return people.person_rows(self.new_people, self.load.run_time)

    @shared_step
    def natural_person_rows(self) -> DataFrame:
        return people.natural_person_rows(
            self.new_people, self.target["pessoa"], self.target["pessoafisica"]
        )

    @shared_step
    def enrolled_clients(self) -> DataFrame:
        return append_rows(
            self.target["cli"],
            people.build_client_rows(self.everyone, self.target["cli"]),
        )

    @shared_step
    def flagged_clients(self) -> DataFrame:
        return people.flag_free_access(
            self.enrolled_clients, self.everyone, self.customers
        )

    @shared_step
    def clients(self) -> DataFrame:
        pools, flagged_clients = self.together("pools", "flagged_clients")
        return people.set_debit_limits(flagged_clients, pools.resolved, self.customers)

    # Logins

    @shared_step
    def final_logins(self) -> DataFrame:
        return logins.final_logins(self._source)

    @shared_step
    def existing_logins(self) -> DataFrame:
        return self.target["login"]

    @shared_step
    def name_crowding(self) -> KeySkew:
        existing = people.select_existing_people(self.target["pessoa"])
        return KeySkew.measure(
            self.customers.selectExpr(*NAME_COLUMNS).union(
                existing.selectExpr(*NAME_COLUMNS)
            ),
            NAME_COLUMNS,
        )

    @shared_step
    def pools(self) -> HolderPools:
        return build_holder_pools(
            *self.together(
                "final_logins", "everyone", "existing_logins", "name_crowding"
            )
        )

    @shared_step
    def login_rows(self) -> DataFrame:
        return self.pools.login_rows

    # Places

    @shared_step
    def new_places(self) -> DataFrame:
        return geography.assign_place_ids(
            self.customers, self._used_ids("unidgeo"), self.loaded_places
        )

    @shared_step
    def place_rows(self) -> DataFrame:
        return geography.place_rows(self.new_places, self.load.run_time)

    @shared_step
    def places(self) -> DataFrame:
        existing = self.target["unidgeo"].selectExpr(
            "idunidgeo", "nome", "string(NULL) AS added_as"
        )
        return existing.union(self.new_places.select("idunidgeo", "nome", "kind"))

    @shared_step
    def place_crowding(self) -> KeySkew:
        return KeySkew.measure(self.places, ["nome"])

    @shared_step
    def state_rows(self) -> DataFrame:
        referenced_places = (
            self.new_places
            if self.loaded_places is None
            else append_rows(self.loaded_places, self.new_places)
        )
        return materialize(
            geography.state_rows(referenced_places, self.places, self.target["uf"])
        )

    @shared_step
    def city_rows(self) -> DataFrame:
        _, skew = self.together("state_rows", "place_crowding")
        return materialize(
            geography.city_rows(
                self.new_places,
                self.places,
                self.table("uf"),
                self.target["locd"],
                skew,
            )
        )

    @shared_step
    def neighbourhood_rows(self) -> DataFrame:
        cities = self.table("locd")
        states = self.table("uf")
        return materialize(
            geography.neighbourhood_rows(
                self.new_places,
                self.places,
                states,
                cities,
                self.target["bairro"],
                self.place_crowding,
            )
        )

    # Ledger

    @shared_step
    def entries(self) -> DataFrame:
        pools, valued_customers = self.together("pools", "valued")
        return ledger.build_ledger_entries(valued_customers, pools, self.target["mov"])

    @shared_step
    def ledger_rows(self) -> DataFrame:
        return ledger.ledger_rows(
            self.entries, self._used_ids("mov"), self.load.run_time
        )

    # Dates and documents

    @shared_step
    def birth_dates(self) -> DataFrame:
        return documents.assign_birth_dates(
            *self.together("customers", "pools"), self.target["datapessoa"]
        )

    @shared_step
    def birth_date_rows(self) -> DataFrame:
        return documents.birth_date_rows(
            self.birth_dates, self._used_ids("datapessoa"), self.load.run_time
        )

    @shared_step
    def identity_cards(self) -> DataFrame:
        return documents.assign_identity_cards(
            self.customers, self.pools, self.target["identfpess"]
        )

    @shared_step
    def tax_ids(self) -> DataFrame:
        return documents.claim_tax_ids(
            self.customers, self.pools, self.target["identfpess"], refusals=False
        )

    @shared_step
    def new_documents(self) -> DataFrame:
        return documents.new_documents(*self.together("identity_cards", "tax_ids"))

    @shared_step
    def document_rows(self) -> DataFrame:
        return documents.document_rows(
            self.new_documents, self._used_ids("identfpess"), self.load.run_time
        )

    # Contacts

    @shared_step
    def new_contacts(self) -> DataFrame:
        return contacts.new_contacts(
            self.customers, self.pools.resolved, self._used_ids("pessxformacntt")
        )

    @shared_step
    def contact_rows(self) -> DataFrame:
        new_contacts, _ = self.together("new_contacts", "city_rows")
        return contacts.contact_rows(
            new_contacts, self.places, self.table("locd"), self.load.run_time
        )

    @shared_step
    def attached_addresses(self) -> DataFrame:
        return contacts.attach_addresses(
            self.new_contacts, self.target["pessxformacntt"], self.target["endereco"]
        )

    @shared_step
    def address_rows(self) -> DataFrame:
        attached_addresses, _ = self.together(
            "attached_addresses", "neighbourhood_rows"
        )
        return contacts.address_rows(
            attached_addresses, self.places, self.table("bairro")
        )
