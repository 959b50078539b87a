"""A secondary index on the target by name, so that a small load reads only the rows it can affect.

A load looks up target rows in three ways: by customer name, by taxpayer number, and by the person ids it
assigns, which orphaned rows may already reference. The tables are sorted by id, so those rows are scattered
throughout them. The index copies the few columns that the load's rules read, grouped by person and keyed by
a hash of the person's name. It is stored in sorted files, so the entries for a name are co-located.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from carryover.operators.joins import lookup
from carryover.operators.ordering import last_per_key
from carryover.operators.reshape import (
    aggregate,
    append_rows,
    union_all,
    union_with_missing_columns,
)
from carryover.runtime.scratch import materialize
from carryover.schema import (
    DOCUMENT_TYPES,
    ENTRY_TYPES,
    NAME_COLUMNS,
    PERSON_ID_COLUMNS,
)
from carryover.sources.snapshot import Snapshot, Writer
from carryover.sources.sorted_files import read_by_keys, write_sorted
from carryover.sources.target import Target

INDEX_TABLE = "directory"
INDEX_FILE_ROWS_KEY = "spark.carryover.directoryFileRows"

# Columns that the rules read, besides the person id. A load rewrites client rows, so it needs all their columns.
_INDEXED_COLUMNS = {
    "pessoa": "nomefantasia, nomecompleto",
    "cli": "* EXCEPT (idcli)",
    "login": "login",
    "identfpess": "sitpidentf, referencia",
    "pessxformacntt": "idpessxformacntt, idformacntt",
    "endereco": "idpessxformacntt",
}
# For other rows, the rules only check whether a person has one with these values. Each check is one bit of `marks`.
_PRESENCE_FLAGS = (
    ("pessoafisica", {}),
    ("datapessoa", {}),
    ("mov", {}),
    ("mov", {"sitpopmov": ENTRY_TYPES["courtesy"]}),
    *(("identfpess", {"sitpidentf": code}) for code in DOCUMENT_TYPES.values()),
)
# Contacts are chunked into id ranges of this size, which bounds entry size however many contacts a person has.
_CONTACT_CHUNK_SIZE = 1024
# Index key for rows whose person id has not been assigned yet.
_PENDING_OWNER_KEY = 0


def build_index_entries(
    tables: Mapping[str, DataFrame],
    full_tables: Mapping[str, DataFrame],
    last_person_id: int,
    version: int,
) -> DataFrame:
    """Build index entries (key, owner, version, marks, one array per table) for the rows in `tables`.

    The people and contacts that they reference are looked up in `full_tables`. Rows of deleted or unnamed
    people are not indexed because no load can match them, except for their taxpayer numbers.
    """
    name_keys = _hash_name_keys(full_tables["pessoa"])
    person_entries = _build_person_entries(tables).join(name_keys, "owner", "left")
    contact_entries = lookup(
        _build_contact_entries(tables, full_tables["pessxformacntt"]),
        name_keys,
        ["owner"],
    )
    by_name = union_with_missing_columns([person_entries, contact_entries]).withColumn(
        "key", expr(f"if(owner > {last_person_id}, {_PENDING_OWNER_KEY}, key)")
    )
    tax_ids = tables["identfpess"].filter(f"sitpidentf = {DOCUMENT_TYPES['cpf']}")
    by_tax_id = tax_ids.selectExpr(
        "idpessoa AS owner",
        "xxhash64(referencia) AS key",
        f"array(struct({_INDEXED_COLUMNS['identfpess']})) AS identfpess",
    )
    return (
        union_with_missing_columns([by_name, by_tax_id])
        .filter("key IS NOT NULL")
        .withColumn("version", lit(version))
    )


def has_index(delivery: Snapshot) -> bool:
    """Return whether this snapshot version wrote an index with the schema that `TargetSubset` expects."""
    is_current = delivery.properties.get("directory_version") == delivery.version
    return is_current and "marks" in delivery.schema_of(INDEX_TABLE).names


def make_index_writer(spark: SparkSession) -> Writer:
    """Create the index writer. Smaller files reduce the data read per lookup but slow down file listing."""
    return partial(
        write_sorted,
        then_by=["owner"],
        rows_per_file=int(spark.conf.get(INDEX_FILE_ROWS_KEY, "1000000")),
    )


class TargetSubset:
    """The subset of an indexed delivery that loading the given customers can affect.

    A load inserts and updates exactly the same rows in `target` as it would in the full delivery. `target`
    contains the relevant columns for people with a customer's name, documents with a customer's taxpayer number,
    rows that reference a person id above `last_person_id`, and all places and tariffs. Other tables are not read.
    """

    def __init__(self, delivery: Snapshot, customers: DataFrame, last_person_id: int):
        self._spark = customers.sparkSession
        self._delivery = delivery
        keys = customers.selectExpr(
            f"explode(array(xxhash64({', '.join(NAME_COLUMNS)}), xxhash64(cpf), {_PENDING_OWNER_KEY})) AS key"
        )
        entries = read_by_keys(
            delivery.paths_of(INDEX_TABLE), delivery.schema_of(INDEX_TABLE), keys
        )
        self._entries = materialize(
            entries.filter(f"key <> {_PENDING_OWNER_KEY} OR owner > {last_person_id}")
        )
        self.target = Target(self._spark, self._table)

    def refiled(self, new_people: DataFrame) -> DataFrame:
        """Return the pending entries that reference these new `pessoa` rows, rekeyed by the person's name."""
        return (
            self._entries.filter(f"key = {_PENDING_OWNER_KEY}")
            .drop("key")
            .join(_hash_name_keys(new_people), "owner")
        )

    def _table(self, name: str) -> DataFrame:
        if name not in _INDEXED_COLUMNS and name not in dict(_PRESENCE_FLAGS):
            return self._delivery[name]
        person_id_sql = f"owner AS {PERSON_ID_COLUMNS.get(name, 'idpessoa')}"
        parts = []
        for bit, (table, column_values) in enumerate(_PRESENCE_FLAGS):
            if table == name:
                flagged_entries = self._entries.filter(f"(marks & {1 << bit}) <> 0")
                parts.append(
                    flagged_entries.selectExpr(
                        person_id_sql,
                        *(
                            f"{value} AS {column}"
                            for column, value in column_values.items()
                        ),
                    )
                )
        if name in _INDEXED_COLUMNS:
            entries = self._entries.selectExpr(
                "owner", "version", f"explode({name}) AS cells"
            )
            if name == "cli":
                entries = last_per_key(entries, ["owner"], ["version"])
            parts.append(
                entries.selectExpr(
                    "cells.*", *([person_id_sql] if name in PERSON_ID_COLUMNS else [])
                )
            )
        return append_rows(
            self._spark.read.schema(self._delivery.schema_of(name)).parquet(), *parts
        )


def _build_person_entries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one entry per owner, with the `marks` bitmask and their rows from the tables keyed by person."""

    def build_presence_flags(name: str) -> DataFrame:
        bit_exprs = (
            f"if({' AND '.join(f'{column} = {value}' for column, value in column_values.items()) or 'true'}, {1 << bit}, 0)"
            for bit, (table, column_values) in enumerate(_PRESENCE_FLAGS)
            if table == name
        )
        return tables[name].selectExpr(
            f"{PERSON_ID_COLUMNS[name]} AS owner", f"{' | '.join(bit_exprs)} AS marks"
        )

    person_tables = ("pessoa", "cli", "login")
    presence_flags = aggregate(
        union_all(map(build_presence_flags, dict(_PRESENCE_FLAGS))),
        ["owner"],
        marks="bit_or(marks)",
    )
    combined = union_with_missing_columns(
        [
            presence_flags,
            *(_pack_by_owner(tables[name], name) for name in person_tables),
        ]
    ).filter("owner IS NOT NULL")
    # Repartition first: an owner's rows come from different tables, so map-side aggregation would only inflate them.
    list_aggs = {name: _collect_list_sql(name) for name in person_tables}
    return aggregate(
        combined.repartition("owner"), ["owner"], marks="bit_or(marks)", **list_aggs
    )


def _build_contact_entries(
    tables: Mapping[str, DataFrame], all_contacts: DataFrame
) -> DataFrame:
    """Collect each owner's contacts and address details into arrays of bounded length."""
    join_key = "idpessxformacntt"
    addresses = (
        tables["endereco"]
        .select(join_key)
        .join(all_contacts.select(join_key, "idpessoa"), join_key)
    )
    combined = union_with_missing_columns(
        [
            _pack_by_owner(tables["pessxformacntt"], "pessxformacntt"),
            _pack_by_owner(addresses, "endereco"),
        ]
    )
    chunk_sql = f"coalesce(pessxformacntt.{join_key}, endereco.{join_key}) div {_CONTACT_CHUNK_SIZE} AS stretch"
    list_aggs = {
        name: _collect_list_sql(name) for name in ("pessxformacntt", "endereco")
    }
    return aggregate(
        combined.selectExpr("*", chunk_sql), ["owner", "stretch"], **list_aggs
    ).drop("stretch")


def _pack_by_owner(table: DataFrame, name: str) -> DataFrame:
    return table.selectExpr(
        f"{PERSON_ID_COLUMNS.get(name, 'idpessoa')} AS owner",
        f"struct({_INDEXED_COLUMNS[name]}) AS {name}",
    )


def _collect_list_sql(name: str) -> str:
    """Return SQL that collects a column into an array. An empty array becomes null, which takes less space."""
    return f"if(size(collect_list({name})) > 0, collect_list({name}), NULL)"


def _hash_name_keys(pessoa: DataFrame) -> DataFrame:
    named_people = pessoa.dropna(subset=["nomefantasia", "nomecompleto"])
    return named_people.selectExpr(
        "idpessoa AS owner", "xxhash64(nomefantasia, nomecompleto) AS key"
    )
