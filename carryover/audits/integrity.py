"""Standalone audits of the target tables, for use before or after a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carryover.operators.joins import lookup
from carryover.operators.reshape import aggregate, union_all
from carryover.schema import (
    BIRTH_DATE_TYPE,
    CONTACT_TYPES,
    DOCUMENT_TYPES,
    FOREIGN_KEYS,
    get_key_column,
)


def check_target_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per orphaned foreign key value. The result is empty if referential integrity holds.

    All foreign keys that reference the same parent table are checked in a single anti join.
    """
    orphans = []
    for parent in dict.fromkeys(fk.parent for fk in FOREIGN_KEYS):
        references = union_all(
            tables[fk.table].selectExpr(
                f"'{fk.table}' AS table_name",
                f"'{fk.column}' AS column_name",
                f"{get_key_column(fk.table)} AS row_id",
                f"{fk.column} AS missing_id",
            )
            for fk in FOREIGN_KEYS
            if fk.parent == parent
        )
        parent_ids = tables[parent].selectExpr(
            f"{get_key_column(parent)} AS missing_id"
        )
        orphans.append(
            lookup(
                references.filter("missing_id IS NOT NULL"),
                parent_ids,
                ["missing_id"],
                "left_anti",
            )
        )
    return union_all(orphans)


def flatten_target(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the target to one row per person, using the lowest-ID date, document and contact of each type."""

    def build_first_value_aggs(
        table: str, type_column: str, value_column: str, type_codes: Mapping[str, int]
    ) -> dict[str, str]:
        return {
            name: f"min_by({value_column}, if({type_column} = {code}, {get_key_column(table)}, NULL))"
            for name, code in type_codes.items()
        }

    date_aggs = build_first_value_aggs(
        "datapessoa", "sitpdata", "data", {"birth_date": BIRTH_DATE_TYPE}
    )
    document_aggs = build_first_value_aggs(
        "identfpess", "sitpidentf", "referencia", DOCUMENT_TYPES
    )
    contact_aggs = build_first_value_aggs(
        "pessxformacntt", "idformacntt", "referencia", CONTACT_TYPES
    )
    city_aggs = build_first_value_aggs(
        "pessxformacntt", "idformacntt", "idlocd", {"idlocd": CONTACT_TYPES["address"]}
    )
    detail_tables = (
        tables["pessoafisica"],
        tables["login"].selectExpr("idlogin AS idpessoa", "login"),
        tables["cli"].selectExpr("idcli AS idpessoa", "bfree", "limdeb"),
        aggregate(tables["datapessoa"], ["idpessoa"], **date_aggs),
        aggregate(tables["identfpess"], ["idpessoa"], **document_aggs),
        aggregate(tables["pessxformacntt"], ["idpessoa"], **contact_aggs, **city_aggs),
        aggregate(
            tables["mov"].selectExpr("idcli AS idpessoa"),
            ["idpessoa"],
            entries="count(*)",
        ),
    )
    people = tables["pessoa"].selectExpr("idpessoa", "nomefantasia", "nomecompleto")
    for details in detail_tables:
        people = people.join(details, "idpessoa", "left")
    with_city = lookup(
        people,
        tables["unidgeo"].selectExpr("idunidgeo AS idlocd", "nome AS city"),
        ["idlocd"],
    )
    return with_city.selectExpr("*", "coalesce(entries, 0) AS n_entries").drop(
        "idlocd", "entries"
    )
