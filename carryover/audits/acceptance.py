"""Acceptance test for a delivery: check that each customer's data is stored under their name and login.

The test compares the export with the stored tables, without using the load's intermediate results. It
therefore detects both data lost to the migration rules and errors between building and reading the tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    last,
    lit,
    nullif,
    when,
)

from carryover.errors import DeliveryError
from carryover.functions.money import parse_amount
from carryover.operators.crowding import KeySkew
from carryover.operators.joins import flag_members, lookup
from carryover.operators.reshape import (
    aggregate,
    union_all,
    union_with_missing_columns,
    unpivot_cells,
)
from carryover.plans.cleaning import clean_export
from carryover.plans.jobs import require_distinct_folders
from carryover.plans.logins import final_logins
from carryover.plans.people import select_existing_people
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.session import measured_broadcasts
from carryover.schema import (
    BIRTH_DATE_TYPE,
    CONTACT_TYPES,
    DOCUMENT_TYPES,
    ENTRY_TYPES,
    NAME_COLUMNS,
)
from carryover.settings import parse_rate
from carryover.sources.snapshot import Snapshot, publish_snapshot, read_snapshot


def verify_delivery(
    export: DataFrame, rate: float | str, delivery_folder: str, report_folder: str
) -> Snapshot:
    """Compare a stored delivery with the scanned export of its last load and publish a report.

    `not_arrived` lists every value not found for its customer; see `classify_value_outcomes`.
    `outcomes` counts customers per sheet, field and outcome. The delivery is not modified.
    """
    spark = export.sparkSession
    require_distinct_folders(spark, delivery_folder, report_folder)
    delivery = read_snapshot(spark, delivery_folder)
    if "last_earlier_entry" not in delivery.properties:
        raise DeliveryError(
            f"{delivery_folder} doesn't record which ledger entries a load has added to it"
        )
    with scratch_scope(spark), measured_broadcasts(spark):
        customers = value_credits(clean_export(export), parse_rate(rate))
        classified = materialize(
            classify_value_outcomes(
                customers, delivery, delivery.properties["last_earlier_entry"]
            )
        )
        outcomes = aggregate(
            classified,
            ["src_file", "field", "outcome"],
            n_customers="count(*)",
            first_row="min(src_row)",
        )
        report = {
            "outcomes": outcomes,
            "not_arrived": classified.filter("outcome <> 'arrived'"),
        }
        return publish_snapshot(report, report_folder, delivery=delivery.manifest_path)


def classify_value_outcomes(
    customers: DataFrame, tables: Mapping[str, DataFrame], last_existing_entry_id: int
) -> DataFrame:
    """Return one row (src_row, src_file, field, value, idpessoa, outcome) per customer value.

    `customers` must have passed through `value_credits`. Each customer is matched to the lowest person ID
    with the same name and final login. The outcome is 'no_person' if there is no match, 'arrived' if the
    person has the value, 'differs' if they only have other values in that field, and 'missing' if they have
    none. Empty cells, unparseable cells and zero amounts are skipped. Only ledger entries after
    `last_existing_entry_id` are considered.
    """
    people = select_existing_people(tables["pessoa"]).join(
        tables["login"], col("idpessoa") == col("idlogin")
    )
    first_person_ids = aggregate(
        people, [*NAME_COLUMNS, "login"], idpessoa="min(idpessoa)"
    )
    matches = materialize(
        lookup(
            final_logins(customers), first_person_ids, [*NAME_COLUMNS, "login"]
        ).select("src_row", "idpessoa")
    )
    resolved = customers.join(matches, "src_row")
    target_values = _collect_target_values(tables, last_existing_entry_id)
    source_fields = {
        name: col(name).cast("string")
        for name in ("sex", "birth_date", *DOCUMENT_TYPES, *CONTACT_TYPES)
    }
    source_fields["debit_limit"] = _double_to_string(parse_amount("debit_limit"))
    source_fields |= {
        name: _double_to_string(nullif(name, lit(0.0))) for name in ENTRY_TYPES
    }
    values = unpivot_cells(
        resolved.withColumns(source_fields),
        ["src_row", "src_file", "idpessoa"],
        source_fields,
    )

    ids_per_field = matches.select(
        explode(array_repeat("idpessoa", len(source_fields)))
    )
    skew = KeySkew.measure(
        target_values.select("idpessoa").union(ids_per_field), ["idpessoa"]
    )
    values = skew.apart(
        ["idpessoa"], _add_match_flags, values.filter("cell <> ''"), target_values
    )
    outcome_sql = """CASE WHEN idpessoa IS NULL THEN 'no_person'
        WHEN has_it THEN 'arrived' WHEN has_any THEN 'differs' ELSE 'missing' END"""
    return values.selectExpr(
        "src_row",
        "src_file",
        "field",
        "cell AS value",
        "idpessoa",
        f"{outcome_sql} AS outcome",
    )


def _add_match_flags(
    values: DataFrame, held: DataFrame, crowding: KeySkew
) -> DataFrame:
    """Add `has_it` (the person has this value in `held`) and `has_any` (they have any value in that field).

    For non-skewed keys, both flags are computed in a single shuffle.
    """
    if crowding.any:
        values = flag_members(values, held, ["idpessoa", "field", "cell"], "has_it")
        return flag_members(values, held, ["idpessoa", "field"], "has_any")
    combined = crowding.gather(
        union_with_missing_columns([values, held.selectExpr("*", "true AS is_held")]),
        ["idpessoa"],
    )
    # Sort each target value immediately before the source values that equal it.
    field_window = Window.partitionBy("idpessoa", "field").orderBy(
        "cell", desc_nulls_last("is_held")
    )
    running_window = field_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = field_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flags = {
        "has_it": last(expr("if(is_held, cell, NULL)"), True)
        .over(running_window)
        .eqNullSafe(col("cell")),
        "has_any": count("is_held").over(full_window) > 0,
    }
    return combined.withColumns(flags).filter("is_held IS NULL").drop("is_held")


def _collect_target_values(
    tables: Mapping[str, DataFrame], last_existing_entry_id: int
) -> DataFrame:
    """Return all non-null (idpessoa, field, cell) rows that the target tables hold for the export's fields."""

    def select_field_values(
        df: DataFrame,
        person_column: str,
        type_sql: str,
        type_codes: Mapping[str, int],
        value: Column,
    ) -> DataFrame:
        field = coalesce(
            *(when(expr(type_sql) == code, name) for name, code in type_codes.items())
        )
        return df.select(
            col(person_column).alias("idpessoa"),
            field.alias("field"),
            value.cast("string").alias("cell"),
        )

    new_entries = tables["mov"].filter(col("idmov") > last_existing_entry_id)
    parts = (
        select_field_values(
            tables["pessoafisica"], "idpessoa", "0", {"sex": 0}, col("sexo")
        ),
        select_field_values(
            tables["cli"],
            "idcli",
            "0",
            {"debit_limit": 0},
            _double_to_string(col("limdeb")),
        ),
        select_field_values(
            tables["datapessoa"],
            "idpessoa",
            "sitpdata",
            {"birth_date": BIRTH_DATE_TYPE},
            col("data"),
        ),
        select_field_values(
            tables["identfpess"],
            "idpessoa",
            "sitpidentf",
            DOCUMENT_TYPES,
            col("referencia"),
        ),
        select_field_values(
            tables["pessxformacntt"],
            "idpessoa",
            "idformacntt",
            CONTACT_TYPES,
            col("referencia"),
        ),
        select_field_values(
            new_entries,
            "idcli",
            "sitpopmov",
            ENTRY_TYPES,
            _double_to_string(col("valor")),
        ),
    )
    return union_all(parts).dropna()


def _double_to_string(number: Column) -> Column:
    """Cast a double to a string that preserves equality. Adding 0.0 normalizes -0.0 to 0.0."""
    return (number + 0.0).cast("string")
