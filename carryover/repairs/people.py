"""Merge duplicate person records created by a load.

Two people are duplicates if they have the same name and login, ignoring the trailing `*` that the load
appends to a duplicate login. The lowest id survives and inherits the others' ledger entries, documents
and contacts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

from carryover.operators.joins import lookup, bloom_prefilter, with_group_aggregates
from carryover.operators.reshape import aggregate, union_all, union_with_missing_columns
from carryover.plans.jobs import require_distinct_folders
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.session import measured_broadcasts
from carryover.schema import PERSON_ID_COLUMNS, get_key_column
from carryover.sources.snapshot import Snapshot, publish_snapshot
from carryover.sources.target import read_target

# Child tables whose rows are reassigned to the survivor, mapped to their deduplication columns.
_CHILD_DEDUP_COLUMNS = {
    "mov": None,
    "datapessoa": ("sitpdata", "data"),
    "identfpess": ("sitpidentf", "referencia"),
    "pessxformacntt": ("idformacntt", "referencia"),
}
_COUNT_COLUMNS = dict(
    zip(_CHILD_DEDUP_COLUMNS, ("n_entries", "n_dates", "n_documents", "n_contacts"))
)


def merge_duplicate_people(
    spark: SparkSession, target_folder: str, output_folder: str
) -> Snapshot:
    """Publish a snapshot of the target with duplicates merged, including the `merged_people` id mapping."""
    require_distinct_folders(spark, target_folder, output_folder)
    with scratch_scope(spark), measured_broadcasts(spark):
        return publish_snapshot(
            merge_people(read_target(spark, target_folder).open()), output_folder
        )


def merge_people(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the merged tables, plus `merged_people` (idpessoa, survivor) for each removed person.

    Within a merged group, dates, documents and contacts are deduplicated, keeping the lowest id.
    Contacts referenced by an address row are always kept, as are all ledger entries.
    """
    survivor_map = materialize(
        _map_duplicates_to_survivors(tables["pessoa"], tables["login"])
    )
    removed_df = survivor_map.filter("idpessoa <> survivor")
    merged_tables = {**tables, "merged_people": removed_df}
    for table, id_column in PERSON_ID_COLUMNS.items():
        if table not in _CHILD_DEDUP_COLUMNS:
            merged_tables[table] = tables[table].join(
                removed_df.selectExpr(f"idpessoa AS {id_column}"),
                id_column,
                "left_anti",
            )
            continue
        survivors = survivor_map.toDF(id_column, "_survivor")
        if dedup_columns := _CHILD_DEDUP_COLUMNS[table]:
            # Only rows in a merged group can be duplicates, so all other rows skip deduplication.
            matched_df = materialize(
                lookup(
                    bloom_prefilter(tables[table], survivors, [id_column]),
                    survivors,
                    [id_column],
                    "inner",
                )
            )
            deduped_df = matched_df.join(
                _find_duplicate_keys(
                    matched_df, table, dedup_columns, tables["endereco"]
                ),
                get_key_column(table),
                "left_anti",
            )
            child_df = union_with_missing_columns(
                [lookup(tables[table], survivors, [id_column], "left_anti"), deduped_df]
            )
        else:
            child_df = lookup(tables[table], survivors, [id_column])
        merged_tables[table] = child_df.withColumn(
            id_column, coalesce("_survivor", id_column)
        ).drop("_survivor")
    return merged_tables


def count_rows_per_person(merged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each remaining person's merged records (including their own) and their rows in each child table."""
    ids_by_label = {
        label: merged_tables[table].select(PERSON_ID_COLUMNS[table])
        for table, label in _COUNT_COLUMNS.items()
    }
    survivor_ids = (
        merged_tables["pessoa"]
        .select("idpessoa")
        .union(merged_tables["merged_people"].select("survivor"))
    )
    ids_by_label = {"n_merged": survivor_ids} | ids_by_label
    labeled_ids = union_all(
        ids.toDF("idpessoa").withColumn("kind", lit(label))
        for label, ids in ids_by_label.items()
    )
    counts = aggregate(
        labeled_ids,
        ["idpessoa"],
        **{label: f"count_if(kind = '{label}')" for label in ids_by_label},
    )
    return counts.filter("n_merged > 0")


def _map_duplicates_to_survivors(pessoa: DataFrame, login: DataFrame) -> DataFrame:
    """Return (idpessoa, survivor) for every person with a duplicate. Null names and empty logins never match."""
    base_logins = login.selectExpr(
        "idlogin AS idpessoa", "trim(TRAILING '*' FROM login) AS stem"
    ).filter("stem <> ''")
    people = materialize(
        pessoa.select("idpessoa", "nomefantasia", "nomecompleto")
        .dropna()
        .join(base_logins, "idpessoa")
    )
    match_keys = ["nomefantasia", "nomecompleto", "stem"]
    grouped_df = with_group_aggregates(
        people,
        match_keys,
        ["idpessoa"],
        "n > 1",
        survivor="min(idpessoa)",
        n="count(*)",
    )
    return grouped_df.select("idpessoa", "survivor").dropna()


def _find_duplicate_keys(
    df: DataFrame, table: str, dedup_columns: tuple[str, str], endereco: DataFrame
) -> DataFrame:
    """Return the primary keys of the duplicate rows to drop. Comparing structs makes the match null-safe."""
    key = get_key_column(table)
    dedup_key = struct("_survivor", *dedup_columns).alias("content")
    keyed_df = df.select(key, dedup_key)
    duplicate_keys = (
        with_group_aggregates(keyed_df, ["content"], [key], first=f"min({key})")
        .filter(f"{key} > first")
        .select(key)
    )
    return (
        duplicate_keys.join(endereco, key, "left_anti")
        if key == get_key_column("endereco")
        else duplicate_keys
    )
