"""Incremental loads into a large snapshot, with I/O proportional to the size of the batch.

Each load commits the next snapshot version in the folder. It writes only new and changed rows, and looks
up the affected people in the index (see `directory`). The first load scans the full target to build that index.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carryover.errors import DeliveryError
from carryover.operators.ordering import get_max_id
from carryover.plans.cleaning import clean_export
from carryover.plans.directory import (
    INDEX_TABLE,
    TargetSubset,
    make_index_writer,
    build_index_entries,
    has_index,
)
from carryover.plans.migration import APPEND_ONLY_TABLES, Migration, stage_customers
from carryover.plans.reruns import is_rerun, load_key
from carryover.plans.valuation import require_parseable_amounts, unreadable_amounts
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.session import measured_broadcasts
from carryover.runtime.threads import map_concurrently
from carryover.schema import SEQUENCE_TABLES, TARGET_TABLES, get_key_column
from carryover.settings import Load, parse_rate
from carryover.sources.snapshot import SnapshotDraft, Snapshot

_COMPLETED_LOADS_KEY = "completed_loads"


def top_up(
    export: DataFrame,
    folder: str,
    rate: float | str,
    run_time: datetime,
    *,
    target: Mapping[str, DataFrame] | None = None,
    strict: bool = False,
) -> Snapshot:
    """Incrementally load a scanned export into the folder's snapshot, or on top of `target` if there is none yet.

    The 14 tables match what `migrate_export` produces with that snapshot as its target; the snapshot's
    other tables are preserved. Idempotent: a batch already loaded into the folder is not loaded again.
    """
    spark = export.sparkSession
    load = Load(parse_rate(rate), run_time)
    draft = SnapshotDraft(spark, folder)
    if draft.base is None and target is None:
        raise DeliveryError(
            f"{folder} holds no delivery to top up; name a target to start from"
        )
    with scratch_scope(spark), measured_broadcasts(spark):
        customers = stage_customers(clean_export(export))
        if strict:
            require_parseable_amounts(customers)
        key = load_key(customers)
        completed_loads = draft.previous(_COMPLETED_LOADS_KEY)
        if completed_loads is not None and is_rerun(
            load,
            completed_loads.filter(col("load_key") == key)
            .agg(F.max("rate"))
            .first()[0],
        ):
            return draft.base
        write_incremental_load(draft, customers, load, target)
        draft.append(
            _COMPLETED_LOADS_KEY,
            spark.range(1).select(
                lit(key).alias("load_key"), lit(load.rate).alias("rate")
            ),
        )
        return draft.commit()


def write_incremental_load(
    draft: SnapshotDraft,
    customers: DataFrame,
    load: Load,
    initial_target: Mapping[str, DataFrame] | None,
    loaded_places: DataFrame | None = None,
) -> Migration:
    """Write a batch of staged customers to the draft and update the index.

    The index is only valid for the snapshot version that wrote it, so it is rebuilt after any other job.
    """
    spark, base = customers.sparkSession, draft.base
    subset, target, last_ids = None, initial_target if base is None else base, {}
    if base is not None:
        draft.keep(*base)
        draft.properties |= base.properties
        if has_index(base):
            last_ids = base.properties["last_ids"]
            subset = TargetSubset(base, customers, last_ids["pessoa"])
            target = subset.target
    migration = Migration(customers, target, load, loaded_places, last_ids=last_ids)

    def write_table(name: str) -> DataFrame | None:
        """Write one table and return the rows that are not indexed yet."""
        if name == "unreadable_amounts":
            return draft.append(name, unreadable_amounts(customers))
        if base is None or name not in base or name == "vrfxtabhora":
            draft.replace(name, migration.table(name))
            return draft.read(name)
        if name in APPEND_ONLY_TABLES:
            changed_rows = draft.append_and_read(name, migration.changed(name))
        else:
            changed_rows = materialize(migration.changed(name))
            draft.upsert(name, changed_rows, [get_key_column(name)])
        return draft.read(name) if subset is None else changed_rows

    unindexed = map_concurrently(
        spark, write_table, (*TARGET_TABLES, "unreadable_amounts")
    )
    max_ids = map_concurrently(
        spark, lambda name: get_max_id(unindexed[name]), SEQUENCE_TABLES
    )
    last_ids = {
        name: max(max_id, last_ids.get(name, max_id))
        for name, max_id in max_ids.items()
    }
    if subset is None:
        index_entries = build_index_entries(
            unindexed, unindexed, last_ids["pessoa"], draft.version
        )
        draft.replace(INDEX_TABLE, index_entries, make_index_writer(spark))
    else:
        combined_tables = {
            name: target[name].unionByName(unindexed[name])
            for name in ("pessoa", "pessxformacntt")
        }
        index_entries = build_index_entries(
            unindexed, combined_tables, last_ids["pessoa"], draft.version
        )
        draft.append(
            INDEX_TABLE,
            index_entries.unionByName(subset.refiled(unindexed["pessoa"])),
            make_index_writer(spark),
        )
    draft.properties |= migration.properties | {
        "last_ids": last_ids,
        "directory_version": draft.version,
    }
    return migration
