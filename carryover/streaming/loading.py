"""Streaming jobs that load sheet rows into the target."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import localtimestamp
from pyspark.sql.streaming import StreamingQuery

from carryover.operators.ordering import assign_ids, get_max_id
from carryover.plans.cleaning import clean_export
from carryover.plans.geography import PLACE_KEY
from carryover.plans.increments import write_incremental_load
from carryover.plans.migration import STAGED_COLUMNS
from carryover.runtime.scratch import materialize
from carryover.runtime.session import measured_broadcasts
from carryover.settings import Load
from carryover.sources.export import nullify_missing_values
from carryover.sources.snapshot import SnapshotDraft
from carryover.streaming.sink import StreamOptions, start_snapshot_sink


def load_people(
    sheets: DataFrame,
    folder: str,
    pessoa: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append one row per customer to `people`, with gapless ids starting after the max id in `pessoa`.

    The last id is committed atomically with the rows, so a restart never skips or reuses an id.
    """

    def write_batch(batch: DataFrame, draft: SnapshotDraft) -> None:
        last_id = (
            get_max_id(pessoa)
            if draft.base is None
            else draft.base.properties["last_id"]
        )
        people = assign_ids(batch, ["src_row"], "idpessoa", last_id)
        draft.append(
            "people",
            people.selectExpr("src_row", "idpessoa", "nomefantasia", "nomecompleto"),
        )
        draft.properties["last_id"] = last_id + people.count()

    name_exprs = ("first_name AS nomefantasia", "last_name AS nomecompleto")
    return start_snapshot_sink(
        clean_export(nullify_missing_values(sheets)).selectExpr("src_row", *name_exprs),
        folder,
        write_batch,
        options=options,
    )


def migrate_continuously(
    sheets: DataFrame,
    folder: str,
    target: Mapping[str, DataFrame],
    rate: float,
    run_time: datetime | None = None,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Migrate each micro-batch incrementally onto the previous delivery, starting from `target`.

    This is equivalent to running the batch job once per micro-batch, except that a place is inserted only
    by the first batch that references it. Later batches read only the part of the delivery that their
    customers can affect, and write only new and changed rows. Without a `run_time`, rows are stamped
    with the batch timestamp from the stream's checkpoint, which is stable across replays.
    """
    spark = sheets.sparkSession

    def write_batch(batch: DataFrame, draft: SnapshotDraft) -> None:
        customers = materialize(batch, spark)
        load = Load(
            rate,
            run_time or customers.agg(F.max("batch_time")).first()[0] or datetime.now(),
        )
        with measured_broadcasts(spark):
            migration = write_incremental_load(
                draft, customers, load, target, draft.previous("loaded_places")
            )
        draft.append("loaded_places", migration.new_places.select(*PLACE_KEY))

    customers = clean_export(nullify_missing_values(sheets)).select(
        *STAGED_COLUMNS, localtimestamp().alias("batch_time")
    )
    return start_snapshot_sink(customers, folder, write_batch, options=options)
