"""Incremental exact deduplication of a growing corpus, using stateful streaming.

Documents arrive as Parquet files and are hashed once. For each digest, the on-disk state store keeps
the canonical document's id and locator (file and row position), with no expiry. It never holds text.
When a digest repeats, the texts are fetched by locator and compared in full, so even a hash collision
cannot merge two different texts. The result is persisted, and later comparisons use the canonical
document, so confirmed duplicates are never read again.

Tasks run only built-in Spark functions. The state folder contains::

    sightings/   doc_id, digest and locator of every ingested document, appended exactly once
    hits/        the state checkpoint, and a table of the digests seen more than once
    confirmed/   the documents with those digests, each mapped to its canonical document
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    left,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from carryover.functions.text import ascii_lower
from carryover.llm.corpus import (
    materialize,
    materialize_with_count,
    text_or_empty,
    unwrap_row,
    wrap_row,
)
from carryover.llm.locators import (
    LOCATOR_COLUMNS,
    fetch_by_locator,
    get_locator_columns,
    get_parquet_source_path,
)
from carryover.operators.joins import (
    keep_members,
    lookup,
    materialize_with_join_hint,
    with_group_aggregates,
)
from carryover.operators.reshape import aggregate
from carryover.runtime.files import Folder
from carryover.runtime.scratch import new_scratch_path, scratch_scope
from carryover.sources.snapshot import SnapshotDraft, Snapshot, get_current_snapshot
from carryover.streaming.sink import StreamOptions, start_upsert_sink, read_inbox_stream

_INDEX_AGGREGATES = {
    "keeper": "max(struct(doc_id, file, file_row))",
    "group_size": "count(*)",
}
_IS_CANONICAL = "keeper.file = file AND keeper.file_row = file_row"


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates the Parquet file or folder `source`, keeping its state in `folder`.

    Texts are compared after ASCII lowercasing, with null treated as empty. Among duplicates, the row
    with the largest `doc_id` is kept. Null ids sort lowest, and exactly one of any identical rows is
    kept. Other columns, including partition columns, are ignored. Texts are read in full regardless of
    length, and empty input produces no rows. Files must not change after ingestion.

    The state key is the first `digest_bytes` bytes of the text's SHA-256. A shorter key shrinks the state
    without affecting results. Both it and `state_partitions` are fixed by the first run.
    """

    spark: SparkSession
    source: str
    folder: str
    digest_bytes: int = 16
    state_partitions: int | None = None

    def catch_up(self) -> ExactDedup:
        """Ingest the files that have arrived since the last call. Safe to retry after a crash."""
        digest_stream = self._digested(
            read_inbox_stream(self.spark, self._inbox(), self._documents().schema)
        )
        writer = digest_stream.writeStream.trigger(availableNow=True)
        writer.start(
            self._sightings, "parquet", checkpointLocation=f"{self.folder}/_stream"
        ).awaitTermination()

        ingested = read_inbox_stream(
            self.spark, self._sightings, digest_stream.schema
        ).withColumn("digest", self._digest())
        duplicate_digests = aggregate(ingested, ["digest"], **_INDEX_AGGREGATES).filter(
            "group_size > 1"
        )
        options = StreamOptions(state_partitions=self.state_partitions)
        start_upsert_sink(
            duplicate_digests, f"{self.folder}/hits", "hits", ["digest"], options
        ).awaitTermination()

        if state := self._unconfirmed_state():
            draft = SnapshotDraft(self.spark, f"{self.folder}/confirmed")
            with scratch_scope(self.spark):
                draft.upsert(
                    "confirmed",
                    self._confirm(state["hits"], self._confirmed()),
                    LOCATOR_COLUMNS,
                )
            draft.commit(state_version=state.version)
        return self

    def decisions(self) -> DataFrame:
        """Return one row (doc_id, keep_id, group_size, kept, text_sha256) per ingested document."""
        return self._judged().selectExpr(
            "doc_id", "keeper.doc_id AS keep_id", "group_size", "kept", "text_sha256"
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding confirmed duplicates."""
        duplicates, join_hint = materialize_with_join_hint(
            self._judged().filter("NOT kept").select(*LOCATOR_COLUMNS)
        )
        docs = self._documents()
        return unwrap_row(
            wrap_row(docs, *get_locator_columns(docs)).join(
                duplicates.hint(join_hint), LOCATOR_COLUMNS, "left_anti"
            )
        )

    def _judged(self) -> DataFrame:
        """Return the ingested records with `keeper`, `group_size` and `kept` added, without reading any text."""
        if self._unconfirmed_state():
            raise RuntimeError(
                f"The last catch_up on {self.folder} didn't finish; call it again"
            )
        records = self._seen().join(
            self._confirmed().drop("digest"), LOCATOR_COLUMNS, "left"
        )
        return records.withColumns(
            {
                "keeper": coalesce("keeper", struct("doc_id", *LOCATOR_COLUMNS)),
                "group_size": coalesce("group_size", lit(1)),
                "kept": expr(f"keeper IS NULL OR {_IS_CANONICAL}"),
            }
        )

    def _confirm(self, duplicate_digests: DataFrame, confirmed: DataFrame) -> DataFrame:
        """Return the rows to upsert into `confirmed`, given the duplicate digests in the current state."""
        candidates = lookup(
            self._seen().drop("text_sha256"), duplicate_digests, ["digest"], "inner"
        )
        new_candidates = materialize(
            candidates.join(confirmed, LOCATOR_COLUMNS, "left_anti").selectExpr(
                "*", "1L AS n_copies"
            )
        )
        if confirmed.isEmpty():
            return self._compare(new_candidates)
        existing = materialize(keep_members(confirmed, new_candidates, ["digest"]))
        canonical_docs = existing.filter(_IS_CANONICAL).selectExpr(
            "keeper.*", "digest", "group_size AS n_copies"
        )
        compared = materialize(
            self._compare(
                materialize(
                    new_candidates.unionByName(
                        lookup(canonical_docs, duplicate_digests, ["digest"])
                    )
                )
            )
        )
        existing_duplicates = existing.filter(f"NOT ({_IS_CANONICAL})").selectExpr(
            *LOCATOR_COLUMNS,
            *(f"keeper.{column} AS old_{column}" for column in LOCATOR_COLUMNS),
        )
        rename_map = {column: f"old_{column}" for column in LOCATOR_COLUMNS}
        updated_duplicates = lookup(
            existing_duplicates,
            compared.withColumnsRenamed(rename_map),
            list(rename_map.values()),
        )
        return compared.union(updated_duplicates.select(compared.columns))

    def _compare(self, candidates: DataFrame) -> DataFrame:
        """Resolve `keeper` and `group_size` by comparing full texts. Each candidate represents `n_copies` documents."""
        texts = fetch_by_locator(
            candidates, self._documents(), text_or_empty().alias("text")
        )
        canonical_texts = texts.filter(_IS_CANONICAL).selectExpr(
            "digest", "text AS original"
        )
        text = col("text")
        canonical_text = col("original")
        text_differs = when(text == canonical_text, False).otherwise(
            ~ascii_lower(text).eqNullSafe(ascii_lower(canonical_text))
        )
        collisions, n_collisions = materialize_with_count(
            lookup(texts.filter(f"NOT ({_IS_CANONICAL})"), canonical_texts, ["digest"])
            .filter(text_differs)
            .select(
                "doc_id",
                *LOCATOR_COLUMNS,
                "digest",
                "n_copies",
                ascii_lower(text).alias("text"),
            )
        )
        return (
            _resolve_hash_collisions(candidates, collisions)
            if n_collisions
            else candidates
        ).select(*LOCATOR_COLUMNS, "digest", *_INDEX_AGGREGATES)

    def _unconfirmed_state(self) -> Snapshot | None:
        """Return the state snapshot if it has changed since the last text comparison, otherwise None."""
        state, confirmed = (
            get_current_snapshot(self.spark, f"{self.folder}/{name}")
            for name in ("hits", "confirmed")
        )
        return (
            None
            if state
            and confirmed
            and confirmed.properties["state_version"] == state.version
            else state
        )

    def _confirmed(self) -> DataFrame:
        """Return the locator, `digest`, `keeper` and `group_size` of documents whose texts have been compared."""
        snapshot = get_current_snapshot(self.spark, f"{self.folder}/confirmed")
        return (
            snapshot["confirmed"]
            if snapshot
            else aggregate(
                self._seen().limit(0), [*LOCATOR_COLUMNS, "digest"], **_INDEX_AGGREGATES
            )
        )

    def _seen(self) -> DataFrame:
        ingested = self.spark.read.schema(self._sighting_schema()).parquet(
            self._sightings
        )
        return ingested.withColumn("digest", self._digest())

    @property
    def _sightings(self) -> str:
        return f"{self.folder}/sightings"

    def _inbox(self) -> str:
        """Return the streaming source path: a glob for a file, or the folder unchanged to preserve its partitions."""
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        return (
            f"{parent}{slash}{{{name}}}"
            if Folder(self.spark, parent or ".").has_file(name)
            else self.source
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def _sighting_schema(self) -> StructType:
        return self._digested(self._documents()).schema

    def _digested(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id",
            *get_locator_columns(docs),
            sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256"),
        )

    def _digest(self) -> Column:
        return unhex(left("text_sha256", lit(2 * self.digest_bytes)))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame with `ExactDedup`.

    A Parquet table is read in place. Any other input is written to Parquet first so that its rows have locators.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(docs.sparkSession, "exact-dedup")
    if (source := get_parquet_source_path(docs)) is None:
        docs.write.parquet(source := f"{folder}/documents", compression="zstd")
    return ExactDedup(spark, source, folder).catch_up().kept_documents()


def _resolve_hash_collisions(candidates: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup by full text the documents that share their canonical document's digest but not its text."""
    collision_counts = aggregate(collisions, ["digest"], n_strays="sum(n_copies)")
    remaining = lookup(
        candidates.join(collisions, LOCATOR_COLUMNS, "left_anti"),
        collision_counts,
        ["digest"],
    )
    remaining = remaining.withColumn(
        "group_size", expr("group_size - coalesce(n_strays, 0)")
    ).drop("n_strays")
    regrouped = with_group_aggregates(
        collisions,
        ["digest", "text"],
        LOCATOR_COLUMNS,
        **_INDEX_AGGREGATES | {"group_size": "sum(n_copies)"},
    )
    return remaining.unionByName(regrouped.drop("text"))
