"""Atomic, versioned publishing of multiple Parquet tables.

Data files are immutable: written once under unique names and never modified or deleted. Writing a
manifest commits its version, and readers use the manifest with the highest version number::

    data/<table>/<id>/                      the data files of one write (a part)
    _drafts/<version>-<run key>/<table>     write receipts, used to resume an interrupted run
    _versions/<version>.json                the manifest, which lists the parts of each table
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carryover.errors import DeliveryError
from carryover.operators.ordering import last_per_key
from carryover.operators.reshape import quoted, union_all
from carryover.runtime.files import Folder
from carryover.runtime.scratch import materialize
from carryover.runtime.threads import map_concurrently

COMPRESSION = "zstd"
# Tiered compaction: appended parts are merged whenever this many accumulate in one tier.
_PARTS_PER_MERGE = 8
_MANIFEST_PATTERN = re.compile(r"([0-9]+)\.json")

Writer = Callable[[DataFrame, str], None]


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path, compression=COMPRESSION)


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and parts, oldest first. With a `key`, parts are merged on read and the latest row wins."""

    schema: dict[str, Any]
    parts: list[str]
    key: list[str]
    n_appends: int = 0

    def read(self, spark: SparkSession, folder: Folder) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema))
        base_path, *delta_paths = paths = [folder.path_of(part) for part in self.parts]
        if not (self.key and delta_paths):
            return reader.parquet(*paths)
        updates = union_all(
            reader.parquet(path).selectExpr("*", f"{i} AS _part")
            for i, path in enumerate(delta_paths)
        )
        return _upsert(
            reader.parquet(base_path),
            last_per_key(updates, self.key, ["_part"]).drop("_part"),
            self.key,
        )


class Snapshot(Mapping[str, DataFrame]):
    """The tables of one committed version, keyed by name. They remain readable after later commits."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        manifest = json.loads(folder.read_text(_manifest_name(version)))
        self.version = version
        self.manifest_path = folder.path_of(_manifest_name(version))
        self.properties: dict[str, Any] = manifest["properties"]
        self.stored = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        self._spark, self._folder = spark, folder

    def schema_of(self, name: str) -> StructType:
        return StructType.fromJson(self.stored[name].schema)

    def paths_of(self, name: str) -> list[str]:
        """Return the paths of a table's parts."""
        return list(map(self._folder.path_of, self.stored[name].parts))

    def __getitem__(self, name: str) -> DataFrame:
        return self.stored[name].read(self._spark, self._folder)

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)


class SnapshotDraft:
    """The uncommitted next version of a folder. It contains only the tables explicitly added to it.

    A draft with a `run_key` reuses the tables written by an interrupted draft with the same key, so
    the key must change whenever the contents would. Tables may be written from multiple threads,
    but only one job should write to a folder at a time.
    """

    def __init__(self, spark: SparkSession, path: str, run_key: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.base = get_current_snapshot(spark, path)
        self.version = 1 if self.base is None else self.base.version + 1
        self._receipts = run_key and f"_drafts/{self.version}-{run_key}"
        self._tables = self._read_receipts() if run_key else {}
        self.reused = sorted(self._tables)
        self.properties: dict[str, Any] = {}

    def previous(self, name: str) -> DataFrame | None:
        """Return the table from the base snapshot, or None if it doesn't exist there."""
        return None if self.base is None else self.base.get(name)

    def read(self, name: str) -> DataFrame:
        """Read a table from this draft, so that it can be validated before the commit."""
        return self._tables[name].read(self._spark, self._folder)

    def replace(
        self, name: str, rows: DataFrame, write: Writer = write_parquet
    ) -> None:
        """Overwrite the table with `rows`."""
        self._store(name, rows, write, [], [], 0)

    def keep(self, *names: str) -> None:
        """Include tables from the base snapshot unchanged, without writing any data."""
        self._tables |= {name: self.base.stored[name] for name in names}

    def append(self, name: str, rows: DataFrame, write: Writer = write_parquet) -> None:
        """Append `rows` to the base snapshot's table.

        Only the new rows are written unless compaction is due. After n appends, a table has O(log n) parts
        and each row has been rewritten at most log n times. Rows from the last `replace` are never rewritten.
        """
        self._add(name, rows, write, [])

    def append_and_read(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` and read only those rows back. A separate copy is materialized only if compaction is due."""
        if self._next_append(name) % _PARTS_PER_MERGE == 0:
            self.append(name, rows := materialize(rows))
            return rows
        self.append(name, rows)
        return replace(self._tables[name], parts=self._tables[name].parts[-1:]).read(
            self._spark, self._folder
        )

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Like `append`, but each row replaces the existing row with the same non-null key."""
        self._add(name, rows, write_parquet, list(key))

    def commit(self, **properties: Any) -> Snapshot:
        """Publish the draft as the current version, recording its properties merged with `properties`."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"properties": self.properties | properties, "tables": tables}
        try:
            self._folder.create_text(
                _manifest_name(self.version), json.dumps(manifest, sort_keys=True)
            )
        except FileExistsError as exc:
            raise DeliveryError(
                f"Another job has published version {self.version} of {self._folder.path}"
            ) from exc
        return Snapshot(self._spark, self._folder, self.version)

    def _add(self, name: str, rows: DataFrame, write: Writer, key: list[str]) -> None:
        parts = self._previous_parts(name)
        n_appends = tier_count = self._next_append(name)
        n_merged = 0
        while tier_count % _PARTS_PER_MERGE == 0:
            tier_count = tier_count // _PARTS_PER_MERGE
            n_merged = n_merged + _PARTS_PER_MERGE - 1
        if n_merged:
            recent_df = replace(self.base.stored[name], parts=parts[-n_merged:]).read(
                self._spark, self._folder
            )
            rows = _upsert(recent_df, rows, key) if key else recent_df.unionByName(rows)
            parts = parts[:-n_merged]
        self._store(name, rows, write, parts, key, n_appends)

    def _store(
        self,
        name: str,
        rows: DataFrame,
        write: Writer,
        existing_parts: list[str],
        key: list[str],
        n_appends: int,
    ) -> None:
        part = f"data/{name}/{uuid.uuid4().hex}"
        write(rows, self._folder.path_of(part))
        self._tables[name] = StoredTable(
            rows.schema.jsonValue(), [*existing_parts, part], key, n_appends
        )
        if self._receipts:
            self._folder.create_text(
                f"{self._receipts}/{name}.json", json.dumps(asdict(self._tables[name]))
            )

    def _next_append(self, name: str) -> int:
        return self.base.stored[name].n_appends + 1 if self._previous_parts(name) else 1

    def _previous_parts(self, name: str) -> list[str]:
        return (
            self.base.stored[name].parts
            if self.base is not None and name in self.base
            else []
        )

    def _read_receipts(self) -> dict[str, StoredTable]:
        return {
            file.removesuffix(".json"): StoredTable(
                **json.loads(self._folder.read_text(f"{self._receipts}/{file}"))
            )
            for file in self._folder.names_in(self._receipts)
            if file.endswith(".json")
        }


def publish_snapshot(
    tables: Mapping[str, DataFrame], path: str, **properties: Any
) -> Snapshot:
    """Publish the tables as a new version that fully replaces the current one."""
    spark = next(iter(tables.values())).sparkSession
    draft = SnapshotDraft(spark, path)
    map_concurrently(spark, lambda name: draft.replace(name, tables[name]), tables)
    return draft.commit(**properties)


def get_current_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the latest committed snapshot, or None if there is none."""
    folder = Folder(spark, path)
    versions = [
        int(match[1])
        for match in map(_MANIFEST_PATTERN.fullmatch, folder.names_in("_versions"))
        if match
    ]
    return Snapshot(spark, folder, max(versions)) if versions else None


def read_snapshot(
    spark: SparkSession, path: str, version: int | None = None
) -> Snapshot:
    """Read a committed version, by default the latest. Raise `DeliveryError` if it doesn't exist."""
    latest = get_current_snapshot(spark, path)
    if latest is None:
        raise DeliveryError(f"Nothing has been published to {path}")
    if version is not None and not 1 <= version <= latest.version:
        raise DeliveryError(
            f"{path} has the versions 1 to {latest.version}, and no version {version}"
        )
    return latest if version is None else Snapshot(spark, Folder(spark, path), version)


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _upsert(base_df: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        base_df.join(updates, list(key), "left_anti")
        .unionByName(updates)
        .select(*map(quoted, base_df.columns))
    )
