"""Read the target tables as they exist before a load."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carryover.errors import DeliveryError, SchemaMismatchError
from carryover.operators.reshape import aggregate, quoted, union_all
from carryover.runtime.files import Folder
from carryover.runtime.threads import map_concurrently
from carryover.schema import (
    FLAG,
    LONG,
    TARGET_SCHEMAS,
    TARGET_TABLES,
    TEXT,
    get_key_column,
    build_schema,
)
from carryover.sources.parquet import read_stored_schema
from carryover.sources.snapshot import get_current_snapshot

# Dumps denormalize four tables into two host tables. Each entry is (host table, row filter, projection).
_EMBEDDED_TABLES = {
    "uf": ("unidgeo", "kind = 'uf'", ("idunidgeo AS iduf", "sigla")),
    "locd": ("unidgeo", "kind = 'locd'", ("idunidgeo AS idlocd", "parent_id AS iduf")),
    "bairro": (
        "unidgeo",
        "kind = 'bairro'",
        ("idunidgeo AS idbairro", "parent_id AS idlocd"),
    ),
    "endereco": (
        "pessxformacntt",
        "has_endereco",
        ("idpessxformacntt", "idbairro", "cep"),
    ),
}
_HOST_TABLE_COLUMNS = {
    "unidgeo": build_schema(kind=TEXT, sigla=TEXT, parent_id=LONG),
    "pessxformacntt": build_schema(has_endereco=FLAG, idbairro=LONG, cep=TEXT),
}


class Target(Mapping[str, DataFrame]):
    """The 14 target tables, keyed by name and lazily opened and validated. A missing table reads as empty.

    Each table has its declared columns first, followed by any extra columns from the source.
    If the target was read from a folder, `paths` lists the files that determine its contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame | None],
        paths: Iterable[str] = (),
    ):
        self.spark = spark
        self.paths = sorted(paths)
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in TARGET_TABLES}

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> Target:
        """Return a target that contains only the given tables."""
        return tables if isinstance(tables, Target) else cls(spark, tables.get)

    def only(self, *names: str) -> Target:
        """Return a view of this target in which all but the named tables are empty."""
        return Target(self.spark, lambda name: self[name] if name in names else None)

    def declared(self) -> Target:
        """Return a view of this target with only the columns in the declared schemas."""
        return Target(
            self.spark,
            lambda name: self[name].select(*TARGET_SCHEMAS[name].names),
            self.paths,
        )

    def open(self, names: Iterable[str] = TARGET_TABLES) -> dict[str, DataFrame]:
        """Open and validate the named tables concurrently."""
        return map_concurrently(self.spark, self.__getitem__, names)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._conform(name, self._open_table(name))
            return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TARGET_TABLES)

    def __len__(self) -> int:
        return len(TARGET_TABLES)

    def _conform(self, name: str, table: DataFrame | None) -> DataFrame:
        schema = TARGET_SCHEMAS[name]
        if table is None:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        _validate_schema(name, table.schema, schema)
        return table.select(
            *schema.names, *map(quoted, get_extra_columns(name, table.columns))
        )


def get_extra_columns(name: str, columns: Iterable[str]) -> list[str]:
    """Return the columns outside the table's declared schema, which the migration passes through unchanged."""
    return [column for column in columns if column not in TARGET_SCHEMAS[name].names]


def read_target(spark: SparkSession, folder: str) -> Target:
    """Read the target from a folder containing a previous delivery or a dump of `base_<table>.parquet` files.

    Only an empty folder counts as an empty target. A missing or unrecognized folder raises
    `DeliveryError`, because treating it as empty would restart the id sequences.
    """
    delivery = get_current_snapshot(spark, folder)
    if delivery is not None:
        return Target(spark, delivery.get, [delivery.manifest_path])
    dump = Folder(spark, folder)
    entries = dump.names_in("")
    files = {_dump_file_name(name) for name in TARGET_TABLES}.intersection(entries)
    if not dump.exists("") or (entries and not files):
        raise DeliveryError(
            f"{folder} holds neither a dump of a target nor a complete delivery"
        )
    return Target(
        spark,
        lambda name: _read_dump_table(spark, dump, name),
        map(dump.path_of, files),
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    before: Mapping[str, DataFrame] | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Return control totals for the 14 tables: `n_rows`, `n_added` since `before`, `max_id` and `valor_total`.

    All tables are scanned in a single stage, and empty tables also get a row. `extra_aggs` adds
    aggregates over each table's key column, which is aliased as `id`.
    """
    spark = tables[TARGET_TABLES[0]].sparkSession
    valor_tables = {
        name for name, schema in TARGET_SCHEMAS.items() if "valor" in schema.names
    }
    placeholder_rows = ", ".join(
        f"('{name}', 0, 0, NULL, {'0D' if name in valor_tables else 'NULL'})"
        for name in TARGET_TABLES
    )
    dfs = [
        spark.sql(
            f"VALUES {placeholder_rows} AS blanks (table_name, now, earlier, id, valor)"
        )
    ]
    for name in TARGET_TABLES:
        name_expr = f"'{name}' AS table_name"
        valor_expr = "valor" if name in valor_tables else "NULL AS valor"
        dfs.append(
            tables[name].selectExpr(
                name_expr,
                "1 AS now",
                "0 AS earlier",
                f"{get_key_column(name)} AS id",
                valor_expr,
            )
        )
        if before is not None:
            dfs.append(
                before[name].selectExpr(
                    name_expr, "0 AS now", "1 AS earlier", "NULL AS id", "NULL AS valor"
                )
            )
    return aggregate(
        union_all(dfs),
        ["table_name"],
        n_rows="sum(now)",
        n_added="sum(now - earlier)",
        max_id="coalesce(max(id), 0)",
        valor_total="sum(valor)",
        **extra_aggs,
    )


def _dump_file_name(table: str) -> str:
    return f"base_{table}.parquet"


def _read_dump_table(spark: SparkSession, dump: Folder, name: str) -> DataFrame | None:
    host_table, row_filter, projection = _EMBEDDED_TABLES.get(name, (name, None, None))
    file = _dump_file_name(host_table)
    if not dump.exists(file):
        return None
    expected_schema = StructType(
        [*TARGET_SCHEMAS[host_table], *_HOST_TABLE_COLUMNS.get(host_table, [])]
    )
    stored_schema = read_stored_schema(spark, dump.path_of(file))
    _validate_schema(file, stored_schema, expected_schema)
    table = spark.read.schema(stored_schema).parquet(dump.path_of(file))
    if row_filter:
        return table.filter(row_filter).selectExpr(*projection)
    return table.drop(*get_extra_columns(host_table, expected_schema.names))


def _validate_schema(label: str, actual: StructType, expected: StructType) -> None:
    actual_types = {field.name: field.dataType for field in actual}
    for field in expected:
        if field.name not in actual_types:
            raise SchemaMismatchError(f"Table {label} lacks the column {field.name}")
        if actual_types[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"Column {field.name} of {label} must be {field.dataType.simpleString()}, "
                f"not {actual_types[field.name].simpleString()}"
            )
