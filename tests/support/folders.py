"""Helpers for building small data directories and DataFrames from dicts. Omitted fields default to null."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carryover.schema import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    FLAG,
    LINES_SCHEMA,
    LONG,
    TARGET_SCHEMAS,
    TEXT,
    build_schema,
)

RECEIVED_AT = datetime(2023, 12, 1, 8)

_EXTRA_COLUMNS = {
    "unidgeo": build_schema(kind=TEXT, sigla=TEXT, parent_id=LONG),
    "pessxformacntt": build_schema(has_endereco=FLAG, idbairro=LONG, cep=TEXT),
}
SCHEMAS = {"customer_export": EXPORT_SCHEMA, "export_lines": LINES_SCHEMA} | {
    f"base_{name}": StructType([*schema, *_EXTRA_COLUMNS.get(name, [])])
    for name, schema in TARGET_SCHEMAS.items()
    if name not in ("uf", "locd", "bairro", "endereco")
}


def write_table(path: Path, rows: list[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_export_rows(*rows: dict, first_row: int = 1) -> list[dict]:
    """Build export rows with default source metadata and sequential `src_row` numbers."""
    return [
        {"src_row": n, "src_file": "a.xls", "received_at": RECEIVED_AT, **row}
        for n, row in enumerate(rows, first_row)
    ]


def to_csv_line(**cells: str | None) -> str:
    def escape_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return ",".join(escape_field(cells.get(name) or "") for name in EXPORT_COLUMNS)


def make_raw_line_row(line_id: int, raw_line: str, src_file: str = "a.csv") -> dict:
    return {
        "line_id": line_id,
        "src_file": src_file,
        "received_at": RECEIVED_AT,
        "raw_line": raw_line,
    }


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_export_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, make_export_rows(*rows), EXPORT_SCHEMA)
