"""Simple, unoptimized reference implementations of the library's distributed computations."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import run_named_sql
from tests.support.folders import SCHEMAS, write_data_dir

_SQL_STATEMENT_BY_TABLE = {
    "pessoa": "build_people",
    "pessoafisica": "build_natural_people",
    "cli": "build_clients",
    "login": "build_logins",
    "vrfxtabhora": "set_hourly_rate",
    "unidgeo": "build_places",
    "uf": "build_states",
    "locd": "build_cities",
    "bairro": "build_neighbourhoods",
    "mov": "build_ledger",
    "datapessoa": "build_birth_dates",
    "identfpess": "build_documents",
    "pessxformacntt": "build_contacts",
    "endereco": "build_addresses",
}

Tables = dict[str, list[dict]]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def read_tables(data_dir: str) -> Tables:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def expected_tables_after_load(data_dir: str) -> Tables:
    """Compute the 14 target tables expected after a standard load of `data_dir`, using the reference SQL."""
    return {
        table: run_named_sql(data_dir, name)
        for table, name in _SQL_STATEMENT_BY_TABLE.items()
    }


def expected_tables_after_incremental_load(
    output_dir: Path, export_rows: list[dict], target: Tables
) -> Tables:
    """Compute the 14 tables expected after loading `export_rows` into `target`, assuming no place has more than one kind."""
    place_attrs = {
        row["iduf"]: {"kind": "uf", "sigla": row["sigla"]} for row in target["uf"]
    }
    place_attrs |= {
        row["idlocd"]: {"kind": "locd", "parent_id": row["iduf"]}
        for row in target["locd"]
    }
    place_attrs |= {
        row["idbairro"]: {"kind": "bairro", "parent_id": row["idlocd"]}
        for row in target["bairro"]
    }
    address_attrs = {
        row["idpessxformacntt"]: {**row, "has_endereco": True}
        for row in target["endereco"]
    }
    base_tables = {f"base_{name}": rows for name, rows in target.items()}
    base_tables["base_unidgeo"] = [
        row | place_attrs.get(row["idunidgeo"], {}) for row in target["unidgeo"]
    ]
    base_tables["base_pessxformacntt"] = [
        row | address_attrs.get(row["idpessxformacntt"], {"has_endereco": False})
        for row in target["pessxformacntt"]
    ]
    return expected_tables_after_load(
        write_data_dir(output_dir, customer_export=export_rows, **base_tables)
    )
