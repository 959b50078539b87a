"""Tests for reading exports and target tables. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carryover.errors import DeliveryError, SchemaMismatchError
from carryover.schema import INT, LONG, TARGET_SCHEMAS, build_schema
from carryover.sources.export import scan_export
from carryover.sources.target import read_target
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import (
    RECEIVED_AT,
    to_csv_line,
    make_export_rows,
    write_data_dir,
    write_table,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def test_columns_are_mapped_by_position_and_rows_numbered_in_file_order(
    spark, tmp_path
):
    for file_stem, names in (("b", ["c", "NA"]), ("a", ["z", " NA"])):
        columns = {f"Col. `{n}`": [7, 8] if n == 2 else names for n in range(36)}
        pq.write_table(pa.table(columns), tmp_path / f"{file_stem}.parquet")
    assert collect_sorted_tuples(
        scan_export(spark, str(tmp_path)), "src_row", "src_file", "name", "code"
    ) == [
        (1, "a.parquet", "z", "7"),
        (2, "a.parquet", " NA", "8"),
        (3, "b.parquet", "c", "7"),
        (4, "b.parquet", None, "8"),
    ]


def test_timestamps_are_not_shifted_when_ntz_inference_is_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    folder = write_data_dir(
        tmp_path,
        customer_export=make_export_rows({}),
        base_mov=[{"idmov": 1, "dhmov": RECEIVED_AT}],
    )
    assert (
        scan_export(session, f"{folder}/customer_export.parquet").first().received_at
        == RECEIVED_AT
    )
    assert read_target(session, folder)["mov"].first().dhmov == RECEIVED_AT


@pytest.mark.parametrize("width", [35, 37])
def test_export_with_wrong_column_count_is_rejected(spark, tmp_path, width):
    pq.write_table(
        pa.table({"src_row": [1], **{f"c{n}": ["x"] for n in range(width)}}),
        tmp_path / "e.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match=f"exactly 36 cell columns.* has {width}"
    ):
        scan_export(spark, str(tmp_path))


@pytest.fixture
def csv_folder(tmp_path):
    first_file_lines = [to_csv_line(name=f"n{n}") for n in range(300)]
    (tmp_path / "Z 1+1%.csv").write_bytes(
        (BYTE_ORDER_MARK + "\r\n".join(first_file_lines)).encode()
    )
    (tmp_path / "a.csv").write_text(
        "\n".join(['"unclosed' + "," * 35, to_csv_line(name="last"), "short,line", ""])
    )
    return str(tmp_path)


def to_brazilian_csv_bytes(rows: list[list[str]]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator="\r\n").writerows(rows)
    return buffer.getvalue().encode("cp1252")


def test_missing_table_is_read_as_empty_with_expected_schema(spark, tmp_path):
    write_table(
        tmp_path / "base_vrfxtabhora.parquet",
        [{"id": 1}],
        TARGET_SCHEMAS["vrfxtabhora"],
    )
    for name, table in read_target(spark, str(tmp_path)).items():
        assert table.schema == TARGET_SCHEMAS[name]
        assert table.count() == (name == "vrfxtabhora")


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (build_schema(id=LONG), "lacks the column valor"),
        (build_schema(id=LONG, valor=INT), "must be double, not int"),
    ],
)
def test_table_with_schema_mismatch_is_rejected(spark, tmp_path, schema, complaint):
    write_table(tmp_path / "base_vrfxtabhora.parquet", [{"id": 1}], schema)
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_target(spark, str(tmp_path)).open()


def test_wrong_path_is_not_treated_as_empty_target(spark, tmp_path):
    with pytest.raises(DeliveryError):
        read_target(spark, str(tmp_path / "absent"))
    assert read_target(spark, str(tmp_path))["pessoa"].isEmpty()
    write_table(
        tmp_path / "pessoa.parquet", [{"idpessoa": 1}], TARGET_SCHEMAS["pessoa"]
    )
    with pytest.raises(DeliveryError):
        read_target(spark, str(tmp_path))
