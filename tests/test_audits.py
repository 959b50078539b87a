"""Test the audits and repairs on one small load against hand-computed results.

All test data is synthetic. The export's six customers are loaded as person IDs 11 to 16.
In login order:

    row  username  login   assigned to     matches   resolved
    7    (blank)   *       15              15        15
    8    (blank)   (blank) 16              none      none
    2    ana       ana     11              10, 11    10
    3    ana       ana*    12              12        12
    5    beta      beta    13              13        13
    4    zeta      zeta    14              14        14
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from carryover import Dataset, migrate_export, read_snapshot
from carryover.accounts.corrections import post_corrections
from carryover.audits.integrity import check_target_integrity
from carryover.catalog import QUERIES
from carryover.cli import main
from carryover.errors import DeliveryError
from carryover.repairs.people import count_rows_per_person
from carryover.schema import LINES_SCHEMA, TARGET_TABLES
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import (
    to_csv_line,
    make_raw_line_row,
    make_df,
    make_export_rows,
    write_data_dir,
)

RUN_TIME = datetime(2024, 1, 1)
EARLIER = datetime(2020, 5, 5)

ANA = dict(
    name="Ana Lima",
    username="ana",
    code="1",
    money_credit="10.00",
    promo_credit="60",
    sex="F",
)
ANA |= dict(
    email="ana@example.com",
    phone="T-1",
    address="Rua A",
    city="Rita",
    state="PB",
    debit_limit="20",
)
ANA |= dict(changed_at="2023-01-01 10:00:00")
ZETA = dict(
    name="Alex Reis",
    username="zeta",
    code="2",
    time_credit="120",
    sex="F",
    account_type="Acesso Grátis",
)
ZETA |= dict(city="Rita", state="MA", changed_at="2023-01-01 10:00:00")
TABLES = {
    "customer_export": make_export_rows(
        dict(name="Nome", username="Username"),
        ANA,
        ANA | dict(src_file="b.xls"),
        ZETA,
        dict(
            name="Alex Reis",
            username="beta",
            code="3",
            debit="3.00",
            sex="M",
            email="ANA@example.com",
        ),
        dict(name="Total"),
        dict(name="Caio", username=" ", money_credit="1,50"),
        dict(name="Dora", username=" ", code="4", money_credit="7"),
    ),
    "export_lines": [
        make_raw_line_row(
            1,
            to_csv_line(
                **ANA | dict(money_credit="12.00", changed_at="2023-06-01 10:00:00")
            ),
        ),
        make_raw_line_row(
            2,
            to_csv_line(
                **ZETA | dict(time_credit="N/A", changed_at="2022-01-01 10:00:00")
            ),
        ),
        make_raw_line_row(3, "cut,short"),
    ],
    "base_pessoa": [dict(idpessoa=10, nomefantasia="Ana", nomecompleto="Lima")],
    "base_cli": [dict(idcli=10, limdeb=5.0)],
    "base_login": [dict(idlogin=10, login="ana")],
    "base_mov": [dict(idmov=1, idcli=10, valor=-4.0, sitpopmov=3, dhmov=EARLIER)],
    "base_datapessoa": [
        dict(iddtpessoa=n, idpessoa=10, sitpdata=1, data=date(1990, 1, n))
        for n in (1, 2)
    ],
    "base_identfpess": [
        dict(ididentfpess=1, idpessoa=10, sitpidentf=1, referencia="RG-1")
    ],
    "base_pessxformacntt": [
        dict(
            idpessxformacntt=1,
            idpessoa=10,
            idformacntt=4,
            referencia="M-1",
            has_endereco=False,
        )
    ],
}

EXPECTED_ROWS = {
    "reconcile_rows": [("a.xls", 7, 1, 1, 5, 0, 1), ("b.xls", 1, 0, 0, 1, 1, 0)],
    "trace_credits": [
        (2, "balance", 10.0, "posted"),
        (2, "courtesy", 2.5, "posted"),
        (3, "balance", 10.0, "posted"),
        (3, "courtesy", 2.5, "posted"),
        (4, "balance", 5.0, "posted"),
        (4, "courtesy", 0.0, "zero"),
        (5, "balance", -3.0, "negative"),
        (5, "courtesy", 0.0, "zero"),
        (7, "balance", None, "unreadable"),
        (7, "courtesy", 0.0, "zero"),
        (8, "balance", 7.0, "unresolved"),
        (8, "courtesy", 0.0, "zero"),
    ],
    "reconcile_money": [
        ("balance", "negative", 1, -3.0),
        ("balance", "posted", 3, 25.0),
        ("balance", "unreadable", 1, None),
        ("balance", "unresolved", 1, 7.0),
        ("courtesy", "posted", 2, 5.0),
        ("courtesy", "zero", 4, 0.0),
    ],
    # Person 10's existing ledger entry blocks the balance, which goes to 11 instead, but not the courtesy credit.
    "client_balances": [
        (10, 2, -400, 0, 250, -150, RUN_TIME),
        (11, 1, 0, 1000, 0, 1000, RUN_TIME),
        (12, 2, 0, 1000, 250, 1250, RUN_TIME),
        (13, 0, 0, 0, 0, 0, None),
        (14, 1, 0, 500, 0, 500, RUN_TIME),
        (15, 0, 0, 0, 0, 0, None),
        (16, 0, 0, 0, 0, 0, None),
    ],
    "double_posted_accounts": [("1", 1, 2, 20.0, 2, 10.0), ("1", 6, 2, 5.0, 2, 2.5)],
    "existing_people_changes": [
        (10, "cli", 0, 1),
        (10, "mov", 1, 0),
        (10, "pessoafisica", 1, 0),
        (10, "pessxformacntt", 4, 0),
    ],
    "flatten_target": [
        (
            10,
            "Ana",
            "Lima",
            None,
            "ana",
            None,
            5.0,
            date(1990, 1, 1),
            "RG-1",
            *[None] * 4,
            "M-1",
            None,
            None,
            1,
        )
    ],
    "duplicate_logins": [("ana", 2, 1, 10, 11)],
    "crossed_namesakes": [
        (2, "ana", 11, 10, True, 1, False),
        (4, "zeta", 13, 14, False, 1, True),
        (5, "beta", 14, 13, False, 1, True),
    ],
    "free_access_spillover": [(13, "Alex", "Reis", 1, 4)],
    # Place IDs are assigned to the states PB, MA and UF first, then to the two cities named Rita.
    "misplaced_cities": [("MA", "Rita", 4, "PB", 1)],
    # The new contact IDs are 2 for row 7, 3 to 6 for row 2, and 7 to 10 for row 3.
    "misattached_addresses": [(2, 10, 1, 4, True, 4), (3, 12, 7, 1, False, 8)],
    "golden_records": [
        (2, 3, 2, "Ana Lima", None, None, "ana@example.com", None, 700),
        (4, 1, 1, "Alex Reis", None, None, None, None, 500),
        (7, 1, 1, "Caio", None, None, None, None, 0),
        (8, 1, 1, "Dora", None, None, None, None, 700),
    ],
    "export_changes": [
        ("1", "changed_at", "2023-01-01 10:00:00", "2023-06-01 10:00:00", False),
        ("1", "money_credit", "10.00", "12.00", False),
        ("2", "changed_at", "2023-01-01 10:00:00", "2022-01-01 10:00:00", True),
        ("2", "time_credit", "120", None, True),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_data_dir(tmp_path_factory.mktemp("by_hand"), **TABLES))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_audit_returns_expected_rows(data, name, monkeypatch):
    monkeypatch.setattr(Dataset, "migration", data.migration)
    assert (
        collect_sorted_tuples(QUERIES[name](data.spark, data.folder))
        == EXPECTED_ROWS[name]
    )


def test_profile_includes_header_and_duplicate_rows(data):
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            QUERIES["profile_export"](data.spark, data.folder)
        )
    }
    assert len(profile) == 36
    assert profile["name"] == (1, 0, 8, 6, 9, "Alex Reis", 2)
    assert profile["username"] == (2, 1, 7, 5, 8, " ", 2)
    assert profile["cpf"] == (36, 8, 0, 0, None, None, 0)


def test_time_credit_overflow_nulls_only_the_affected_golden_record_balance(
    spark, tmp_path
):
    huge, large = "9" * 19, "15" + "0" * 17
    time_credits = {
        "a": [huge],
        "b": [large, large],
        "c": [huge, f"-{huge}", "60"],
        "d": ["9" * 400, "1"],
        "e": ["60"],
    }
    rows = [
        dict(username=user, email=f"{user}@example.com", time_credit=minutes)
        for user in time_credits
        for minutes in time_credits[user]
    ]
    golden_df = QUERIES["golden_records"](
        spark, write_data_dir(tmp_path, customer_export=make_export_rows(*rows))
    )
    assert [
        cents for _, cents in collect_sorted_tuples(golden_df, "email", "balance_cents")
    ] == [None, None, 250, None, 250]


@pytest.fixture(scope="module")
def loaded(data, tmp_path_factory):
    delivery_dir = str(tmp_path_factory.mktemp("loaded"))
    return delivery_dir, migrate_export(
        data.spark,
        data.export_path,
        data.folder,
        delivery_dir,
        2.5,
        RUN_TIME,
        list_accounts=True,
    )


def test_merge_people_deduplicates_and_preserves_ledger_and_referential_integrity(
    spark, loaded, tmp_path
):
    assert main(["merge-people", loaded[0], "--output", str(tmp_path)]) == 0
    before = read_snapshot(spark, loaded[0])
    merged = read_snapshot(spark, str(tmp_path))
    assert collect_sorted_tuples(merged["merged_people"]) == [(11, 10), (12, 10)]
    assert collect_sorted_tuples(
        merged["mov"], "idmov", "valor"
    ) == collect_sorted_tuples(before["mov"], "idmov", "valor")
    # Of row 3's contacts, only the phone is kept, because an address record references it.
    contacts_df = merged["pessxformacntt"].filter("idpessoa = 10")
    assert collect_sorted_tuples(contacts_df, "idpessxformacntt") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert collect_sorted_tuples(count_rows_per_person(merged).drop("n_entries"))[
        :2
    ] == [(10, 3, 2, 1, 6), (13, 1, 0, 0, 2)]
    assert check_target_integrity(merged).isEmpty()


def test_corrections_post_latest_balance_to_account_owner_exactly_once(
    spark, data, loaded, tmp_path
):
    delivery_dir, delivery = loaded
    corrected = post_corrections(data.export, data.lines, delivery_dir, 2.5, RUN_TIME)
    expected = [
        ("1", 1, 10, 7, 0.0, 12.0, 12.0),
        ("1", 1, 11, 8, 10.0, 0.0, -10.0),
        ("1", 1, 12, 9, 10.0, 0.0, -10.0),
        ("1", 6, 12, 10, 2.5, 0.0, -2.5),
    ]
    assert collect_sorted_tuples(corrected["corrections"]) == expected
    assert [
        name
        for name in TARGET_TABLES
        if corrected.stored[name] != delivery.stored[name]
    ] == ["mov"]

    assert (
        main(
            [
                "correct",
                delivery_dir,
                data.export_path,
                f"{data.folder}/export_lines.parquet",
                "--rate",
                "2,5",
            ]
        )
        == 0
    )
    reduced_credit_line = make_raw_line_row(
        4,
        to_csv_line(**ZETA | dict(time_credit="30", changed_at="2023-12-31 10:00:00")),
    )
    updated_lines_df = data.lines.union(
        make_df(spark, [reduced_credit_line] * 2, LINES_SCHEMA)
    )
    rerun = post_corrections(data.export, updated_lines_df, delivery_dir, 2.5, RUN_TIME)
    assert collect_sorted_tuples(rerun["corrections"]) == [
        *expected,
        ("2", 1, 14, 11, 5.0, 1.25, -3.75),
    ]
    assert collect_sorted_tuples(rerun["mov"], "count(*)", "sum(valor)") == [
        (11, -4 + 12 + 2.5 + 1.25)
    ]
    assert collect_sorted_tuples(rerun["quarantined_follow_ups"], "line_id") == [(3,)]
    with pytest.raises(DeliveryError, match="lists its accounts"):
        post_corrections(data.export, data.lines, str(tmp_path), 2.5, RUN_TIME)
