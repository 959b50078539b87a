"""Migration tests on inputs small enough to verify by hand. All people and numbers are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from carryover import Dataset, migrate
from carryover.audits.integrity import check_target_integrity
from carryover.schema import TARGET_SCHEMAS
from carryover.settings import STANDARD_LOAD
from carryover.sources.target import summarize_tables
from tests.support.brute_force import read_tables, expected_tables_after_load
from tests.support.compare import (
    assert_same_tables,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.folders import make_export_df, make_df, write_data_dir
from tests.support.sequential import SequentialLoad
from tests.support.tangle import generate_messy_tables

EXPORT_ROWS = [
    dict(name="Nome", username="Username"),
    dict(
        name="Ana Maria Souza",
        username="ana",
        debit="1.00",
        time_credit="1h30m",
        money_credit="10.00",
    )
    | dict(
        promo_credit="30m",
        birth_raw="1990-03-07",
        rg="RG-1",
        cpf="CPF-A",
        sex="F",
        phone="T-1",
        debit_limit="20",
    )
    | dict(
        address="Rua A",
        neighbourhood="Centro",
        city="Santa Rita",
        state="pb",
        father="Paulo",
        mother="Clara",
    ),
    dict(
        name="Bruno D'Avila",
        username="admin",
        account_type="Acesso Grátis",
        debit="5.00",
        time_credit="24h",
    )
    | dict(birth_raw="0", cpf="CPF-A", sex="M", mother="Dora"),
    dict(name="Alex Reis", username="zeta", time_credit="90", sex="F")
    | dict(address="Rua B", neighbourhood="CENTRO", city="Santa Rita", state="MA"),
    dict(
        name="Alex Reis",
        username="beta",
        time_credit="15m",
        promo_credit="3m",
        cpf="CPF-B",
        sex="M",
    )
    | dict(
        neighbourhood="Centro",
        city="Santa Rita",
        state="MA",
        email="b@example.com",
        mobile="M-1",
    ),
    dict(name="Caio", username=" ana ", sex="M"),
    dict(name="Total"),
    dict(name="Edu Melo", username="Username2"),
]

EXPECTED_TABLES = {
    "pessoa: idpessoa nomefantasia nomecompleto": [
        (1, "Ana", "Maria Souza"),
        (2, "Bruno", "DAvila"),
        (3, "Alex", "Reis"),
        (4, "Alex", "Reis"),
        (5, "Caio", ""),
    ],
    "pessoafisica: idpessoa sexo": [(1, "F"), (2, "M"), (3, "F"), (4, "M"), (5, "M")],
    "cli: idcli bfree limdeb": [
        (1, None, 20.0),
        (2, 1, None),
        (3, None, None),
        (4, None, None),
        (5, None, None),
    ],
    # The two customers with the same name end up with their logins swapped.
    "login: idlogin login": [
        (1, "ana"),
        (2, "admin_1"),
        (3, "beta"),
        (4, "zeta"),
        (5, "ana*"),
    ],
    "vrfxtabhora: id valor": [(1, 2.5), (2, 2.5)],
    "unidgeo: idunidgeo nome": list(
        enumerate(
            [
                "PB",
                "UF",
                "MA",
                "Santa Rita",
                "Cidade",
                "Santa Rita",
                "Centro",
                "Bairro",
                "CENTRO",
            ],
            1,
        )
    ),
    "uf: iduf sigla": [(1, "PB"), (2, "UF"), (3, "MA")],
    "locd: idlocd iduf": [(4, 1), (5, 2), (6, 3)],
    # No row references the second city with the same name.
    "bairro: idbairro idlocd": [(7, 4), (8, 5), (9, 4)],
    # The debt and the malformed time credit produce no transaction.
    "mov: idmov idcli valor sitpopmov": [
        (1, 1, 12.75, 1),
        (2, 1, 1.25, 6),
        (3, 3, 0.62, 1),
        (4, 3, 0.12, 6),
        (5, 4, 3.75, 1),
    ],
    "datapessoa: iddtpessoa idpessoa data": [(1, 1, date(1990, 3, 7))],
    # The duplicate tax ID is assigned by username order, not by source row order.
    "identfpess: ididentfpess idpessoa sitpidentf referencia": [
        (1, 2, 2, "CPF-A"),
        (2, 1, 1, "RG-1"),
        (3, 3, 2, "CPF-B"),
    ],
    "pessxformacntt: idpessxformacntt idpessoa idformacntt referencia idlocd": [
        (1, 2, 5, "", 5),
        (2, 1, 1, "T-1", 4),
        (3, 1, 2, "Rua A", 4),
        (4, 1, 5, "Clara", 4),
        (5, 5, 5, "", 5),
        (6, 3, 3, "b@example.com", 4),
        (7, 3, 4, "M-1", 4),
        (8, 3, 5, "", 4),
        (9, 4, 2, "Rua B", 4),
        (10, 4, 5, "", 4),
    ],
    # The first address row references a phone contact.
    "endereco: idpessxformacntt idbairro cep": [(2, 7, None), (9, 7, None)],
}


def load(spark, rows: list[dict], **target: list) -> dict:
    tables = {
        name: make_df(spark, existing_rows, TARGET_SCHEMAS[name])
        for name, existing_rows in target.items()
    }
    return migrate(make_export_df(spark, *rows), "2,5", STANDARD_LOAD.run_time, tables)


@pytest.fixture(scope="module")
def installed(spark):
    return load(spark, EXPORT_ROWS, vrfxtabhora=[(1, 1.0), (2, 4.0)])


@pytest.mark.parametrize("traced", EXPECTED_TABLES)
def test_initial_load_produces_expected_rows(installed, traced):
    table, columns = traced.split(": ")
    assert (
        collect_sorted_tuples(installed[table], *columns.split())
        == EXPECTED_TABLES[traced]
    )
    assert (
        installed[table].schema.simpleString() == TARGET_SCHEMAS[table].simpleString()
    )


def test_initial_load_has_no_dangling_foreign_keys(installed):
    assert check_target_integrity(installed).isEmpty()


@pytest.fixture(scope="module")
def merged(spark):
    """Load into a populated target where each customer matches a different kind of existing row."""
    credit = {"money_credit": "1", "promo_credit": "60"}
    rows = [
        dict(name="Sem Login", username="a"),
        dict(name="Com Cortesia", username="b", **credit),
        dict(name="Com Saldo", username="c", cpf="KNOWN", **credit),
        *(
            dict(name="Tres Vezes", username="d", debit_limit=limit)
            for limit in ("10", "20", "30")
        ),
        dict(name="Em Branco", username=" ", city="'"),
        dict(name="Sem Pessoa", username=" ", **credit),
    ]
    return load(
        spark,
        rows,
        pessoa=[(1, "Sem", "Login"), (2, "Com", "Cortesia"), (10, "Com", "Saldo")],
        login=[(2, "b"), (10, "c")],
        mov=[dict(idmov=1, idcli=2, sitpopmov=6), dict(idmov=2, idcli=10, sitpopmov=1)],
        identfpess=[(1, 99, 2, "KNOWN")],
    )


def test_new_login_is_assigned_to_existing_namesake_without_login(merged):
    assert collect_sorted_tuples(
        merged["login"].filter("login = 'a' OR idlogin = 11"), "idlogin"
    ) == [(1,)]


def test_existing_people_become_clients(merged):
    rows = collect_sorted_tuples(
        merged["cli"].filter("idcli <= 10"), "idcli", "sitppgcli", "flags"
    )
    assert rows == [(1, 1, 2), (2, 1, 2), (10, 1, 2)]


def test_credits_skip_clients_with_conflicting_transactions(merged):
    rows = collect_sorted_tuples(
        merged["mov"].filter("idmov > 2"), "idmov", "idcli", "sitpopmov"
    )
    assert rows == [(3, 12, 1), (4, 12, 6), (5, 13, 1), (6, 10, 6)]


def test_existing_tax_id_is_not_duplicated(merged):
    assert merged["identfpess"].count() == 1


def test_third_duplicate_customer_updates_the_first(merged):
    rows = collect_sorted_tuples(
        merged["cli"].filter("idcli IN (14, 15, 16)"), "idcli", "limdeb"
    )
    assert rows == [(14, 30.0), (15, 20.0), (16, None)]


def test_empty_login_gets_no_contact_details(merged):
    assert collect_sorted_tuples(
        merged["login"].filter("idlogin > 16"), "idlogin", "login"
    ) == [(17, "*"), (18, "")]
    assert merged["pessxformacntt"].filter("idpessoa = 18").isEmpty()


def test_empty_city_has_no_neighbourhood(merged):
    assert collect_sorted_tuples(merged["unidgeo"], "idunidgeo", "nome") == [
        (1, "UF"),
        (2, "Cidade"),
        (3, ""),
        (4, "Bairro"),
    ]


def test_export_without_customers_produces_empty_tables(spark):
    tables = load(spark, [dict(name="Total")])
    assert set(collect_sorted_tuples(summarize_tables(tables), "n_rows", "max_id")) == {
        (0, 0)
    }


def test_splitting_skewed_keys_does_not_change_results(cramped, tangled_dir):
    assert_same_tables(
        Dataset(cramped, tangled_dir).migration.tables(),
        expected_tables_after_load(tangled_dir),
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_batch_load_matches_sequential_reference(spark, tmp_path, seed):
    dataset = Dataset(spark, write_data_dir(tmp_path, **generate_messy_tables(seed)))
    reference = SequentialLoad(
        {name: collect_dicts(table) for name, table in dataset.target.items()}
    )
    reference.load(read_tables(dataset.folder)["customer_export"])
    assert_same_tables(
        migrate(dataset.export, 2.5, STANDARD_LOAD.run_time, dataset.target),
        reference.tables,
    )
