"""Generate a small, messy dataset with a high rate of key collisions.

All values are synthetic, and many are deliberately malformed. They are sampled from short lists,
so duplicate names, duplicate logins, shared identifiers and dangling foreign keys are common.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.support.folders import RECEIVED_AT, to_csv_line

_NAMES = (
    ["Ana Lima"] * 9
    + ["Bo"] * 4
    + ["Bo ", "Ana  Lima", "ana lima", "An'a Lima", " Ana", "Ana Lim", "Ana Lmia"]
)
_NAMES += [
    "A_a %",
    "% Lima",
    "%",
    "%n% %im%",
    "__",
    "Ana \\Lima",
    "Zé 🙂",
    "Z_ _",
    "Ana L\nma",
]
_NAMES += ["x" * 25 + " " + "y" * 60, "'", "NA", None]
_USERNAMES = (
    ["a"] * 8
    + ["7", "8", "9", " ", " ", "'", "\t"] * 2
    + [" a\u00a0", "a*", "a*", "a**", "a b", "*", "b"]
)
_USERNAMES += [
    "admin",
    "admin",
    "ADMIN",
    "admin_1",
    "admin_1*",
    "a%",
    "_",
    "é",
    "\uffee",
    "🙂",
    "\x1fb\u2003",
    "a*r1",
]
_USERNAMES += ["Username", "Username2", " Username", "'Username", "null", "", None]
_LOGINS = ["a", "a", "a", "a*", "a*", "b", "*", "admin_1", "", "a*r2", None]
_AMOUNTS = [None] * 5 + ["0", "-0", "1.015", "0.545", "7.50", "7.50", "-3"]
_AMOUNTS += ["1'0", "12,50", "5\n", "'", "999999999999.99"]
_DURATIONS = [None] * 6 + ["90", "-30", "-0", "3m", "1h30m", "23h59m61s"]
_DURATIONS += ["24h", "1H 30min", "01:30:00", "1.5h", "2h\n", "'"]
_BIRTH_DATES = [
    None,
    "0",
    "'",
    "1990-03-07",
    "1990-03-07",
    "1990-03-07 10:00:00",
    "1990-02-30",
    "07/03/1990",
    "0000-01-01",
]
_BIRTH_DATES += [
    "2006-01-01",
    "2006-01-02",
    "2024-01-01",
    "2024-01-02",
    "2020-02-29",
    "1990-3-7",
]
_CHANGE_DATES = [None, "0", "2020-01-01", "2020-02-30 10:00:00", "2018-11-04 00:30:00"]
_CHANGE_DATES += [f"2021-0{month}-01 10:00:00" for month in range(1, 7)]
_PLACES = [
    None,
    "Centro",
    "Centro",
    "CENTRO",
    "Cêntro",
    "Ce\N{COMBINING CIRCUMFLEX ACCENT}ntro",
    " centro ",
]
_PLACES += ["Vila  Nova", "Vila Nova", "PB", "'"]
_PARENT_NAMES = [None, None, "'", " ", "Paula", "Maria" * 12]
_PHONES = [None] * 9 + ["0000-0000", "sem", "'"]


def make_valid_tax_id(number: int) -> str:
    digits = f"{number:010d}"
    for _ in range(2):
        digits += str(
            10
            * sum(
                int(digit) * weight for weight, digit in enumerate(reversed(digits), 2)
            )
            % 11
            % 10
        )
    return digits


def generate_messy_tables(
    seed: int, n_rows: int = 400, n_people: int = 60
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    export = []
    for src_row in sorted(rng.sample(range(-5, 3 * n_rows), n_rows)):
        fields = (
            rng.choice(export) if export and rng.random() < 0.1 else _random_cells(rng)
        )
        export.append({**fields, "src_row": src_row, **_delivery(rng, "xls")})
    rng.shuffle(export)
    return {
        "customer_export": export,
        "export_lines": _random_export_lines(rng, n_rows // 2),
        **_random_target_tables(rng, n_people),
    }


def _delivery(rng: random.Random, extension: str) -> dict:
    file_index = rng.randrange(6)
    stem = ["b", "B", "a b+c", "ç/%41", "_a", "10"][file_index]
    return {
        "src_file": f"{stem}.{extension}",
        "received_at": RECEIVED_AT + timedelta(hours=9 * file_index),
    }


def _random_tax_id(rng: random.Random) -> str | None:
    tax_id = make_valid_tax_id(rng.randrange(1, 120))
    return rng.choice(
        [tax_id] * 8
        + [f"{tax_id[:4]}.{tax_id[4:]}", tax_id[::-1], "0" * 12, "123", "'", None, None]
    )


def _random_cells(rng: random.Random) -> dict:
    pick = rng.choice
    return {
        "name": pick(_NAMES),
        "username": pick(_USERNAMES),
        "code": pick([None, "1", "1", "01", "'", *map(str, rng.sample(range(500), 4))]),
        "status": pick(["Ativo"] * 5 + ["Inativo", None]),
        "account_type": pick(
            ["Normal"] * 12 + ["Acesso Grátis", "acesso grátis", None]
        ),
        **{
            column: pick(_AMOUNTS)
            for column in ("money_credit", "debit_limit", "points_earned")
        },
        "debit": pick([None, None, pick(_AMOUNTS)]),
        **{column: pick(_DURATIONS) for column in ("time_credit", "time_used")},
        "promo_credit": pick(["30m", pick(_DURATIONS)]),
        "birth_raw": pick(_BIRTH_DATES),
        "changed_at": pick(_CHANGE_DATES),
        "rg": pick([None, "'", "RG-1", "RG-2"]),
        "cpf": _random_tax_id(rng),
        "address": pick(
            [None, None, "'", "Rua A, 1 ", 'Rua "B"', '"', "#1 \\", "Rua C\nfundos"]
        ),
        "state": pick([None, "pb", "PB", "MA", "MA ", "'"]),
        **{column: pick(_PLACES) for column in ("city", "neighbourhood")},
        "sex": pick([None, "F", "M", "m"]),
        "email": pick(
            [None] * 6
            + ["naotem@example.com", "x@y", f" U{rng.randrange(60)}@Example.com "]
        ),
        **{
            column: pick([*_PHONES, f"(83) 9999-{rng.randrange(40):04d}"])
            for column in ("phone", "mobile")
        },
        **{column: pick(_PARENT_NAMES) for column in ("father", "mother")},
    }


def _random_export_lines(rng: random.Random, count: int) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(3 * count), count):
        text = to_csv_line(**_random_cells(rng))
        malformed = [
            text[:30],
            text + ",",
            text + '"',
            "",
            text.replace(",", ";"),
            text + "\r",
            "\ufeff" + text,
        ]
        line = {
            "line_id": line_id,
            **_delivery(rng, "csv"),
            "raw_line": rng.choice([text] * 20 + malformed),
        }
        lines += [line] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(lines)
    return lines


def _random_target_tables(rng: random.Random, n_people: int) -> dict[str, list[dict]]:
    pick = rng.choice

    def sample_ids(fraction: float) -> list[int]:
        """Sample IDs, including some above the last person ID that will collide with newly inserted people."""
        return [
            n
            for n in range(1, 2 * n_people)
            if rng.random() < (fraction if n <= n_people else 0.25)
        ]

    def random_person_id() -> int | None:
        return pick([None, 1, *(rng.randrange(1, 2 * n_people) for _ in range(8))])

    def make_rows(key_column: str, count: int, make_fields) -> list[dict]:
        return [{key_column: 2 * n, **make_fields()} for n in range(1, count + 1)]

    names = [("Ana", "Lima")] * 5 + [("Bo", "")] * 2
    names += [("Ana", None), (None, None), ("", ""), ("Ava", "Lima"), ("Eva", "Só")]
    people = {n: pick(names) for n in sample_ids(0.9) if n <= n_people} | dict.fromkeys(
        (7, 8, 9), ("Ana", "Lima")
    )
    logins = {n: pick([*_LOGINS, str(n)]) for n in sample_ids(0.6)} | {
        n: str(n) for n in (7, 8, 9)
    }
    prices = [1.0, 2.5, 4.0, 4.0, None, -1.0, 0.0, math.nan, math.inf]
    return {
        "base_pessoa": [
            {"idpessoa": n, "nomefantasia": first, "nomecompleto": last}
            for n, (first, last) in people.items()
        ],
        "base_pessoafisica": [
            {"idpessoa": n, "sexo": pick([None, "f", "M"])} for n in sample_ids(0.6)
        ],
        "base_cli": [
            {
                "idcli": n,
                "bfree": pick([None, None, 0, 1]),
                "limdeb": pick([None, 7.5, math.nan]),
            }
            for n in sample_ids(0.7)
        ],
        "base_login": [{"idlogin": n, "login": login} for n, login in logins.items()],
        "base_vrfxtabhora": [
            {"id": n, "valor": price} for n, price in enumerate(prices)
        ],
        "base_unidgeo": make_rows(
            "idunidgeo",
            25,
            lambda: {
                "nome": pick([*_PLACES, "MA", ""]),
                "kind": pick(["uf", "locd", "locd", "bairro", "UF", None]),
                "sigla": pick([None, "PB", "MA"]),
                "parent_id": pick([None, rng.randrange(50)]),
            },
        ),
        "base_mov": make_rows(
            "idmov",
            n_people,
            lambda: {
                "idcli": random_person_id(),
                "sitpopmov": pick([1, 6, 3, None]),
                "valor": pick([None, 0.125, -4.0, 2e13, 10.0]),
                "dhmov": pick([None, RECEIVED_AT, RECEIVED_AT + timedelta(days=99)]),
            },
        ),
        "base_datapessoa": make_rows(
            "iddtpessoa",
            n_people,
            lambda: {
                "idpessoa": random_person_id(),
                "sitpdata": pick([1, 1, 2]),
                "data": pick([None, date(1980, 1, 2)]),
            },
        ),
        "base_identfpess": make_rows(
            "ididentfpess",
            2 * n_people,
            lambda: {
                "idpessoa": random_person_id(),
                "sitpidentf": pick([1, 2, 2, 3]),
                "referencia": pick([None, "x", _random_tax_id(rng)]),
            },
        ),
        "base_pessxformacntt": make_rows(
            "idpessxformacntt",
            2 * n_people,
            lambda: {
                "idpessoa": random_person_id(),
                "idformacntt": pick([1, 2, 2, 3, 4, 5, None]),
                "referencia": pick([None, "", "x", "y"]),
                "idlocd": pick([None, rng.randrange(50)]),
                "has_endereco": rng.random() < 0.4,
                "idbairro": pick([None, rng.randrange(50)]),
                "cep": pick([None, "58000-000"]),
            },
        ),
    }
