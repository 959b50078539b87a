"""Plain Python reference implementation of the migration, processing one customer at a time."""

from __future__ import annotations

import re
from datetime import date

from carryover.schema import (
    EXPORT_COLUMNS,
    MISSING_MARKERS,
    TARGET_SCHEMAS,
    get_key_column,
)
from carryover.settings import STANDARD_LOAD

_RATE = STANDARD_LOAD.rate
_NOW = STANDARD_LOAD.run_time
_INSERT_AUDIT_FIELDS = {"idinc": 1, "dhinc": _NOW}
_UPDATE_AUDIT_FIELDS = {**_INSERT_AUDIT_FIELDS, "idalt": 1, "dhalt": _NOW}
_CONTACT_TYPES = ("phone", "address", "email", "mobile", "guardian")


def _parse_hours(value: str | None) -> float:
    if re.fullmatch("-?[0-9]+", value or ""):
        return int(value) / 60
    match = re.fullmatch(
        "(?:([0-9]{1,2})h)?(?:([0-9]{1,2})m)?(?:([0-9]{1,2})s)?", value or ""
    )
    hours, minutes, seconds = map(int, match.groups("0")) if match else (0, 0, 0)
    return (
        hours + minutes / 60 + seconds / 60 / 60
        if hours < 24 and minutes < 60 and seconds < 62
        else 0.0
    )


def _parse_amount(value: str | None, default: float | None = None) -> float | None:
    if value is None:
        return default
    return float(value) if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]+)?", value) else None


def _parse_birth_date(value: str | None) -> date | None:
    try:
        return date.fromisoformat(
            re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}|", value or "")[0]
        )
    except ValueError:
        return None


def _parse_customer(row: dict) -> dict | None:
    fields = {
        name: None if row.get(name) in MISSING_MARKERS else row.get(name)
        for name in EXPORT_COLUMNS
    }
    if fields["username"] is None or fields["username"].startswith("Username"):
        return None
    customer = {
        name: value and value.replace("'", "") for name, value in fields.items()
    }
    defaults = {"state": "UF", "city": "Cidade", "neighbourhood": "Bairro"}
    customer |= {
        name: default for name, default in defaults.items() if customer[name] is None
    }
    first_name, _, last_name = (customer["name"] or "").partition(" ")
    credit = _parse_amount(customer["money_credit"], 0.0)
    debit = _parse_amount(customer["debit"], 0.0)
    balance = (
        0
        if None in (credit, debit)
        else _parse_hours(customer["time_credit"]) * _RATE + credit - debit
    )
    return customer | {
        "src_row": row["src_row"],
        "name": (first_name[:20], last_name[:50]),
        "username": customer["username"].strip(),
        "state": customer["state"].upper(),
        "guardian": (customer["mother"] or "")[:50] if customer["father"] else "",
        "balance": round(balance * 100) / 100,
        "courtesy": round(_parse_hours(customer["promo_credit"]) * _RATE * 100) / 100,
    }


class SequentialLoad:
    """Load exports into the 14 target `tables`, held as lists of rows. Each place is inserted only once."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        self._places: set[tuple] = set()

    def load(self, export: list[dict]) -> None:
        customers = list(
            filter(
                None,
                map(_parse_customer, sorted(export, key=lambda row: row["src_row"])),
            )
        )
        self._add_people(customers)
        self._add_places(customers)
        for tariff in self.tables["vrfxtabhora"]:
            tariff["valor"] = _RATE
        id_as_login_ids = {
            row["idlogin"]
            for row in self.tables["login"]
            if row["login"] == str(row["idlogin"])
        }

        previous_login, pending_addresses = "", []
        for customer in sorted(customers, key=lambda c: c["username"]):
            requested_login = customer["username"] + "_1" * (
                customer["username"].upper() == "ADMIN"
            )
            previous_login = login = requested_login + "*" * (
                requested_login == previous_login
            )
            same_name_ids = self._ids(
                "pessoa",
                nomefantasia=customer["name"][0],
                nomecompleto=customer["name"][1],
            )
            self._give("login", "idlogin", same_name_ids, {}, login=login)
            matched_ids = same_name_ids & (
                self._ids("login", login=login) if login else id_as_login_ids
            )
            for client in self.tables["cli"]:
                if (
                    customer["account_type"] == "Acesso Grátis"
                    and client["idcli"] in same_name_ids
                ):
                    client["bfree"] = 1
                if (
                    matched_ids
                    and client["idcli"] == min(matched_ids)
                    and _parse_amount(customer["debit_limit"]) is not None
                ):
                    client["limdeb"] = _parse_amount(customer["debit_limit"])
            if matched_ids:
                self._add_details(customer, matched_ids)
                pending_addresses += [(min(matched_ids), customer["neighbourhood"])] * (
                    customer["address"] is not None
                )

        for person_id, neighbourhood in pending_addresses:
            place_id = self._first_named("bairro", neighbourhood, str.upper)
            self._give(
                "endereco",
                "idpessxformacntt",
                self._ids("pessxformacntt", idpessoa=person_id),
                {},
                idbairro=place_id,
            )

    def _add_people(self, customers: list[dict]) -> None:
        for customer in customers:
            name_fields = {
                "nomefantasia": customer["name"][0],
                "nomecompleto": customer["name"][1],
            }
            self._insert(
                "pessoa", **name_fields, tipo="F", flags=0, **_UPDATE_AUDIT_FIELDS
            )
            for person_id in self._ids("pessoa", **name_fields) - self._ids(
                "pessoafisica"
            ):
                self._insert("pessoafisica", idpessoa=person_id, sexo=customer["sex"])
        for person_id in self._ids("pessoa") - self._ids("cli"):
            self._insert("cli", idcli=person_id, sitppgcli=1, flags=2)

    def _add_places(self, customers: list[dict]) -> None:
        places = [("uf", "", c["state"]) for c in customers] + [
            ("locd", c["state"], c["city"]) for c in customers
        ]
        places += [
            ("bairro", c["city"], c["neighbourhood"]) for c in customers if c["city"]
        ]
        new_places = [
            place for place in dict.fromkeys(places) if place not in self._places
        ]
        inserted_ids = {
            place: self._insert("unidgeo", nome=place[2], **_INSERT_AUDIT_FIELDS)
            for place in new_places
        }
        self._places.update(new_places)
        for state in (name for kind, _, name in self._places if kind == "uf"):
            for place_id in self._ids("unidgeo", nome=state) - self._ids("uf"):
                self._insert("uf", iduf=place_id, sigla=state)
        new_city_ids = {
            place_id
            for (kind, _, _), place_id in inserted_ids.items()
            if kind == "locd"
        }
        for kind, parent, name in new_places:
            same_name_ids = self._ids("unidgeo", nome=name)
            if kind == "locd":
                candidate_ids = same_name_ids - (self._ids("uf") - new_city_ids)
                self._give(
                    kind,
                    "idlocd",
                    candidate_ids,
                    {},
                    iduf=self._first_named("uf", parent),
                )
            elif kind == "bairro":
                candidate_ids = same_name_ids - self._ids("uf") - self._ids("locd")
                self._give(
                    kind,
                    "idbairro",
                    candidate_ids,
                    {},
                    idlocd=self._first_named("locd", parent),
                )

    def _add_details(self, customer: dict, person_ids: set[int]) -> None:
        ledger_fields = {"dhmov": _NOW, "dtvalidcred": _NOW, **_INSERT_AUDIT_FIELDS}
        if customer["balance"] > 0:
            self._give(
                "mov",
                "idcli",
                person_ids,
                {},
                sitpopmov=1,
                valor=customer["balance"],
                **ledger_fields,
            )
        if customer["courtesy"] > 0:
            self._give(
                "mov",
                "idcli",
                person_ids,
                {"sitpopmov": 6},
                valor=customer["courtesy"],
                **ledger_fields,
            )
        if birth_date := _parse_birth_date(customer["birth_raw"]):
            self._give(
                "datapessoa",
                "idpessoa",
                person_ids,
                {},
                sitpdata=1,
                data=birth_date,
                **_UPDATE_AUDIT_FIELDS,
            )
        if customer["rg"] is not None:
            self._give(
                "identfpess",
                "idpessoa",
                person_ids,
                {"sitpidentf": 1},
                referencia=customer["rg"],
                **_UPDATE_AUDIT_FIELDS,
            )
        if customer["cpf"] is not None and not self._ids(
            "identfpess", sitpidentf=2, referencia=customer["cpf"]
        ):
            self._give(
                "identfpess",
                "idpessoa",
                person_ids,
                {"sitpidentf": 2},
                referencia=customer["cpf"],
                **_UPDATE_AUDIT_FIELDS,
            )
        foreign_keys = {
            "idpessoa": min(person_ids),
            "idlocd": self._first_named("locd", customer["city"]),
        }
        for type_id, field in enumerate(_CONTACT_TYPES, 1):
            if customer[field] is not None:
                self._insert(
                    "pessxformacntt",
                    **foreign_keys,
                    idformacntt=type_id,
                    referencia=customer[field],
                    **_INSERT_AUDIT_FIELDS,
                )

    def _ids(self, table: str, **cells) -> set[int]:
        key_column = get_key_column(table)
        return {
            row[key_column]
            for row in self.tables[table]
            if cells.items() <= row.items()
        }

    def _insert(self, table: str, **cells) -> int:
        next_id = max(self._ids(table), default=0) + 1
        self.tables[table].append(
            dict.fromkeys(TARGET_SCHEMAS[table].names)
            | {get_key_column(table): next_id}
            | cells
        )
        return next_id

    def _give(
        self,
        table: str,
        owner_column: str,
        candidate_ids: set[int],
        kind: dict,
        **cells,
    ) -> None:
        """Insert a row for the lowest candidate ID that has no row matching `kind` yet, if any."""
        available_ids = candidate_ids - {
            row[owner_column]
            for row in self.tables[table]
            if kind.items() <= row.items()
        }
        if available_ids:
            self._insert(table, **{owner_column: min(available_ids)}, **kind, **cells)

    def _first_named(self, level: str, name: str, normalize=str) -> int | None:
        places = (row for row in self.tables["unidgeo"] if row["nome"] is not None)
        matching_ids = (
            row["idunidgeo"]
            for row in places
            if normalize(row["nome"]) == normalize(name)
        )
        return min(self._ids(level).intersection(matching_ids), default=None)
