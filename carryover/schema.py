"""Source and target schemas for the migration: the 36-column export and the 14 target tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The export's data columns, in positional order.
EXPORT_COLUMNS = tuple("""
    name username code status account_type debit time_credit money_credit promo_credit birth_raw
    time_used rg address neighbourhood city state postcode sex email phone school nickname mobile
    created_at debit_limit created_by changed_at changed_by voter_id father points_available
    points_earned points_redeemed mother time_restriction cpf
    """.split())
# Columns that hold durations and monetary amounts.
DURATION_COLUMNS = ("time_credit", "promo_credit")
AMOUNT_COLUMNS = ("debit", "money_credit", "debit_limit")

# Placeholders that spreadsheets write for missing values, matched against the entire cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Provenance of an export row: its position across all sheets, its source file and that file's arrival time.
PROVENANCE_COLUMNS = {"src_row": LONG, "src_file": TEXT, "received_at": TIME}

EXPORT_SCHEMA = build_schema(
    **PROVENANCE_COLUMNS, **dict.fromkeys(EXPORT_COLUMNS, TEXT)
)
LINES_SCHEMA = build_schema(
    line_id=LONG, src_file=TEXT, received_at=TIME, raw_line=TEXT
)

# Columns used to match customers and people by name.
NAME_COLUMNS = ["first_name", "last_name"]
# A customer's place hierarchy, from broadest to most specific.
PLACE_COLUMNS = ["state", "city", "neighbourhood"]

# Type codes of the target's ledger entries, dates, documents and contacts.
ENTRY_TYPES = {"balance": 1, "courtesy": 6}
BIRTH_DATE_TYPE = 1
DOCUMENT_TYPES = {"rg": 1, "cpf": 2}
CONTACT_TYPES = {"phone": 1, "address": 2, "email": 3, "mobile": 4, "guardian": 5}

_AUDIT_COLUMNS = {"idinc": INT, "dhinc": TIME, "idalt": INT, "dhalt": TIME}

# Target table schemas, parents before children. The first column of each is its primary key.
TARGET_SCHEMAS = {
    "pessoa": build_schema(
        idpessoa=LONG,
        nomefantasia=TEXT,
        nomecompleto=TEXT,
        tipo=TEXT,
        flags=INT,
        **_AUDIT_COLUMNS,
    ),
    "pessoafisica": build_schema(idpessoa=LONG, sexo=TEXT),
    "cli": build_schema(idcli=LONG, sitppgcli=INT, flags=INT, bfree=INT, limdeb=DOUBLE),
    "login": build_schema(idlogin=LONG, login=TEXT, pw=TEXT, flags=INT),
    "vrfxtabhora": build_schema(id=LONG, valor=DOUBLE),
    "unidgeo": build_schema(idunidgeo=LONG, nome=TEXT, **_AUDIT_COLUMNS),
    "uf": build_schema(iduf=LONG, sigla=TEXT),
    "locd": build_schema(idlocd=LONG, iduf=LONG),
    "bairro": build_schema(idbairro=LONG, idlocd=LONG),
    "mov": build_schema(
        idmov=LONG,
        idcli=LONG,
        dhmov=TIME,
        valor=DOUBLE,
        sitpopmov=INT,
        idcon=LONG,
        dtvalidcred=TIME,
        idinc=INT,
        dhinc=TIME,
    ),
    "datapessoa": build_schema(
        iddtpessoa=LONG, idpessoa=LONG, sitpdata=INT, data=DATE, **_AUDIT_COLUMNS
    ),
    "identfpess": build_schema(
        ididentfpess=LONG,
        idpessoa=LONG,
        sitpidentf=INT,
        referencia=TEXT,
        **_AUDIT_COLUMNS,
    ),
    "pessxformacntt": build_schema(
        idpessxformacntt=LONG,
        idpessoa=LONG,
        idformacntt=INT,
        referencia=TEXT,
        idlocd=LONG,
        **_AUDIT_COLUMNS,
    ),
    "endereco": build_schema(idpessxformacntt=LONG, idbairro=LONG, cep=TEXT),
}
TARGET_TABLES = tuple(TARGET_SCHEMAS)
# Tables whose new rows get generated ids. The others share a parent table's primary key.
SEQUENCE_TABLES = (
    "pessoa",
    "unidgeo",
    "mov",
    "datapessoa",
    "identfpess",
    "pessxformacntt",
)

# Tables whose rows belong to a person, mapped to their person id column.
PERSON_ID_COLUMNS = {
    "pessoa": "idpessoa",
    "pessoafisica": "idpessoa",
    "cli": "idcli",
    "login": "idlogin",
    "mov": "idcli",
    "datapessoa": "idpessoa",
    "identfpess": "idpessoa",
    "pessxformacntt": "idpessoa",
}


def get_key_column(table: str) -> str:
    """Return the primary key column of a target table."""
    return TARGET_SCHEMAS[table].names[0]


class ForeignKey(NamedTuple):
    """A column that references the primary key of the `parent` table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("pessoafisica", "idpessoa", "pessoa"),
    ForeignKey("cli", "idcli", "pessoa"),
    ForeignKey("login", "idlogin", "pessoa"),
    ForeignKey("datapessoa", "idpessoa", "pessoa"),
    ForeignKey("identfpess", "idpessoa", "pessoa"),
    ForeignKey("pessxformacntt", "idpessoa", "pessoa"),
    ForeignKey("mov", "idcli", "cli"),
    ForeignKey("locd", "iduf", "uf"),
    ForeignKey("bairro", "idlocd", "locd"),
    ForeignKey("pessxformacntt", "idlocd", "locd"),
    ForeignKey("endereco", "idbairro", "bairro"),
)
# Four extension tables only add columns to the parent row with the same primary key.
CONTACT_DETAILS_FOREIGN_KEY = ForeignKey(
    "endereco", "idpessxformacntt", "pessxformacntt"
)
PLACE_SUBTYPE_FOREIGN_KEYS = tuple(
    ForeignKey(table, get_key_column(table), "unidgeo")
    for table in ("uf", "locd", "bairro")
)
