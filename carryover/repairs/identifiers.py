"""Normalize and validate phone numbers, email addresses and tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from carryover.functions.identifiers import (
    TAX_ID_LENGTH,
    is_valid_email,
    is_valid_phone,
    normalize_email,
    validate_tax_id,
)
from carryover.functions.text import extract_digits
from carryover.operators.filters import keep_present
from carryover.operators.joins import with_key_count
from carryover.operators.reshape import unpivot_typed


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return each normalized phone, mobile and email value with a validity flag and the number of rows sharing it."""
    normalized_exprs = {
        "phone": extract_digits("phone"),
        "mobile": extract_digits("mobile"),
        "email": normalize_email("email"),
    }
    contacts = unpivot_typed(
        customers.withColumns(normalized_exprs),
        ["src_row"],
        dict(zip(normalized_exprs, normalized_exprs)),
        "field",
        "normalized",
    )
    is_valid = when(col("field") == "email", is_valid_email("normalized")).otherwise(
        is_valid_phone("normalized")
    )
    return with_key_count(
        contacts.withColumn("usable", is_valid),
        ["field", "normalized"],
        ["src_row"],
        "n_sharing",
    )


def check_tax_ids(customers: DataFrame, length: int = TAX_ID_LENGTH) -> DataFrame:
    """Return each tax id's digits, its length and check-digit validation result, and the number of rows sharing it."""
    tax_ids = keep_present(customers, "cpf").select(
        "src_row", extract_digits("cpf").alias("digits")
    )
    validated = tax_ids.withColumn("verdict", validate_tax_id("digits", length))
    return with_key_count(validated, ["digits"], ["src_row"], "n_sharing")


def with_valid_tax_id(customers: DataFrame, length: int = TAX_ID_LENGTH) -> DataFrame:
    """Add `tax_id`: the digits of `cpf` if they are valid, otherwise null."""
    normalized = customers.withColumn("tax_id", extract_digits("cpf"))
    return normalized.withColumn(
        "tax_id", when(validate_tax_id("tax_id", length) == "valid", col("tax_id"))
    )
