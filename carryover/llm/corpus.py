"""Shared Spark helpers for text columns, row keys and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
)

from carryover.runtime.scratch import (
    materialize_measuring,
    new_scratch_path,
    scratch_scope,
)
from carryover.runtime.session import session_settings

# The row key is a 128-bit digest of the id and the text, so different texts stay distinct even when
# their ids are null or reused. Rows with the same id and text are duplicates.
ROW_KEY = ["key_high", "key_low"]
ROW_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in ROW_KEY)

# A word is a sequence of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once a table is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def to_valid_utf8_bytes(text: Column | str = "text") -> Column:
    """Like `text_bytes`, but replace invalid UTF-8, which Spark strings can contain, with U+FFFD."""
    return text_bytes(make_valid_utf8(text))


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse ASCII whitespace to single spaces and trim the text."""
    return trim(
        regexp_replace(text_or_empty(text), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def row_key_columns() -> list[Column]:
    """Build the `ROW_KEY` columns from `doc_id` and `text`."""
    digest = sha2(
        concat(text_or_empty(col("doc_id").cast("string")), lit(":"), text_or_empty()),
        256,
    )
    key_parts = (conv(substring(digest, start, 16), 16, -10) for start in (1, 17))
    # Make the keys non-nullable, or Spark would hash every text again for the null check before a join.
    return [
        coalesce(part.cast("bigint"), lit(0)).alias(name)
        for part, name in zip(key_parts, ROW_KEY)
    ]


def wrap_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_columns`."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unwrap_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `wrap_row` and add `results`, replacing columns of the same name."""
    original_names = df.schema["row"].dataType.names
    columns = [
        results.pop(name.lower(), col("row")[name]).alias(name)
        for name in original_names
    ]
    return df.select(*columns, *(value.alias(name) for name, value in results.items()))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a compressed table on shared storage, and return that table."""
    return materialize_with_count(df)[0]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        materialized_df, metrics = materialize_measuring(df, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its much larger intermediate tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        result = compute()
        with session_settings(spark, _MATERIALIZE_CONF):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def filter_unique_keys(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the numeric `columns` of rows whose key occurs exactly once. Hot keys are reduced map-side."""
    key_counts = df.groupBy(key).agg(
        count("*").alias("n_seen"), *(F.min(name).alias(name) for name in columns)
    )
    return key_counts.filter("n_seen = 1").select(*columns)
