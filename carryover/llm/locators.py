"""Fetch rows of a Parquet table by file and row index, without shuffling the rest of the table.

The requested positions are encoded as a bitmap of 64-bit words and broadcast to the tasks that scan the files.
To cap the broadcast size however many rows are requested, the files are read in batches (*waves*), each with
its own slice of the bitmap. Files with no requested rows belong to no wave and are never opened.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, replace

from carryover.llm.corpus import materialize, materialize_with_count
from carryover.operators.reshape import aggregate
from carryover.runtime.scratch import new_scratch_path

LOCATOR_COLUMNS = ["file", "file_row"]

_BITMAP_WORD_INDEX = "shiftright(file_row, 6)"
_BITMAP_BIT_MASK = "shiftleft(1L, int(file_row & 63))"

# (file, row range index). A file has multiple ranges only if its bitmap could exceed the size of a wave.
_RowRange = tuple[str, int]


def get_locator_columns(table: DataFrame) -> list[Column]:
    """Return the `LOCATOR_COLUMNS` for a table or stream read directly from Parquet files."""
    # Spark prefixes its metadata column with underscores until it no longer collides with a table column.
    metadata_col = "_metadata"
    existing_cols = {column.lower() for column in table.columns}
    while metadata_col in existing_cols:
        metadata_col = f"_{metadata_col}"
    # Normalize the path: streaming and batch reads format an empty URI authority differently.
    file = replace(col(metadata_col)["file_path"], lit(":///"), lit(":/"))
    return [file.alias("file"), col(metadata_col)["row_index"].alias("file_row")]


def fetch_by_locator(
    locators: DataFrame,
    table: DataFrame,
    *value_cols: Column,
    wave_words: int = 1 << 19,
) -> DataFrame:
    """Join `locators` to the table's `value_cols` on `LOCATOR_COLUMNS`, and return the materialized result.

    `locators` is read several times and may contain duplicates. Raises LookupError if a locator is not found
    in the table. `wave_words`, the maximum number of bitmap words per broadcast, affects only performance.
    """
    spark = table.sparkSession
    source = table.select(*get_locator_columns(table), *value_cols)
    words = aggregate(
        locators.withColumn("word", expr(_BITMAP_WORD_INDEX)),
        ["file", "word"],
        bits=f"bit_or({_BITMAP_BIT_MASK})",
        n="count(*)",
    )
    # Sort so that each wave can use file statistics to skip the words of other waves.
    bitmap = materialize(
        words.selectExpr("*", f"word div {wave_words} AS stretch").orderBy(
            "file", "word"
        )
    )
    # Safe to collect: this is no larger than the list of splits the driver holds for any scan of the table.
    row_ranges = aggregate(
        bitmap, ["file", "stretch"], n_words="count(*)", n_rows="sum(n)"
    ).collect()

    paths = []
    for wave in _batch_row_ranges(sorted(row[:3] for row in row_ranges), wave_words):
        paths.append(new_scratch_path(spark, "wave"))
        _filter_by_bitmap(wave, source, bitmap).write.parquet(
            paths[-1], compression="zstd"
        )
    matched = spark.read.schema(source.schema).parquet(*paths)
    fetched, n_fetched = materialize_with_count(locators.join(matched, LOCATOR_COLUMNS))
    if n_missing := sum(row.n_rows for row in row_ranges) - n_fetched:
        raise LookupError(
            f"{n_missing} rows aren't where they were seen; files must not change or go"
        )
    return fetched


def get_parquet_source_path(df: DataFrame) -> str | None:
    """Return the path if `df` is a full, untransformed read of a Parquet file or directory, otherwise None."""
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or df.isStreaming
        or plan.relation().toString() != "parquet"
    ):
        return None
    path = plan.relation().options().get("path")
    if path.isEmpty() or not df.inputFiles():
        return None
    reloaded = df.sparkSession.read.parquet(path.get())
    # A custom schema or reader option could change the rows, and files may have been added since `df` was created.
    is_default_read = (
        plan.relation().options().size() == 1 and reloaded.dtypes == df.dtypes
    )
    return (
        path.get()
        if is_default_read and sorted(reloaded.inputFiles()) == sorted(df.inputFiles())
        else None
    )


def _batch_row_ranges(
    row_ranges: Iterable[tuple[str, int, int]], wave_words: int
) -> Iterator[list[_RowRange]]:
    """Batch sorted (file, range_index, n_words) tuples into waves of at most `wave_words` words."""
    wave, total_words = [], 0
    for file, range_index, n_words in row_ranges:
        if total_words + n_words > wave_words:
            yield wave
            wave, total_words = [], 0
        wave.append((file, range_index))
        total_words += n_words
    if wave:
        yield wave


def _filter_by_bitmap(
    wave: list[_RowRange], source: DataFrame, bitmap: DataFrame
) -> DataFrame:
    """Return the rows in a wave's files whose bit is set in the bitmap."""
    (first_file, first_range), (last_file, last_range), file, range_index = (
        wave[0],
        wave[-1],
        col("file"),
        col("stretch"),
    )
    is_outside_wave = (file == first_file) & (range_index < first_range) | (
        file == last_file
    ) & (range_index > last_range)
    words = bitmap.filter(file.between(first_file, last_file) & ~is_outside_wave)
    words = broadcast(
        words.selectExpr("xxhash64(file) ^ word AS _word", "bits AS _bits")
    )
    is_bit_set = expr(
        f"(xxhash64(file) ^ {_BITMAP_WORD_INDEX}) = _word AND (_bits & {_BITMAP_BIT_MASK}) <> 0"
    )
    return source.filter(file.isin(sorted({name for name, _ in wave}))).join(
        words, is_bit_set, "left_semi"
    )
