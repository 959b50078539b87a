from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from carryover.llm.corpus import materialize
from carryover.llm.locators import (
    fetch_by_locator,
    get_locator_columns,
    get_parquet_source_path,
)
from tests.llm.support import assert_same_multiset
from tests.support.metrics import stage_figures

FILE_ROWS = 5_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('locators')}/four 100% é files"
    spark.range(4 * FILE_ROWS, numPartitions=4).selectExpr(
        "id", "'text ' || id AS text"
    ).write.parquet(path)
    return path


def places(table, ids):
    return materialize(
        table.filter(col("id").isin(ids)).select("id", *get_locator_columns(table))
    )


@pytest.mark.parametrize("wave_words", [2, 1 << 19])
def test_fetches_one_row_per_locator_regardless_of_batch_size(
    either_session, folder, wave_words
):
    table = either_session.read.parquet(folder)
    ids = [0, 63, 64, 130, 4_999, 5_000, 19_999]
    fetched = fetch_by_locator(
        places(table, ids).union(places(table, [63])),
        table,
        col("text"),
        wave_words=wave_words,
    )
    assert_same_multiset(
        fetched.select("id", "text").collect(), ((n, f"text {n}") for n in [*ids, 63])
    )


def test_prunes_files_and_shuffles_only_requested_rows(cramped, folder):
    table = cramped.read.parquet(folder)
    locators = places(table, [7, 4_000])
    with stage_figures(
        cramped, lambda stage: (stage.inputRecords(), stage.shuffleWriteRecords())
    ) as metrics:
        fetch_by_locator(locators, table, col("text"))
    n_read, n_shuffled = map(sum, zip(*metrics))
    assert FILE_ROWS <= n_read < FILE_ROWS + 50 and n_shuffled < 50


def test_handles_empty_locators_and_raises_on_missing_row(spark, folder):
    table = spark.read.parquet(folder)
    assert fetch_by_locator(places(table, [-1]), table, col("text")).collect() == []
    with pytest.raises(LookupError, match="1 rows"):
        fetch_by_locator(
            places(table, [0, 1]).withColumn("file_row", col("file_row") * FILE_ROWS),
            table,
            col("text"),
        )


def test_source_path_is_returned_only_for_unmodified_parquet_scan(
    spark, folder, tmp_path
):
    table = spark.read.parquet(folder)
    assert (
        get_parquet_source_path(table)
        == get_parquet_source_path(spark.read.schema(table.schema).parquet(folder))
        == folder
    )

    spark.range(1).write.parquet(appended_path := f"{tmp_path}/growing")
    stale_df = spark.read.parquet(appended_path)
    spark.newSession().range(1).write.mode("append").parquet(appended_path)
    projected_df = spark.read.schema("id long").parquet(folder)
    file_subset_df = spark.read.parquet(folder, pathGlobFilter="*00001*")
    for df in (
        table.filter("id > 0"),
        table.select("id"),
        table.limit(5),
        spark.range(1),
        projected_df,
        file_subset_df,
        stale_df,
    ):
        assert get_parquet_source_path(df) is None
