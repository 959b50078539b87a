"""Tests of the query plan and scratch storage properties that matter on a cluster."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from carryover import Dataset, migrate_export
from carryover.audits.matching import match_name_patterns
from carryover.audits.sign_off import top_balances_per_sheet
from carryover.operators.joins import lookup, with_key_count
from carryover.plans.queries import value_credits
from carryover.runtime.scratch import materialize, get_shared_storage_root


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_migration_limits_export_scans_and_avoids_nested_loops_row_udfs_and_single_partitions(
    spark, small_dir, tmp_path, monkeypatch
):
    plans = []
    input_files = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **options):
        plans.append(get_executed_plan(writer._df))
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    dataset = Dataset(spark, small_dir)
    migrate_export(
        spark,
        dataset.export_path,
        small_dir,
        str(tmp_path),
        dataset.load.rate,
        dataset.load.run_time,
    )
    assert sum(file.endswith("customer_export.parquet") for file in input_files) <= 3
    materialize(match_name_patterns(dataset.migration))
    assert len(plans) > 25
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
        )


def test_valuation_prunes_columns_and_does_not_shuffle(spark, small_dir):
    with redirect_stdout(io.StringIO()) as explain_output:
        value_credits(spark, small_dir).explain("formatted")
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", explain_output.getvalue())[1]
    )
    assert scanned_columns == [
        "src_row",
        "name",
        "username",
        "debit",
        "time_credit",
        "money_credit",
        "promo_credit",
    ]
    assert "Exchange" not in explain_output.getvalue()


def test_top_balances_are_limited_before_the_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(top_balances_per_sheet(Dataset(spark, small_dir).valued)),
    )


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame where a third of the rows share one key, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_salting_spreads_hot_key_across_partitions_without_aqe(hot_rows):
    hot_rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    rows = (
        with_key_count(hot_rows, ["key"], ["id"], "n")
        .selectExpr("n", "spark_partition_id()")
        .collect()
    )
    assert Counter(n for n, _ in rows) == {1: 40_000, 20_000: 20_000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4_000


def test_aqe_skew_join_applies_to_lookup_of_aggregate(hot_rows):
    conf = hot_rows.sparkSession.conf
    conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    totals_df = lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"]).selectExpr(
        "max(count)", "sum(id)"
    )
    assert totals_df.collect()[0][0] == 20_000
    assert "skew=true" in get_executed_plan(totals_df)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_storage_is_rejected():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_storage_root(SimpleNamespace(conf={}, sparkContext=sc))
