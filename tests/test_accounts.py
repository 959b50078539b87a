from __future__ import annotations

from carryover.accounts.history import account_history
from carryover.accounts.staging import merge_follow_ups, stage_accounts
from carryover.dataset import Dataset
from tests.support.compare import assert_same_rows, run_named_sql, collect_sorted_tuples


def test_merge_follow_ups_is_idempotent_and_handles_out_of_order_batches(
    spark, tangled_dir, tmp_path
):
    data = Dataset(spark, tangled_dir)
    staging_dir = str(tmp_path)
    stage_accounts(data.export, staging_dir, 2.5)
    for batch_filter in ("line_id > 300", "line_id <= 300", "true"):
        merged = merge_follow_ups(data.lines.filter(batch_filter), staging_dir, 2.5)
    assert_same_rows(merged["accounts"], run_named_sql(tangled_dir, "upsert_accounts"))
    assert spark.read.parquet(
        f"{staging_dir}/{merged.stored['accounts'].parts[-1]}"
    ).isEmpty()

    missing_code_rows = [
        (row["source"], row["src_row"])
        for row in run_named_sql(tangled_dir, "cleaned_rows")
        if row["code"] is None
    ]
    malformed_lines = [
        ("follow_up", row["line_id"])
        for row in run_named_sql(tangled_dir, "split_lines")
        if len(row["fields"] or []) != 36
    ]
    assert collect_sorted_tuples(merged["quarantine"], "source", "position") == sorted(
        missing_code_rows + malformed_lines
    )


def test_account_history_is_unchanged_when_hot_key_is_split(cramped, tangled_dir):
    data = Dataset(cramped, tangled_dir)
    assert_same_rows(
        account_history(data.export, data.lines),
        run_named_sql(tangled_dir, "account_history"),
    )
