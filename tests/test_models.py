"""Tests of model quality on held-out data."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from pyspark.sql.functions import expr, lit

from carryover.dataset import Dataset
from carryover.models import namesakes, queries, state, unusual
from carryover.plans.cleaning import clean_export
from tests.support.compare import collect_dicts, run_named_sql, collect_sorted_tuples
from tests.support.folders import make_export_df


def test_states_are_inferred_for_held_out_customers(spark, medium_dir):
    customers = {row["src_row"]: row for row in run_named_sql(medium_dir, "customers")}
    predictions = queries.infer_missing_state(spark, medium_dir)
    rows = collect_dicts(predictions)
    inference_ids = {
        n
        for n, customer in customers.items()
        if customer["state"] == "UF" or n % 5 == 0
    }
    assert sorted(row["src_row"] for row in rows) == sorted(inference_ids)
    assert {row["predicted_state"] for row in rows} <= {
        customers[n]["state"] for n in customers.keys() - inference_ids
    }
    assert all(
        0 <= row["confidence"] <= 1
        and (row["split"] == "missing") == (row["known_state"] is None)
        for row in rows
    )

    correct_by_row = {
        row["src_row"]: row["predicted_state"] == row["known_state"]
        for row in rows
        if row["split"] == "held_out"
    }
    assert (
        mean(
            is_correct
            for n, is_correct in correct_by_row.items()
            if customers[n]["postcode"] is not None
        )
        >= 0.9
    )
    assert state.compute_holdout_accuracy(predictions) == pytest.approx(
        mean(correct_by_row.values())
    )


def test_held_out_states_and_row_order_do_not_affect_predictions(spark, small_dir):
    customers = Dataset(spark, small_dir).customers
    altered_df = customers.withColumn(
        "state", expr("if(src_row % 5 = 0, 'ZZ', state)")
    ).repartition(3)
    columns = ("src_row", "predicted_state", "confidence")
    expected, actual = (
        collect_sorted_tuples(state.infer_missing_state(df), *columns)
        for df in (customers, altered_df)
    )
    assert expected == actual


def test_no_state_is_predicted_without_training_rows(spark):
    predictions = state.infer_missing_state(
        clean_export(make_export_df(spark, {"username": "a", "postcode": "1"}))
    )
    assert collect_sorted_tuples(predictions) == [(1, "missing", None, None, None)]


def test_namesakes_are_paired_labelled_and_scored(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    valid_tax_ids = {
        row["src_row"]: row["digits"]
        for row in run_named_sql(data_dir, "check_tax_ids")
        if row["verdict"] == "valid"
    }
    last_row_by_name, expected = {}, []
    for row, *name in sorted(
        (row["src_row"], row["first_name"], row["last_name"])
        for row in run_named_sql(data_dir, "split_name")
    ):
        if (prev_row := last_row_by_name.get(tuple(name))) is not None:
            label = (
                int(valid_tax_ids[row] == valid_tax_ids[prev_row])
                if row in valid_tax_ids and prev_row in valid_tax_ids
                else None
            )
            expected.append(
                (
                    row,
                    prev_row,
                    label,
                    (
                        "unlabelled"
                        if label is None
                        else "train" if row % 5 else "held_out"
                    ),
                )
            )
        last_row_by_name[tuple(name)] = row

    scored_df = queries.score_namesake_pairs(spark, data_dir)
    pairs = collect_sorted_tuples(scored_df)
    assert [pair[:4] for pair in pairs] == expected
    assert all(0 <= pair[4] <= 1 for pair in pairs)
    negative_scores, positive_scores = (
        [pair[4] for pair in pairs if pair[2:4] == (label, "held_out")]
        for label in (0, 1)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.8
    assert namesakes.compute_holdout_auc(scored_df) == pytest.approx(auc, abs=0.01)


def test_account_codes_and_hot_key_splitting_do_not_affect_scores(
    spark, cramped, tangled_dir
):
    masked_df = Dataset(cramped, tangled_dir).customers.withColumn("code", lit("x"))
    assert collect_sorted_tuples(
        namesakes.score_namesake_pairs(masked_df)
    ) == collect_sorted_tuples(queries.score_namesake_pairs(spark, tangled_dir))


def test_scores_are_neutral_without_training_pairs(spark):
    customers = clean_export(
        make_export_df(spark, {"username": "a"}, {"username": "b"})
    )
    assert collect_sorted_tuples(namesakes.score_namesake_pairs(customers)) == [
        (2, 1, None, "unlabelled", 0.5)
    ]


def test_injected_outliers_rank_first(spark):
    """The accounts are synthetic: normal ones earn ten points per hour and have a small credit balance."""
    rng = random.Random(7)

    def make_account(hours_used: int, points: int, credit: int) -> dict:
        return dict(
            username="u",
            time_used=f"{hours_used}h",
            points_earned=str(points),
            money_credit=str(credit),
        )

    normal = [
        make_account(hours := rng.randint(5, 400), 10 * hours, rng.randint(10, 40))
        for _ in range(1500)
    ]
    outliers = [
        make_account(100, 1000, 900_000),
        make_account(6, 3900, 20),
        make_account(100, 1000, 20) | {"debit": "5000"},
    ]
    customers = clean_export(make_export_df(spark, *outliers, *normal))
    ranked = collect_sorted_tuples(
        unusual.flag_unusual_accounts(customers), "rank", "src_row", "reason", "score"
    )
    assert {row[1:3] for row in ranked} == {
        (1, "money_credit"),
        (2, "time_used"),
        (3, "debit"),
    }
    assert [row[0] for row in ranked] == [1, 2, 3] and ranked[0][3] >= ranked[1][
        3
    ] >= ranked[2][3]
    assert ranked == collect_sorted_tuples(
        unusual.flag_unusual_accounts(customers.repartition(4)),
        "rank",
        "src_row",
        "reason",
        "score",
    )


def test_few_real_accounts_are_flagged_as_outliers(spark, medium_dir):
    assert (
        0
        < queries.flag_unusual_accounts(spark, medium_dir).count()
        < 0.03 * len(run_named_sql(medium_dir, "assign_ids"))
    )
