"""Tests for validating export values against the delivered tables. All customer data is synthetic."""

from __future__ import annotations

from carryover.audits.acceptance import classify_value_outcomes
from carryover.plans.cleaning import clean_export
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize
from carryover.schema import CONTACT_TYPES, TARGET_SCHEMAS
from carryover.sources.target import Target
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_export_df, make_df
from tests.support.metrics import track_shuffle_read_rows


def get_phone_outcomes(spark, phones_per_person: list[list[str]]) -> list[str]:
    """Return the outcome of exported phone '5' for each person's stored phones, plus one unmatched customer."""
    export_rows = (
        {"name": "Ana Lima", "username": f"ana{n}", "phone": "5"}
        for n in range(len(phones_per_person) + 1)
    )
    person_ids = range(len(phones_per_person))
    phone_type = CONTACT_TYPES["phone"]
    target_rows = {
        "pessoa": [
            {"idpessoa": n, "nomefantasia": "Ana", "nomecompleto": "Lima"}
            for n in person_ids
        ],
        "login": [{"idlogin": n, "login": f"ana{n}"} for n in person_ids],
        "pessxformacntt": [
            {"idpessoa": n, "idformacntt": phone_type, "referencia": p}
            for n in person_ids
            for p in phones_per_person[n]
        ],
    }
    target = Target.of(
        spark,
        {
            name: make_df(spark, rows, TARGET_SCHEMAS[name])
            for name, rows in target_rows.items()
        },
    )
    customers_df = materialize(
        value_credits(clean_export(make_export_df(spark, *export_rows)), 2.5)
    )
    return [
        outcome
        for _, outcome in collect_sorted_tuples(
            classify_value_outcomes(customers_df, target, 0), "src_row", "outcome"
        )
    ]


def test_skewed_and_regular_keys_get_same_outcomes(cramped):
    phones = [["4", "5", "5", "6"], ["4", "6"], []] * 50 + [["5"] * 500, ["6"] * 500]
    assert get_phone_outcomes(cramped, phones) == [
        "arrived",
        "differs",
        "missing",
    ] * 50 + ["arrived", "differs", "no_person"]


def test_target_values_are_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with track_shuffle_read_rows(session) as rows_per_stage:
        assert get_phone_outcomes(session, [list(map(str, range(200)))] * 25) == [
            "arrived"
        ] * 25 + ["no_person"]
    assert sum(rows_per_stage) < 1.5 * 5_000
