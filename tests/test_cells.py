"""Example-based tests for field-level parsing and cleaning rules. All names and values are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carryover.errors import RejectedInputError
from carryover.functions import dates, durations, identifiers, money, text
from carryover.plans.cleaning import clean_export
from carryover.plans.valuation import value_credits
from carryover.settings import parse_rate
from carryover.sources.export import nullify_missing_values
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_export_df, make_df
from tests.support.tangle import make_valid_tax_id


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    return dict(
        make_df(spark, [(value,) for value in values], f"cell {data_type}")
        .select("cell", expression)
        .collect()
    )


def clean_export_rows(spark, rows: list[dict], *columns: str) -> list[tuple]:
    customers_df = clean_export(
        nullify_missing_values(
            make_export_df(spark, *({"username": "u", **row} for row in rows))
        )
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            value_credits(customers_df, 2.5), "src_row", *columns
        )
    ]


def test_parse_hours_accepts_minutes_and_hms_formats(spark):
    expected = {
        "90": 1.5,
        "1h30m": 1.5,
        "-30": -0.5,
        "2h": 2.0,
        "45m": 0.75,
        "30s": 0.008333333333333333,
    }
    expected |= {
        "1h15s": 1.0041666666666667,
        "01h05m09s": 1.0858333333333332,
        "23h59m61s": 24.00027777777778,
    }
    assert (
        evaluate_expression(spark, durations.parse_hours("cell"), expected) == expected
    )


def test_malformed_durations_parse_to_zero(spark):
    values = [
        "24h",
        "90m",
        "62s",
        "1h 30m",
        "1h30",
        "30min",
        "30m1h",
        "1H",
        "-1h",
        "1.5h",
        "90.5",
        "01:30:00",
    ]
    values += ["001h", "h", "2h\n", "٩٠", "", None]
    assert set(
        evaluate_expression(spark, durations.parse_hours("cell"), values).values()
    ) == {0.0}
    assert set(
        evaluate_expression(
            spark, durations.classify_duration_format("cell"), values
        ).values()
    ) == {"other"}


def test_normalized_durations_may_exceed_time_of_day_ranges(spark):
    expected = {
        "30h": 30.0,
        "1H 30min": 1.5,
        "01:30:00": 1.5,
        "90 M I N": 1.5,
        "1.5h": None,
        " ": None,
        "1:30": None,
    }
    df = make_df(spark, [(value,) for value in expected], "cell string")
    normalized_df = df.withColumn("tidy", durations.normalize_duration("cell"))
    assert (
        dict(
            normalized_df.select(
                "cell", durations.parse_unbounded_hours("tidy")
            ).collect()
        )
        == expected
    )


def test_money_rounds_half_to_even_on_the_binary_value(spark):
    expected = {
        0.125: 0.12,
        0.625: 0.62,
        2.675: 2.68,
        1.015: 1.01,
        0.545: 0.55,
        0.575: 0.57,
        0.005: 0.0,
        -0.004: 0.0,
    }
    rounded = evaluate_expression(
        spark, money.round_money(col("cell")), expected, "double"
    )
    assert rounded == expected
    assert math.copysign(1, rounded[-0.004]) == 1


def test_unparseable_amount_nullifies_balance_or_raises_in_strict_mode(spark):
    rows = [
        {"money_credit": amount}
        for amount in ("12.50", "12,50", " 1", "1e3", "1" * 13, "'", None)
    ]
    assert clean_export_rows(spark, rows, "balance") == [
        (12.5,),
        *[(None,)] * 5,
        (0.0,),
    ]
    with pytest.raises(RejectedInputError, match="debit 'R\\$ 5'"):
        value_credits(make_export_df(spark, {"debit": "R$ 5"}), 2.5, strict=True)
    assert (
        value_credits(
            make_export_df(spark, {"debit": "5", "time_credit": "90"}), 4, strict=True
        )
        .first()
        .balance
        == 1.0
    )


def test_names_are_split_at_first_space_and_truncated(spark):
    expected = {
        "Ana Maria Souza": ("Ana", "Maria Souza"),
        "Caio": ("Caio", ""),
        "Bruno D'Avila": ("Bruno", "DAvila"),
        " Ana": ("", "Ana"),
        "Ana  Lima": ("Ana", " Lima"),
        "🙂" * 25 + " " + "é" * 60: ("🙂" * 20, "é" * 50),
        None: ("", ""),
    }
    assert clean_export_rows(
        spark, [{"name": name} for name in expected], "first_name", "last_name"
    ) == list(expected.values())


def test_guardian_is_mother_only_if_father_is_populated(spark):
    parents = [
        ("Paulo", "Clara"),
        ("Paulo", None),
        (None, "Clara"),
        ("'", "Clara"),
        (None, None),
    ]
    rows = [{"father": father, "mother": mother} for father, mother in parents]
    assert clean_export_rows(spark, rows, "guardian") == [("Clara",), *[("",)] * 4]


def test_header_rows_are_dropped_before_cleaning(spark):
    usernames = [
        "Username",
        "Username2",
        "NA",
        "",
        None,
        "username",
        " Username",
        "'Username",
        "N'A",
        " ",
    ]
    cleaned_rows = clean_export_rows(
        spark, [{"username": username} for username in usernames], "username"
    )
    assert cleaned_rows == [("username",), ("Username",), ("Username",), ("NA",), ("",)]


def test_birth_dates_are_parsed_from_first_ten_characters(spark):
    valid = ["1990-03-07", "1990-03-07 10:00:00", "1990-03-07x"]
    invalid = [
        None,
        "0",
        "1990-02-30",
        "1990-3-7",
        "07/03/1990",
        "0000-01-01",
        " 1990-03-07",
    ]
    parsed = clean_export_rows(
        spark,
        [{"birth_raw": value} for value in valid + invalid],
        "birth_date",
        "birth_text",
    )
    assert parsed == [(date(1990, 3, 7), "1990.03.07")] * len(valid) + [
        (None, None)
    ] * len(invalid)


def test_timestamps_require_exact_format_and_ignore_session_time_zone(spark):
    # The first timestamp falls in a daylight saving gap, so it doesn't exist in the session time zone.
    expected = {"2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30)}
    expected |= dict.fromkeys(
        [
            "2020-01-01",
            "2020-01-01 24:00:00",
            "2020-02-30 00:00:00",
            "2020-01-01 00:00:00Z",
        ]
    )
    assert (
        evaluate_expression(spark, dates.parse_strict_timestamp("cell"), expected)
        == expected
    )


_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.sets(
        st.text(
            _WHITESPACE_CHARS + "aé🙂\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}\0",
            max_size=6,
        ),
        min_size=60,
    )
)
def test_strip_whitespace_matches_python_strip(spark, values):
    assert evaluate_expression(spark, text.strip_whitespace("cell"), values) == {
        value: value.strip() for value in values
    }


def test_tax_id_validation_statuses(spark):
    valid = make_valid_tax_id(4321)
    bad_check_digit = valid[:-1] + str((int(valid[-1]) + 1) % 10)
    expected = {
        valid: "valid",
        bad_check_digit: "bad_check",
        "7" * 12: "placeholder",
        valid[1:]: "bad_length",
        "": "bad_length",
    }
    assert (
        evaluate_expression(spark, identifiers.validate_tax_id("cell"), expected)
        == expected
    )
    assert evaluate_expression(
        spark, identifiers.validate_tax_id("cell", 11), [valid[1:]]
    ) == {valid[1:]: "valid"}


def test_very_long_values_do_not_cause_regex_stack_overflow(spark):
    email = "a@b" + ".c" * 50_000
    assert evaluate_expression(spark, identifiers.is_valid_email("cell"), [email]) == {
        email: True
    }
    padded = "é" + " " * 200_000 + "é"
    assert evaluate_expression(spark, text.strip_whitespace("cell"), [padded]) == {
        padded: padded
    }


@pytest.mark.parametrize("rate", ["2,5", "2.5", " 2,50 ", 2.5])
def test_parse_rate_accepts_decimal_comma(rate):
    assert parse_rate(rate) == 2.5


@pytest.mark.parametrize(
    "rate", ["", "dois", "2,5,0", "1.000,50", "nan", "inf", "1_0", math.nan]
)
def test_parse_rate_rejects_non_numeric_input(rate):
    with pytest.raises(ValueError, match="must be a number"):
        parse_rate(rate)
