"""Impute a missing state from the postcode, phone numbers and place names.

Each feature value, such as the first three digits of a postcode, is hashed into the `clue` column.
Training counts the states seen with each value. At prediction time, each value votes for its most
frequent state, with a weight that grows with its precision. The model is a DataFrame, applied by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carryover.functions.text import extract_digits, empty_to_null
from carryover.operators.joins import lookup
from carryover.operators.reshape import aggregate
from carryover.plans.cleaning import PLACE_DEFAULTS
from carryover.runtime.scratch import materialize

# Hold out every fifth row with a known state for evaluation.
HOLDOUT_MODULUS = 5

_FEATURE_EXPRS = (
    # Constant feature that acts as the prior: it predicts the most frequent state when no other feature matches.
    "''",
    *(f"left(postcode, {prefix_length})" for prefix_length in (1, 2, 3, 5)),
    # A phone number's length indicates whether its prefix is an area code.
    *(
        f"length({column}) || ':' || left({column}, {prefix_length})"
        for column in ("phone", "mobile")
        for prefix_length in (3, 5)
    ),
    "lower(trim(city))",
    "lower(trim(city) || '/' || trim(neighbourhood))",
)
_PRIOR_FEATURE = "xxhash64(0, '')"


def infer_missing_state(customers: DataFrame) -> DataFrame:
    """Predict the state for customers without one (`split` 'missing') and for the 'held_out' split."""
    split_df = customers.withColumn(
        "split",
        expr(
            f"""CASE WHEN state = '{PLACE_DEFAULTS["state"]}' THEN 'missing'
                     WHEN src_row % {HOLDOUT_MODULUS} = 0 THEN 'held_out' ELSE 'train' END"""
        ),
    )
    inference_df = split_df.filter("split <> 'train'").withColumn(
        "known_state", expr("if(split = 'held_out', state, NULL)")
    )
    return predict_state(
        inference_df,
        train_state_model(split_df.filter("split = 'train'")),
        ["src_row", "split", "known_state"],
    )


def train_state_model(customers: DataFrame) -> DataFrame:
    """Return each feature value's most frequent state and the smoothed precision of that prediction."""
    counts = aggregate(
        _extract_features(customers, ["state"]), ["clue", "state"], n="count(*)"
    )
    mode_sql = "min(struct(-n, state)).state"
    return aggregate(
        counts, ["clue"], predicted_state=mode_sql, precision="max(n) / (sum(n) + 2)"
    )


def predict_state(customers: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key with `predicted_state` and `confidence`; both are null if the model is empty.

    Confidence is the predicted state's share of the vote, times the precision of its best feature.
    """
    # Integer weights make the sum independent of summation order.
    weight = expr("ceil(1e6 * pow(ln(1 - precision), 2))")
    model = materialize(model)
    # The constant feature would be a hot join key, so its single model row is applied as a literal.
    _, prior_state, prior_precision = model.filter(
        f"clue = {_PRIOR_FEATURE}"
    ).first() or (None, None, None)
    prior_votes = customers.select(
        *keys,
        lit(prior_state).alias("predicted_state"),
        lit(prior_precision).alias("precision"),
    )
    feature_votes = lookup(
        _extract_features(customers, keys).filter(f"clue <> {_PRIOR_FEATURE}"),
        model,
        ["clue"],
        "inner",
    ).drop("clue")
    votes = feature_votes.unionByName(prior_votes).withColumn("weight", weight)
    vote_totals = aggregate(
        votes,
        [*keys, "predicted_state"],
        weight="sum(weight)",
        precision="max(precision)",
    )
    predictions = aggregate(
        vote_totals,
        keys,
        winner="max(struct(weight, precision, predicted_state))",
        share="max(weight) / sum(weight)",
    )
    return predictions.selectExpr(
        *keys, "winner.predicted_state", "winner.precision * share AS confidence"
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of held-out customers whose state was predicted correctly."""
    return (
        predictions.filter("split = 'held_out'")
        .selectExpr("avg(int(predicted_state <=> known_state))")
        .first()[0]
    )


def _extract_features(
    customers: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    normalized = customers.withColumns(
        {
            column: empty_to_null(extract_digits(column))
            for column in ("postcode", "phone", "mobile")
        }
    )
    features = normalized.selectExpr(
        *passthrough_columns,
        f"posexplode(array({', '.join(_FEATURE_EXPRS)})) AS (kind, value)",
    )
    return features.filter("value IS NOT NULL").selectExpr(
        *passthrough_columns, "xxhash64(kind, value) AS clue"
    )
