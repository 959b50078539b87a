"""Detect accounts with an anomalous combination of credit, debt, time used and points.

Normal accounts are modelled by the mean and covariance of the log-scaled features. An account's
score is its squared Mahalanobis distance, which is high for a single extreme value and also for
an unlikely combination of ordinary values, such as points balances that don't reconcile.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from carryover.functions.durations import parse_hours, parse_unbounded_hours
from carryover.functions.money import parse_amount
from carryover.operators.ordering import assign_ids
from carryover.operators.reshape import alias_columns
from carryover.runtime.scratch import materialize

_AMOUNT_COLUMNS = (
    "money_credit",
    "debit",
    "points_available",
    "points_earned",
    "points_redeemed",
)
_DURATION_COLUMNS = ("time_credit", "promo_credit", "time_used")
FEATURE_COLUMNS = (*_AMOUNT_COLUMNS, *_DURATION_COLUMNS)

# Chi-squared critical value for eight degrees of freedom, exceeded by 1 in 1,000 normal accounts.
ANOMALY_THRESHOLD = 26.12
# Added to every variance so that a constant feature doesn't make the covariance matrix singular.
_VARIANCE_FLOOR = 0.01
_MAX_FEATURE_VALUE = 1e12


def flag_unusual_accounts(
    customers: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank the customers scoring above `min_score`, with the top contributing feature as `reason`.

    The model is refitted without the first fit's outliers, so that a few extreme values can't
    inflate the covariance estimate.
    """
    features = materialize(_extract_features(customers))
    inliers = _add_anomaly_score(features, *_fit_gaussian(features)).filter(
        col("score") <= ANOMALY_THRESHOLD
    )
    outliers = _add_anomaly_score(features, *_fit_gaussian(inliers)).filter(
        col("score") > min_score
    )
    output_columns = ("src_row", "username", "score", "reason", *FEATURE_COLUMNS)
    ranked = assign_ids(
        outliers.selectExpr(*output_columns, "-score AS place"),
        ["place", "src_row"],
        "rank",
    )
    return ranked.selectExpr("rank", *output_columns)


def _extract_features(customers: DataFrame) -> DataFrame:
    """Parse the features as numbers (0 if missing or invalid) and add a signed log transform, `log_<feature>`."""
    parsed_columns = {
        column: coalesce(parse_amount(column), lit(0.0)) for column in _AMOUNT_COLUMNS
    }
    parsed_columns |= {
        column: coalesce(parse_unbounded_hours(column), parse_hours(column))
        for column in _DURATION_COLUMNS
    }
    log_exprs = (
        f"sign({name}) * log1p(least(abs({name}), {_MAX_FEATURE_VALUE}D)) AS log_{name}"
        for name in FEATURE_COLUMNS
    )
    return customers.select(
        "src_row", "username", *alias_columns(parsed_columns)
    ).selectExpr("*", *log_exprs)


def _fit_gaussian(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and inverse covariance matrix in a single aggregation."""
    index_pairs = list(combinations_with_replacement(range(len(FEATURE_COLUMNS)), 2))
    moment_exprs = (
        f"avg(log_{FEATURE_COLUMNS[i]} * log_{FEATURE_COLUMNS[j]})"
        for i, j in index_pairs
    )
    averages = features.selectExpr(
        *(f"avg(log_{name})" for name in FEATURE_COLUMNS), *moment_exprs
    ).first()
    # Round off floating-point noise, which depends on summation order.
    mean, moments = np.split(
        np.array([value or 0.0 for value in averages]).round(7), [len(FEATURE_COLUMNS)]
    )
    covariance = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment - mean[i] * mean[j]
    return mean, np.linalg.inv(
        covariance + _VARIANCE_FLOOR * np.eye(len(FEATURE_COLUMNS))
    )


def _add_anomaly_score(
    features: DataFrame, mean: np.ndarray, precision: np.ndarray
) -> DataFrame:
    """Add `score` and `reason`, the name of the feature that contributes most to the score."""
    deviations = [
        f"(log_{name} - {feature_mean}D)"
        for name, feature_mean in zip(FEATURE_COLUMNS, mean)
    ]
    contribution_exprs = (
        f"{deviation} * ({' + '.join(f'{weight}D * {other}' for weight, other in zip(row, deviations))}) AS share_{name}"
        for name, deviation, row in zip(FEATURE_COLUMNS, deviations, precision)
    )
    contribution_structs = ", ".join(
        f"struct(share_{name} AS share, '{name}' AS name)" for name in FEATURE_COLUMNS
    )
    score_sql = " + ".join(f"share_{name}" for name in FEATURE_COLUMNS)
    contributions = features.selectExpr("*", *contribution_exprs)
    return contributions.selectExpr(
        *features.columns,
        f"{score_sql} AS score",
        f"greatest({contribution_structs}).name AS reason",
    )
