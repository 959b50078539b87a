"""Record linkage: estimate whether two customers with the same name are the same person.

Pairs in which both customers have a valid tax ID provide the training labels. The model follows
Fellegi and Sunter ("A theory for record linkage", 1969): each field's agreement or disagreement
contributes its log-likelihood ratio of match to non-match.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, floor, lit, struct

from carryover.operators.ordering import with_running_aggregates
from carryover.operators.reshape import aggregate
from carryover.repairs.identifiers import with_valid_tax_id
from carryover.runtime.scratch import materialize
from carryover.schema import NAME_COLUMNS

# Hold out every fifth labelled pair for evaluation.
HOLDOUT_MODULUS = 5

# The tax ID and account code are excluded because they would leak the label.
COMPARISON_COLUMNS = tuple(
    "username birth_text rg address email phone mobile city neighbourhood postcode father mother sex created_at".split()
)

# A field is missing on either side (0), differs (1) or agrees (2). An extra feature buckets the
# name's frequency in earlier rows into three levels as well.
_N_AGREEMENT_LEVELS = 3
_NAME_FREQUENCY_LEVEL = (
    "CASE WHEN n_earlier = 1 THEN 0 WHEN n_earlier < 10 THEN 1 ELSE 2 END"
)
_SCORE_BINS = 10_000


def build_namesake_pairs(customers: DataFrame) -> DataFrame:
    """Pair each customer with the previous one of the same name, adding `label`, `split` and agreement `levels`."""
    hashes_sql = ", ".join(
        f"if({column} <> '', hash({column}), NULL)" for column in COMPARISON_COLUMNS
    )
    hashed = with_valid_tax_id(customers).selectExpr(
        "src_row", *NAME_COLUMNS, "tax_id", f"array({hashes_sql}) AS cells"
    )
    record = struct("src_row", "tax_id", "cells")
    paired = with_running_aggregates(
        hashed,
        NAME_COLUMNS,
        ["src_row"],
        sums={"n_earlier": lit(1)},
        maxima={"earlier": record},
    )
    level_exprs = [
        f"coalesce(1 + int(cells[{i}] = earlier.cells[{i}]), 0)"
        for i in range(len(COMPARISON_COLUMNS))
    ]
    return paired.filter("n_earlier > 0").selectExpr(
        "src_row",
        "earlier.src_row AS earlier_row",
        "int(tax_id = earlier.tax_id) AS label",
        f"""CASE WHEN label IS NULL THEN 'unlabelled'
                 WHEN src_row % {HOLDOUT_MODULUS} = 0 THEN 'held_out' ELSE 'train' END AS split""",
        f"array({', '.join([*level_exprs, _NAME_FREQUENCY_LEVEL])}) AS levels",
    )


def train_pair_weights(pairs: DataFrame) -> tuple[float, list[list[float]]]:
    """Return the prior log odds of a match and the weight of each level of each feature, from labelled pairs."""
    feature_levels = pairs.selectExpr("posexplode(levels) AS (feature, level)", "label")
    count_rows = feature_levels.groupBy("feature", "level", "label").count().collect()
    counts = Counter(
        {(feature, level, label): n for feature, level, label, n in count_rows}
    )
    n_non_matches, n_matches = (
        sum(counts[0, level, label] for level in range(_N_AGREEMENT_LEVELS))
        + _N_AGREEMENT_LEVELS
        for label in (0, 1)
    )

    def compute_weight(feature: int, level: int) -> float:
        return math.log((counts[feature, level, 1] + 1) / n_matches) - math.log(
            (counts[feature, level, 0] + 1) / n_non_matches
        )

    features = range(len(COMPARISON_COLUMNS) + 1)
    return math.log(n_matches / n_non_matches), [
        [compute_weight(feature, level) for level in range(_N_AGREEMENT_LEVELS)]
        for feature in features
    ]


def score_namesake_pairs(customers: DataFrame) -> DataFrame:
    """Train on the 'train' split and give every pair a match `score` between 0 and 1."""
    pairs = materialize(build_namesake_pairs(customers))
    prior, weights = train_pair_weights(pairs.filter("split = 'train'"))
    terms = (
        f"array({', '.join(f'{w}D' for w in level_weights)})[levels[{i}]]"
        for i, level_weights in enumerate(weights)
    )
    total_weight = expr(" + ".join(terms))
    # The fields are strongly correlated, so the summed weights overstate the evidence and are scaled down.
    log_odds = prior + total_weight / math.sqrt(len(weights))
    return pairs.withColumn("score", 1 / (1 + exp(-log_odds))).drop("levels")


def compute_holdout_auc(scored_pairs: DataFrame) -> float | None:
    """Compute the ROC AUC of the held-out pairs from a histogram of their scores."""
    binned = scored_pairs.filter("split = 'held_out'").withColumn(
        "step", floor(col("score") * _SCORE_BINS)
    )
    area = n_positives = n_negatives = 0
    for _, positives, negatives in sorted(
        aggregate(binned, ["step"], one="sum(label)", two="sum(1 - label)").collect()
    ):
        area += positives * (n_negatives + negatives / 2)
        n_positives = n_positives + positives
        n_negatives = n_negatives + negatives
    return area / (n_positives * n_negatives) if n_positives and n_negatives else None
