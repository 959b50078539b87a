"""Entry points that run the models on a data directory's export. Holdout metrics are logged and stored with the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carryover.dataset import Dataset
from carryover.models import namesakes, state, unusual
from carryover.runtime.scratch import new_scratch_path
from carryover.sources.snapshot import SnapshotDraft

log = logging.getLogger(__name__)


def infer_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state for customers without one, and for held-out customers whose state is known."""
    draft = SnapshotDraft(spark, new_scratch_path(spark, "inferred-states"))
    draft.replace(
        "predictions", state.infer_missing_state(Dataset(spark, data_dir).customers)
    )
    accuracy = state.compute_holdout_accuracy(draft.read("predictions"))
    log.info("Held-out accuracy of the inferred states: %s", accuracy)
    return draft.commit(held_out_accuracy=accuracy)["predictions"]


def score_namesake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each customer is to be the same person as the previous customer with that name."""
    draft = SnapshotDraft(spark, new_scratch_path(spark, "namesake-scores"))
    draft.replace(
        "pairs", namesakes.score_namesake_pairs(Dataset(spark, data_dir).customers)
    )
    auc = namesakes.compute_holdout_auc(draft.read("pairs"))
    log.info("Held-out area under the ROC curve of the namesake scores: %s", auc)
    return draft.commit(held_out_auc=auc)["pairs"]


def flag_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with an anomalous combination of credit, debt, time used and points, ranked for review."""
    return unusual.flag_unusual_accounts(Dataset(spark, data_dir).customers)
