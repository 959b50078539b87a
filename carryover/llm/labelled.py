"""Shared text classifier utilities: bounded training samples, calibration and distributed scoring."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from carryover.llm.arrays import iter_text_slices
from carryover.llm.corpus import materialize, text_bytes
from carryover.runtime.shipping import ship_package

_N_FOLDS = 4


class MarginModel(Protocol):
    """A trained model that returns one row per UTF-8 text: its margin and any extra calibration features."""

    def margins(self, texts: Sequence[bytes]) -> np.ndarray: ...

    @classmethod
    def mean(cls, models: Sequence[MarginModel]) -> MarginModel:
        """Return a model whose margins are the mean of the given models' margins."""


Trainer = Callable[[list[bytes], np.ndarray], MarginModel]


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on the rows and total text bytes sampled for training. Texts are never truncated."""

    rows: int = 3_000
    text_bytes: int = 10 << 20


@dataclass(frozen=True)
class Classifier:
    """A model whose margins are calibrated to the probability of label 1. It can be pickled for reuse."""

    model: MarginModel
    slopes: np.ndarray
    intercept: float

    def chances(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(self.model.margins(texts) @ self.slopes + self.intercept)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that each row's full `text` has label 1, without a shuffle.

        The score depends only on the text, and null is treated as empty. Other columns pass through, but an
        existing `output_col` is overwritten. Texts may be of any length, and empty input gives empty output.
        """
        ship_package(docs.sparkSession)
        broadcast_classifier = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = [
                broadcast_classifier.value.chances(texts[rows].to_pylist())
                for rows in iter_text_slices(texts)
            ]
            return pa.array(np.concatenate([[], *chunks]))

        return docs.withColumn(output_col, predict_proba(text_bytes()))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, trainer: Trainer, sample_limit: SampleLimit
) -> Classifier:
    """Train a classifier on a bounded sample of the documents labelled 0 or 1 in `labels` (doc_id, label).

    Other labels, nulls and ids without a document are ignored. If an id has conflicting labels, 1 takes
    precedence. Platt scaling is fitted on out-of-fold margins, reweighted to the class distribution of
    the full table. If the sample does not contain both classes, every text is scored with the smoothed
    positive rate.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    labels = materialize(
        labels.join(
            docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
        )
    )
    label_counts = dict(labels.groupBy("label").count().collect())
    sample = _sample_training_data(docs, labels, label_counts, sample_limit)
    is_positive = sample["label"].to_numpy() == 1
    model, margins = _train_folds(
        docs.sparkSession, sample["text"].to_pylist(), is_positive, trainer
    )
    if is_positive.all() or not is_positive.any():
        odds = (is_positive.sum() + 1) / ((~is_positive).sum() + 1)
        return Classifier(model, np.zeros(margins.shape[1]), float(np.log(odds)))
    weights = np.where(
        is_positive,
        label_counts[1] / is_positive.sum(),
        label_counts[0] / (~is_positive).sum(),
    )
    return Classifier(
        model, *_fit_platt_scaling(margins, is_positive, weights / weights.mean())
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_counts: dict[int, int],
    sample_limit: SampleLimit,
) -> pa.Table:
    """Return a deterministic sample (label, text): for each label, the lowest id hashes that fit the limit."""

    def sample_label(label: int) -> DataFrame:
        # Downsample first so that the amount of data the tasks send does not grow with the table.
        is_sampled = (
            pmod(xxhash64("doc_id", "label"), lit(label_counts.get(label, 1)))
            < 2 * sample_limit.rows
        )
        candidates = labels.filter((col("label") == label) & is_sampled).withColumn(
            "lot", xxhash64("doc_id")
        )
        return candidates.orderBy("lot").limit(sample_limit.rows)

    sampled_labels = broadcast(sample_label(0).union(sample_label(1)))
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = materialize(texts.withColumn("size", greatest(length("text"), lit(1))))
    selected_hashes, bytes_by_label = [], Counter()
    for id_hash, label, size in sorted(
        texts.groupBy("lot", "label").sum("size").collect()
    ):
        if bytes_by_label[label] + size <= sample_limit.text_bytes:
            selected_hashes.append(id_hash)
            bytes_by_label[label] += size
    selected = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    return (
        texts.join(broadcast(selected), "lot")
        .toArrow()
        .sort_by([("lot", "ascending"), ("text", "ascending")])
    )


def _train_folds(
    spark: SparkSession, texts: list[bytes], is_positive: np.ndarray, trainer: Trainer
) -> tuple[MarginModel, np.ndarray]:
    """Train one model per held-out fold, each in its own task. Return the mean model and the out-of-fold margins.

    A model refitted on all texts would produce margins on a different scale, invalidating the calibration.
    Duplicate texts are assigned to the same fold to prevent leakage.
    """
    ship_package(spark)
    folds = np.array([zlib.crc32(text) % _N_FOLDS for text in texts], int)
    broadcast_texts = spark.sparkContext.broadcast(texts)

    def train_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            model = trainer(
                list(compress(broadcast_texts.value, folds != fold)),
                is_positive[folds != fold],
            )
            holdout_margins = model.margins(
                list(compress(broadcast_texts.value, folds == fold))
            )
            yield pa.record_batch(
                {"result": [zlib.compress(pickle.dumps((model, holdout_margins)), 1)]}
            )

    fold_results = spark.range(_N_FOLDS, numPartitions=_N_FOLDS).mapInArrow(
        train_fold, "result binary"
    )
    models, margins_by_fold = zip(
        *(pickle.loads(zlib.decompress(result)) for (result,) in fold_results.collect())
    )
    broadcast_texts.destroy()
    margins = np.zeros((len(texts), margins_by_fold[0].shape[1]))
    for fold, fold_margins in enumerate(margins_by_fold):
        margins[folds == fold] = fold_margins
    return type(models[0]).mean(models), margins


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression with damped Newton steps, and return its slopes and intercept.

    Targets are smoothed away from 0 and 1, which keeps the slopes finite if the classes are separable.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(len(coefs))
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(6)), key=loss)
    return coefs[:-1], float(coefs[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
