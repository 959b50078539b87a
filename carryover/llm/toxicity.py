"""A toxicity classifier on character n-grams, scaled by their naive Bayes log-count ratios.

This is the NBSVM of Wang and Manning ("Baselines and bigrams", 2012). Features are binary n-gram
indicators, each scaled by the log of how much more likely the n-gram is in toxic than in clean
text. A linear SVM on these features needs few examples, since uninformative n-grams start out
small. Unlike word features, character n-grams also match inflected and concatenated insults.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame

from carryover.llm.labelled import Classifier, SampleLimit, fit_classifier

# Two odd multipliers: one for the rolling n-gram hash, and one to spread hashes over the buckets.
_ROLL, _SPREAD = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)
_BLOCK_CHARACTERS = 1 << 16
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Additive smoothing: a pseudo-count per n-gram, split between the labels in proportion to their total counts.
_SMOOTHING = 4
_BIAS_FEATURE = 5.0
_EPOCHS = 8


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased n-grams of `shortest` to `longest` characters into 2^`bits` buckets.

    Punctuation is treated as a space, so a word produces the same n-grams whichever separator follows it.
    """

    shortest: int = 4
    longest: int = 8
    bits: int = 22

    def of(
        self, texts: Iterable[bytes], among: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the distinct bucket indices of each text, optionally filtered by the boolean mask `among`.

        Long texts are processed in overlapping blocks.
        """
        last_position = np.zeros(1 << self.bits, np.int32)
        for text in texts:
            padded = f" {text.translate(_SEPARATORS_TO_SPACES).decode(errors='replace').lower()} "
            buckets = np.zeros(0, np.intp)
            for start in range(0, len(padded), _BLOCK_CHARACTERS):
                block = padded[start : start + _BLOCK_CHARACTERS + self.longest - 1]
                buckets = np.concatenate(
                    [buckets, *self._buckets(block)], dtype=np.intp
                )
                buckets = buckets if among is None else buckets[among[buckets]]
                last_position[buckets] = positions = np.arange(
                    len(buckets), dtype=np.int32
                )
                buckets = buckets[last_position[buckets] == positions]
            yield buckets

    def _buckets(self, text: str) -> Iterator[np.ndarray]:
        hashes = code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        for length in range(1, self.longest + 1):
            if length >= self.shortest:
                yield (hashes * _SPREAD) >> (32 - self.bits)
            hashes = (hashes[:-1] * _ROLL) ^ code_points[length:]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    grams: CharNgramHasher = CharNgramHasher(),
    least_ratio: float = 1.5,
    cost: float = 0.01,
) -> Classifier:
    """Train a toxicity classifier from `labels` (doc_id, label), where 1 is toxic and 0 is clean.

    The training sample is capped by `bound`. See `fit_classifier` for edge cases in the labels and
    `Classifier.score` for edge cases in the rows. An empty text has no features, so its score depends only
    on the bias. The model has one weight per bucket of `grams`. Buckets whose absolute log-count ratio is
    below `least_ratio` are dropped, since a long text has thousands of them and they add up to noise.
    A higher `cost` means less regularization.
    """
    train = partial(
        NgramLinearModel.train, grams=grams, least_ratio=least_ratio, cost=cost
    )
    return fit_classifier(docs, labels, train, bound)


@dataclass(frozen=True)
class NgramLinearModel:
    """A linear model whose weights are premultiplied by the log-count ratios."""

    grams: CharNgramHasher
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        texts: list[bytes],
        is_toxic: np.ndarray,
        grams: CharNgramHasher,
        least_ratio: float,
        cost: float,
    ) -> NgramLinearModel:
        ratios = compute_log_count_ratios(grams.of(texts), is_toxic, 1 << grams.bits)
        features = list(grams.of(texts, among=np.abs(ratios) >= least_ratio))
        weights, bias = _fit_svm(features, ratios, np.where(is_toxic, 1.0, -1.0), cost)
        return cls(grams, (weights * ratios).astype(np.float32), bias)

    @classmethod
    def mean(cls, models: Sequence[NgramLinearModel]) -> NgramLinearModel:
        weights = sum(model.weights for model in models)
        bias = sum(model.bias for model in models)
        return cls(models[0].grams, weights / len(models), bias / len(models))

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        sums = (
            self.weights[buckets].sum(dtype=float)
            for buckets in self.grams.of(texts, among=self._used)
        )
        return np.fromiter(sums, float, len(texts))[:, None] + self.bias

    @cached_property
    def _used(self) -> np.ndarray:
        return self.weights != 0


def compute_log_count_ratios(
    features: Iterable[np.ndarray], is_positive: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each bucket's log ratio of smoothed relative frequency in positive versus negative texts."""
    counts = np.zeros((2, n_buckets), np.float32)
    for buckets, label in zip(features, is_positive):
        counts[int(label)][buckets] += 1
    frequencies = counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + _SMOOTHING / max(counts.sum(), 1)
    return np.log(frequencies[1] / frequencies[0])


def _fit_svm(
    features: Sequence[np.ndarray],
    feature_values: np.ndarray,
    targets: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(len(feature_values))
    bias = 0.0
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * cost)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(features)):
            buckets = features[row]
            values = feature_values[buckets]
            gradient = (
                targets[row] * (weights[buckets] @ values + bias)
                - 1
                + ridge * duals[row]
            )
            delta = max(
                -gradient / (values @ values + _BIAS_FEATURE**2 + ridge), -duals[row]
            )
            if delta:
                duals[row] += delta
                weights[buckets] += delta * targets[row] * values
                bias += delta * targets[row] * _BIAS_FEATURE**2
    return weights, float(bias)
