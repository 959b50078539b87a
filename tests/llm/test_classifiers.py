from __future__ import annotations

import math
import random
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr

from carryover.llm import queries
from carryover.llm.labelled import SampleLimit, fit_classifier
from carryover.llm.quality import CompressionModel, fit_quality
from carryover.llm.toxicity import (
    CharNgramHasher,
    NgramLinearModel,
    fit_toxicity,
    compute_log_count_ratios,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    random_words,
    with_clashing_columns,
)
from tests.support.folders import make_df

LABELS_SCHEMA = "doc_id long, label int"
QUERY_CASES = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "threshold"), QUERY_CASES
)
def test_held_out_scores_are_accurate_and_calibrated(
    spark, data_root, query, label, n_folds, fold, threshold
):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)

    held_out = [row for row in rows if row.held_out and row[label] is not None]
    assert np.mean([row.predicted == row[label] for row in held_out]) > 0.98
    # Some low-quality documents are labelled toxic but contain no toxic words, so recall is higher without them.
    reliable_rows = [row for row in held_out if label == "quality" or row.quality == 1]
    for true_label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == true_label
                    for row in held_out
                    if row[label] == true_label
                ]
            )
            > 0.9
        )
        assert (
            np.mean(
                [
                    row.predicted == true_label
                    for row in reliable_rows
                    if row[label] == true_label
                ]
            )
            > 0.95
        )
    assert np.mean([(row.score - row[label]) ** 2 for row in held_out]) < 0.015


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold", "threshold"), QUERY_CASES
)
def test_held_out_and_orphan_labels_do_not_affect_scores(
    spark, small_dir, tmp_path, query, label, n_folds, fold, threshold
):
    flipped_label = expr(
        f"if(crc32(string(doc_id)) % {n_folds} = {fold}, 1 - {label}, {label})"
    )
    labels = queries.read_table(spark, small_dir, "labels")
    orphan_labels = spark.range(-300_000, 0).selectExpr(
        "id", "int(id % 3 = 0)", "int(id % 7 > 0)"
    )
    labels.union(orphan_labels).withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, small_dir).collect()
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, fit):
    docs = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    label_rows = [
        (-1, 0),
        (-2, None),
        (-4, 1),
        (-4, 1),
        (-5, 0),
        (-5, 1),
        (-6, 7),
        (None, 1),
        (99, 0),
    ]
    labels = make_df(spark, label_rows, LABELS_SCHEMA)
    scored = fit(docs, labels).score(docs)
    rows = scored.collect()
    assert scored.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == "label" for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    empty_df = make_corpus_df(spark, [])
    untrained = fit(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert untrained.score(empty_df).collect() == []
    assert {row.score for row in untrained.score(docs).collect()} == {0.5}
    assert fit(docs, make_df(spark, [(-6, 1), (-7, 1)], LABELS_SCHEMA)).chances(
        [b"any"]
    ) == pytest.approx([0.75])


def quality_margins(model: CompressionModel, text: str) -> list[float]:
    data, savings = text.encode(), []
    n_blocks = math.ceil(len(data) / model.block_bytes)
    blocks = [
        data[len(data) * block // n_blocks : len(data) * (block + 1) // n_blocks]
        for block in range(n_blocks)
    ]
    for pair in model.pairs:
        dictionaries = map(zstandard.ZstdCompressionDict, pair)
        good, bad = (
            zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
            for dictionary in dictionaries
        )
        savings.append(
            sum(
                len(bad.compress(block)) - len(good.compress(block)) for block in blocks
            )
        )
    return (
        [sum(savings) / len(savings) / (len(data) + 64), 64 / (len(data) + 64)]
        if data.strip()
        else [0, 0]
    )


def toxicity_margins(model: NgramLinearModel, text: str) -> list[float]:
    normalized = "".join(
        " " if char in string.punctuation + string.whitespace else char
        for char in f" {text} "
    ).lower()
    buckets = set()
    for ngram in {
        normalized[i : i + size]
        for size in range(4, 9)
        for i in range(len(normalized) - size + 1)
    }:
        ngram_hash = 0
        for char in ngram:
            ngram_hash = (ngram_hash * 0x9E3779B1 ^ ord(char)) % 2**32
        buckets.add(ngram_hash * 0x85EBCA6B % 2**32 >> 10)
    return [model.bias + sum(float(model.weights[bucket]) for bucket in buckets)]


@pytest.mark.parametrize(
    ("fit", "margins"),
    [(fit_quality, quality_margins), (fit_toxicity, toxicity_margins)],
)
def test_scores_match_reference_implementation(spark, fit, margins):
    rng = random.Random(3)
    rows = [
        (index, " ".join(random_words(rng, 80, 60) + ["buy now!!"] * 9 * (index % 2)))
        for index in range(60)
    ]
    classifier = fit(
        make_corpus_df(spark, rows),
        make_df(spark, [(index, index % 2) for index in range(40)], LABELS_SCHEMA),
    )
    rows += [
        *EDGE_CASE_ROWS,
        (100, " ".join(random_words(rng, 100_000, 60)) + " buy now"),
    ]
    model = classifier.model
    slopes = classifier.slopes
    intercept = classifier.intercept
    logits = {text: intercept + slopes @ margins(model, text or "") for _, text in rows}
    scored = classifier.score(make_corpus_df(spark, rows)).collect()
    assert [row.score for row in scored] == pytest.approx(
        [1 / (1 + math.exp(-logits[row.text])) for row in scored]
    )
    assert len(scored) == len(rows) and min(logits.values()) < -2 < 2 < max(
        logits.values()
    )


@dataclass
class RecordingModel:
    """Stub model that only records its training data."""

    texts: list[bytes]
    positive: np.ndarray

    @classmethod
    def mean(cls, models):
        labels_by_text = {
            text: label
            for model in models
            for text, label in zip(model.texts, model.positive)
        }
        return cls(list(labels_by_text), np.array(list(labels_by_text.values())))

    def margins(self, texts):
        return np.array([text in self.texts for text in texts], float)[:, None]


def test_trains_on_untruncated_texts_within_sample_limit_and_calibrates_out_of_sample(
    spark,
):
    rows = [(index, f"{index:04} " * (20 + 80 * (index % 2))) for index in range(400)]
    labels = make_df(spark, [(index, index % 2) for index in range(400)], LABELS_SCHEMA)
    classifier = fit_classifier(
        make_corpus_df(spark, rows),
        labels,
        RecordingModel,
        SampleLimit(rows=30, text_bytes=5_000),
    )
    texts = classifier.model.texts
    positive = classifier.model.positive
    assert classifier.chances(texts) == pytest.approx([0.5] * 40, abs=0.05)
    assert (int(positive.sum()), int((~positive).sum())) == (10, 30)
    assert {text.decode() for text in texts} <= {text for _, text in rows}


def test_detects_toxicity_at_end_of_long_text(spark):
    rng, insults = (
        random.Random(1),
        "you blockhead nitwit",
    )  # Mild insults, made up for the test.
    rows = [
        (index, " ".join(random_words(rng, 60, 50) + [insults] * (index % 2)))
        for index in range(200)
    ]
    classifier = fit_toxicity(
        make_corpus_df(spark, rows),
        make_df(spark, [(index, index % 2) for index in range(200)], LABELS_SCHEMA),
    )
    long_text = " ".join(random_words(rng, 60, 50) * 3_000)
    clean_score, toxic_score = classifier.chances(
        [long_text.encode(), f"{long_text} {insults.upper()}".encode()]
    )
    assert clean_score < 0.5 < toxic_score


def test_quality_margin_uses_all_blocks_of_long_text():
    rng = random.Random(2)
    good = [" ".join(random_words(rng, 200, 300)).encode() for _ in range(80)]
    bad = ["!! ".join(random_words(rng, 200, 300)).upper().encode() for _ in range(80)]
    model = CompressionModel.train(
        good[:40] + bad[:40], np.arange(80) < 40, 16_384, 1_024
    )
    mixed = [b" ".join(bad[40:44] + good[44:]), b" ".join(good[40:44] + bad[44:])]
    mostly_good, mostly_bad = model.margins(mixed)[:, 0]
    assert mostly_bad < 0 < mostly_good


def test_distinct_char_ngram_features_and_log_count_ratios():
    (ngram_hashes,) = CharNgramHasher(2, 3).of(["Éaéa".encode()])
    assert len(ngram_hashes) == len(
        {" é", "éa", "aé", "a ", " éa", "éaé", "aéa", "éa "}
    )
    features = [np.array([0, 1])] * 30 + [np.array([1, 2])] * 20
    ratios = compute_log_count_ratios(features, np.arange(50) < 30, 4)
    # Relative frequency is 0.5 in one class and 0 in the other, each plus 0.04 for smoothing.
    assert ratios == pytest.approx(
        [math.log(0.54 / 0.04), 0, -math.log(0.54 / 0.04), 0]
    )
