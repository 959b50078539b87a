"""A five-stage pipeline that turns raw documents into a packing plan for training sequences.

Every stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return rows with the `documents` schema. Empty input produces empty output, texts are never
truncated, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from carryover.llm.corpus import materialize_and_clean_up, unwrap_row, wrap_row
from carryover.llm.exact_dedup import drop_exact_duplicates
from carryover.llm.jaccard_join import drop_near_duplicates
from carryover.llm.queries import (
    QUALITY_THRESHOLD,
    REPEAT_WINDOW_WORDS,
    build_packing_plan,
    quality_classifier,
    read_table,
)
from carryover.llm.substring_dedup import remove_repeated_spans


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, using a classifier trained on the labelled documents in `sf_dir`.

    Only the text is scored, with null treated as empty, so duplicate rows are kept or dropped together.
    """
    scored = quality_classifier(spark, sf_dir).score(wrap_row(docs, col("text")))
    return unwrap_row(scored.filter(col("score") >= QUALITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the one with the largest id.

    Null text is treated as empty, null ids sort first, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard >= 0.8 on five-word shingles) and keep the smallest id in each cluster.

    Texts without words match nothing, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents that lose all their words.

    Null and blank texts are unchanged. Ids are ignored, so duplicate rows count as repeats of each other.
    """
    wrapped = wrap_row(docs, col("doc_id"), col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    cleaned = remove_repeated_spans(wrapped, REPEAT_WINDOW_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(
            col("n_removed") > 0, length("text")
        ).otherwise(col("row.n_chars"))
    return unwrap_row(cleaned, **column_updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences. Every row is included, with null text treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_similar),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    A stage's input and intermediate tables are deleted as soon as its output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
