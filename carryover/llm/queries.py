"""Queries that run each operator, with its production settings, on a full table in a data directory."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    get,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from carryover.llm.byte_bpe import BytePairTokenizer, read_ranks
from carryover.llm.chunks import ID_TYPE
from carryover.llm.corpus import normalize_whitespace
from carryover.llm.exact_dedup import ExactDedup
from carryover.llm.jaccard_join import find_jaccard_components
from carryover.llm.labelled import Classifier
from carryover.llm.mixing import count_copies, assign_sample_keys, plan_mix
from carryover.llm.packing import tokenize_and_split, pack_pieces
from carryover.llm.quality import fit_quality
from carryover.llm.sharding import assign_shards
from carryover.llm.substring_dedup import remove_repeated_spans
from carryover.llm.toxicity import fit_toxicity
from carryover.llm.url_filters import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from carryover.operators.ordering import assign_ids
from carryover.runtime.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
N_SHARDS = 40
REPEAT_WINDOW_WORDS = 35
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Source weights (assigned round-robin), mix size relative to the corpus, and maximum epochs per source.
MIX_WEIGHTS = [5, 2, 1]
MIX_BUDGET_RATIO = 1.5
MIX_EPOCHS = 2

# Explicit allow and block rules, as (host, path, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# URL patterns for gambling, pill shops, pornography, spam and advertising. They apply when no site rule matches.
BLOCKED_PATTERNS = "^casino^ ^poker^ ^bets^ ^pills^ ^viagra^ ^porn^ ^xxx^ ||adult^ ||spam^ ||ads^".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained among its exact duplicates."""
    dedup = ExactDedup(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "exact-dedup")
    )
    return dedup.catch_up().decisions()


def quality_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Train a classifier on `labels.quality`, holding out one of four folds."""
    return _train_classifier(
        spark, data_dir, fit_quality, "quality", _is_in_fold(2, of=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether its label was held out of training."""
    scored = quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, _is_in_fold(2, of=4), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out of training."""
    held_out = _is_in_fold(0, of=5)
    classifier = _train_classifier(spark, data_dir, fit_toxicity, "toxic", held_out)
    return _select_predictions(
        classifier.score(read_table(spark, data_dir, "documents")),
        held_out,
        TOXICITY_THRESHOLD,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size. No shard is reserved for growth."""
    shards = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict, with the site `rule` or blocked `pattern` that determined it."""
    sites = _create_literal_df(spark, SITE_RULES, "host", "path", "verdict")
    patterns = _create_literal_df(
        spark,
        [(pattern, "block") for pattern in BLOCKED_PATTERNS],
        "pattern",
        "verdict",
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, build_site_rules(sites).unionByName(build_pattern_rules(patterns))
    )
    rule = col("rule")
    is_pattern_rule = col("rule").isin(*BLOCKED_PATTERNS)
    site_rule = when(~is_pattern_rule, rule).alias("rule")
    pattern = when(is_pattern_rule, rule).alias("pattern")
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", pattern)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated 35-word spans, with a digest of the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        REPEAT_WINDOW_WORDS,
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    tokenizer = BytePairTokenizer(
        spark, read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        expr(f"length(trip.ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in 1,024-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs,
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, including repeats, for a mix 1.5 times the corpus size."""
    keyed_docs = assign_sample_keys(read_table(spark, data_dir, "documents"))
    sources = keyed_docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    weight = get(lit(MIX_WEIGHTS), ((col("place") - 1) % len(MIX_WEIGHTS)).cast("int"))
    weights = assign_ids(sources, sources.columns, "place").withColumn("weight", weight)
    budget = MIX_BUDGET_RATIO * (keyed_docs.agg(F.sum("size")).first()[0] or 0)
    mix = count_copies(keyed_docs, plan_mix(keyed_docs, weights, [budget], MIX_EPOCHS))
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _train_classifier(
    spark: SparkSession, data_dir: str, fit: Callable, label_col: str, held_out: Column
) -> Classifier:
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )
    return fit(read_table(spark, data_dir, "documents"), labels)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _create_literal_df(spark: SparkSession, rows, *column_names: str) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that `createDataFrame` on a list needs."""
    structs = (
        struct(*(lit(value).alias(name) for value, name in zip(row, column_names)))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
