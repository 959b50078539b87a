"""Cluster spelling variants using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word's multiset of letters is a binary vector with a dimension for the first `a`, the second `a`, and
so on. One edit changes at most two dimensions. The dimensions are *partitioned* into a few parts, and
all ways to omit two parts are *enumerated*; the rest of the vector is a signature. Words one edit apart
share at least one signature, so an equi-join on signatures finds every pair, which is then verified.

Anagrams share all their signatures. However, an edit also leaves the first or second half of a word
unchanged, so the words of a signature are joined in *buckets* that match on one half. Oversized buckets
are split recursively on the halves of the remaining letters, which avoids self-joining a large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, length, lit, regexp_extract_all

from carryover.functions.text import ascii_lower
from carryover.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    mix_hash64,
    iter_text_slices,
)
from carryover.llm.corpus import materialize, materialize_and_clean_up
from carryover.operators.joins import lookup, materialize_with_join_hint
from carryover.operators.reshape import aggregate, union_all
from carryover.runtime.shipping import ship_package

# ASCII letters, plus the Latin-1 range that contains the accented letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return one row (doc_id, word) per maximal run of at least `min_length` letters, with A-Z lowercased.

    Texts are never truncated. Null or empty texts produce no rows, duplicate rows are each processed, the
    id may be null, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}+"), 0
    )
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", ascii_lower(col("run")).alias("word")
    )


def cluster_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Return one row (word, form, root, n, n_near, form_n) per distinct `word` meeting `min_length` and `min_count`.

    `n` is the word's row count, and `n_near` the number of neighbors at Levenshtein distance 1. `form` is
    the canonical spelling: the most frequent neighbor, with ties broken by code point order, provided its
    count `form_n` is at least `dominance` times `n`. Otherwise both are null. `root` is the word reached
    by following `form` transitively. Null words and other columns are ignored, and empty input produces
    empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could run in a circle"
        )
    long_words = occurrences.select("word").filter(length("word") >= max(min_length, 1))
    vocabulary = materialize(
        aggregate(long_words, ["word"], n="count(*)").filter(col("n") >= min_count)
    )

    def summarize_neighbors() -> DataFrame:
        symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        best_form_expr = f"min(struct(-other_n AS rank, other)) FILTER (WHERE other_n >= {dominance} * n)"
        neighbor_stats = aggregate(
            find_one_edit_pairs(vocabulary).selectExpr(symmetric_pairs_expr),
            ["word"],
            n_near="count(*)",
            best=best_form_expr,
        )
        return neighbor_stats.selectExpr(
            "word", "n_near", "best.other AS form", "-best.rank AS form_n"
        )

    neighbor_stats = materialize_and_clean_up(
        occurrences.sparkSession, summarize_neighbors
    )
    clustered = vocabulary.join(neighbor_stats, "word", "left").join(
        _resolve_roots(neighbor_stats), "word", "left"
    )
    return clustered.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, n_parts: int = 4, bucket_letters: int = 1_024
) -> DataFrame:
    """Return one row (word, n, other, other_n) per unordered pair of words at edit distance 1.

    `vocabulary` (word, n) must contain distinct, non-empty words. A higher `n_parts` gives more signatures
    and fewer candidates. A bucket is split if its words total more than `bucket_letters` letters outside
    their shared prefix and suffix. Both parameters affect only performance.
    """
    if n_parts < 3:
        raise ValueError(
            "Signatures leave two parts out, so there must be at least three"
        )
    ship_package(vocabulary.sparkSession)
    with_signatures = vocabulary.select("word", "n").mapInArrow(
        partial(_compute_signature_batches, n_parts),
        "word string, n bigint, sketch bigint, signatures array<bigint>",
    )
    # Each word also probes the words one letter shorter (`guest` rows). It differs from those in a single part.
    with_probes = materialize(with_signatures).selectExpr(
        "*", "explode(array(false, true)) AS guest"
    )
    entries = with_probes.selectExpr(
        *(
            "word",
            "n",
            "sketch",
            "guest",
            "length(word) - int(guest) AS size",
            "0 AS front",
            "0 AS back",
        ),
        f"explode(if(guest, slice(signatures, 1, {len(_covering_pairs(n_parts))}), signatures)) AS signature",
    )
    pair_dfs = []
    while True:
        entries = _split_buckets(entries)
        bucket_sizes = aggregate(
            entries.filter("open > 1"),
            ["bucket"],
            n_words="count(*)",
            n_letters="sum(open)",
        )
        large_buckets, join_hint = materialize_with_join_hint(
            bucket_sizes.filter(f"n_words > 1 AND n_letters > {bucket_letters}").select(
                "bucket"
            )
        )
        pair_dfs.append(
            materialize(
                _verified_pairs(
                    entries.join(large_buckets.hint(join_hint), "bucket", "left_anti")
                )
            )
        )
        if large_buckets.isEmpty():
            return union_all(pair_dfs).distinct()
        entries = materialize(
            entries.join(large_buckets.hint(join_hint), "bucket", "left_semi")
        )


def compute_letter_signatures(
    words: pa.Array, n_parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's letter vector XOR-folded to a 64-bit sketch, and a row of its signature hashes.

    Folding never increases the Hamming distance. The leading signatures of a row suffice for a distance of one.
    """
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    sorted_keys = np.sort(np.repeat(np.arange(len(words)), lengths) << 32 | code_points)
    occurrence = concat_ranges(
        np.diff(
            np.flatnonzero(np.diff(sorted_keys, prepend=-1)), append=len(sorted_keys)
        )
    )
    code_points = sorted_keys & 0xFFFFFFFF
    word_offsets = sizes_to_offsets(lengths)[:-1]
    dimensions = mix_hash64((occurrence + 1 << 32 | code_points).view(np.uint64))

    # Assign a letter's occurrences to parts round-robin, so that frequent letters are spread evenly.
    part_ids = (code_points + occurrence) % n_parts
    projections = np.column_stack(
        [
            np.add.reduceat(dimensions * (part_ids == part), word_offsets)
            for part in range(n_parts)
        ]
    )
    omitted_pairs = dict.fromkeys(
        [*_covering_pairs(n_parts), *combinations(range(n_parts), 2)]
    )
    signatures = [
        np.delete(projections, pair, axis=1).sum(axis=1) + np.uint64(index)
        for index, pair in enumerate(omitted_pairs)
    ]
    sketches = np.bitwise_xor.reduceat(np.uint64(1) << (dimensions >> 58), word_offsets)
    return sketches.view(np.int64), np.column_stack(signatures).view(np.int64)


def _covering_pairs(n_parts: int) -> list[tuple[int, int]]:
    """Return a minimal list of part pairs that covers every part."""
    return [
        (min(first, n_parts - 2), min(first + 1, n_parts - 1))
        for first in range(0, n_parts, 2)
    ]


def _compute_signature_batches(
    n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in iter_text_slices(input_batch["word"])
    ):
        sketches, signatures = compute_letter_signatures(batch["word"], n_parts)
        signature_lists = pa.FixedSizeListArray.from_arrays(
            pa.array(signatures.ravel()), signatures.shape[1]
        )
        with_sketches = batch.append_column("sketch", pa.array(sketches))
        yield with_sketches.append_column(
            "signatures", signature_lists.cast(pa.list_(pa.int64()))
        )


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to two buckets, one for an edit in each half of its unmatched (`open`) letters.

    Words in a bucket share a signature, a prefix of `front` letters and a suffix of `back` letters.
    """
    half_length = "int((size - front - back) div 2)"
    halves = entries.selectExpr(
        *("word", "n", "sketch", "guest", "size", "signature"),
        f"stack(2, front + {half_length}, back, front, size - front - {half_length}) AS (new_front, new_back)",
    ).withColumnsRenamed({"new_front": "front", "new_back": "back"})
    bucket_expr = "xxhash64(signature, size, left(word, front), right(word, back))"
    return halves.selectExpr(
        "*", f"{bucket_expr} AS bucket", "size - front - back AS open"
    )


def _verified_pairs(entries: DataFrame) -> DataFrame:
    """Self-join the entries on bucket, keeping pairs that pass the Hamming bound and then the exact edit check."""
    entries = entries.select("bucket", "word", "n", "sketch", "guest", "front", "back")
    infix_exprs = (
        f"substr({side}.word, a.front + 1, length({side}.word) - a.front - a.back)"
        for side in "ab"
    )
    is_one_edit_apart = f"""CASE
        WHEN bit_count(a.sketch ^ b.sketch) > 2 - int(a.guest) - int(b.guest) OR a.word >= b.word THEN false
        WHEN a.front <> b.front OR a.back <> b.back OR levenshtein({", ".join(infix_exprs)}, 1) <> 1 THEN false
        ELSE startswith(a.word, left(b.word, b.front)) AND endswith(a.word, right(b.word, b.back)) END"""
    # Spark estimates exploded rows at their pre-explode count, so without the hint it might broadcast them.
    pairs = entries.alias("a").join(
        entries.alias("b").hint("merge"),
        expr(f"a.bucket = b.bucket AND {is_one_edit_apart}"),
    )
    return pairs.selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")


def _resolve_roots(neighbor_stats: DataFrame) -> DataFrame:
    """Return (word, root) for each word with a form. Counts grow geometrically along a chain, so chains are short."""
    forms = neighbor_stats.filter("form IS NOT NULL").select("word", "form")
    unresolved = forms.toDF("word", "root")
    resolved_dfs = []
    while True:
        with_next = materialize(
            lookup(unresolved, forms.toDF("root", "next"), ["root"])
        )
        resolved_dfs.append(with_next.filter("next IS NULL").drop("next"))
        unresolved = with_next.filter("next IS NOT NULL").selectExpr(
            "word", "next AS root"
        )
        if unresolved.isEmpty():
            return union_all(resolved_dfs)
