"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and forms of "to be" are frequent in prose and rare in menus, footers and advertisements.
Each occurrence *anchors* a signature, made of that word and a chain of the following content words.
A document's signature set therefore describes its prose regardless of boilerplate, and similarity is
measured by the overlap between sets. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    bit_count,
    col,
    conv,
    get,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from carryover.llm.corpus import materialize, text_or_empty, unwrap_row, wrap_row
from carryover.llm.linking import (
    CompareFn,
    CandidateIndex,
    to_exact_ratio,
    find_connected_components,
    partition_by_pivot,
    sizes_fit,
)
from carryover.operators.joins import lookup, with_group_aggregates
from carryover.operators.reshape import aggregate

# Articles and forms of "to be" in English, French, Spanish and German.
ANCHOR_WORDS = """
    a an the is are was were be
    le la les un une des est sont
    el los las una es son
    der die das ein eine ist sind
""".split()
# Other common words in the same languages. Chains skip both these and the anchor words.
STOP_WORDS = """
    of and to in on for with by at as from that this it
    de du et en que qui au sur par pour avec pas
    y del con por para se
    und zu von mit auf im den dem nicht
""".split()


def spot_signatures(
    text: Column | str,
    chain_length: int = 2,
    spot_distance: int = 1,
    anchors: Collection[str] = ANCHOR_WORDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return the distinct signature hashes of the full text in ascending order. Null is treated as empty.

    Words are lowercased sequences of letters and digits. A chain takes every `spot_distance`-th content
    word after its anchor, up to `chain_length` words or the end of the text. The start of the text is
    also an anchor, and a text with no other anchor gets an extra signature covering all its words. This
    ensures that no set is empty and prevents false matches between texts without prose.
    """
    skip_words = sorted({*anchors, *stop_words})

    def build_signatures(words: Column) -> Column:
        skip_positions = array_compact(
            transform(
                words, lambda word, position: when(word.isin(skip_words), position)
            )
        )

        def hash_chains(content_words: Column) -> Column:
            def hash_chain(anchor: Column, chain_start: Column) -> Column:
                offsets = range(
                    spot_distance - 1, spot_distance * chain_length, spot_distance
                )
                return xxhash64(
                    anchor,
                    *(get(content_words, chain_start + offset) for offset in offsets),
                )

            def hash_if_anchor(position: Column, n_skipped_before: Column) -> Column:
                word = get(words, position)
                return when(
                    word.isin(list(anchors)),
                    hash_chain(word, position - n_skipped_before),
                )

            signatures = array_compact(transform(skip_positions, hash_if_anchor))
            signatures = _evaluate_once(
                signatures,
                lambda hashes: when(size(hashes) > 0, hashes).otherwise(
                    array(xxhash64(words))
                ),
            )
            return array_append(signatures, hash_chain(lit(""), lit(0)))

        return _evaluate_once(
            F.filter(words, lambda word: ~word.isin(skip_words)), hash_chains
        )

    words = regexp_extract_all(
        lower(text_or_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return sort_array(array_distinct(_evaluate_once(words, build_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Serialize a signature set as a string of 16 hex digits per signature. The inverse is `parse_fingerprint`."""
    return array_join(
        transform(signatures, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def parse_fingerprint(text: Column | str) -> Column:
    signatures = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(
        signatures, lambda hex_digits: conv(hex_digits, 16, -10).cast("bigint")
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1."""
    return _evaluate_once(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def fingerprint_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return one row (doc_id, fingerprint, class_id) per document. See `spot_signatures` and `match_signatures`."""
    matched = match_signatures(
        docs.select("doc_id", spot_signatures("text").alias("signatures")), threshold
    )
    return matched.select(
        "doc_id", fingerprint("signatures").alias("fingerprint"), "class_id"
    )


def match_signatures(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster rows by `signatures` and add `class_id`, the smallest `doc_id` in each connected component.

    Two rows are connected if their Jaccard similarity is at least `threshold`. Sets are partitioned by
    size so that matches can only occur in the same or an adjacent partition. Candidate pairs are found
    by prefix filtering on the rarest signatures, then pruned by size and 64-bit sketch before any Jaccard
    similarity is computed. There are no false negatives.

    All rows are preserved, including duplicates, and `class_id` is null only if every id in the cluster
    is null. Other columns pass through, except that an existing `class_id` is replaced. Sets may be of
    any size, and empty input produces no rows.
    """
    ratio = to_exact_ratio(threshold)
    digest = struct(
        xxhash64("signatures").alias("hash"), F.hash("signatures").alias("checksum")
    )
    rows = materialize(
        wrap_row(
            df, digest.alias("digest"), monotonically_increasing_id().alias("node")
        )
    )
    ids = rows.selectExpr("node", "digest", "row.doc_id")
    ids = materialize(
        with_group_aggregates(ids, ["digest"], ["node"], group="min(node)").drop(
            "digest"
        )
    )
    duplicates = ids.filter("node <> group").selectExpr("node AS group")
    distinct_sets = rows.selectExpr("node AS group", "row.signatures").join(
        duplicates, "group", "left_anti"
    )

    index_entries = materialize(_prefix_index(distinct_sets, ratio))
    members = index_entries.selectExpr("group", "group AS node").distinct()
    contents = rows.selectExpr("node AS group", "row.signatures AS content")
    index = CandidateIndex(
        index_entries,
        ["signature", "part"],
        members,
        partial(_find_matching_pairs, contents, ratio),
        partial(_is_candidate_pair, ratio),
    )

    def expand_groups(groups: DataFrame) -> tuple[DataFrame, CompareFn]:
        group_contents = materialize(contents.join(groups, "group", "left_semi"))
        return group_contents.toDF("group", "tokens"), partial(
            _find_matching_pairs, group_contents, ratio
        )

    components = find_connected_components(index, ratio, expand_groups, sql_only=True)

    node_components = lookup(ids, components.toDF("group", "component"), ["group"])
    node_components = materialize(
        node_components.selectExpr(
            "node", "doc_id", "coalesce(component, group) AS component"
        )
    )
    class_ids = with_group_aggregates(
        node_components, ["component"], ["node"], class_id="min(doc_id)"
    ).select("node", "class_id")
    return unwrap_row(rows.join(class_ids, "node"), class_id=col("class_id"))


def _prefix_index(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Index each set by its rarest shared signatures, in its own size partition and as a `guest` replica in the one below."""
    postings = sets.selectExpr(
        "group",
        "bigint(size(signatures)) AS smallest",
        "explode(signatures) AS signature",
    )
    frequencies = aggregate(postings, ["signature"], n_sets="count(*)").filter(
        "n_sets > 1"
    )
    ranked = aggregate(
        lookup(postings, frequencies, ["signature"], "inner"),
        ["group", "smallest"],
        shared="sort_array(collect_list(struct(n_sets, signature)))",
        n_shared="count(*)",
        parity="bit_xor(shiftleft(1L, int(signature & 63)))",
    )

    numerator, denominator = ratio.as_integer_ratio()
    min_overlap = f"(smallest * {numerator} + {denominator - 1}) div {denominator}"
    prefix = (
        f"slice(shared.signature, 1, int(greatest(n_shared - {min_overlap} + 1, 0)))"
    )
    # Partition boundaries grow slightly faster than 1 / ratio, so rounding can't put a match two partitions away.
    size_partition = f"floor(ln(smallest) / {math.log(1.01 / ratio)}D)"
    max_match_size = (
        f"(n_shared - rank) * {numerator + denominator} div {numerator} - smallest"
    )
    entries = ranked.selectExpr("*", f"posexplode({prefix}) AS (rank, signature)")
    return entries.selectExpr("*", "explode(array(false, true)) AS guest").selectExpr(
        "signature",
        f"{size_partition} - int(guest) AS part",
        "group",
        # Prefer pivots near the center of their cluster, where even the rarest signature is common.
        f"struct(if(n_shared = smallest, shared[0].n_sets, 1) AS centrality, {max_match_size} AS reach) AS weight",
        f"struct(smallest, {max_match_size} AS reach, guest, smallest - n_shared AS n_own, parity) AS profile",
    )


def _is_candidate_pair(ratio: Fraction, one: Column, other: Column) -> Column:
    """Check whether a pair survives pruning. Two `guest` replicas are skipped, as their own partition covers them.

    The size of the symmetric difference is at least the number of signatures that occur in no other
    set, plus the Hamming distance between the parity sketches of the shared signatures.
    """
    numerator, denominator = ratio.as_integer_ratio()
    min_differences = (
        one["n_own"]
        + other["n_own"]
        + bit_count(one["parity"].bitwiseXOR(other["parity"]))
    )
    within_bound = min_differences * (denominator + numerator) <= (
        one["smallest"] + other["smallest"]
    ) * (denominator - numerator)
    return ~(one["guest"] & other["guest"]) & sizes_fit(one, other) & within_bound


def _find_matching_pairs(
    contents: DataFrame, ratio: Fraction, pairs: DataFrame
) -> DataFrame:
    """Return the node pairs whose Jaccard similarity meets the threshold, as edges (a, b)."""
    pivots, candidates = partition_by_pivot(
        pairs, contents.selectExpr("group", "struct(group, content AS own) AS content")
    )
    joined = candidates.join(
        pivots.withColumnRenamed("content", "other").hint("merge"), ["pivot", "salt"]
    )
    numerator, denominator = ratio.as_integer_ratio()
    overlap = "size(array_intersect(content.own, other.own))"
    total_size = "(size(content.own) + size(other.own))"
    matches = joined.filter(
        f"{overlap} * {numerator + denominator}L >= {total_size} * {numerator}L"
    )
    return matches.selectExpr("content.group AS a", "pivot AS b")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]
