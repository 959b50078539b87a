"""Exact Jaccard self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group stores the union of its documents' shingles (*tokens*).
A document's overlap with that union is an upper bound on its overlap with any member, so members are
only compared with documents whose bound reaches the threshold (Li, Yu and Koudas, "LES3", 2021).

1. Bound each document's overlap with the union of all others, using a sample of the tokens. Most
   documents have too many unique tokens to match anything and are pruned here.
2. Group the remaining distinct sets by a representative token, and link similar sets within each group.
3. Build a prefix index on the matrix's rarest columns to find the candidate groups for each set.
4. Compute the bounds for those candidates, and compare the members of the groups that qualify.

Sampling and grouping are only optimizations: no link is missed. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from carryover.llm.arrays import (
    TokenizedWords,
    batch_records,
    split_batches,
    rolling_hashes,
)
from carryover.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key_columns,
    filter_unique_keys,
    materialize,
    materialize_and_clean_up,
    text_bytes,
    unwrap_row,
    wrap_row,
)
from carryover.llm.linking import (
    CompareFn,
    CandidateIndex,
    generate_candidate_pairs,
    to_exact_ratio,
    find_connected_components,
    partition_by_pivot,
)
from carryover.llm.token_groups import GROUP_TYPE, INT64_LIST_TYPE, TokenGroup
from carryover.operators.joins import lookup, bloom_prefilter, with_group_aggregates
from carryover.operators.reshape import aggregate
from carryover.runtime.shipping import ship_package

# Fraction of tokens to sample on top of the fraction by which similar sets may differ (1 - threshold).
_SAMPLE_MARGIN = Fraction(1, 5)
_REPRESENTATIVE_SAMPLE_SIZE = 9
# Maximum number of cells in a group's bit matrix, unless a single set needs more.
_MAX_GROUP_CELLS = 1 << 25
_GROUPS_SCHEMA = pa.schema(
    {"group": pa.int64(), "roots": INT64_LIST_TYPE, "sets": GROUP_TYPE}
)

_UnpackedGroup = tuple[TokenGroup, pa.StructScalar]


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_sets: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning (doc_id, n_shingles, component_id) for each.

    A document is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased.
    A shorter document forms a single shingle. Two documents are linked if their Jaccard similarity is at
    least `threshold`. `component_id` is the smallest id in the document's connected component.

    Null texts and texts without words have no links. Duplicate rows link like any other copies and are
    all retained. A null id is used as `component_id` only if the component has no other id. Other columns
    are ignored, and empty input gives empty output. A task needs memory for about 40 times the size of
    a text. `group_sets`, the maximum number of sets per group, affects only performance.

    `count_links` adds `n_links`, the exact number of other rows that each row links to. This does not
    enumerate document pairs, but it does compare all groups that share a rare token.
    """
    labelled = _JaccardJoin(shingle_words, to_exact_ratio(threshold), group_sets).label(
        docs, count_links
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `find_jaccard_components` component: the one whose id is the `component_id`.

    All columns are preserved. Rows with the same id and text are deduplicated even if they have no words.
    """
    join = _JaccardJoin(shingle_words, to_exact_ratio(threshold))
    leaders = materialize_and_clean_up(
        docs.sparkSession,
        lambda: join.label(docs).where("node = leader.node").select(ROW_KEY),
    )
    return unwrap_row(
        wrap_row(docs, *row_key_columns())
        .join(leaders, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text in ascending order."""
    words = TokenizedWords(texts, fold_ascii=True)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, shingle_words)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < shingle_words:
            yield rolling_hashes(hashes[start:stop], stop - start).view(np.int64)
        else:
            doc_shingles = np.sort(
                shingles[start : stop - shingle_words + 1].view(np.int64)
            )
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction
    group_sets: int = 256

    def label(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each row's id, `ROW_KEY`, `n_shingles`, unique `node` id and its component's `leader`."""
        ship_package(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("bigint"), *row_key_columns(), text_bytes().alias("text")
        )
        profiles = texts.mapInArrow(
            self._profile,
            f"doc_id bigint, {ROW_KEY_SCHEMA}, n_shingles bigint, digest binary, sample array<bigint>",
        )
        profiles = materialize(
            profiles.withColumn("node", monotonically_increasing_id())
        )

        leader_fields = "doc_id IS NULL AS nameless, doc_id, node"
        first_copy_expr = (
            f"min(struct({leader_fields}, {', '.join(ROW_KEY)}, n_shingles, lowest))"
        )
        sets = aggregate(
            self._not_alone(profiles),
            ["digest"],
            first=first_copy_expr,
            n_copies="count(*)",
        )
        sets = materialize(sets.select("digest", "n_copies", "first.*"))
        groups = materialize(self._groups(texts, sets))
        members = groups.selectExpr(
            "group", "inline(arrays_zip(sets.nodes, roots)) AS (node, root)"
        )
        cells = materialize(self._prefix_index(groups))
        index = CandidateIndex(
            cells,
            ["token"],
            members,
            partial(self._open, groups),
            group_sets=self.group_sets,
        )
        intra_group_links = members.selectExpr("node AS a", "root AS b")
        components = find_connected_components(
            index, self.threshold, partial(self._dissolve, groups), [intra_group_links]
        )

        labelled_sets = sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        with_leaders = with_group_aggregates(
            labelled_sets,
            ["component"],
            ["node"],
            leader=f"min(struct({leader_fields}))",
        )
        result = lookup(
            profiles.drop("sample"), with_leaders.select("digest", "leader"), ["digest"]
        )
        if count_links:
            result = lookup(
                result, self._link_counts(sets, groups, index), ["digest"]
            ).fillna(0, "n_links")
        return result.withColumn(
            "leader", expr(f"coalesce(leader, struct({leader_fields}))")
        )

    def _not_alone(self, profiles: DataFrame) -> DataFrame:
        """Keep documents whose overlap with all others combined may reach the threshold, with their `lowest` tokens."""
        sampled = profiles.selectExpr("node", "explode(sample) AS token").where(
            col("token") <= self._sample_limit
        )
        unique_counts = aggregate(
            filter_unique_keys(sampled, "token", ["node"]), ["node"], n_own="count(*)"
        )
        with_lowest = profiles.withColumn(
            "lowest", F.slice("sample", 1, _REPRESENTATIVE_SAMPLE_SIZE)
        ).drop("sample")
        max_overlap = expr("n_shingles - coalesce(n_own, 0)")
        ratio = self.threshold
        with_counts = with_lowest.where("n_shingles > 0").join(
            unique_counts, "node", "left"
        )
        return with_counts.where(
            max_overlap * ratio.denominator >= col("n_shingles") * ratio.numerator
        ).drop("n_own")

    def _groups(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Group each set by the median-frequency token of its `lowest` tokens, returning (group, roots, sets).

        That token is neither a document-specific edit nor boilerplate, so near-duplicates usually share it.
        Frequent tokens are salted into as many buckets as their sets would fill.
        """
        lowest_tokens = sets.selectExpr("node", "explode(lowest) AS token")
        with_counts = with_group_aggregates(
            lowest_tokens, ["token"], ["node"], n_sets="count(*)"
        )
        ranked = aggregate(
            with_counts,
            ["node"],
            ranked="sort_array(collect_list(struct(n_sets, token)), false)",
        )
        median_tokens = ranked.selectExpr(
            "node", "ranked[(size(ranked) - 1) div 2] AS typical"
        )
        salt = f"pmod(xxhash64(node), 1 + typical.n_sets div {self.group_sets})"
        buckets = median_tokens.selectExpr(
            "node", f"xxhash64(typical.token, {salt}) AS bucket"
        )
        bucketed_sets = sets.select("node", "n_shingles", *ROW_KEY).join(
            buckets, "node"
        )

        bucketed_texts = bloom_prefilter(texts.drop("doc_id"), sets, ROW_KEY).join(
            bucketed_sets, ROW_KEY
        )
        sorted_texts = bucketed_texts.repartition("bucket").sortWithinPartitions(
            "bucket", "n_shingles", "node"
        )
        return sorted_texts.mapInArrow(
            self._form_groups, from_arrow_schema(_GROUPS_SCHEMA)
        )

    def _prefix_index(self, groups: DataFrame) -> DataFrame:
        matrix = groups.selectExpr("group", "explode(sets.tokens) AS token")
        token_counts = aggregate(matrix, ["token"], n_groups="count(*)").where(
            "n_groups > 1"
        )
        shared_tokens = lookup(matrix, token_counts, ["token"], "inner")
        by_rarity = aggregate(
            shared_tokens,
            ["group"],
            shared="sort_array(collect_list(struct(n_groups, token))).token",
        )
        # Large, internally connected groups make the best pivots.
        weighted = groups.selectExpr(
            "group", "sets", "size(roots) div size(array_distinct(roots)) AS weight"
        )
        cells = weighted.join(by_rarity, "group").mapInArrow(
            self._prefix_cells,
            "token bigint, smallest bigint, reach bigint, group bigint, weight bigint",
        )
        return cells.selectExpr(
            "token",
            "group",
            "(weight, reach) AS weight",
            "(smallest, reach) AS profile",
        )

    def _open(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        return _build_pair_blocks(pairs, groups).mapInArrow(
            self._links, "a bigint, b bigint"
        )

    def _dissolve(
        self, groups: DataFrame, selected_groups: DataFrame
    ) -> tuple[DataFrame, CompareFn]:
        singletons = materialize(
            groups.join(selected_groups, "group", "left_semi").mapInArrow(
                _split_into_singletons, from_arrow_schema(_GROUPS_SCHEMA)
            )
        )
        return singletons.select("group", "sets.tokens"), partial(
            self._open, singletons
        )

    def _link_counts(
        self, sets: DataFrame, groups: DataFrame, index: CandidateIndex
    ) -> DataFrame:
        """Return (digest, n_links). Each linked set counts once per copy, and every set links to itself."""
        copies_map_expr = "map_from_entries(collect_list((node, n_copies)))"
        copy_counts = aggregate(
            index.members.join(sets, "node"), ["group"], copies=copies_map_expr
        )
        weighted = groups.join(copy_counts, "group").selectExpr(
            "group",
            "struct(sets.*, transform(sets.nodes, node -> copies[node]) AS n_copies) AS sets",
        )
        pairs = materialize(
            generate_candidate_pairs(index).union(groups.select("group", "group"))
        )
        partner_counts = _build_pair_blocks(pairs, materialize(weighted)).mapInArrow(
            self._partners, "node bigint, n_partners bigint"
        )
        return (
            aggregate(partner_counts, ["node"], n_links="sum(n_partners) - 1")
            .join(sets, "node")
            .select("digest", "n_links")
        )

    @property
    def _sample_limit(self) -> int:
        return int(min(1 - self.threshold + _SAMPLE_MARGIN, 1) * (2**64 - 1)) - 2**63

    def _profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = self._sample_limit
        for batch in split_batches(batches):
            sets = list(iter_shingle_sets(batch["text"], self.shingle_words))
            samples = [
                tokens[
                    : max(
                        tokens.searchsorted(limit, "right"), _REPRESENTATIVE_SAMPLE_SIZE
                    )
                ]
                for tokens in sets
            ]
            profile = {
                "n_shingles": list(map(len, sets)),
                "digest": [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets],
                "sample": pa.array(samples, INT64_LIST_TYPE),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *ROW_KEY)} | profile
            )

    def _form_groups(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _batch_groups(
            subgroup
            for group in self._fill_groups(batches)
            for subgroup in group.settle(self.threshold)
        )

    def _fill_groups(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenGroup]:
        """Split each bucket's sets, which arrive sorted by size, into groups of bounded size."""
        current_bucket = None
        last_node = None
        sets = {}
        n_tokens = 0
        for batch in split_batches(batches):
            keys = zip(batch["bucket"].to_pylist(), batch["node"].to_pylist())
            for (bucket, node), tokens in zip(
                keys, iter_shingle_sets(batch["text"], self.shingle_words)
            ):
                if node == last_node:
                    continue
                is_full = (
                    len(sets) >= self.group_sets
                    or (len(sets) + 1) * (n_tokens + len(tokens)) > _MAX_GROUP_CELLS
                )
                if sets and (bucket != current_bucket or is_full):
                    yield TokenGroup.of(list(sets), list(sets.values()))
                    sets, n_tokens = {}, 0
                current_bucket, last_node, sets[node], n_tokens = (
                    bucket,
                    node,
                    tokens.copy(),
                    n_tokens + len(tokens),
                )
        if sets:
            yield TokenGroup.of(list(sets), list(sets.values()))

    def _prefix_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = [
                TokenGroup.from_arrow(sets).prefix_cells(
                    shared_tokens.values.to_numpy(), self.threshold
                )
                for sets, shared_tokens in zip(batch["sets"], batch["shared"])
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [len(tokens) for tokens, _, _ in cells]
            )
            columns = [
                *map(np.concatenate, zip(*cells)),
                batch["group"].take(row_indices),
                batch["weight"].take(row_indices),
            ]
            yield pa.record_batch(
                columns, ["token", "smallest", "reach", "group", "weight"]
            )

    def _links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_block_pairs(batches):
            if links := [
                pivot.links_to(partner, self.threshold)
                for (pivot, _), (partner, _) in pairs
            ]:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*links))), ["a", "b"]
                )

    def _partners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _iter_block_pairs(batches):
            counts = []
            for groups, records in (zip(*pair) for pair in pairs):
                match_indices = groups[0].similar_sets(groups[1], self.threshold)
                for side in {
                    group.nodes[0]: i for i, group in enumerate(groups)
                }.values():
                    n_copies = records[1 - side]["n_copies"].values.to_numpy()[
                        match_indices[1 - side]
                    ]
                    nodes = groups[side].nodes
                    counts.append(
                        (
                            nodes,
                            np.bincount(
                                match_indices[side], n_copies, len(nodes)
                            ).astype(np.int64),
                        )
                    )
            if counts:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*counts))), ["node", "n_partners"]
                )


def _batch_groups(
    groups: Iterable[tuple[TokenGroup, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    records = (
        {"group": group.nodes[0], "roots": roots, "sets": group.as_record()}
        for group, roots in groups
    )
    return batch_records(
        records,
        _GROUPS_SCHEMA,
        lambda row: row["sets"]["tokens"].nbytes + len(row["sets"]["holds"]),
    )


def _split_into_singletons(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups = (
        TokenGroup.from_arrow(record) for batch in batches for record in batch["sets"]
    )
    return _batch_groups(
        (singleton, singleton.nodes)
        for group in groups
        for singleton in group.singles()
    )


def _build_pair_blocks(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Arrange the `content` of the paired groups into blocks of one pivot row followed by its partners."""
    pivots, partners = partition_by_pivot(
        pairs, groups.selectExpr("group", "sets AS content")
    )
    combined = pivots.selectExpr("*", "false AS is_partner").union(
        partners.selectExpr("*", "true")
    )
    return combined.repartition("pivot", "salt").sortWithinPartitions(
        "pivot", "salt", "is_partner"
    )


def _iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[_UnpackedGroup, _UnpackedGroup]]]:
    """Iterate over the (pivot, partner) pairs of each `_build_pair_blocks` batch, deserializing a block's pivot once."""
    pivot = None

    def iter_pairs(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[_UnpackedGroup, _UnpackedGroup]]:
        nonlocal pivot
        for record, is_partner in zip(
            batch["content"], batch["is_partner"].to_pylist()
        ):
            unpacked = TokenGroup.from_arrow(record), record
            if is_partner:
                yield pivot, unpacked
            else:
                pivot = unpacked

    return map(iter_pairs, batches)
