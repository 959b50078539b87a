"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document gets a *sample key* (the `lot` column), a hash of its id and text. A source's target is split
into full epochs and a remainder: every document is included once per full epoch, and once more if its
sample key is below the source's *threshold*. The threshold is found by histogram refinement: sizes are
summed by source and leading key bits, and only the bucket containing the cutoff is refined by the next bits.

Sample keys don't depend on the budget, so mixes are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from carryover.llm.corpus import WORD, materialize, text_or_empty, unwrap_row, wrap_row
from carryover.operators.joins import materialize_with_join_hint
from carryover.operators.ordering import with_running_totals
from carryover.operators.reshape import aggregate, union_all

_SAMPLE_KEY_BITS = 60


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document and its zero-based `epoch`.

    See `assign_sample_keys` and `plan_mix` for the arguments and edge cases. Other columns pass through, but an
    existing `epoch` is replaced. Texts aren't shuffled as long as the per-source plan is small enough to broadcast.
    """
    plan = plan_mix(assign_sample_keys(docs, size, seed), weights, [budget], max_epochs)
    sampled = count_copies(
        wrap_row(docs, col("source"), _sample_key(seed)), plan
    ).filter("copies > 0")
    return unwrap_row(
        sampled.selectExpr("row", "explode(sequence(0, copies - 1)) AS epoch"),
        epoch=col("epoch"),
    )


def assign_sample_keys(
    docs: DataFrame, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Materialize and return (doc_id, source, size, lot) for every row, where `lot` is the sample key.

    `size` defaults to the word count of the full text, without truncation. Null texts and null or negative
    sizes count as 0. Rows with null or duplicate ids still get their own keys, but rows with the same id and
    text share a key and are sampled together. Other columns are ignored. Empty input gives empty output.
    """
    size = regexp_count("text", lit(WORD)) if size is None else size
    return materialize(
        docs.select(
            "doc_id",
            "source",
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            _sample_key(seed),
        )
    )


def plan_mix(
    keyed_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 1,
    bucket_bits: int = 10,
) -> DataFrame:
    """Return one row (source, budget, source_size, target, epochs, threshold) per source in `keyed_docs` and budget.

    Each budget is allocated in proportion to `weights` (source, weight). Targets are capped at `max_epochs` times
    the source size; the excess is redistributed by weight, and dropped once all sources are capped. Documents are
    sampled whole, so a source deviates from its target by at most half the total size under one sample key.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source with no positive
    weight gets a target of 0. `bucket_bits`, the key bits resolved per histogram pass, affects only performance.
    """
    if not (
        budgets and min(budgets) >= 0 and 0 < max_epochs < math.inf and bucket_bits > 0
    ):
        raise ValueError(
            "A mix needs budgets of at least 0, and max_epochs and bucket_bits must be positive"
        )
    keyed_docs = keyed_docs.withColumn("key", _source_key())
    valid_weights = weights.withColumn("key", _source_key()).filter(
        "weight > 0 AND weight < double('inf')"
    )
    sources = aggregate(keyed_docs, ["key", "source"], source_size="sum(size)")
    sources = materialize(
        sources.join(
            aggregate(valid_weights, ["key"], weight="double(sum(weight))"),
            "key",
            "left",
        )
    )

    targets = _allocate_budgets(
        sources.fillna(0.0, "weight"),
        sorted(set(map(float, budgets))),
        float(max_epochs),
    )
    targets = targets.withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "key", "budget", "target - epochs * source_size AS need"
    ).filter("need > 0")
    plan = targets.join(
        _find_thresholds(keyed_docs, remainders, bucket_bits), ["key", "budget"], "left"
    )
    return plan.fillna(0, "threshold").select(
        "source", "budget", "source_size", "target", "epochs", "threshold"
    )


def count_copies(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `keyed_docs` once per `budget` in the plan, adding `source_size`, `target` and `copies`."""
    plan, strategy = materialize_with_join_hint(
        plan.withColumn("key", _source_key()).drop("source")
    )
    joined = keyed_docs.withColumn("key", _source_key()).join(
        plan.hint(strategy), "key"
    )
    return joined.withColumn("copies", expr("epochs + int(lot < threshold)")).drop(
        "key", "epochs", "threshold"
    )


def _allocate_budgets(
    sources: DataFrame, budgets: list[float], max_epochs: float
) -> DataFrame:
    """Return one row per source and budget, with its `target` computed by water-filling.

    Uncapped sources all get the same *level* per unit of weight. Sources with the lowest size-to-weight ratio
    reach their cap first, and assuming too few or too many are capped underestimates the level. The true level
    is therefore the maximum over all split points in that order, which avoids iterative redistribution.
    """
    weighted_sources = sources.filter("weight > 0").withColumn(
        "scarcity", expr("-source_size / weight")
    )
    total_size = weighted_sources.agg(F.sum("source_size")).first()[0] or 0
    splits = with_running_totals(
        weighted_sources,
        ["scarcity", "key"],
        ampler_size=col("source_size"),
        ampler_weight=col("weight"),
    )
    capped_size = (total_size - expr("ampler_size + source_size")) * max_epochs
    levels = splits.agg(
        *(
            F.max((budget - capped_size) / expr("ampler_weight + weight"))
            for budget in budgets
        )
    ).first()

    def build_allocation(budget: float, level: float | None) -> Column:
        target = least(col("source_size") * max_epochs, col("weight") * (level or 0.0))
        return struct(lit(budget).alias("budget"), target.alias("target"))

    return sources.select("*", inline(array(*map(build_allocation, budgets, levels))))


def _find_thresholds(
    keyed_docs: DataFrame, remainders: DataFrame, bucket_bits: int
) -> DataFrame:
    """For each (key, budget, need), find the sample key `threshold` whose sampled size is closest to `need`."""
    rows = keyed_docs.filter("size > 0").selectExpr(
        "key", "0L AS bucket", "lot", "size"
    )
    pending = remainders.selectExpr("*", "0L AS bucket")
    shift = _SAMPLE_KEY_BITS
    resolved = []
    while True:
        shift = max(shift - bucket_bits, 0)
        rows = rows.withColumn("part", shiftright("lot", shift))
        histogram = aggregate(
            rows,
            ["key", "bucket", "part"],
            size="sum(size)",
            lowest="min(lot)",
            highest="max(lot)",
        )
        # Each window partition holds only one bucket's sub-buckets, regardless of how many documents they contain.
        size_below = F.sum("size").over(
            Window.partitionBy("key", "bucket").orderBy("part")
        ) - col("size")
        sub_buckets = histogram.withColumn("below", size_below).join(
            pending, ["key", "bucket"]
        )
        boundaries = materialize(
            sub_buckets.filter("below <= need AND need < below + size").selectExpr(
                "key",
                "budget",
                "part AS bucket",
                "need - below AS need",
                "if(lowest = highest, lowest + int(2 * (need - below) >= size), NULL) AS threshold",
            )
        )
        resolved.append(
            boundaries.filter("threshold IS NOT NULL").select(
                "key", "budget", "threshold"
            )
        )
        pending = boundaries.filter("threshold IS NULL").drop("threshold")
        if pending.isEmpty():
            return union_all(resolved)
        buckets, strategy = materialize_with_join_hint(pending.select("key", "bucket"))
        rebucketed = rows.selectExpr("key", "part AS bucket", "lot", "size")
        rows = materialize(
            rebucketed.join(buckets.hint(strategy), ["key", "bucket"], "left_semi")
        )


def _sample_key(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLE_KEY_BITS
    ).alias("lot")


def _source_key() -> Column:
    """Return a non-null join key for the `source` column."""
    return expr("coalesce('=' || string(source), '')")
