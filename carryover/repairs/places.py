"""Build a place hierarchy that merges spelling variants and keeps same-named places under their own parents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim

from carryover.operators.reshape import aggregate
from carryover.schema import PLACE_COLUMNS


def fold_spelling(text: str) -> Column:
    """Normalize a text column: strip accents, convert to lowercase, and collapse and trim spaces."""

    # Spark has no built-in Unicode normalization.
    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    normalized = lower(
        regexp_replace(normalize_nfd(text), r"\p{InCombiningDiacriticalMarks}", "")
    )
    return trim(regexp_replace(normalized, " +", " "))


def canonical_place_tree(customers: DataFrame) -> DataFrame:
    """Return one row per normalized state, city and neighbourhood, named by its most frequent spelling.

    Customers are aggregated first, so normalization only runs on distinct spellings.
    """
    keys = [f"{level}_key" for level in PLACE_COLUMNS]
    spelling_counts = aggregate(customers, PLACE_COLUMNS, n="count(*)").withColumns(
        dict(zip(keys, map(fold_spelling, PLACE_COLUMNS)))
    )
    unpivoted_df = spelling_counts.selectExpr(
        "n",
        f"""stack(3, 1, state_key, '', '', state,
                     2, state_key, city_key, '', city,
                     3, state_key, city_key, neighbourhood_key, neighbourhood)
            AS (depth, {', '.join(keys)}, spelling)""",
    )
    return aggregate(
        aggregate(unpivoted_df, ["depth", *keys, "spelling"], n="sum(n)"),
        ["depth", *keys],
        name="min(struct(-n, spelling)).spelling",
        n_spellings="count(*)",
        n_customers="sum(n)",
    )
