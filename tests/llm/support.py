"""Synthetic corpora and naive reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from tests.support.folders import make_df

Row = tuple[int | None, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row owner checksum node group digest file file_row size position shard slot start length anchor count score "
    "label spans n_words host verdict address token pool lot offset class_id _metadata a.b "
    "key key_high key_low bucket budget copies threshold collapsed runs run word n next"
).split()

# Nulls, blank text, unusual whitespace and Unicode, duplicate rows, and duplicate or boundary-value IDs.
EDGE_CASE_ROWS: list[Row] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (-4, "One row delivered twice"),
    (-4, "One row delivered twice"),
    (-5, "one id with two texts"),
    (-5, "One Id With Two Texts"),
    (-6, "ÉCOLE école İ ß ǅ \u00a0\u2003\u0085 \x00 😀 日本語"),
    (-7, "école école İ ß ǅ \u00a0\u2003\u0085 \x00 😀 日本語"),
    (2**63 - 1, "word"),
    (-(2**63), "WORD"),
]


def make_corpus_df(
    spark: SparkSession, rows: Sequence[Row], partitions: int = 3
) -> DataFrame:
    return make_df(spark, list(rows), "doc_id long, text string").repartition(
        partitions
    )


def find_texts_with_hash_collision(spark: SparkSession) -> list[str]:
    """Return two synthetic 45-word texts that share no words but have the same 32-bit hash."""
    template = " ".join(f"w{position}.#" for position in range(45))
    texts = spark.range(250_000).selectExpr(
        f"replace('{template}', '#', string(id)) AS text"
    )
    return (
        texts.groupBy(F.hash("text"))
        .agg(collect_list("text").alias("texts"))
        .where("size(texts) = 2")
        .first()[1]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 2_000
) -> list[str]:
    """Generate random words, about a third of which are English stop words."""
    stop_words = "the a is of and to".split()
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 1 / 3
            else f"w{rng.randrange(vocabulary)}"
        )
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(1, 3)
        )
    return words


def make_near_duplicate_rows(seed: int, n_families: int = 12) -> list[Row]:
    """Generate star and chain clusters of near-duplicates that straddle any threshold, some with a shared footer."""
    rng, texts = random.Random(seed), []
    footer = random_words(rng, 40)
    for family in range(n_families):
        members = [
            random_words(rng, rng.choice([4, 12, 60, 150, 300]))
            + footer * (family % 3 == 0)
        ]
        for _ in range(rng.choice([1, 5, 40])):
            members.append(
                apply_random_edits(rng, members[-(family % 2)], rng.randrange(4))
            )
        texts += map(" ".join, members)
    texts += (
        " ".join(random_words(rng, rng.randrange(30)) + footer) for _ in range(30)
    )
    rng.shuffle(texts)
    return list(enumerate(texts))


def fold_case(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_same_multiset(actual: Iterable, expected: Iterable) -> None:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def brute_force_component_ids(
    ids: Sequence[int | None], sets: Sequence[set], threshold: str
) -> list[int | None]:
    """Return the smallest ID in each set's connected component, using all-pairs Jaccard similarity."""
    components = [{index} for index in range(len(sets))]
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= Fraction(threshold) * len(
            sets[i] | sets[j]
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        min((ids[i] for i in members if ids[i] is not None), default=None)
        for members in components
    ]


def uses_python_worker(spark: SparkSession, action: Callable[[], object]) -> bool:
    """Return whether any physical plan executed by the action contains a Python operator."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    first_id = get_last_execution_id() + 1
    action()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(first_id, get_last_execution_id() + 1)
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans
    return any(
        re.search(r"EvalPython|MapInArrow|InPandas|PythonRDD", plan) for plan in plans
    )
