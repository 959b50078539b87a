"""Wildcard pattern joins that avoid a cross join of patterns and values.

`%` matches any sequence of characters and `_` exactly one; there is no escape character. Spark would plan
a LIKE between two columns as a nested loop join. Instead, each pattern gets a join key shared by all its
matches, and only the values found by an equi-join on that key are tested. Most patterns are keyed by an
*affix* (the literal prefix before the first wildcard or suffix after the last) plus their wildcard-free
columns. A value has few affixes regardless of its length, and each affix joins to few patterns.

A pattern is *skewed* (flagged `_crowded`) if it shares each of its affixes with many other patterns. A
matching value must contain every n-gram of the pattern's literal text, so n-gram frequencies are counted
over the values with those affixes, and each skewed pattern is keyed by its rarest n-gram.

A pattern may have no rare n-gram, such as `1_3_5_7` among numeric values. When many patterns and many
values share such a hot key, it is extended with the pattern's next literal characters *and their
positions* until it is selective. Values only need to be probed at those positions, which are the same
for all patterns of the same shape.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import compress
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    rlike,
    translate,
    when,
    xxhash64,
)

from carryover.operators.joins import (
    keep_members,
    lookup,
    bloom_prefilter,
    materialize_with_join_hint,
)
from carryover.operators.reshape import aggregate, append_rows, union_all
from carryover.runtime.scratch import materialize, materialize_measuring

# Each literal substring is split into n-grams of the largest of these sizes that fits.
_NGRAM_SIZES = (12, 8, 6, 4, 3, 2, 1)
# Sentinel n-gram sizes for patterns with little literal text: key by value length, or by a match-all constant.
_LENGTH, _NOTHING = -1, 0
# Hot key threshold. Keys with more values than this are extended while any of them also has more patterns than this.
_FEW = 8
# Keys with few pattern shapes are extended by a whole segment. With many shapes that would take too many
# distinct probes per value, so the first extension uses this many characters and each later one doubles it.
_FIRST_EXTENSION = 4
# Defines how a key extension probes a value: the column, whether the offset can slide, and the positions.
_PROBE_COLUMNS = ("_column", "_slides", "_places")


def has_wildcard(text: Column | str) -> Column:
    """Return whether the text contains a `%` or `_` wildcard."""
    return rlike(text, lit("[%_]"))


def match_pattern(
    patterns: DataFrame, candidates: DataFrame, pairs: Mapping[str, str]
) -> DataFrame:
    """Join each row of `patterns` to the candidates that match on every (pattern, value) column pair.

    A null pattern or value matches nothing. The two sides must not share any column names, and
    should each be deduplicated by key first, since every matching pair is returned.
    """
    return _match_by_affixes(patterns, candidates, pairs, _match_by_ngrams)


def aggregate_matches(
    patterns: DataFrame,
    candidates: DataFrame,
    pairs: Mapping[str, str],
    **agg_functions: str,
) -> DataFrame:
    """Aggregate the matching candidates of each distinct pattern that has at least one match.

    `agg_functions` maps candidate columns to 'sum', 'min' or 'max'. A skewed, wildcard-only pattern depends
    only on value length, so it is joined to candidates pre-aggregated by length instead of to individual values.
    """
    agg_exprs = {
        name: f"{function}({name})" for name, function in agg_functions.items()
    }
    distinct_patterns = materialize(patterns.select(*pairs).dropna().distinct())
    preaggregated = materialize(
        aggregate(candidates, list(dict.fromkeys(pairs.values())), **agg_exprs)
    )
    matches = _match_by_affixes(
        distinct_patterns,
        preaggregated,
        pairs,
        partial(_match_masked, combined=agg_exprs),
    )
    return aggregate(matches, list(pairs), **agg_exprs)


def _match_by_affixes(
    patterns: DataFrame,
    candidates: DataFrame,
    pairs: Mapping[str, str],
    match_skewed: Callable[..., DataFrame],
) -> DataFrame:
    """Return all matches, delegating skewed patterns to `match_skewed(patterns, candidates, pairs)`."""
    pattern_cols = list(pairs)
    value_cols = list(pairs.values())
    patterns = patterns.dropna(subset=pattern_cols)
    candidates = candidates.dropna(subset=value_cols)
    any_wildcard = reduce(or_, map(has_wildcard, pairs))
    exact_match = expr(
        " AND ".join(f"{pattern} = {value}" for pattern, value in pairs.items())
    )
    matches = [patterns.filter(~any_wildcard).join(candidates, exact_match)]

    # Safe to collect: each combination of wildcard columns has only a few affix sizes, whatever the pattern count.
    shape_sql = "struct(_wild, _column, _size)"
    affix_keys, shapes = materialize_measuring(
        _key_by_rarest_affix(
            patterns.filter(any_wildcard).select(*pattern_cols).distinct()
        ),
        sparse=expr(f"collect_set(if(_crowded, NULL, {shape_sql}))"),
        crowded=expr(f"collect_set(if(_crowded, {shape_sql}, NULL))"),
    )
    if shapes["sparse"]:
        selective_keys = affix_keys.filter("NOT _crowded")
        keyed_patterns = lookup(
            patterns.filter(any_wildcard),
            selective_keys.select(*pattern_cols, "_key"),
            pattern_cols,
            "inner",
        )
        keyed_patterns, join_hint = materialize_with_join_hint(
            _with_regex_columns(keyed_patterns, pairs)
        )
        affix_candidates = _key_candidates_by_affix(
            candidates, value_cols, selective_keys, shapes["sparse"]
        )
        matches.append(
            affix_candidates.join(keyed_patterns.hint(join_hint), "_key").filter(
                _all_match_sql(pairs)
            )
        )
    if shapes["crowded"]:
        skewed_keys = affix_keys.filter("_crowded")
        join_cols = list(dict.fromkeys(value_cols))
        affix_candidates = materialize(
            _key_candidates_by_affix(
                candidates.select(*join_cols),
                value_cols,
                skewed_keys,
                shapes["crowded"],
            ).drop("_key")
        )
        eligible = keep_members(
            bloom_prefilter(candidates, affix_candidates, join_cols),
            affix_candidates,
            join_cols,
        )
        matches.append(
            match_skewed(
                keep_members(patterns.filter(any_wildcard), skewed_keys, pattern_cols),
                eligible,
                pairs,
            )
        )
    return append_rows(*matches)


def _key_by_rarest_affix(patterns: DataFrame) -> DataFrame:
    """Add the `_key` of each pattern's least shared affix, and set `_crowded` if even that key is skewed.

    The affix is the first `_size` characters of `_column`, or the last if negative; `_size` is 0 if there is none.
    `_group` is a hash of the columns not flagged in `_wild`.
    """
    pattern_cols, affix_structs = patterns.columns, []
    for i, name in enumerate(pattern_cols):
        for side in (1, -1):
            size_sql = f"if(_wild[{i}], {side} * {_ngram_size_sql(_literal_affix_sql(name, side))}, NULL)"
            affix_structs.append(f"struct({i} AS _column, {size_sql} AS _size)")
    exploded = patterns.withColumn(
        "_wild", array(*map(has_wildcard, pattern_cols))
    ).selectExpr(
        "*",
        f"{_group_hash_sql(pattern_cols, '_wild')} AS _group",
        f"inline_outer(filter(array({', '.join(affix_structs)}), choice -> choice._size IS NOT NULL))",
    )
    key_sql = _affix_key_sql(
        "_column", "_size", f"elt(_column + 1, {', '.join(pattern_cols)})"
    )
    affix_keys = materialize(
        exploded.fillna(0, ["_column", "_size"]).withColumn("_key", expr(key_sql))
    )
    with_counts = lookup(
        affix_keys,
        aggregate(affix_keys, ["_key"], _n="count(*)").filter("_n > 1"),
        ["_key"],
    ).fillna(1, "_n")
    rarest_sql = "min_by(struct(_key, _group, _wild, _column, _size), struct(_n, -abs(_size), _key))"
    rarest_affixes = aggregate(
        with_counts, pattern_cols, _end=rarest_sql, _crowded=f"min(_n) > {_FEW}"
    )
    return rarest_affixes.select(*pattern_cols, "_end.*", "_crowded")


def _key_candidates_by_affix(
    candidates: DataFrame,
    value_cols: Sequence[str],
    keyed_patterns: DataFrame,
    shapes: Sequence[Row],
) -> DataFrame:
    """Explode candidates by each `_key` shared with `keyed_patterns`, with few false positives and no shuffle."""
    keys_by_flags = defaultdict(list)
    for wildcard_flags, column_index, size in sorted(shapes):
        keys_by_flags[f"array({', '.join(map(str, wildcard_flags))})"].append(
            _affix_key_sql(column_index, size, value_cols[column_index])
        )
    groups_sql = ", ".join(
        _group_hash_sql(value_cols, flags_sql) for flags_sql in keys_by_flags
    )
    grouped = bloom_prefilter(
        candidates.selectExpr(
            "*", f"posexplode(array({groups_sql})) AS (_shape, _group)"
        ),
        keyed_patterns,
        ["_group"],
    )
    when_clauses = " ".join(
        f"WHEN {i} THEN array({', '.join(key_exprs)})"
        for i, key_exprs in enumerate(keys_by_flags.values())
    )
    keyed_candidates = grouped.withColumn(
        "_key", expr(f"explode(CASE _shape {when_clauses} END)")
    )
    return bloom_prefilter(
        keyed_candidates.drop("_shape", "_group"), keyed_patterns, ["_key"]
    )


def _match_by_ngrams(
    patterns: DataFrame, candidates: DataFrame, pairs: Mapping[str, str]
) -> DataFrame:
    return join_on_literal_keys(
        _with_regex_columns(patterns, pairs), materialize(candidates), pairs
    ).filter(_all_match_sql(pairs))


def _match_masked(
    patterns: DataFrame,
    candidates: DataFrame,
    pairs: Mapping[str, str],
    combined: Mapping[str, str],
) -> DataFrame:
    """Match candidates pre-aggregated with `combined`, keeping only value length where a pattern is wildcard-only."""
    wildcard_only_sql = " || ".join(
        f"int({pattern} <> '' AND translate({pattern}, '%_', '') = '')"
        for pattern in pairs
    )
    tagged_patterns = materialize(
        patterns.withColumn("_bare", expr(f"string({wildcard_only_sql})"))
    )
    # Each column is either wildcard-only or not, which bounds the number of tags collected.
    tags = [tag for (tag,) in tagged_patterns.select("_bare").distinct().collect()]

    replicated = candidates.withColumn(
        "_masked", explode(lit(tags).cast("array<string>"))
    )
    masks = {
        value: expr(
            f"if(substr(_masked, {position}, 1) = '1', repeat('_', length({value})), {value})"
        )
        for position, value in enumerate(pairs.values(), 1)
    }
    preaggregated = aggregate(
        replicated.withColumns(masks), [*masks, "_masked"], **combined
    )
    return _match_by_ngrams(
        tagged_patterns, preaggregated, {**pairs, "_bare": "_masked"}
    )


def join_on_literal_keys(
    patterns: DataFrame, candidates: DataFrame, pairs: Mapping[str, str]
) -> DataFrame:
    """Join each pattern to the candidates that share its key, returning all matches and few false positives."""
    pattern_cols = list(pairs)
    value_cols = list(pairs.values())
    patterns = patterns.dropna(subset=pattern_cols)
    candidates = candidates.dropna(subset=value_cols)
    pattern_keys, keyed_candidates = _extend_hot_keys(
        *_key_by_rarest_ngram(
            patterns.select(*pattern_cols).distinct(), candidates, pairs
        ),
        pairs,
    )
    keyed_patterns, join_hint = materialize_with_join_hint(
        lookup(patterns, pattern_keys, pattern_cols, "inner")
    )
    return keyed_candidates.join(keyed_patterns.hint(join_hint), "_key").drop("_key")


def _key_by_rarest_ngram(
    patterns: DataFrame, candidates: DataFrame, pairs: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct patterns with one `_key` each, and the candidates exploded by every possible pattern key."""
    pattern_cols = list(pairs)
    value_cols = list(pairs.values())
    pattern_keys = materialize(_explode_pattern_keys(patterns))
    distinct_keys, join_hint = materialize_with_join_hint(
        pattern_keys.select("_key").distinct()
    )

    # Safe to collect: one row per combination of wildcard columns, each with a few n-gram sizes.
    shapes = aggregate(
        pattern_keys, ["_wild"], grams="collect_set(struct(_column, _size))"
    ).collect()
    candidate_dfs = [candidates.limit(0).withColumn("_key", lit(0).cast("bigint"))]
    for wildcard_flags, ngram_specs in shapes:
        exact_cols = list(compress(value_cols, (not flag for flag in wildcard_flags)))
        # Filter on the wildcard-free columns first, so most candidates are never split into n-grams.
        shape_patterns = pattern_keys.filter(
            col("_wild") == lit(wildcard_flags)
        ).withColumnsRenamed(dict(pairs))
        eligible = (
            keep_members(candidates, shape_patterns, exact_cols)
            if exact_cols
            else candidates
        )
        key_exprs = (
            _ngram_keys_sql(
                value_cols,
                f"array({', '.join(map(str, wildcard_flags))})",
                i,
                size,
                _add_boundary_markers(value_cols[i]),
            )
            for i, size in ngram_specs
        )
        candidate_dfs.append(
            eligible.withColumn(
                "_key", expr(f"explode(array_distinct(concat({', '.join(key_exprs)})))")
            )
        )
    prefiltered = (
        union_all(candidate_dfs)
        if join_hint == "broadcast"
        else bloom_prefilter(union_all(candidate_dfs), distinct_keys, ["_key"])
    )
    keyed_candidates = materialize(
        prefiltered.join(distinct_keys.hint(join_hint), "_key", "left_semi")
    )

    with_counts = lookup(
        pattern_keys, aggregate(keyed_candidates, ["_key"], _n="count(*)"), ["_key"]
    )
    return (
        aggregate(
            with_counts,
            pattern_cols,
            _key="min_by(_key, struct(coalesce(_n, 0), _key))",
        ),
        keyed_candidates,
    )


def _extend_hot_keys(
    keyed_patterns: DataFrame, keyed_candidates: DataFrame, pairs: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Extend keys shared by many patterns and many candidates, until none is hot or the literals run out.

    `_read` tracks the column and position after a candidate's last sliding extension. Using the leftmost
    occurrence loses no matches, and the next extension in that column must start after it.
    """
    keyed_patterns = materialize(keyed_patterns).withColumn(
        "_rest", _extract_literals(list(pairs))
    )
    keyed_candidates = keyed_candidates.withColumn(
        "_read", expr("struct(0 AS column, 1 AS place)")
    )
    final_patterns = []
    final_candidates = []
    width = _FIRST_EXTENSION
    while True:
        frequent_keys = aggregate(keyed_candidates, ["_key"], _n="count(*)").filter(
            f"_n > {_FEW}"
        )
        key_stats = aggregate(
            keep_members(keyed_patterns, frequent_keys, ["_key"]).selectExpr(
                "_key", "explode(array(_rest)) AS _rest"
            ),
            ["_key"],
            _n="count_if(size(_rest) > 0)",
            _width=f"if(count(DISTINCT xxhash64(_rest.place)) <= {_FEW}, max(size(_rest)), {width})",
        )
        hot_keys, join_hint = materialize_with_join_hint(key_stats.filter("_n > 0"))
        if hot_keys.filter(f"_n > {_FEW}").isEmpty():
            return union_all([*final_patterns, keyed_patterns]).drop(
                "_rest"
            ), union_all([*final_candidates, keyed_candidates]).drop("_read")
        hot_keys = hot_keys.drop("_n").hint(join_hint)
        final_patterns.append(keyed_patterns.join(hot_keys, "_key", "left_anti"))
        final_candidates.append(keyed_candidates.join(hot_keys, "_key", "left_anti"))

        extended_patterns = materialize(
            _extend_pattern_keys(keyed_patterns.join(hot_keys, "_key"))
        )
        keyed_candidates = materialize(
            _extend_candidate_keys(
                keyed_candidates, extended_patterns, list(pairs.values())
            )
        )
        keyed_patterns = extended_patterns.selectExpr(
            *pairs, "_extended AS _key", "_rest"
        )
        width = min(2 * width, 1 << 30)


def _extract_literals(pattern_cols: Sequence[str]) -> Column:
    """Return the literal characters of a row's wildcard patterns, fixed-position ones first, then left to right.

    Positions before the first `%` count from the start of the value, and those after the last `%` count
    back from its end. Between two `%`, they are relative to a sliding *segment*. In a pattern without `%`,
    the end marker encodes the length.
    """

    def column_literals_sql(column_index: int, name: str) -> str:
        is_sliding = "number BETWEEN 1 AND size(segments) - 2"
        literal_struct = f"""struct(
            {is_sliding} AS slides, {column_index} AS column, if({is_sliding}, number, 0) AS segment,
            if(number = 0 OR {is_sliding}, at + 1, at - size(signs)) AS place, sign)"""
        segments = (
            f"transform(split({name} || chr(3), '%'), segment -> split(segment, ''))"
        )
        flattened = f"flatten(transform(segments, (signs, number) -> transform(signs, (sign, at) -> {literal_struct})))"
        is_selective = "literal.sign NOT IN ('', '_') AND literal.place <> -1"
        literals = f"filter(transform(array({segments}), segments -> {flattened})[0], literal -> {is_selective})"
        return f"if({name} RLIKE '[%_]', {literals}, array())"

    return expr(
        f"sort_array(concat({', '.join(column_literals_sql(*indexed_col) for indexed_col in enumerate(pattern_cols))}))"
    )


def _extend_pattern_keys(keyed_patterns: DataFrame) -> DataFrame:
    """Move up to `_width` literals of one segment from `_rest` into an `_extended` key, and add `_PROBE_COLUMNS`."""
    same_segment = "literal.column = _first.column AND literal.segment = _first.segment"
    with_literals = keyed_patterns.withColumn("_first", get("_rest", 0))
    with_literals = with_literals.withColumn(
        "_taken", expr(f"filter(slice(_rest, 1, _width), literal -> {same_segment})")
    )
    with_probes = with_literals.withColumns(
        {
            "_column": expr("coalesce(_first.column, 0)"),
            "_slides": expr("_first.slides IS TRUE"),
            "_places": expr(
                "transform(_taken.place, place -> place - if(_first.slides, _first.place, 0))"
            ),
            "_rest": expr("slice(_rest, size(_taken) + 1, size(_rest))"),
        }
    )
    return with_probes.withColumn(
        "_extended", xxhash64("_key", *_PROBE_COLUMNS, "_taken.sign")
    ).drop("_first", "_taken")


def _extend_candidate_keys(
    keyed_candidates: DataFrame, extended_patterns: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Apply each key's probes to its candidates, and return one row per extended key shared with a pattern."""
    probes, probes_hint = materialize_with_join_hint(
        extended_patterns.select("_key", *_PROBE_COLUMNS).distinct()
    )
    pattern_keys, keys_hint = materialize_with_join_hint(
        extended_patterns.selectExpr("_extended AS _key").distinct()
    )
    with_probes = keyed_candidates.join(probes.hint(probes_hint), "_key").selectExpr(
        "*",
        f"elt(_column + 1, {', '.join(value_cols)}) || chr(3) AS _text",
        "CASE WHEN NOT _slides THEN 0 WHEN _column = _read.column THEN _read.place ELSE 1 END AS _from",
    )
    chars_sql = "transform(_places, place -> substr(_text, place + shift, 1))"
    offsets_sql = "sequence(_from, if(_slides, greatest(length(_text), _from), 0))"
    keys_sql = f"transform({offsets_sql}, shift -> xxhash64(_key, {', '.join(_PROBE_COLUMNS)}, {chars_sql}))"
    next_position_sql = (
        "int(_from + array_position(keys, key) + if(_slides, array_max(_places), 0))"
    )
    key_structs_sql = f"transform(array_distinct(keys), key -> struct(key, struct(_column AS column, {next_position_sql} AS place)))"
    passthrough_cols = [
        column for column in keyed_candidates.columns if column not in ("_key", "_read")
    ]
    extended_candidates = with_probes.select(
        *passthrough_cols,
        expr(
            f"inline(transform(array({keys_sql}), keys -> {key_structs_sql})[0]) AS (_key, _read)"
        ),
    )
    return extended_candidates.join(pattern_keys.hint(keys_hint), "_key", "left_semi")


def _explode_pattern_keys(patterns: DataFrame) -> DataFrame:
    """Explode each pattern row by every `_key` common to all its matches, with that key's `_column` and `_size`."""
    pattern_cols, key_arrays = patterns.columns, []
    size = _ngram_size_sql("run")

    def key_structs_sql(column_index: int, size: int | str, text: str) -> str:
        keys_sql = _ngram_keys_sql(pattern_cols, "_wild", column_index, size, text)
        return f"transform({keys_sql}, key -> named_struct('_column', {column_index}, '_size', {size}, '_key', key))"

    for i, name in enumerate(pattern_cols):
        literal_runs = f"filter(split({_add_boundary_markers(name)}, '[%_]'), run -> _wild[{i}] AND run NOT IN ('', chr(2), chr(3)))"
        key_arrays.append(
            f"flatten(transform({literal_runs}, run -> {key_structs_sql(i, size, 'run')}))"
        )
        is_fixed_length = f"int(_wild[{i}] AND NOT contains({name}, '%'))"
        key_arrays.append(
            f"slice({key_structs_sql(i, _LENGTH, _add_boundary_markers(name))}, 1, {is_fixed_length})"
        )
    with_keys = patterns.withColumn("_wild", array(*map(has_wildcard, pattern_cols)))
    with_keys = with_keys.withColumn(
        "_options", expr(f"concat({', '.join(key_arrays)})")
    )
    match_all_key = key_structs_sql(0, _NOTHING, "''")
    return with_keys.selectExpr(
        *pattern_cols,
        "_wild",
        f"inline(if(size(_options) > 0, _options, {match_all_key}))",
    )


def _ngram_keys_sql(
    columns: Sequence[str],
    wildcard_flags: str,
    column_index: int,
    size: int | str,
    text: str,
) -> str:
    """Return SQL for the n-gram keys of `text`. Each key also hashes the row's wildcard-free columns."""
    if size == _LENGTH:
        ngrams = f"array(string(length({text})))"
    elif size == _NOTHING:
        ngrams = "array('')"
    else:
        ngrams = f"transform(sequence(1, greatest(length({text}) - {size} + 1, 1)), at -> substr({text}, at, {size}))"
    exact_values = ", ".join(
        f"if({wildcard_flags}[{i}], '%', {name})" for i, name in enumerate(columns)
    )
    return f"transform({ngrams}, gram -> xxhash64({exact_values}, {column_index}, {size}, gram))"


def _ngram_size_sql(literal: str) -> str:
    """Return SQL for the largest n-gram size that fits in `literal`, or null if it is empty."""
    return f"CASE {' '.join(f'WHEN length({literal}) >= {n} THEN {n}' for n in _NGRAM_SIZES)} END"


def _group_hash_sql(columns: Sequence[str], wildcard_flags: str) -> str:
    """Return SQL that hashes the wildcard flags and the values of the wildcard-free columns."""
    exact_values = ", ".join(
        f"if({wildcard_flags}[{i}], '%', {name})" for i, name in enumerate(columns)
    )
    return f"xxhash64({wildcard_flags}, {exact_values})"


def _affix_key_sql(column_index: int | str, size: int | str, text: str) -> str:
    return f"xxhash64(_group, {column_index}, {size}, substr({text}, least({size}, 1), abs({size})))"


def _literal_affix_sql(pattern: str, side: int) -> str:
    """Return SQL for the prefix before the first wildcard (side 1) or the suffix after the last (side -1)."""
    return f"substring_index(replace({pattern}, '_', '%'), '%', {side})"


def _add_boundary_markers(text: str) -> str:
    """Wrap the text in start and end markers so that n-grams can be anchored to either boundary."""
    return f"(chr(2) || {text} || chr(3))"


def _with_regex_columns(patterns: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    return patterns.withColumns(
        {f"_regex{i}": _pattern_to_regex(pattern) for i, pattern in enumerate(pairs)}
    )


def _all_match_sql(pairs: Mapping[str, str]) -> str:
    """Return the full match predicate for all column pairs. Requires the columns from `_with_regex_columns`."""
    return " AND ".join(
        _match_sql(value, pattern, f"_regex{i}")
        for i, (pattern, value) in enumerate(pairs.items())
    )


def _match_sql(value: str, pattern: str, regex: str) -> str:
    """Return the match predicate. Spark compiles the regex per row, so only multi-wildcard patterns use one."""
    prefix, suffix = (_literal_affix_sql(pattern, side) for side in (1, -1))
    return f"""(startswith({value}, {prefix}) AND endswith({value}, {suffix}) AND CASE
        WHEN {regex} IS NOT NULL THEN {value} RLIKE {regex}
        WHEN contains({pattern}, '%') THEN length({value}) >= length({pattern}) - 1
        ELSE length({value}) = length({pattern}) END)"""


def _pattern_to_regex(pattern: str) -> Column:
    """Convert a multi-wildcard pattern to a regex for the whole value, including newlines; otherwise return null.

    The text between two `%` is matched at its first occurrence in an atomic group. This loses no
    matches and avoids the catastrophic backtracking that LIKE has on patterns with many `%`.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    with_atomic_groups = regexp_replace(
        translate(escaped, "_", "."), "%([^%]*)(?=%)", "(?>.*?$1)"
    )
    regex = concat(
        lit(r"(?s)\A"), replace(with_atomic_groups, lit("%"), lit(".*")), lit(r"\z")
    )
    return when(regexp_count(pattern, lit("[%_]")) > 1, regex)
