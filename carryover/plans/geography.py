"""Build the state, city and neighbourhood tables.

The target stores the names of all three in one places table, and classifies a place by listing
its id in `uf`, `locd` or `bairro`. Lookups join on name only and ignore the parent, so cities that
share a name all resolve to the first one. `repairs.places` builds a hierarchy that avoids this.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carryover.operators.crowding import KeySkew
from carryover.operators.filters import filter_value
from carryover.operators.joins import (
    exclude_existing,
    keep_members,
    lookup_by_name,
    pair_by_rank,
    materialize_with_join_hint,
)
from carryover.operators.ordering import assign_next_ids, distinct_first_seen
from carryover.operators.reshape import aggregate, union_all
from carryover.plans.stamps import stamp_audit
from carryover.schema import PLACE_COLUMNS

PLACE_LEVELS = ("uf", "locd", "bairro")
PLACE_KEY = ["kind", "parent", "nome"]


def distinct_places(customers: DataFrame) -> DataFrame:
    """Return each distinct (kind, parent, name) with its `first_row` and `n_customers`.

    Neighbourhoods with an empty city name are excluded. Supports streaming DataFrames.
    """
    unpivot_expr = "stack(3, 'uf', '', state, 'locd', state, city, 'bairro', city, neighbourhood) AS (kind, parent, name)"
    unpivoted = customers.selectExpr("src_row", unpivot_expr).filter(
        "kind <> 'bairro' OR parent <> ''"
    )
    places = distinct_first_seen(unpivoted, ["kind", "parent", "name"], "src_row")
    return places.withColumnRenamed("n_rows", "n_customers")


def assign_place_ids(
    customers: DataFrame, unidgeo: DataFrame, loaded_places: DataFrame | None = None
) -> DataFrame:
    """Assign ids to new places, ordered by level and then by first occurrence.

    Returns (kind, parent, nome, idunidgeo). Places already in `loaded_places` are excluded.
    """
    # Deduplicate addresses first, so the unpivot doesn't triple every customer row.
    addresses = distinct_first_seen(
        customers, PLACE_COLUMNS, "src_row"
    ).withColumnRenamed("first_row", "src_row")
    places = distinct_places(addresses).selectExpr(
        "kind",
        "parent",
        "name AS nome",
        f"array_position(array{PLACE_LEVELS!r}, kind) AS level",
        "first_row",
    )
    if loaded_places is not None:
        places = exclude_existing(places, loaded_places, PLACE_KEY)
    return assign_next_ids(unidgeo, places, ["level", "first_row"]).drop(
        "level", "first_row"
    )


def place_rows(new_places: DataFrame, run_time: datetime) -> DataFrame:
    """Build the new `unidgeo` rows."""
    return stamp_audit(
        new_places.selectExpr("idunidgeo", "nome"), run_time, changed=False
    )


def state_rows(new_places: DataFrame, places: DataFrame, uf: DataFrame) -> DataFrame:
    """Build the new `uf` rows from every place, existing or new and at any level, whose name matches a state."""
    state_name_matches = keep_members(
        places, filter_value(new_places, "kind", "uf"), ["nome"]
    )
    return state_name_matches.selectExpr("idunidgeo AS iduf", "nome AS sigla").join(
        uf, "iduf", "left_anti"
    )


def city_rows(
    new_places: DataFrame,
    places: DataFrame,
    states: DataFrame,
    locd: DataFrame,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Build the new `locd` rows. `places` and `states` are the full post-load tables.

    A place `added_as` a city remains eligible as one even if its name also classified it as a state.
    """
    cities = filter_value(new_places, "kind", "locd")
    return _build_level_rows(
        cities, places, [states, locd], skew, reserved="added_as <=> 'locd'"
    )


def neighbourhood_rows(
    new_places: DataFrame,
    places: DataFrame,
    states: DataFrame,
    cities: DataFrame,
    bairro: DataFrame,
    skew: KeySkew | None = None,
) -> DataFrame:
    """Build the new `bairro` rows. `places`, `states` and `cities` are the full post-load tables."""
    return _build_level_rows(
        filter_value(new_places, "kind", "bairro"),
        places,
        [states, cities, bairro],
        skew,
    )


def find_place(
    df: DataFrame,
    column: str,
    places: DataFrame,
    level: DataFrame,
    ignore_case: bool = False,
) -> DataFrame:
    """Add the level's key column, holding the lowest place id in that level whose name matches `column`.

    The lookup table is measured first to choose a join strategy. It is usually small enough to
    broadcast, which avoids shuffling `df`.
    """
    key = level.columns[0]
    level_names = places.selectExpr(f"idunidgeo AS {key}", "nome").join(
        level, key, "left_semi"
    )
    min_ids, join_hint = materialize_with_join_hint(
        aggregate(level_names, ["nome"], **{key: f"min({key})"})
    )
    return lookup_by_name(df, column, min_ids.hint(join_hint), "nome", key, ignore_case)


def _build_level_rows(
    new_places: DataFrame,
    places: DataFrame,
    levels: list[DataFrame],
    skew: KeySkew | None,
    reserved: str = "false",
) -> DataFrame:
    """Build the new rows for the last table in `levels`, each linked to its parent level by name.

    Each new place is matched to the first place with the same name that satisfies `reserved` or is
    not yet in any of the levels. The match may be an older, unclassified place rather than itself.
    """
    *_, parent_level, level = levels
    classified_ids = union_all(
        table.selectExpr(f"{table.columns[0]} AS classified") for table in levels
    )
    candidates = places.join(
        classified_ids, expr(f"idunidgeo = classified AND NOT {reserved}"), "left_anti"
    ).drop("added_as")
    requests = new_places.selectExpr("nome", "parent", "idunidgeo AS mention")
    matched = pair_by_rank(
        requests, candidates, ["nome"], ["mention"], ["idunidgeo"], crowding=skew
    )
    return find_place(matched, "parent", places, parent_level).selectExpr(
        f"idunidgeo AS {level.columns[0]}", parent_level.columns[0]
    )
