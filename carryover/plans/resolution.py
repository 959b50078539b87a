"""Resolve which people may receive a customer's credits, documents and contacts.

A customer's *holders* are the people with the same name who have the customer's login at the
customer's position in login order (`turn`). Customers and holders with the same name and login form
a *pool*. Nearly every pool is one customer and the person created from them, but a generic walk-in
name with a guest login can be a hot key covering a large share of an export.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnull

from carryover.operators.allocation import allocate_slots
from carryover.operators.crowding import KeySkew
from carryover.operators.joins import lookup_by_id, pair_by_rank, with_group_aggregates
from carryover.operators.ordering import with_running_aggregates, get_min_id
from carryover.operators.reshape import aggregate
from carryover.runtime.scratch import materialize, materialize_measuring
from carryover.runtime.session import get_max_group_rows
from carryover.schema import NAME_COLUMNS


@dataclass(frozen=True)
class HolderPools:
    """A materialized table of all pool members, with its metadata.

    A customer row has `src_row`, its login order as `turn`, and the person granted its login as
    `holder`. A person who had the login before the load has a row with a null `turn`. Every row has
    a `pool` id, which is the pool's lowest `turn`, and is `contested` if the pool has multiple rows.
    `overlapping` indicates whether a person may be a holder in two pools. Ids of the people inserted
    by the load start at `first_new`.
    """

    members: DataFrame
    crowding: KeySkew
    overlapping: bool
    first_new: int

    @property
    def resolved(self) -> DataFrame:
        """Each customer with the resolved person `idpessoa`: their lowest holder id, or null if there is none."""
        return self.members.filter("turn IS NOT NULL").selectExpr(
            "src_row", "turn AS login_order", "login", "idpessoa", "is_existing"
        )

    @property
    def login_rows(self) -> DataFrame:
        """The rows to insert into `login`. Passwords are not migrated."""
        return self.members.filter("grantee IS NOT NULL").selectExpr(
            "grantee AS idlogin", "login"
        )

    def turns(
        self, requests: DataFrame, existing_records: DataFrame, **flag_conditions: str
    ) -> DataFrame:
        """Join the pool members to the customers' requests on `src_row`.

        `existing_records` are rows that people already have, keyed by `idpessoa`. Each keyword argument
        is a SQL condition on those rows and adds a flag that is true if any of the holder's records match.
        """
        flag_aggs = {
            flag: f"bool_or({condition})" for flag, condition in flag_conditions.items()
        }
        holder_flags = aggregate(
            existing_records.withColumnRenamed("idpessoa", "holder"),
            ["holder"],
            **flag_aggs,
        )
        members = self.members.selectExpr(
            "pool", "turn", "contested", "holder", "src_row"
        )
        flagged_members = lookup_by_id(members, holder_flags, "holder", self.first_new)
        # Rows with a null turn have no request. Use their holder as the join key to avoid null-key skew.
        join_condition = expr(
            "coalesce(src_row, holder) = requester AND turn IS NOT NULL"
        )
        keyed_requests = requests.withColumnRenamed("src_row", "requester").selectExpr(
            "*", "true AS asks"
        )
        # A single-member pool affects no other customer, so its row can be dropped if it has no request.
        return (
            flagged_members.join(keyed_requests, join_condition, "left")
            .filter("asks OR contested")
            .drop("requester")
        )

    def count_through(self, df: DataFrame, **conditions: str) -> DataFrame:
        """Add a running count per condition within each pool, ordered by `turn` and including the current row."""
        indicators = {
            name: expr(f"bigint(({condition}) IS TRUE)")
            for name, condition in conditions.items()
        }
        exclusive_counts = with_running_aggregates(
            df.filter("contested"),
            ["pool"],
            ["turn", "holder"],
            self.crowding,
            sums=indicators,
        )
        inclusive_counts = exclusive_counts.withColumns(
            {name: col(name) + value for name, value in indicators.items()}
        )
        return inclusive_counts.unionByName(
            df.filter("NOT contested").withColumns(indicators)
        )

    def place(self, requests: DataFrame, excluded_people: DataFrame) -> DataFrame:
        """Assign each request, in login order, the lowest unassigned holder not in `excluded_people`.

        Returns only the matched requests, with `login_order` and the assigned holder as `idpessoa`.
        """

        def assign_holders(
            pools: HolderPools, prior_results: DataFrame | None
        ) -> DataFrame:
            unavailable = (
                excluded_people
                if prior_results is None
                else excluded_people.select("idpessoa").union(
                    prior_results.select("idpessoa")
                )
            )
            candidates = pools.turns(requests, unavailable, barred="true").withColumn(
                "slot", expr("if(barred, NULL, holder)")
            )
            allocations = allocate_slots(
                materialize(candidates.drop("holder", "barred")), pools.crowding
            )
            return allocations.selectExpr(
                *requests.columns, "turn AS login_order", "slot AS idpessoa"
            )

        return self.decide(assign_holders)

    def decide(
        self, resolver: Callable[[HolderPools, DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Run `resolver(pools, prior_results)`, which may assume that no two pools share a holder.

        Pools are usually disjoint, so one pass is enough. However, a person whose login equals their own
        id is also a holder for the empty login. Empty usernames sort first, so in that case those customers
        are resolved in a first pass, and the results are passed to a second pass over the rest.
        """
        if not self.overlapping:
            return resolver(self, None)
        first_pass = resolver(
            replace(self, members=self.members.filter("turn IS NULL OR unnamed")), None
        )
        prior_results = materialize(
            first_pass.join(self.resolved.filter("login = ''"), "src_row", "left_semi")
        )
        return resolver(
            replace(self, members=self.members.filter("login <> ''")), prior_results
        ).unionByName(prior_results)


def build_holder_pools(
    final_logins: DataFrame,
    people: DataFrame,
    existing_logins: DataFrame,
    names: KeySkew,
) -> HolderPools:
    """Assign the final logins to people and group customers with their holders into pools.

    `people` contains everyone after the load, `existing_logins` is the `login` table before the load,
    and `names` describes the key skew of the name columns.
    """
    customers = final_logins.selectExpr(
        *NAME_COLUMNS,
        "login",
        "src_row",
        "login_order AS turn",
        "username = '' AS unnamed",
    )
    login_lookup = existing_logins.selectExpr(
        "idlogin AS idpessoa", "login AS held", "true AS has_login"
    )
    first_new_id = get_min_id(people.filter("NOT is_existing"), "idpessoa")
    people = lookup_by_id(
        people.dropna(subset=NAME_COLUMNS), login_lookup, "idpessoa", first_new_id
    )
    existing_holders = people.filter("held <> ''").selectExpr(
        *NAME_COLUMNS,
        "explode(if(held = string(idpessoa), array(held, ''), array(held))) AS login",
        "idpessoa AS holder",
        "is_existing AS holder_existed",
    )
    members = customers.unionByName(existing_holders, allowMissingColumns=True)
    without_login = people.filter("has_login IS NULL").selectExpr(
        *NAME_COLUMNS, "idpessoa AS grantee", "is_existing AS grantee_existed"
    )

    members, metrics = materialize_measuring(
        names.apart(NAME_COLUMNS, _assign_logins_and_group, members, without_login),
        largest=expr("coalesce(max(n_members), 0)"),
        overlapping=expr("bool_or(turn IS NULL AND login = string(holder)) IS TRUE"),
    )
    if metrics["largest"] <= get_max_group_rows(members.sparkSession):
        return HolderPools(
            members, KeySkew(metrics["largest"]), metrics["overlapping"], first_new_id
        )
    return HolderPools(
        members,
        KeySkew.measure(members.filter("contested"), ["pool"]),
        metrics["overlapping"],
        first_new_id,
    )


def count_holders(pools: HolderPools) -> DataFrame:
    """Return `HolderPools.resolved` plus `n_holders`, the running holder count at each customer's `turn`."""
    holder_counts = pools.count_through(
        pools.members, n_holders="holder IS NOT NULL"
    ).filter("turn IS NOT NULL")
    return holder_counts.selectExpr(
        "src_row",
        "turn AS login_order",
        "login",
        "idpessoa",
        "n_holders",
        "is_existing",
    )


def _assign_logins_and_group(
    members: DataFrame, without_login: DataFrame, names: KeySkew
) -> DataFrame:
    """Assign each login, in login order, to the first same-name person (existing or new) without one, then build pools."""
    # Existing holders are included only to share the shuffle. They sort after the customers and are assigned nothing.
    flagged_members = members.withColumn("bystander", isnull("turn"))
    order_by = ["bystander", "turn", "holder", "login"]
    paired = pair_by_rank(
        flagged_members,
        without_login,
        NAME_COLUMNS,
        order_by,
        ["grantee"],
        "left",
        names,
    )
    assignments = paired.selectExpr(
        *NAME_COLUMNS,
        "login",
        "src_row",
        "turn",
        "unnamed",
        "if(bystander, NULL, grantee) AS grantee",
        "CASE WHEN bystander THEN holder WHEN login <> '' THEN grantee END AS holder",
        "CASE WHEN bystander THEN holder_existed WHEN login <> '' THEN grantee_existed END AS holder_existed",
    )
    # Logins are assigned in ascending id order, so a pool's lowest holder is present from its first turn.
    pool_aggs = {
        "pool": "min(turn)",
        "n_members": "count(*)",
        "idpessoa": "min(holder)",
        "is_existing": "bool_or(holder_existed IS TRUE)",
    }
    if names.any:
        pooled = with_group_aggregates(
            materialize(assignments),
            [*NAME_COLUMNS, "login"],
            ["turn", "holder"],
            **pool_aggs,
        )
    else:
        pool_window = Window.partitionBy(*NAME_COLUMNS, "login")
        pooled = assignments.withColumns(
            {
                name: expr(agg_expr).over(pool_window)
                for name, agg_expr in pool_aggs.items()
            }
        )
    return (
        pooled.filter("pool IS NOT NULL")
        .selectExpr("*", "n_members > 1 AS contested")
        .drop(*NAME_COLUMNS, "holder_existed")
    )
