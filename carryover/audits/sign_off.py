"""Summary reports and samples for load sign-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, xxhash64

from carryover.functions.money import sum_money, sum_positive
from carryover.operators.filters import keep_positive
from carryover.operators.ordering import top_k_per_key
from carryover.operators.reshape import aggregate, alias_columns, union_all
from carryover.plans.cleaning import FREE_ACCESS
from carryover.plans.valuation import courtesy_credit, opening_balance, parse_credits
from carryover.runtime.scratch import materialize
from carryover.schema import PLACE_COLUMNS


def rate_scenarios(
    customers: DataFrame,
    tariffs: DataFrame,
    proposed_rate: float,
    rates_per_scan: int = 256,
) -> DataFrame:
    """Compute customer credit and debt totals at the proposed rate and at each tariff's price.

    Rates are collected in batches of `rates_per_scan`, with one scan of the customers per batch.
    """
    spark = customers.sparkSession
    # An all-zero row affects no aggregate, but guarantees a result row per rate even with no customers.
    zero_row = spark.sql(
        "SELECT 0D AS time_hours, 0D AS promo_hours, 0D AS prepaid, 0D AS owed"
    )
    credits = parse_credits(customers).selectExpr(*zero_row.columns).union(zero_row)
    tariff_rates = tariffs.filter("valor > 0 AND valor < double('inf')").selectExpr(
        "valor AS rate"
    )
    rates = (
        tariff_rates.union(zero_row.select(lit(float(proposed_rate))))
        .distinct()
        .orderBy("rate")
    )

    scenarios = []
    while True:
        rate_batch = [row.rate for row in rates.take(rates_per_scan + 1)]
        credits_by_rate = credits.withColumn(
            "rate", explode(lit(rate_batch[:rates_per_scan]))
        )
        valued = credits_by_rate.transform(opening_balance, col("rate")).transform(
            courtesy_credit, col("rate")
        )
        totals = aggregate(
            valued,
            ["rate"],
            n_in_credit="count_if(balance > 0)",
            n_in_debt="count_if(balance < 0)",
            **_build_money_aggregates(),
        ).select(
            "rate",
            "n_in_credit",
            "credit_total",
            "n_in_debt",
            "debt_total",
            "courtesy_total",
        )
        if len(rate_batch) <= rates_per_scan:
            return union_all([*scenarios, totals])
        scenarios.append(materialize(totals))
        rates = rates.filter(col("rate") >= rate_batch[-1])


def credit_by_place(valued: DataFrame) -> DataFrame:
    """Roll up customer counts, credit and debt by neighbourhood, city and state, with the grand total at `depth` 0."""
    free_count = count_if(col("account_type") == FREE_ACCESS)
    money_aggs = _build_money_aggregates()
    # Pre-aggregate by neighbourhood so the rollup doesn't expand every customer row fourfold.
    leaf_totals = aggregate(
        valued, PLACE_COLUMNS, n_customers="count(*)", n_free=free_count, **money_aggs
    )
    rollup_aggs = {name: F.sum(name) for name in ("n_customers", "n_free")} | {
        name: sum_money(col(name)) for name in money_aggs
    }
    return (
        leaf_totals.rollup(*PLACE_COLUMNS)
        .agg(*alias_columns(rollup_aggs))
        .selectExpr(
            f"{' + '.join(f'int({level} IS NOT NULL)' for level in PLACE_COLUMNS)} AS depth",
            *(f"coalesce({level}, '') AS {level}" for level in PLACE_COLUMNS),
            *rollup_aggs,
        )
    )


def top_balances_per_sheet(valued: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` opening balances per sheet, with their share of the sheet's total positive balance."""
    positive_balances = keep_positive(valued, "balance").selectExpr(
        "src_file", "src_row", "username", "balance"
    )
    top_balances = top_k_per_key(
        positive_balances, ["src_file"], [desc("balance"), "src_row"], k, "position"
    )
    totals = aggregate(positive_balances, ["src_file"], total=sum_money(col("balance")))
    return top_balances.join(totals, "src_file").selectExpr(
        "src_file",
        "position",
        "src_row",
        "username",
        "balance",
        "balance / total AS share",
    )


def review_sample(valued: DataFrame, per_sheet: int = 10, seed: int = 0) -> DataFrame:
    """Sample customers at random, stratified by sheet. `weight` is the number of customers each row represents.

    Rows are selected by a hash of the row number, so the sample is independent of physical row order.
    """
    customers = valued.selectExpr("src_row", "src_file", "username", "balance")
    sampled = top_k_per_key(
        customers,
        ["src_file"],
        [xxhash64(lit(seed), "src_row"), "src_row"],
        per_sheet,
        "draw",
    )
    weights = aggregate(
        customers, ["src_file"], weight=f"count(*) / least(count(*), {per_sheet})"
    )
    return sampled.join(weights, "src_file").selectExpr(*customers.columns, "weight")


def _build_money_aggregates() -> dict[str, Column]:
    balance = col("balance")
    return {
        "credit_total": sum_positive(balance),
        "debt_total": sum_positive(-balance),
        "courtesy_total": sum_positive(col("courtesy")),
    }
