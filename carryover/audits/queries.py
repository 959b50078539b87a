"""Predefined audit queries for the standard load of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.audits import (
    acceptance,
    estimates,
    integrity,
    losses,
    matching,
    reconciliation,
    side_effects,
    sign_off,
    validation,
)
from carryover.dataset import Dataset
from carryover.plans import jobs
from carryover.runtime.scratch import new_scratch_path
from carryover.sources.snapshot import publish_snapshot


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of the cells that would be misparsed or cause a customer to be dropped."""
    findings = validation.validate_export(Dataset(spark, data_dir).raw_export)
    return publish_snapshot(
        {"findings": findings}, new_scratch_path(spark, "validation")
    )["findings"]


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each follow-up file as accepted or rejected based on the field count and quoting of its lines."""
    return validation.validate_csv_files(Dataset(spark, data_dir).lines)


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, repeated values and value lengths for each of the export's 36 columns."""
    return validation.profile_export(Dataset(spark, data_dir).export)


def check_target_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orphaned foreign key values in the existing target."""
    return integrity.check_target_integrity(Dataset(spark, data_dir).target.open())


def verify_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, read the delivery back, and count customers per sheet, field and verification outcome."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "delivery")
    jobs.migrate_export(
        spark,
        dataset.export_path,
        data_dir,
        folder,
        dataset.load.rate,
        dataset.load.run_time,
    )
    return acceptance.verify_delivery(
        dataset.export, dataset.load.rate, folder, new_scratch_path(spark, "report")
    )["outcomes"]


def flatten_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the existing target to one row per person, for comparison with an export."""
    return integrity.flatten_target(Dataset(spark, data_dir).target.open())


def match_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where `%` and `_` in a customer's name or login would match other people as LIKE wildcards."""
    return matching.match_name_patterns(Dataset(spark, data_dir).migration)


def match_existing_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers may already exist in the target, by login, taxpayer number or name."""
    dataset = Dataset(spark, data_dir)
    return matching.match_existing_people(dataset.customers, dataset.target)


def match_existing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the export's states, cities and neighbourhoods to the target's places by name."""
    dataset = Dataset(spark, data_dir)
    return matching.match_existing_places(dataset.customers, dataset.target)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's rows by load outcome."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_rows(
        dataset.raw_export, dataset.migration.pools.resolved
    )


def trace_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each customer's balance and courtesy credit through the load, for customer support."""
    return reconciliation.trace_credits(Dataset(spark, data_dir).migration)


def reconcile_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts posted and the amounts lost, broken down by reason."""
    return reconciliation.reconcile_money(Dataset(spark, data_dir).migration)


def double_posted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are posted more than once because they are duplicated in the export."""
    return reconciliation.double_posted_accounts(Dataset(spark, data_dir).migration)


def client_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's balance after the load."""
    return reconciliation.client_balances(Dataset(spark, data_dir).migration)


def existing_people_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts and updates that the load would make for people already in the target."""
    return reconciliation.existing_people_changes(Dataset(spark, data_dir).migration)


def lost_time_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time credit that is valued at zero because of its format, with its intended value."""
    dataset = Dataset(spark, data_dir)
    return losses.lost_time_credit(dataset.customers, dataset.load.rate)


def dropped_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debts that are dropped because negative balances get no ledger entry."""
    pools, valued = Dataset(spark, data_dir).migration.together("pools", "valued")
    return losses.dropped_debts(valued, pools.resolved)


def lost_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated names and parent names that are not migrated."""
    return losses.lost_text(Dataset(spark, data_dir).customers)


def minors_without_guardian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who are minors on the load date and would be loaded without a guardian."""
    dataset = Dataset(spark, data_dir)
    return losses.minors_without_guardian(
        dataset.customers, dataset.load.run_time.date()
    )


def duplicate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logins that would belong to more than one person after the load."""
    return side_effects.duplicate_logins(Dataset(spark, data_dir).migration)


def crossed_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose details are linked to a same-name person instead of the one created from their row."""
    return side_effects.crossed_namesakes(Dataset(spark, data_dir).migration)


def free_access_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients who gain free access only because they share a name with another customer."""
    return side_effects.free_access_spillover(Dataset(spark, data_dir).migration)


def misplaced_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose contacts are linked to a city of the same name in another state."""
    return side_effects.misplaced_cities(Dataset(spark, data_dir).migration)


def misattached_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address details that are linked to the wrong contact, along with the correct contact."""
    return side_effects.misattached_addresses(Dataset(spark, data_dir).migration)


def rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit and debt at the standard rate and at each of the target's current prices."""
    dataset = Dataset(spark, data_dir)
    return sign_off.rate_scenarios(
        dataset.customers, dataset.target["vrfxtabhora"], dataset.load.rate
    )


def credit_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals by state, city and neighbourhood, with subtotals."""
    return sign_off.credit_by_place(Dataset(spark, data_dir).valued)


def top_balances_per_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's five largest opening balances, for its manager to confirm."""
    return sign_off.top_balances_per_sheet(Dataset(spark, data_dir).valued)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten random customers per sheet, for manual review against the legacy system."""
    return sign_off.review_sample(Dataset(spark, data_dir).valued)


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of usernames, names and taxpayer numbers, per state and overall."""
    return estimates.approx_distinct_cells(Dataset(spark, data_dir).customers)


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the opening balances, per state and overall."""
    return estimates.approx_balance_quantiles(Dataset(spark, data_dir).valued)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder and walk-in values, shared by at least 1% of customers."""
    return estimates.approx_hot_keys(Dataset(spark, data_dir).customers)


def approx_target_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many logins, names and taxpayer numbers appear in both the export and the target."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_target_overlap(dataset.customers, dataset.target)
