"""Report entry points that run against an extract folder and its staging dump."""

from pyspark.sql import DataFrame, SparkSession

from billrelay.defaults import WINDOW
from billrelay.parameters import DayWindow, Scope
from billrelay.plans.discovery import discover_bills
from billrelay.reports import estimates, finance, linkage, progress
from billrelay.sources.extracts import Extracts, StagingDump


def work_counts(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Count bills in the window that are pending staging, pending publication or published, per scope and overall."""
    return progress.work_counts(
        Extracts(spark, folder), StagingDump(spark, folder).ledger, window
    )


def days_to_rerun(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Return the days that need a rerun due to late, missed or stalled bills, with the unstaged amount."""
    return progress.days_to_rerun(
        Extracts(spark, folder), StagingDump(spark, folder).ledger, window
    )


def publish_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return settlement-to-delivery latency and the number of bills delivered by the next day."""
    return progress.publish_delay(StagingDump(spark, folder).ledger)


def daily_bill_totals(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Return daily control totals and subtotals of eligible bills, for reconciling deliveries."""
    return finance.daily_bill_totals(
        discover_bills(Extracts(spark, folder), Scope.ALL, window)
    )


def monthly_fund_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate insurance fund claims by month, scheme and region, including the unpublished amount."""
    dump = StagingDump(spark, folder)
    return finance.monthly_fund_claims(dump.ledger, dump.read)


def bill_fee_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each staged bill's fees by charge category and coverage level."""
    dump = StagingDump(spark, folder)
    return finance.bill_fee_categories(dump.ledger, dump.read)


def approx_insured_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of insured patients per month and scheme, and across all months."""
    return estimates.estimate_insured_persons(Extracts(spark, folder).insurer("visit"))


def approx_fee_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate line amount quantiles per inpatient item, as thresholds for detecting mistyped charges."""
    return estimates.estimate_fee_amount_quantiles(
        Extracts(spark, folder)["inpatient_fees"]
    )


def receipt_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each outpatient receipt to the root of its chain, with the chain's net amount."""
    return linkage.resolve_receipt_chains(
        Extracts(spark, folder)["outpatient_settlements"]
    )


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group encounters linked by a shared card or identity number, to find inconsistent identities."""
    return linkage.resolve_identity_groups(Extracts(spark, folder)["encounters"])
