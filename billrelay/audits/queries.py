"""Entry points for running audits against an extracts folder and its staging dump."""

from pyspark.sql import DataFrame, SparkSession

from billrelay.audits import delivery, reconciliation, source_data, staged_data
from billrelay.runtime import materialize
from billrelay.sources.extracts import Extracts, StagingDump, read_delivered_rows


def blocked_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Report why settled bills cannot be staged, so missing invoices and insurer responses can be followed up."""
    return source_data.find_blocked_settlements(Extracts(spark, folder))


def missing_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """List the insurer responses and invoices missing for each blocked settlement."""
    return source_data.find_missing_evidence(Extracts(spark, folder))


def duplicate_insurer_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate insurer responses, which can fan out fee lines or conflict with each other."""
    return source_data.find_duplicate_responses(Extracts(spark, folder))


def source_time_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and range of parseable values in each source time column."""
    return source_data.profile_time_columns(Extracts(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count source rows with dangling references for each foreign key used in staging."""
    return source_data.count_dangling_references(Extracts(spark, folder))


def invoice_number_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find skipped and reused invoice numbers. The exchange identifies a bill by invoice code and number."""
    return source_data.find_invoice_number_anomalies(
        Extracts(spark, folder)["invoices"]
    )


def unmapped_item_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items with no catalogue entry to prioritize mapping fixes."""
    return source_data.rank_unmapped_items(Extracts(spark, folder))


def staged_bill_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged bills with missing records, no unique main diagnosis, or fees that do not sum to the total."""
    dump = StagingDump(spark, folder)
    return staged_data.find_bill_issues(dump.ledger, dump.read)


def staged_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged strings that exceed their declared column width."""
    return staged_data.find_width_violations(StagingDump(spark, folder).read)


def undeliverable_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged records that will never be delivered because their bill is unknown or partially staged."""
    dump = StagingDump(spark, folder)
    return staged_data.find_undeliverable_records(dump.ledger, dump.read)


def ledger_duplicate_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate bills in the ledger, which risk being delivered twice."""
    return staged_data.find_duplicate_bills(StagingDump(spark, folder).ledger)


def ledger_source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged or published bills whose source settlement is now missing, unsettled or has a different date."""
    return staged_data.detect_source_drift(
        Extracts(spark, folder), StagingDump(spark, folder).ledger
    )


def verify_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, duplicated, changed, miscounted or unexpected rows in the folder's exchange data."""
    dump = StagingDump(spark, folder)
    delivered_rows = materialize(
        delivery.with_owning_bill_id(
            read_delivered_rows(spark, folder), dump.ledger, dump.read
        )
    )
    return delivery.find_delivery_discrepancies(dump.ledger, dump.read, delivered_rows)


def reconcile_inpatient_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each inpatient settlement's total with the hospital and insurer line totals for its period."""
    return reconciliation.compare_inpatient_totals(Extracts(spark, folder))


def fee_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per admission, the fee lines covered by no settlement period or by multiple periods."""
    return reconciliation.compute_fee_coverage(Extracts(spark, folder))


def reconcile_outpatient_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find insurer outpatient line results that differ from the hospital's pricing or are duplicated."""
    return reconciliation.find_outpatient_line_mismatches(Extracts(spark, folder))


def reconcile_payment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Find insurer settlements whose fund, other, account and cash payments do not sum to the bill total."""
    return reconciliation.find_payment_split_mismatches(Extracts(spark, folder))


def reversal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversal to its original bill and flag whether the insurer confirmed the cancellation."""
    return reconciliation.find_reversal_pairs(Extracts(spark, folder))
