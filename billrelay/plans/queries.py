"""Standalone queries that run the billing rules on a folder of extracts to preview a job's output.

The folder also contains a staging dump. The ``stage_*`` queries build records for every bill in its
ledger, regardless of state, and return the valid ones. The ``exchange_*`` queries build the exchange
rows for the bills that are pending publication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billrelay import defaults
from billrelay.codes import PUBLISHING
from billrelay.operators.rows import filter_valid_rows, rejected
from billrelay.parameters import DayWindow, Scope, audit_time
from billrelay.plans import inpatient, outpatient
from billrelay.plans.catalogue import map_items
from billrelay.plans.discovery import discover_bills
from billrelay.plans.exchange import ExchangeRows, with_bill_record
from billrelay.plans.pricing import price_lines
from billrelay.plans.staging import Builder
from billrelay.plans.worklist import (
    filter_pending_publish,
    plan_publishing,
    plan_staging,
)
from billrelay.runtime import materialize, materialized, new_scratch_path
from billrelay.sources.exchange_layouts import EXCHANGE_LAYOUTS
from billrelay.sources.extracts import Extracts, StagingDump
from billrelay.sources.staging_layouts import (
    BILL_DAY,
    BILL_ID,
    INPATIENT_KEY,
    OUTPATIENT_KEY,
    SOURCE_KEY,
    INPATIENT_COLUMNS,
    SURGERY,
    VISIT_ID,
)
from billrelay.sources.stores import StagingStore

_CLASS_COLUMNS = ("bill_time", "self_funded_flag", "rhred_flag")


def discover_outpatient_bills(
    spark: SparkSession, folder: str, window: DayWindow = defaults.WINDOW
) -> DataFrame:
    """Return settled, invoiced outpatient bills in the window, with self-funded and reversal flags."""
    return discover_bills(Extracts(spark, folder), Scope.OUTPATIENT, window).select(
        *OUTPATIENT_KEY, *_CLASS_COLUMNS
    )


def discover_inpatient_bills(
    spark: SparkSession, folder: str, window: DayWindow = defaults.WINDOW
) -> DataFrame:
    """Return settled, invoiced inpatient bills in the window, with self-funded and reversal flags."""
    return discover_bills(Extracts(spark, folder), Scope.INPATIENT, window).select(
        *INPATIENT_KEY, *_CLASS_COLUMNS
    )


def plan_work(
    spark: SparkSession, folder: str, window: DayWindow = defaults.WINDOW
) -> DataFrame:
    """Return the staging worklist: new bills (state '0') and partially staged bills (state '1') with existing IDs."""
    bills = discover_bills(Extracts(spark, folder), Scope.ALL, window)
    existing_ids = (
        col(f"resumed.{name}").alias(f"resumed_{name}") for name in (BILL_ID, VISIT_ID)
    )
    worklist = plan_staging(
        bills, StagingDump(spark, folder).ledger, window, defaults.INSTITUTION
    )
    return worklist.select(*SOURCE_KEY, *_CLASS_COLUMNS, "upload_stas", *existing_ids)


def pending_publish(
    spark: SparkSession, folder: str, window: DayWindow = defaults.WINDOW
) -> DataFrame:
    """Return the publishing worklist. ``is_retry`` marks bills whose earlier exchange rows must be replaced."""
    pending = plan_publishing(StagingDump(spark, folder).ledger, Scope.ALL, window)
    is_retry = (col("upload_stas") == PUBLISHING).alias("is_retry")
    return pending.select(
        BILL_ID,
        VISIT_ID,
        *SOURCE_KEY,
        "bill_time",
        "rhred_flag",
        "self_funded_flag",
        "upload_stas",
        is_retry,
    )


def catalogue_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each hospital item code to the single insurance catalogue entry used to report it."""
    return map_items(Extracts(spark, folder)).drop("catalogue_code")


def priced_outpatient_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every outpatient line with the exact unit price, quantity and amount charged by the hospital."""
    return price_lines(Extracts(spark, folder))


def _build_records(
    spark: SparkSession, folder: str, find_bills: Builder, builder: Builder
) -> DataFrame:
    extracts = Extracts(spark, folder)
    return builder(extracts, find_bills(extracts, StagingDump(spark, folder).ledger))


def _select_valid_records(records: DataFrame) -> DataFrame:
    return filter_valid_rows(records).drop(BILL_DAY)


def _round_trip_through_staging(
    table: str, records: DataFrame, store_folder: str | None
) -> DataFrame:
    """Write records to a new staging store, which quarantines the rejects, and read back the valid ones."""
    spark = records.sparkSession
    store = StagingStore.create(
        spark, store_folder or new_scratch_path(spark, "staging")
    )
    store.append(table, records)
    return store.read(table)


def _stage_period_fees(
    spark: SparkSession, folder: str, builder: Builder, store_folder: str | None
) -> DataFrame:
    """Stage inpatient fees. The bills are materialized because their periods are first counted and then joined."""
    extracts = Extracts(spark, folder)
    with materialized(
        inpatient.with_settlement(extracts, StagingDump(spark, folder).ledger)
    ) as bills:
        return _round_trip_through_staging(
            "fee", builder(extracts, bills), store_folder
        )


def stage_outpatient_visits_insured(spark: SparkSession, folder: str) -> DataFrame:
    """Build visit records for insured outpatient bills from the registration, insurer visit and doctor."""
    visits = _build_records(
        spark, folder, outpatient.with_settlement, outpatient.insured_visits
    )
    return _select_valid_records(visits).drop(*INPATIENT_COLUMNS)


def stage_outpatient_visits_self_funded(spark: SparkSession, folder: str) -> DataFrame:
    """Build visit records for self-funded outpatient bills, with blank insurance fields."""
    visits = _build_records(
        spark, folder, outpatient.with_settlement, outpatient.self_funded_visits
    )
    return _select_valid_records(visits).drop(*INPATIENT_COLUMNS)


def stage_outpatient_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Build outpatient bill records with the total, signed insurer amounts, invoice and any reversed invoice."""
    return _select_valid_records(
        _build_records(
            spark, folder, outpatient.with_settlement, outpatient.bill_records
        )
    )


def stage_outpatient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Build diagnosis records for outpatient bills, with the main diagnosis flag and doctor name."""
    bills = StagingDump(spark, folder).ledger.filter(Scope.OUTPATIENT.holds_bill())
    return _select_valid_records(outpatient.diagnoses(Extracts(spark, folder), bills))


def stage_outpatient_fees_insured(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Build fee records for insured outpatient bills, writing rejects to a new staging store at ``store``."""
    fees = _build_records(
        spark, folder, outpatient.with_settlement, outpatient.insured_fees
    )
    return _round_trip_through_staging("fee", fees, store).drop(
        "fee_detl_id", "hosp_appr_flag"
    )


def stage_outpatient_fees_self_funded(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Build fee records for self-funded outpatient bills, writing rejects to a new staging store at ``store``."""
    fees = _build_records(
        spark, folder, outpatient.with_settlement, outpatient.self_funded_fees
    )
    return _round_trip_through_staging("fee", fees, store).drop(
        "fee_detl_id", "hosp_appr_flag"
    )


def stage_inpatient_visits_insured(spark: SparkSession, folder: str) -> DataFrame:
    """Build visit records for insured inpatient bills, with maternity, discharge and ward fields."""
    return _select_valid_records(
        _build_records(
            spark, folder, inpatient.with_settlement, inpatient.insured_visits
        )
    )


def stage_inpatient_visits_self_funded(spark: SparkSession, folder: str) -> DataFrame:
    """Build visit records for self-funded inpatient bills from the admission. A matching doctor is required."""
    return _select_valid_records(
        _build_records(
            spark, folder, inpatient.with_settlement, inpatient.self_funded_visits
        )
    )


def stage_inpatient_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Build inpatient bill records. Reversals use the original bill's invoice and negate its amounts."""
    return _select_valid_records(
        _build_records(spark, folder, inpatient.with_settlement, inpatient.bill_records)
    )


def stage_inpatient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Build discharge diagnosis records for inpatient bills."""
    bills = StagingDump(spark, folder).ledger.filter(Scope.INPATIENT.holds_bill())
    return _select_valid_records(inpatient.diagnoses(Extracts(spark, folder), bills))


def stage_inpatient_fees_insured(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Build fee records for insured inpatient bills, writing rejects to a new staging store at ``store``."""
    return _stage_period_fees(spark, folder, inpatient.insured_fees, store)


def stage_inpatient_fees_self_funded(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Build fee records for self-funded inpatient bills, writing rejects to a new staging store at ``store``."""
    return _stage_period_fees(spark, folder, inpatient.self_funded_fees, store)


def stage_inpatient_surgeries(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Build inpatient surgery records with their source IDs, writing rejects to a new staging store at ``store``."""
    bills = StagingDump(spark, folder).ledger.filter(Scope.INPATIENT.holds_bill())
    surgeries = materialize(inpatient.surgeries(Extracts(spark, folder), bills))
    _round_trip_through_staging("surgery", rejected(surgeries), store)
    detail_cols = (
        name for name in SURGERY.columns if name not in (SURGERY.key, VISIT_ID)
    )
    return filter_valid_rows(surgeries).select(VISIT_ID, "surgery_xh", *detail_cols)


def _build_exchange_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    dump = StagingDump(spark, folder)
    bills = with_bill_record(filter_pending_publish(dump.ledger), dump.read)
    exchange_rows = ExchangeRows(
        bills, dump.read, defaults.INSTITUTION, audit_time(defaults.RUN_TIME)
    )
    return exchange_rows.table(table).selectExpr(*EXCHANGE_LAYOUTS[table].columns)


def exchange_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Build each staged bill's header: visit, invoice, amounts, institution codes and child row counts."""
    return _build_exchange_rows(spark, folder, "header")


def exchange_bill_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build each staged bill's file row, which tells the insurer where to fetch the invoice."""
    return _build_exchange_rows(spark, folder, "file")


def exchange_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Build diagnosis rows for staged bills, each with its bill's invoice code and number."""
    return _build_exchange_rows(spark, folder, "diagnosis")


def exchange_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Build fee rows for staged bills, each with the visit ID and its bill's invoice code and number."""
    return _build_exchange_rows(spark, folder, "fee")


def exchange_surgeries(spark: SparkSession, folder: str) -> DataFrame:
    """Build surgery rows for staged inpatient bills, each with its bill's invoice code and number."""
    return _build_exchange_rows(spark, folder, "surgery")


def exchange_bill_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build each staged bill's status row: invoice identifiers, reversal flag and reimbursement flags."""
    return _build_exchange_rows(spark, folder, "status")


def exchange_settlement_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Build rows linking each staged bill's invoice to its insurer settlement, with patient, amounts and diagnoses."""
    return _build_exchange_rows(spark, folder, "relation")
