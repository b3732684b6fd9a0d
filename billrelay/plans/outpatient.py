"""Staging record builders for outpatient bills. See :mod:`billrelay.plans.records` for the shared logic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    rtrim,
    struct,
    try_sum,
    when,
)

from billrelay.codes import OUTPATIENT
from billrelay.functions.money import AMOUNT, PRICE, QUANTITY, negate_if
from billrelay.operators.keyed import KEY, first_per_key, splittable_join
from billrelay.operators.rows import repeat_rows, union_by_name
from billrelay.plans import pricing, records
from billrelay.plans.catalogue import with_catalogue_entry
from billrelay.plans.settlements import OUTPATIENT_FACTS, outpatient_settlements
from billrelay.sources.extracts import Extracts
from billrelay.sources.staging_layouts import BILL_DAY, BILL_ID, INPATIENT_COLUMNS

# An outpatient visit has no duration, so its end time equals its start time.
INSURER_VISIT_COLUMNS = {
    **records.INSURER_VISIT_COLUMNS,
    "endtime": "begntime",
    "ipt_otp_no": "ipt_otp_no",
}
_INSURER_RECEIPT = records.own_or_original_key("receipt", "original_receipt")
_DOCTOR = {"chfpdr_code": "ysdm", "chfpdr_name": "doctor.name"}


def with_settlement(
    extracts: Extracts, ledger: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join outpatient ledger rows to their settlements by receipt, producing the input bills for the builders."""
    settlements = outpatient_settlements(extracts).select(*OUTPATIENT_FACTS)
    return ledger.filter(col("mdtrt_type") == OUTPATIENT).join(
        settlements, rtrim("his_jssjh") == col("receipt"), how
    )


def _with_registration(extracts: Extracts, bills: DataFrame) -> DataFrame:
    registrations = extracts.registrations.select(
        "xh", "jssjh", "sfzh", "hzxm", "sex", "blh", "ysdm", "has_patient"
    )
    join_condition = (col("his_ghxh") == col("xh")) & (
        col("registration_receipt") == rtrim("jssjh")
    )
    return records.with_doctor(
        extracts.staff(OUTPATIENT), bills.join(registrations, join_condition, "left")
    )


def _registration_faults() -> dict[str, Column]:
    return {"no_registration": col("xh").isNull(), "no_patient": ~col("has_patient")}


def insured_visits(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build visit records from the registration and insurer visit. Reversals use the original bill's visit."""
    responses = records.get_first_responses(
        extracts.insurer("visit"), "rtrim(sjh)", INSURER_VISIT_COLUMNS
    )
    visits = _with_registration(extracts, bills.filter(records.is_insured()))
    return records.build_visit_records(
        records.join_lookup(visits, _INSURER_RECEIPT, responses, "answer"),
        {
            **{name: f"answer.{name}" for name in INSURER_VISIT_COLUMNS},
            "medrcdno": "blh",
            **_DOCTOR,
        },
        {**_registration_faults(), "no_insurer_visit": col("answer").isNull()},
        nullable=INPATIENT_COLUMNS,
    )


def self_funded_visits(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build visit records from the registration only, using the settlement time and blank insurance fields."""
    return records.build_visit_records(
        _with_registration(extracts, bills.filter(records.is_self_funded())),
        {"biz_sn": "xh", "begntime": "settled_at", "endtime": "settled_at", **_DOCTOR},
        _registration_faults(),
        nullable=INPATIENT_COLUMNS,
    )


def bill_records(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build bill records. A reversal has its own invoice, which references the cancelled invoice."""
    invoices = extracts["invoices"]
    invoices_by_receipt = first_per_key(
        invoices, "rtrim(sjh)", ["xh"], [*records.INVOICE_COLUMNS, "hcxh"]
    )
    invoices_by_id = invoices.select(col("xh").alias(KEY), "pjdm", "pjhm")

    bills = records.with_insurer_settlement(
        extracts, bills, _INSURER_RECEIPT, "rtrim(sjh)"
    )
    bills = records.join_lookup(bills, "receipt", invoices_by_receipt, "invoice")
    return records.build_bill_records(
        records.join_lookup(bills, "invoice.hcxh", invoices_by_id, "reversed_invoice")
    )


def diagnoses(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build diagnosis records, repeating a registration's diagnoses for each of its bills."""
    join_condition = col("ghxh") == col("his_ghxh")
    return records.build_diagnosis_records(
        extracts.staff(OUTPATIENT), bills, extracts["diagnoses"], join_condition
    )


def _charge_and_refund(output_col: str, charge_col: str, refund_col: str) -> Column:
    """Explode each row into a charge row and a refund row, distinguished by ``is_refund``.

    ``output_col`` is taken from ``charge_col`` and ``refund_col`` respectively.
    """
    cases = ((False, charge_col), (True, refund_col))
    return inline(
        array(
            *(
                struct(lit(flag).alias("is_refund"), col(c).alias(output_col))
                for flag, c in cases
            )
        )
    )


def _build_receipt_lines(extracts: Extracts) -> DataFrame:
    """Return each receipt's lines as both charges and refunds, with the line number used by the insurer."""
    registrations = extracts.registrations.select(
        rtrim("jssjh").alias("receipt"),
        col("xh").alias("registration"),
        _charge_and_refund("ghxh", "xh", "txh"),
    )
    registration_lines = extracts.lines("registration").selectExpr(
        "ghxh", "xh AS line", "xh AS feedetl_sn", "xmdm"
    )
    prescription_lines = extracts.lines("prescription").select(
        rtrim("jssjh").alias("receipt"),
        lit(0).alias("registration"),
        col("xh").alias("line"),
        "xmdm",
        "ypgg",
        _charge_and_refund("feedetl_sn", "xh", "tmxxh"),
    )
    return union_by_name(
        [
            registrations.join(registration_lines, "ghxh").drop("ghxh"),
            prescription_lines,
        ]
    )


def _get_confirmed_charges_and_refunds(
    extracts: Extracts, bills: DataFrame
) -> DataFrame:
    """Return each bill's charge row and refund row, keeping only those confirmed by the insurer.

    ``copies`` is the number of (visit, settlement) response pairs for the row's receipt, or (visit, cancellation)
    pairs for refunds. It is computed by multiplying counts, so the pairs are never materialized.
    """
    kinds = ("visit", "settlement", "cancellation")
    counts = (
        extracts.insurer(*kinds)
        .groupBy(rtrim("sjh").alias(KEY))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in kinds))
    )
    exploded_bills = bills.select(
        "*", _charge_and_refund("insurer_receipt", "receipt", "original_receipt")
    )
    confirmation_count = when(col("is_refund"), col("sent.cancellation")).otherwise(
        col("sent.settlement")
    )
    return (
        records.join_lookup(
            exploded_bills.filter("insurer_receipt IS NOT NULL"),
            "insurer_receipt",
            counts,
            "sent",
        )
        .withColumn("copies", col("sent.visit") * confirmation_count)
        .filter(col("copies") > 0)
    )


def insured_fees(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build fee records from the insurer's line results, with items mapped to the insurance catalogue.

    A receipt's own lines are charges. Lines it reverses from the original receipt are refunds and use the
    original results, negated. Lines with a zero insurer amount are excluded. Duplicate insurer responses
    produce correspondingly duplicated lines.
    """
    line_results = (
        extracts.insurer("line")
        .filter(col("det_item_fee_sumamt") != 0)
        .withColumns(
            {"result": col("xh"), "insurer_receipt": rtrim("sjh"), "price": col("pric")}
        )
    )
    lines = (
        _get_confirmed_charges_and_refunds(extracts, bills.filter(records.is_insured()))
        .join(_build_receipt_lines(extracts), ["receipt", "is_refund"])
        .join(line_results, ["insurer_receipt", "feedetl_sn"])
        .withColumn("quantity", negate_if(col("is_refund"), col("cnt")))
        .withColumn("amount", negate_if(col("is_refund"), col("det_item_fee_sumamt")))
    )
    lines = with_catalogue_entry(extracts, lines, "rtrim(xmdm)", spread_by="line")
    lines = lines.selectExpr(
        "* EXCEPT (entry)", "entry.medlist_codg", "entry.medlist_name"
    )
    return records.build_fee_records(
        repeat_rows(lines, "copies", number_as="copy", spread_by="result"),
        ("result", "line", "registration", "is_refund", "copy"),
        {
            "fee_ocur_time": "settled_at",
            "medlist_codg": "medlist_codg",
            "medlist_name": "medlist_name",
            "spec": "ypgg",
            "med_chrgitm_type": "med_chrgitm_type",
            "chrgitm_lv": "chrgitm_lv",
        },
    )


def _price_registration_lines(extracts: Extracts, bills: DataFrame) -> DataFrame:
    registrations = extracts.registrations.selectExpr(
        "rtrim(jssjh) AS receipt", "xh AS ghxh"
    )
    return (
        bills.join(registrations, "receipt")
        .join(extracts.lines("registration"), "ghxh")
        .select(
            *bills.columns,
            *(rtrim(column).alias(column) for column in ("xmdm", "xmmc")),
            "kind",
            col("xh").alias("line"),
            col("xmdj").cast(PRICE).alias("price"),
            col("xmsl").cast(QUANTITY).alias("quantity"),
            pricing.registration_amount().try_cast(AMOUNT).alias("amount"),
        )
    )


def _merge_prescription_lines(extracts: Extracts, bills: DataFrame) -> DataFrame:
    item_cols = ("xmdm", "xmmc", "ypgg")
    lines = extracts.lines("prescription").withColumn("receipt", rtrim("jssjh"))
    priced_lines = splittable_join(lines, bills, "receipt").withColumns(
        {
            **{column: rtrim(column) for column in item_cols},
            "price": pricing.prescription_price(),
            "quantity": pricing.prescription_quantity(),
            "amount": pricing.prescription_amount(),
        }
    )
    # SUM ignores nulls, so an overflowed amount must explicitly set its group's total to null.
    has_overflow = (
        col("price").isNotNull() & col("quantity").isNotNull() & col("amount").isNull()
    )
    return (
        priced_lines.groupBy(*bills.columns, "kind", *item_cols, "price")
        .agg(
            F.min("xh").alias("line"),
            try_sum("quantity").try_cast(QUANTITY).alias("quantity"),
            when(~bool_or(has_overflow), try_sum("amount").try_cast(AMOUNT)).alias(
                "amount"
            ),
        )
        .withColumn("price", col("price").try_cast(PRICE))
    )


def self_funded_fees(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build fee records using the hospital's own pricing and item codes.

    Registration lines are not aggregated. A bill's prescription lines with the same item and price are
    rounded first and then summed. Refund lines are already negative in the source.
    """
    bills = bills.filter(records.is_self_funded()).select(
        BILL_ID, BILL_DAY, "receipt", "settled_at"
    )
    return records.build_fee_records(
        union_by_name(
            [
                _price_registration_lines(extracts, bills),
                _merge_prescription_lines(extracts, bills),
            ]
        ),
        ("kind", "line"),
        {
            "fee_ocur_time": "settled_at",
            "medlist_codg": "xmdm",
            "medlist_name": "xmmc",
            "spec": "ypgg",
        },
    )
