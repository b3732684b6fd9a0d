"""Build staging records for inpatient bills. See :mod:`billrelay.plans.records` for shared helpers.

An admission may be settled over several billing periods. Each bill gets its own copy of the admission's visit,
diagnoses and surgeries, plus the fee lines for its period.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, rtrim, size

from billrelay.codes import (
    ANAESTHETIST,
    DISCHARGE_DIAGNOSIS,
    INPATIENT,
    SURGEON,
    SURGERY_DONE,
)
from billrelay.functions.ids import derived_id
from billrelay.functions.text import to_flag, default_if_blank
from billrelay.functions.times import standard_time
from billrelay.operators.intervals import IntervalJoinSpec, interval_join
from billrelay.operators.keyed import first_per_key, flag_first
from billrelay.plans import records
from billrelay.plans.discovery import get_active_insurer_visits
from billrelay.plans.settlements import INPATIENT_FACTS, inpatient_settlements
from billrelay.sources.extracts import Extracts
from billrelay.sources.staging_layouts import SURGERY, VISIT_ID


class FeeColumns(NamedTuple):
    """Hospital or insurer column names for a fee line's time, quantity, price and amount."""

    time: str
    quantity: str
    price: str
    amount: str


HOSPITAL_FEE_COLUMNS = FeeColumns("zxrq", "ypsl", "ypdj", "zje")
INSURER_FEE_COLUMNS = FeeColumns("cfrq", "cnt", "pric", "det_item_fee_sumamt")

INSURER_VISIT_COLUMNS = {
    **records.INSURER_VISIT_COLUMNS,
    "endtime": "endtime",
    "fetts": "fetts",
    "geso_val": "geso_val",
    "fetus_cnt": "fetus_cnt",
    "dscg_way": "dscg_way",
    "die_date": "die_date",
    "ipt_otp_no": "ipt_no",
    "medrcdno": "medrcdno",
    "chfpdr_code": "atddr_no",
    "chfpdr_name": "chfpdr_name",
    "adm_caty": "adm_dept_codg",
    "dscg_caty": "dscg_dept_codg",
}


def with_settlement(
    extracts: Extracts, ledger: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join inpatient ledger rows to their source settlements, producing the ``bills`` input for the builders."""
    settlements = inpatient_settlements(extracts).select(
        col("settlement").alias("his_jsxh"), *INPATIENT_FACTS
    )
    return ledger.filter(col("mdtrt_type") == INPATIENT).join(
        settlements, "his_jsxh", how
    )


def _matches_bill_admission() -> Column:
    return col("admission") == col("his_syxh")


def _with_admission(extracts: Extracts, bills: DataFrame) -> DataFrame:
    admissions = extracts.admissions.select(
        "xh", "sfzh", "hzxm", "sex", "ysdm", "rqrq", "cqrq"
    )
    return bills.join(
        admissions, (col("his_syxh") == col("xh")) & _matches_bill_admission(), "left"
    )


def insured_visits(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build visit records from the insurer's visits, falling back to the discharge time if the end time is blank."""
    responses = records.get_first_responses(
        get_active_insurer_visits(extracts), "syxh", INSURER_VISIT_COLUMNS
    )
    visits = _with_admission(extracts, bills.filter(records.is_insured()))
    return records.build_visit_records(
        records.join_lookup(visits, "his_syxh", responses, "answer"),
        {
            **{name: f"answer.{name}" for name in INSURER_VISIT_COLUMNS},
            "endtime": default_if_blank("answer.endtime", standard_time("cqrq")),
        },
        {
            "no_admission": col("xh").isNull(),
            "no_insurer_visit": col("answer").isNull(),
        },
    )


def self_funded_visits(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build visit records from admission data only. The admission's doctor must be on the staff list."""
    visits = _with_admission(extracts, bills.filter(records.is_self_funded()))
    return records.build_visit_records(
        records.with_doctor(extracts.staff(INPATIENT), visits),
        {
            "biz_sn": "xh",
            "begntime": standard_time("rqrq"),
            "endtime": standard_time("cqrq"),
            "chfpdr_code": "ysdm",
            "chfpdr_name": "doctor.name",
        },
        {"no_admission": col("xh").isNull(), "unknown_doctor": col("doctor").isNull()},
    )


def bill_records(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build bill records. A reversal uses the original settlement's invoice, which must be unique."""
    invoices = first_per_key(
        extracts["invoices"], "jsxh", ["xh"], records.INVOICE_COLUMNS, "invoices"
    )
    settlement_key = records.own_or_original_key("his_jsxh", "original_settlement")

    bills = records.join_lookup(
        bills, "original_settlement", invoices, "reversed_invoice"
    )
    bills = records.with_insurer_settlement(extracts, bills, settlement_key, "jsxh")
    bills = records.join_lookup(bills, settlement_key, invoices, "invoice")
    return records.build_bill_records(
        bills, {"several_original_invoices": col("reversed_invoice.invoices") > 1}
    )


def diagnoses(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build diagnosis records from the admission's discharge diagnoses."""
    discharge_diagnoses = extracts["diagnoses"].filter(
        col("zdlb") == DISCHARGE_DIAGNOSIS
    )
    return records.build_diagnosis_records(
        extracts.staff(INPATIENT),
        bills,
        discharge_diagnoses,
        col("syxh") == col("his_syxh"),
    )


def _build_period_fees(
    extracts: Extracts,
    bills: DataFrame,
    fee_cols: FeeColumns,
    column_mapping: records.Values,
) -> DataFrame:
    """Build fee records for the lines in each bill's period, negating quantity and amount for reversals."""
    time_col, quantity_col, price_col, amount_col = fee_cols
    fees = extracts["inpatient_fees"].withColumnRenamed("syxh", "admission")
    fees = fees.selectExpr(
        "*",
        f"{quantity_col} AS quantity",
        f"{price_col} AS price",
        f"{amount_col} AS amount",
    )
    lines = interval_join(
        fees,
        bills.filter(_matches_bill_admission()),
        IntervalJoinSpec("admission", time_col),
    )
    # Validate before applying the bill's sign, so a filter for rejected rows can be pushed down below the join.
    signed_exprs = {
        "cnt": records.negate_if_reversal("quantity"),
        "detitem_fee_sumamt": records.negate_if_reversal("amount"),
    }
    return records.build_fee_records(
        lines,
        None,
        {"fee_ocur_time": standard_time(time_col), **signed_exprs, **column_mapping},
    )


def insured_fees(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build fee records from the insurer's columns, assigning lines to billing periods by order time."""
    column_mapping = {
        "medlist_codg": "dydm",
        "medlist_name": "xmmc",
        "spec": "xmgg",
        "med_chrgitm_type": "med_chrgitm_type",
        "chrgitm_lv": "chrgitm_lv",
        "hosp_appr_flag": "ybshbz",
    }
    return _build_period_fees(
        extracts,
        bills.filter(records.is_insured()),
        INSURER_FEE_COLUMNS,
        column_mapping,
    )


def self_funded_fees(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build fee records from the hospital's columns, assigning lines to billing periods by time of service."""
    column_mapping = {
        "medlist_codg": "ypdm",
        "medlist_name": "ypmc",
        "spec": "ypgg",
        "hosp_appr_flag": lit(""),
    }
    return _build_period_fees(
        extracts,
        bills.filter(records.is_self_funded()),
        HOSPITAL_FEE_COLUMNS,
        column_mapping,
    )


def _filter_team_by_role(role: str) -> Column:
    return F.filter("team", lambda member: rtrim(member["rylb"]) == role)


def surgeries(extracts: Extracts, bills: DataFrame) -> DataFrame:
    """Build surgery records with ``surgery_xh`` appended. The main surgery is the earliest with the lowest grade.

    Surgeries with multiple surgeons or anaesthetists are rejected because the exchange schema allows one of each.
    """
    completed_df = (
        extracts["surgeries"]
        .filter(col("jlzt") == SURGERY_DONE)
        .withColumnRenamed("xh", "surgery_xh")
    )
    joined_df = (
        flag_first(
            completed_df, "syxh", ["ssdj", "rtrim(kssj)"], "surgery_xh", into="is_main"
        )
        .withColumns(
            {
                "surgeons": _filter_team_by_role(SURGEON),
                "anaesthetists": _filter_team_by_role(ANAESTHETIST),
            }
        )
        .join(bills, col("syxh") == col("his_syxh"))
    )
    surgeon = get("surgeons", 0)
    anaesthetist = get("anaesthetists", 0)
    column_mapping = {
        "oprn_info_id": derived_id("oprn_info_id", "surgery_xh", VISIT_ID),
        "oprn_oprt_name": "ssmc",
        "oprn_oprt_code": "ssdm",
        "main_oprn_flag": to_flag(col("is_main")),
        "oprn_begntime": standard_time("kssj"),
        "oprn_endtime": standard_time("jssj"),
        "oper_dr_name": surgeon["ryxm"],
        "oper_dr_code": surgeon["rydm"],
        "anst_dr_name": anaesthetist["ryxm"],
        "anst_dr_code": anaesthetist["rydm"],
        "anst_begntime": standard_time("mzkssj"),
        "anst_endtime": standard_time("mzjssj"),
    }
    rejection_rules = {
        f"several_{role}": size(role) > 1 for role in ("surgeons", "anaesthetists")
    }
    return records.to_staging_records(
        SURGERY, joined_df, column_mapping, rejection_rules, keep=("surgery_xh",)
    )
