"""Shared helpers for building outpatient and inpatient staging records.

A builder takes *bills*: ledger or worklist rows joined to their settlement attributes. It returns rows in
the layout of one staging table, followed by the bill's ``bill_day`` and by ``fault``, the rejection reason
for an invalid row. If a bill's visit or bill record cannot be built, a row with ``fault`` set is emitted.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim, when

from billrelay.codes import MAIN_DIAGNOSIS, MALE, NO, YES
from billrelay.functions.ids import content, derived_id
from billrelay.functions.text import to_flag
from billrelay.functions.times import split_bill_time, standard_time
from billrelay.operators.keyed import KEY, first_per_key, lookup
from billrelay.operators.rows import FAULT, mark_faults, repeat_rows
from billrelay.sources.extracts import Extracts
from billrelay.sources.layout import Layout
from billrelay.sources.staging_layouts import (
    BILL,
    BILL_DAY,
    BILL_ID,
    DIAGNOSIS,
    FEE,
    VISIT,
    VISIT_ID,
)

Values = Mapping[str, Column | str | None]

# Maps the bill record's amount columns to their source columns in the insurer settlement.
INSURER_AMOUNTS = {
    "psn_ownpay": "fulamt_ownpay_amt",
    "hifp_pay_amt": "hifp_pay",
    "oth_pay": "oth_pay",
    "psn_acct_pay": "acct_pay",
    "psn_cash_pay": "psn_cash_pay",
    "psn_selfpay": "psn_part_amt",
    "inscp_amt": "inscp_scp_amt",
}

# Maps visit record columns to their source columns in the insurer visit. Shared by both visit types.
INSURER_VISIT_COLUMNS = {
    "biz_sn": "mdtrt_id",
    "insutype": "insutype",
    "hi_no": "psn_no",
    "hi_admdvs_code": "insuplc_admdvs",
    "begntime": "begntime",
    "med_type": "med_type",
    "matn_type": "matn_type",
    "birctrl_type": "birctrl_type",
}

INVOICE_COLUMNS = ("pjdm", "pjhm", "jym", "kpd", "url")


def is_insured() -> Column:
    """True for bills settled by the insurer."""
    return col("self_funded_flag") == NO


def is_self_funded() -> Column:
    """True for bills paid entirely by the patient."""
    return col("self_funded_flag") == YES


def is_reversal() -> Column:
    """True for bills that cancel an earlier one."""
    return col("rhred_flag") == YES


def own_or_original_key(own_key: str, original_key: str) -> str:
    """Return a SQL expression that selects ``original_key`` for reversals and ``own_key`` otherwise.

    Using a single expression keeps it usable as an equi-join key.
    """
    return f"if(rhred_flag = '{YES}', {original_key}, {own_key})"


def negate_if_reversal(expr: str) -> str:
    """Return a SQL expression that negates a quantity or amount for reversals."""
    return f"if(rhred_flag = '{YES}', -{expr}, {expr})"


def join_lookup(
    bills: DataFrame, join_key: str, lookup_table: DataFrame, output_col: str
) -> DataFrame:
    """Add each bill's matching lookup row as the struct ``output_col``, or null if there is no match."""
    return lookup(bills, join_key, lookup_table, into=output_col, spread_by=BILL_ID)


def get_first_responses(
    responses: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Deduplicate insurer responses to the first per key, selecting and renaming fields according to ``columns``."""
    return first_per_key(
        responses,
        key,
        ["xh"],
        [f"{source} AS {name}" for name, source in columns.items()],
    )


def with_doctor(staff: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the struct ``doctor`` by looking up the staff code ``ysdm``, or null if there is no match."""
    doctors = staff.groupBy(rtrim("code").alias(KEY)).agg(F.min("name").alias("name"))
    return join_lookup(visits, "rtrim(ysdm)", doctors, "doctor")


def to_staging_records(
    layout: Layout,
    df: DataFrame,
    values: Values,
    faults: Mapping[str, Column],
    nullable: Collection[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Flag invalid rows and conform the DataFrame to a staging table's layout."""
    return layout.conform(
        mark_faults(df, faults),
        values,
        nullable=nullable,
        keep=(BILL_DAY, FAULT, *keep),
    )


def with_content_ids(layout: Layout, records: DataFrame) -> DataFrame:
    """Assign deterministic IDs to records with no source key, based on their values and a duplicate index.

    The IDs do not depend on where or how the rows are stored. Exact duplicates are counted and regenerated rather
    than numbered with a window function, so no single task has to hold all copies of a row.
    """
    value_cols = [name for name in layout.columns if name != layout.key]
    counts = records.groupBy(*value_cols, BILL_DAY, FAULT).agg(
        count("*").alias("copies")
    )
    indexed = repeat_rows(counts, "copies", number_as="copy", spread_by=layout.owner)
    return indexed.withColumn(
        layout.key, derived_id(layout.key, "copy", content(value_cols))
    ).select(*records.columns)


def build_visit_records(
    visits: DataFrame,
    values: Values,
    faults: Mapping[str, Column],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Build visit records from bills joined to their encounters. Unmapped columns are left empty."""
    patient_values = {
        VISIT_ID: VISIT_ID,
        "cert_no": "sfzh",
        "psn_name": "hzxm",
        "gend": when(rtrim("sex") == MALE, "1").otherwise("2"),
    }
    return to_staging_records(
        VISIT,
        visits,
        {**dict.fromkeys(VISIT.columns), **patient_values, **values},
        faults,
        nullable,
    )


def build_bill_records(
    bills: DataFrame, faults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build bill records from bills that have the structs ``invoice``, ``reversed_invoice`` and ``answer``.

    The insurer responds to a reversal with only a cancellation, so reversals use the original bill's
    amounts, negated. A reversal's total is already negative in the source.
    """
    values = {
        "bill_stas_id": derived_id("bill_stas_id", BILL_ID),
        "setl_rlts_id": derived_id("setl_rlts_id", BILL_ID),
        "setl_id": "answer.setl_id",
        "medfee_amt": "bill_total",
        "bill_amt": "bill_total",
        **{
            name: negate_if_reversal(f"coalesce(answer.{name}, 0)")
            for name in INSURER_AMOUNTS
        },
        "bill_code": "invoice.pjdm",
        "bill_no": "invoice.pjhm",
        "bill_chkcode": "invoice.jym",
        "biller": "invoice.kpd",
        "rechker": "invoice.kpd",
        "file_url": "invoice.url",
        **split_bill_time("bill_time"),
        "rel_elec_setl_cert_code": "reversed_invoice.pjdm",
        "rel_elec_setl_cert_no": "reversed_invoice.pjhm",
    }
    common_faults = {
        "no_total": col("bill_total").isNull(),
        "no_invoice": col("invoice").isNull(),
        "no_insurer_settlement": is_insured() & col("answer").isNull(),
    }
    return to_staging_records(BILL, bills, values, {**common_faults, **(faults or {})})


def with_insurer_settlement(
    extracts: Extracts, bills: DataFrame, bill_key: str, insurer_key: str
) -> DataFrame:
    """Add ``answer``, the first insurer settlement whose ``insurer_key`` matches ``bill_key``; null if self-funded."""
    responses = get_first_responses(
        extracts.insurer("settlement"),
        insurer_key,
        {"setl_id": "setl_id", **INSURER_AMOUNTS},
    )
    return join_lookup(
        bills, f"if(self_funded_flag = '{NO}', {bill_key}, NULL)", responses, "answer"
    )


def build_diagnosis_records(
    staff: DataFrame, bills: DataFrame, diagnoses: DataFrame, join_condition: Column
) -> DataFrame:
    """Build one record per bill, diagnosis matching ``join_condition``, and staff entry for the diagnosing doctor."""
    staff = staff.select(rtrim("code").alias("staff_code"), "name")
    joined = diagnoses.join(bills, join_condition).join(
        staff, rtrim("ysdm") == col("staff_code")
    )
    values = {
        "diag_info_id": None,
        "diag_type": "zdlb",
        "maindiag_flag": to_flag(rtrim("zdlx") == MAIN_DIAGNOSIS),
        "diag_code": "zddm",
        "diag_name": "zdmc",
        "diag_time": standard_time("zdrq"),
        "diag_dr_code": "ysdm",
        "diag_dr_name": "name",
    }
    return with_content_ids(
        DIAGNOSIS, to_staging_records(DIAGNOSIS, joined, values, faults={})
    )


def build_fee_records(
    lines: DataFrame, line_key: Collection[str] | None, values: Values
) -> DataFrame:
    """Build fee records, flagging lines with a null ``quantity``, ``price`` or ``amount`` as invalid.

    ``line_key``, if given, uniquely identifies a line within a bill. Text columns omitted from ``values`` default
    to blank, except for the approval flag, which defaults to null.
    """
    base_values = {
        "fee_detl_id": (
            derived_id("fee_detl_id", *line_key, BILL_ID) if line_key else None
        ),
        BILL_ID: BILL_ID,
        "cnt": "quantity",
        "pric": "price",
        "detitem_fee_sumamt": "amount",
    }
    faults = {
        f"bad_{column}": col(column).isNull()
        for column in ("quantity", "price", "amount")
    }
    nullable = {"hosp_appr_flag"} - set(values)
    fees = to_staging_records(
        FEE,
        lines,
        {**dict.fromkeys(FEE.columns), **base_values, **values},
        faults,
        nullable,
    )
    return fees if line_key else with_content_ids(FEE, fees)
