"""Normalized views of outpatient and inpatient settlements, with standardized column names and trimmed keys.

Both views have ``mdtrt_type``, ``source_time`` (raw value), ``settled_at`` (standard format, null if
unparseable), ``bill_total``, and the non-null flags ``is_settled``, ``is_self_funded`` and ``is_reversal``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rtrim

from billrelay.codes import INPATIENT, OUTPATIENT, SETTLED
from billrelay.functions.times import standard_time
from billrelay.sources.extracts import Extracts

# Settlement columns required by the staging rules.
OUTPATIENT_FACTS = (
    "receipt",
    "original_receipt",
    "registration_receipt",
    "settled_at",
    "bill_total",
)
INPATIENT_FACTS = (
    "admission",
    "original_settlement",
    "period_start",
    "period_end",
    "bill_total",
)


def _common_columns(
    visit_type: str, time_col: str, self_funded_payer: str, reversal_status: int
) -> list[Column]:
    return [
        lit(visit_type).alias("mdtrt_type"),
        col(time_col).alias("source_time"),
        standard_time(time_col).alias("settled_at"),
        col("zje").alias("bill_total"),
        col("ybjszt").eqNullSafe(SETTLED).alias("is_settled"),
        rtrim("ybdm").eqNullSafe(self_funded_payer).alias("is_self_funded"),
        col("jlzt").eqNullSafe(reversal_status).alias("is_reversal"),
    ]


def outpatient_settlements(extracts: Extracts) -> DataFrame:
    """Return one row per ``receipt``, with the original receipt it refunds and its registration receipt."""
    codes = extracts.codes
    return extracts["outpatient_settlements"].select(
        rtrim("sjh").alias("receipt"),
        rtrim("tsjh").alias("original_receipt"),
        rtrim("ghsjh").alias("registration_receipt"),
        *_common_columns(
            OUTPATIENT, "sfrq", codes.outpatient_self_funded, codes.outpatient_reversal
        ),
    )


def inpatient_settlements(extracts: Extracts) -> DataFrame:
    """Return one row per ``settlement``, with its admission, the settlement it reverses and its billing period."""
    codes = extracts.codes
    return extracts["inpatient_settlements"].select(
        col("xh").alias("settlement"),
        col("syxh").alias("admission"),
        col("hcxh").alias("original_settlement"),
        col("ksrq").alias("period_start"),
        col("jzrq").alias("period_end"),
        *_common_columns(
            INPATIENT, "jsrq", codes.inpatient_self_funded, codes.inpatient_reversal
        ),
    )
