"""Reconciliation checks across hospital bill totals, fee lines and insurer responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, isnull, rtrim, when

from billrelay.codes import INPATIENT, NEVER_REVERSED, OUTPATIENT, SETTLED
from billrelay.functions.money import TOTAL, negate_if, or_zero, total
from billrelay.functions.times import day_of
from billrelay.operators.intervals import (
    IntervalJoinSpec,
    count_covering_periods,
    sum_by_period,
)
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.rows import first_matching_rule, union_by_name
from billrelay.plans.inpatient import HOSPITAL_FEE_COLUMNS, INSURER_FEE_COLUMNS
from billrelay.plans.pricing import price_lines
from billrelay.plans.settlements import inpatient_settlements, outpatient_settlements
from billrelay.sources.extracts import Extracts

# Payment components of an insurer settlement that should sum to the bill total.
_PAYMENT_COLUMNS = ("hifp_pay", "oth_pay", "acct_pay", "psn_cash_pay")


def compare_inpatient_totals(extracts: Extracts) -> DataFrame:
    """Compare each settled inpatient bill's total with the hospital and insurer line totals for its period."""
    settlements = inpatient_settlements(extracts).filter("is_settled")
    count_columns = ["hospital_lines", "insurer_lines"]
    total_columns = ["hospital_total", "insurer_total"]
    hospital_values = (
        f"{HOSPITAL_FEE_COLUMNS.time}, 1, 0, {HOSPITAL_FEE_COLUMNS.amount}, NULL"
    )
    insurer_values = (
        f"{INSURER_FEE_COLUMNS.time}, 0, 1, NULL, {INSURER_FEE_COLUMNS.amount}"
    )
    unpivot_expr = f"stack(2, {hospital_values}, {insurer_values}) AS (time, {', '.join(count_columns + total_columns)})"
    lines = extracts["inpatient_fees"].selectExpr("syxh AS admission", unpivot_expr)
    period_totals = sum_by_period(
        lines,
        settlements,
        IntervalJoinSpec("admission", "time"),
        "settlement",
        count_columns + total_columns,
    )
    return (
        settlements.join(period_totals, "settlement", "left")
        .select(
            col("settlement").alias("xh"),
            col("admission").alias("syxh"),
            "bill_total",
            *(or_zero(name).alias(name) for name in count_columns),
            *(
                negate_if(col("is_reversal"), or_zero(name)).cast(TOTAL).alias(name)
                for name in total_columns
            ),
        )
        .withColumn(
            "difference", (col("bill_total") - col("hospital_total")).cast(TOTAL)
        )
        .withColumn("balanced", col("difference").eqNullSafe(0))
    )


def compute_fee_coverage(extracts: Extracts) -> DataFrame:
    """Summarize, per admission, the fee lines covered by zero, one or multiple active settlement periods."""
    fees = extracts["inpatient_fees"].selectExpr("syxh", "zxrq", "1 AS lines", "zje")
    active_settlements = extracts["inpatient_settlements"].filter(
        (col("ybjszt") == SETTLED) & (col("jlzt") == NEVER_REVERSED)
    )
    coverage = count_covering_periods(
        fees,
        active_settlements,
        IntervalJoinSpec("syxh", "zxrq", "ksrq", "jzrq"),
        ["lines", "zje"],
    )

    def zero_unless(condition: Column, measure: str) -> Column:
        return when(condition, col(measure)).otherwise(0)

    is_unbilled = col("periods") == 0
    is_billed_once = col("periods") == 1
    is_overbilled = col("periods") > 1
    return (
        coverage.filter(col("lines") > 0)
        .groupBy("syxh")
        .agg(
            F.sum(zero_unless(is_unbilled, "lines")).alias("unbilled_lines"),
            F.sum(zero_unless(is_billed_once, "lines")).alias("billed_once_lines"),
            F.sum(zero_unless(is_overbilled, "lines")).alias("overbilled_lines"),
            total(zero_unless(is_unbilled, "zje")).alias("unbilled_amount"),
            total(zero_unless(is_overbilled, "zje")).alias("overbilled_amount"),
        )
    )


def find_outpatient_line_mismatches(extracts: Extracts) -> DataFrame:
    """Find insurer line results that are unmatched, duplicated, unpriced or differ from the hospital's price."""
    insurer_lines = extracts.insurer("line").selectExpr(
        "xh AS insurer_xh",
        "feedetl_sn",
        "det_item_fee_sumamt AS insurer_amount",
        "concat(feedetl_sn, '|', rtrim(sjh)) AS receipt_line",
    )
    duplicates = (
        insurer_lines.groupBy(col("receipt_line").alias(KEY))
        .agg(F.min("insurer_xh").alias("first_xh"), count("*").alias("sent"))
        .filter(col("sent") > 1)
    )
    hospital_lines = price_lines(extracts).selectExpr("xh", "amount AS hospital_amount")
    mismatch_reason = first_matching_rule(
        {
            "unknown_line": isnull("xh"),
            "repeated": col("insurer_xh") > col("repeat.first_xh"),
            "unpriced": isnull("hospital_amount") | isnull("insurer_amount"),
            "differs": col("hospital_amount") != col("insurer_amount"),
        }
    )
    return (
        lookup(
            insurer_lines,
            "receipt_line",
            duplicates,
            into="repeat",
            spread_by="insurer_xh",
        )
        .join(hospital_lines, col("feedetl_sn") == col("xh"), "left")
        .select(
            "insurer_xh",
            "feedetl_sn",
            "hospital_amount",
            "insurer_amount",
            mismatch_reason.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def find_payment_split_mismatches(extracts: Extracts) -> DataFrame:
    """Find insurer settlements with no matching hospital bill, or whose payments do not sum to its total."""
    paid_total = sum(map(or_zero, _PAYMENT_COLUMNS)).cast(TOTAL)
    responses = extracts.insurer("settlement").withColumn("paid_total", paid_total)
    responses = responses.selectExpr(
        "xh AS insurer_xh", "rtrim(sjh) AS receipt", "jsxh AS settlement", "paid_total"
    )
    is_outpatient = isnotnull("receipt")
    responses_with_bills = union_by_name(
        [
            responses.filter(is_outpatient).join(
                outpatient_settlements(extracts), "receipt", "left"
            ),
            responses.filter(~is_outpatient).join(
                inpatient_settlements(extracts), "settlement", "left"
            ),
        ]
    )
    difference = (col("bill_total") - col("paid_total")).cast(TOTAL)
    mismatch_rules = {
        "no_bill": isnull("is_settled"),
        "no_total": isnull("bill_total"),
        "differs": difference != 0,
    }
    return responses_with_bills.select(
        "insurer_xh",
        when(is_outpatient, OUTPATIENT).otherwise(INPATIENT).alias("mdtrt_type"),
        "bill_total",
        "paid_total",
        difference.alias("difference"),
        first_matching_rule(mismatch_rules).alias("problem"),
    ).filter(isnotnull("problem"))


def _join_reversals_to_originals(
    settlements: DataFrame,
    id_column: str,
    original_id_column: str,
    cancelled_keys: DataFrame,
) -> DataFrame:
    originals = settlements.select(
        col(id_column).alias(KEY), "bill_total", "settled_at"
    )
    pairs = lookup(
        settlements.filter("is_reversal"),
        original_id_column,
        originals,
        into="original",
        spread_by=id_column,
    )
    pairs = lookup(
        pairs,
        original_id_column,
        cancelled_keys.distinct(),
        into="cancellation",
        spread_by=id_column,
    )
    return pairs.withColumn("insurer_cancelled", isnotnull("cancellation")).drop(
        "cancellation"
    )


def find_reversal_pairs(extracts: Extracts) -> DataFrame:
    """Match each reversal to its original bill, with the net amount and the insurer's cancellation status."""
    cancellations = extracts.insurer("cancellation")
    cancelled_receipts, cancelled_settlements = (
        cancellations.select(key.alias(KEY)) for key in (rtrim("sjh"), col("jsxh"))
    )
    pairs = union_by_name(
        [
            _join_reversals_to_originals(
                outpatient_settlements(extracts),
                "receipt",
                "original_receipt",
                cancelled_receipts,
            ),
            _join_reversals_to_originals(
                inpatient_settlements(extracts),
                "settlement",
                "original_settlement",
                cancelled_settlements,
            ),
        ]
    )
    return pairs.select(
        "mdtrt_type",
        col("receipt").alias("sjh"),
        col("settlement").alias("xh"),
        isnotnull("original").alias("original_found"),
        col("bill_total").alias("reversal_amount"),
        col("original.bill_total").alias("original_amount"),
        (col("bill_total") + col("original.bill_total"))
        .cast(TOTAL)
        .alias("net_amount"),
        datediff(day_of("settled_at"), day_of("original.settled_at")).alias(
            "days_between"
        ),
        "insurer_cancelled",
    )
