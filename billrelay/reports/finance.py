"""Control totals and financial summaries for bills processed by the relay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    rtrim,
    try_divide,
    when,
)

from billrelay.codes import FULLY_STAGED, PUBLISHED
from billrelay.functions.money import TOTAL, or_zero, total
from billrelay.functions.text import null_to_empty, default_if_blank
from billrelay.functions.times import day_of, month_of
from billrelay.operators.rows import union_by_name
from billrelay.plans.exchange import RecordReader
from billrelay.plans.records import is_insured, is_reversal
from billrelay.sources.staging_layouts import BILL_ID, VISIT_ID

# Insurer coverage levels (chrgitm_lv): fully covered, partially covered and not covered.
COVERAGE_LEVELS = ("01", "02", "03")


def daily_bill_totals(bills: DataFrame) -> DataFrame:
    """Aggregate discovered bills by day, visit type and funding, with subtotals and a grand total labelled 'all'."""
    group_cols = ("bill_day", "mdtrt_type", "self_funded_flag")
    count_cols = ("bills", "reversals")
    amount_cols = ("charged_amount", "reversed_amount", "net_amount")
    base_totals = (
        bills.withColumn("bill_day", day_of("bill_time"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("bills"),
            count_if(is_reversal()).alias("reversals"),
            total(when(~is_reversal(), col("bill_total"))).alias("charged_amount"),
            total(when(is_reversal(), col("bill_total"))).alias("reversed_amount"),
            total("bill_total").alias("net_amount"),
        )
    )
    # A rollup over empty input returns no grand total, so add a zero-count placeholder row.
    placeholder = bills.sparkSession.sql("SELECT 0 AS bills")
    return (
        union_by_name([base_totals, placeholder])
        .rollup(*group_cols)
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in count_cols),
            *(total(name).alias(name) for name in amount_cols),
            (grouping("bill_day") == 1).alias("is_grand_total"),
        )
        .filter(col("is_grand_total") | (col("bills") > 0))
        .drop("is_grand_total")
        .fillna("all", subset=group_cols)
    )


def _filter_staged(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("upload_stas").isin(*FULLY_STAGED))


def monthly_fund_claims(ledger: DataFrame, read_records: RecordReader) -> DataFrame:
    """Aggregate fund claims for staged insured bills by month, scheme and region, net of reversals."""
    fund_cols = ("insutype", "hi_admdvs_code")
    cumulative_window = Window.partitionBy(*fund_cols).orderBy("bill_month")
    return (
        _filter_staged(ledger)
        .filter(is_insured())
        .join(
            read_records("bill").select(BILL_ID, "medfee_amt", "hifp_pay_amt"), BILL_ID
        )
        .join(read_records("visit"), VISIT_ID)
        .groupBy(
            month_of("bill_time").alias("bill_month"),
            *(null_to_empty(name).alias(name) for name in fund_cols),
        )
        .agg(
            count("*").alias("bills"),
            count_if(is_reversal()).alias("reversals"),
            count_distinct(default_if_blank("hi_no")).alias("persons"),
            total("medfee_amt").alias("medfee_total"),
            total("hifp_pay_amt").alias("fund_total"),
            total(when(col("upload_stas") != PUBLISHED, col("hifp_pay_amt"))).alias(
                "unpublished_fund"
            ),
        )
        .withColumn(
            "fund_to_date", F.sum("fund_total").over(cumulative_window).cast(TOTAL)
        )
    )


def bill_fee_categories(ledger: DataFrame, read_records: RecordReader) -> DataFrame:
    """Aggregate each staged bill's fees by charge category and coverage level, as on an itemised invoice.

    Fees are aggregated first, so each window partition for ``share_of_bill`` has only one row per category.
    """
    amount = col("detitem_fee_sumamt")
    coverage_level = null_to_empty("chrgitm_lv")
    bill_amount = F.sum("amount").over(Window.partitionBy(BILL_ID))
    return (
        read_records("fee")
        .groupBy(BILL_ID, null_to_empty(rtrim("med_chrgitm_type")).alias("category"))
        .agg(
            count("*").alias("fee_lines"),
            total(amount).alias("amount"),
            *(
                total(when(coverage_level == code, amount)).alias(
                    f"level_{code}_amount"
                )
                for code in COVERAGE_LEVELS
            ),
            total(when(~coverage_level.isin(*COVERAGE_LEVELS), amount)).alias(
                "other_level_amount"
            ),
        )
        .join(_filter_staged(ledger), BILL_ID, "left_semi")
        .withColumn(
            "share_of_bill",
            try_divide(col("amount").cast("double"), bill_amount.cast("double")),
        )
    )
