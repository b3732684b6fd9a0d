"""Data quality checks for the ledger and staged records in a staging store or dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    rtrim,
    struct,
    when,
)

from billrelay.codes import FULLY_STAGED, PUBLISHED, STAGING, YES
from billrelay.functions.money import TOTAL, or_zero, total
from billrelay.functions.text import is_blank
from billrelay.operators.rows import (
    all_matching_rules,
    first_matching_rule,
    union_by_name,
)
from billrelay.parameters import Scope
from billrelay.plans.exchange import RecordReader
from billrelay.plans.settlements import inpatient_settlements, outpatient_settlements
from billrelay.plans.worklist import filter_pending_publish, normalize_source_key
from billrelay.sources.extracts import Extracts
from billrelay.sources.staging_layouts import (
    BILL_ID,
    DECLARED_WIDTHS,
    RECORD_LAYOUTS,
    SOURCE_KEY,
    VISIT_ID,
)


def find_bill_issues(ledger: DataFrame, reader: RecordReader) -> DataFrame:
    """Validate bills pending publication, returning one row per bill and ``problem`` the insurer would flag."""
    blank_invoice = (
        is_blank("bill_code") | is_blank("bill_no") | is_blank("bill_chkcode")
    )
    bills = reader("bill").select(
        BILL_ID, or_zero("medfee_amt").alias("billed"), blank_invoice.alias("blank")
    )
    fees = (
        reader("fee")
        .groupBy(BILL_ID)
        .agg(total("detitem_fee_sumamt").alias("itemised"))
    )
    visits = reader("visit").select(VISIT_ID, lit(True).alias("has_visit"))
    diagnoses = (
        reader("diagnosis")
        .groupBy(VISIT_ID)
        .agg(count_if(col("maindiag_flag") == YES).alias("mains"))
    )

    difference = (col("billed") - col("itemised")).cast(TOTAL)
    issue_rules = {
        "no_visit": isnull("has_visit"),
        "no_bill": isnull("billed"),
        "no_fees": isnull("itemised"),
        "blank_invoice": col("blank"),
        "main_diagnosis": col("mains") != 1,
        "unbalanced": difference != 0,
    }
    return (
        filter_pending_publish(ledger)
        .join(bills, BILL_ID, "left")
        .join(fees, BILL_ID, "left")
        .join(visits, VISIT_ID, "left")
        .join(diagnoses, VISIT_ID, "left")
        .withColumn("problem", explode(all_matching_rules(issue_rules)))
        .withColumn("difference", when(col("problem") == "unbalanced", difference))
        .select(BILL_ID, "problem", "mdtrt_type", "difference")
    )


def find_width_violations(reader: RecordReader) -> DataFrame:
    """Return one row per record and column whose value exceeds the declared width, which a database may reject."""

    def get_lengths(table: str, widths: dict[str, int]) -> DataFrame:
        lengths = (
            struct(
                lit(column).alias("column_name"),
                lit(table).alias("kind"),
                lit(width).alias("declared_width"),
                length(column).alias("actual_length"),
            )
            for column, width in widths.items()
        )
        return reader(table).select(
            col(RECORD_LAYOUTS[table].key).alias("record_id"), inline(array(*lengths))
        )

    column_lengths = union_by_name(
        get_lengths(table, widths) for table, widths in DECLARED_WIDTHS.items()
    )
    return column_lengths.filter(col("actual_length") > col("declared_width"))


def find_undeliverable_records(ledger: DataFrame, reader: RecordReader) -> DataFrame:
    """Return records that will never be published: 'orphan' (no ledger row) or 'leftover' (partially staged bill)."""

    def join_ledger_state(owner_key: str) -> DataFrame:
        ids = union_by_name(
            reader(table).selectExpr(
                f"{layout.key} AS record_id",
                f"'{table}' AS kind",
                f"{owner_key} AS owner_id",
            )
            for table, layout in RECORD_LAYOUTS.items()
            if layout.owner == owner_key
        )
        return ids.join(
            ledger.selectExpr(f"{owner_key} AS owner_id", "upload_stas"),
            "owner_id",
            "left",
        )

    reason = first_matching_rule(
        {"orphan": isnull("upload_stas"), "leftover": col("upload_stas") == STAGING}
    )
    classified = union_by_name(map(join_ledger_state, (BILL_ID, VISIT_ID))).withColumn(
        "reason", reason
    )
    return classified.filter(isnotnull("reason")).select(
        "record_id", "kind", "owner_id", "reason"
    )


def find_duplicate_bills(ledger: DataFrame) -> DataFrame:
    """Return duplicate source keys in the ledger, each with the ID of the bill in the most advanced upload state."""
    per_state = (
        ledger.filter(Scope.ALL.holds_bill())
        .groupBy(*normalize_source_key(), "upload_stas")
        .agg(
            count("*").alias("entries"),
            F.min("bill_time").alias("first_bill_time"),
            F.max("bill_time").alias("last_bill_time"),
            F.min(BILL_ID).alias(BILL_ID),
        )
    )
    return (
        per_state.dropna(subset=SOURCE_KEY)
        .groupBy(*SOURCE_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum(
                when(col("upload_stas") == PUBLISHED, col("entries")).otherwise(0)
            ).alias("published_entries"),
            F.min("first_bill_time").alias("first_bill_time"),
            F.max("last_bill_time").alias("last_bill_time"),
            max_by(BILL_ID, "upload_stas").alias("furthest_setl_bill_id"),
        )
        .filter(col("entries") > 1)
    )


def detect_source_drift(extracts: Extracts, ledger: DataFrame) -> DataFrame:
    """Return staged or published bills whose settlement changed after staging. Later runs do not reprocess them."""
    staged = ledger.filter(col("upload_stas").isin(*FULLY_STAGED))
    outpatient, inpatient = (
        staged.filter(scope.holds_bill())
        for scope in (Scope.OUTPATIENT, Scope.INPATIENT)
    )
    outpatient_source = outpatient_settlements(extracts).drop("mdtrt_type")
    inpatient_source = inpatient_settlements(extracts).drop("mdtrt_type")
    joined = union_by_name(
        [
            outpatient.join(
                outpatient_source, rtrim("his_jssjh") == col("receipt"), "left"
            ),
            inpatient.join(
                inpatient_source, col("his_jsxh") == col("settlement"), "left"
            ),
        ]
    )
    drift = first_matching_rule(
        {
            "missing": isnull("is_settled"),
            "unsettled": ~col("is_settled"),
            "bad_time": isnull("settled_at"),
            "redated": col("settled_at") != col("bill_time"),
        }
    )
    return (
        joined.withColumn("drift", drift)
        .filter(isnotnull("drift"))
        .selectExpr(
            BILL_ID,
            "mdtrt_type",
            "upload_stas",
            "bill_time",
            "settled_at AS source_time",
            "drift",
        )
    )
