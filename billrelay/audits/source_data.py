"""Data quality checks on the hospital extracts before staging."""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    rtrim,
    struct,
    to_json,
    when,
    xxhash64,
)

from billrelay.codes import INPATIENT, OUTPATIENT, VISIT_WITHDRAWN
from billrelay.functions.money import total
from billrelay.functions.text import rtrim_to_null, is_blank, parse_unsigned_int
from billrelay.functions.times import standard_time
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.ordered import find_sequence_gaps, number_rows
from billrelay.operators.rows import (
    all_matching_rules,
    first_matching_rule,
    union_by_name,
)
from billrelay.operators.summaries import aggregate_by_label, sum_by_condition
from billrelay.plans import inpatient, outpatient
from billrelay.plans.catalogue import with_catalogue_entry
from billrelay.plans.discovery import (
    INSURED_REQUIRED_EVIDENCE,
    REVERSAL_REQUIRED_EVIDENCE,
    classify_inpatient,
    classify_outpatient,
)
from billrelay.plans.records import INSURER_AMOUNTS
from billrelay.plans.settlements import inpatient_settlements, outpatient_settlements
from billrelay.sources.extracts import Extracts
from billrelay.sources.hospital_layouts import SOURCE_TIME_COLUMNS


class ForeignKeyTarget(NamedTuple):
    """The table and column referenced by a foreign key, filtered by a SQL condition."""

    table: str
    column: str
    condition: str = "true"


# Foreign keys used in staging, keyed by referencing table and column.
FOREIGN_KEYS = {
    "outpatient_settlements.ghsjh": ForeignKeyTarget(
        "encounters", "jssjh", f"mdtrt_type = '{OUTPATIENT}'"
    ),
    "outpatient_settlements.tsjh": ForeignKeyTarget("outpatient_settlements", "sjh"),
    "outpatient_lines.jssjh": ForeignKeyTarget("outpatient_settlements", "sjh"),
    "inpatient_settlements.syxh": ForeignKeyTarget(
        "encounters", "xh", f"mdtrt_type = '{INPATIENT}'"
    ),
    "inpatient_fees.syxh": ForeignKeyTarget(
        "encounters", "xh", f"mdtrt_type = '{INPATIENT}'"
    ),
    "inpatient_settlements.hcxh": ForeignKeyTarget("inpatient_settlements", "xh"),
    "invoices.hcxh": ForeignKeyTarget("invoices", "xh"),
    "insurer_records.feedetl_sn": ForeignKeyTarget("outpatient_lines", "xh"),
    "diagnoses.ysdm": ForeignKeyTarget("code_lists", "code", "kind = 'staff'"),
}


def _classify_settlements(extracts: Extracts) -> tuple[DataFrame, DataFrame]:
    return (
        classify_outpatient(
            extracts, outpatient_settlements(extracts).filter("is_settled")
        ),
        classify_inpatient(
            extracts, inpatient_settlements(extracts).filter("is_settled")
        ),
    )


def find_blocked_settlements(extracts: Extracts) -> DataFrame:
    """Find completed settlements ineligible for staging in any date window, with the first matching ``reason``."""
    receipts = extracts.registrations.select(rtrim("jssjh").alias(KEY)).distinct()
    admissions = extracts.admissions.select(col("xh").alias(KEY))
    outpatient_df, inpatient_df = _classify_settlements(extracts)
    settlements = union_by_name(
        [
            lookup(
                outpatient_df,
                "registration_receipt",
                receipts,
                into="encounter",
                spread_by="receipt",
            ),
            lookup(
                inpatient_df,
                "admission",
                admissions,
                into="admitted",
                spread_by="settlement",
            ),
        ]
    )
    reason = first_matching_rule(
        {
            "bad_time": isnull("settled_at"),
            "no_encounter": isnull("encounter") & isnull("admitted"),
            "no_invoice": ~col("has_invoice") & ~col("original_has_invoice"),
            "incomplete_evidence": ~col("has_evidence"),
        }
    )
    return (
        settlements.withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .selectExpr(
            "mdtrt_type",
            "receipt AS sjh",
            "settlement AS xh",
            "bill_total AS zje",
            "reason",
        )
    )


def find_missing_evidence(extracts: Extracts) -> DataFrame:
    """Return one row per ``missing`` evidence item for each completed settlement that cannot be classified.

    Required evidence depends on the class implied by the settlement's payer and status codes. A reversal's evidence
    is keyed by its original (``original_sjh`` or ``original_xh``), and an inpatient visit by ``syxh``. A reversal
    that references no original can never be matched to its evidence, and is reported as 'no_original' instead.
    """

    def list_missing(*required_flags: str) -> Column:
        return all_matching_rules(
            {flag.replace("has_", ""): ~col(flag) for flag in required_flags}
        )

    has_no_original = is_blank("original_receipt") & isnull("original_settlement")
    missing_items = (
        when(col("is_self_funded"), list_missing("has_invoice"))
        .when(col("is_reversal") & has_no_original, array(lit("no_original")))
        .when(col("is_reversal"), list_missing(*REVERSAL_REQUIRED_EVIDENCE))
        .otherwise(list_missing(*INSURED_REQUIRED_EVIDENCE))
    )
    key_exprs = ("receipt AS sjh", "settlement AS xh", "admission AS syxh")
    original_key_exprs = (
        "nullif(original_receipt, '') AS original_sjh",
        "original_settlement AS original_xh",
    )
    return (
        union_by_name(_classify_settlements(extracts))
        .filter(~col("has_evidence"))
        .withColumn("missing", explode(missing_items))
        .selectExpr(
            "mdtrt_type",
            *key_exprs,
            *original_key_exprs,
            "missing",
            "settled_at",
            "bill_total AS zje",
        )
    )


def find_duplicate_responses(extracts: Extracts) -> DataFrame:
    """Find insurer visit, settlement and cancellation responses with duplicate join keys.

    The keys match those used in staging: the receipt, the admission for visits, or otherwise the settlement. Staging
    uses the values from ``first_xh`` and repeats outpatient fee lines once per response. It ignores inpatient
    visits that are withdrawn or have no status; these are counted in ``skipped``. ``conflicting`` is true if the
    remaining responses differ in any column that staging copies.
    """
    kind = col("kind")
    is_visit = kind == "visit"
    payment_columns = ("setl_id", *INSURER_AMOUNTS.values())

    def build_key_struct(
        key_column: str,
        key_applies: Column,
        visit_columns: Iterable[str],
        is_eligible: Column,
    ) -> Column:
        key_exprs = {"sjh": rtrim("sjh"), "syxh": col("syxh"), "jsxh": col("jsxh")}
        payload = when(is_visit, to_json(struct(*dict.fromkeys(visit_columns))))
        payload = payload.when(kind == "settlement", to_json(struct(*payment_columns)))
        key_fields = (
            when(key_applies & lit(name == key_column), value).alias(name)
            for name, value in key_exprs.items()
        )
        return struct(
            *key_fields, when(is_eligible, xxhash64(payload)).alias("content")
        )

    always_true = lit(True)
    inpatient_visit_columns = inpatient.INSURER_VISIT_COLUMNS.values()
    key_structs = array(
        build_key_struct(
            "sjh", always_true, outpatient.INSURER_VISIT_COLUMNS.values(), always_true
        ),
        build_key_struct(
            "syxh", is_visit, inpatient_visit_columns, col("ybdjzt") != VISIT_WITHDRAWN
        ),
        build_key_struct("jsxh", ~is_visit, inpatient_visit_columns, always_true),
    )
    return (
        extracts.insurer("visit", "settlement", "cancellation")
        .select("kind", "xh", inline(key_structs))
        .dropna(how="all", subset=["sjh", "syxh", "jsxh"])
        .groupBy("kind", "sjh", "syxh", "jsxh")
        .agg(
            count("*").alias("answers"),
            count_if(isnull("content")).alias("skipped"),
            F.min(when(isnotnull("content"), col("xh"))).alias("first_xh"),
            (~F.min("content").eqNullSafe(F.max("content"))).alias("conflicting"),
        )
        .filter(col("answers") > 1)
    )


def profile_time_columns(extracts: Extracts) -> DataFrame:
    """Report validity counts and the range of valid values for each source time column, in one scan per table."""

    def build_metrics(column: str) -> dict[str, Column]:
        length = F.length(rtrim(column))
        parsed_time = col(f"standard_{column}")
        return {
            "null_rows": count_if(isnull(column)),
            "empty_rows": count_if(length == 0),
            "full_rows": count_if(parsed_time.isNotNull() & (length > len("yyyyMMdd"))),
            "date_only_rows": count_if(
                parsed_time.isNotNull() & (length == len("yyyyMMdd"))
            ),
            "malformed_rows": count_if(parsed_time.isNull() & (length > 0)),
            "earliest": F.min(parsed_time),
            "latest": F.max(parsed_time),
        }

    def profile_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        parsed_df = extracts[table].withColumns(
            {f"standard_{column}": standard_time(column) for column in columns}
        )
        profiles = aggregate_by_label(
            parsed_df,
            "column_name",
            {column: build_metrics(column) for column in columns},
        )
        return profiles.select(lit(table).alias("table_name"), "*")

    return union_by_name(
        profile_table(table, columns) for table, columns in SOURCE_TIME_COLUMNS.items()
    )


def count_dangling_references(extracts: Extracts) -> DataFrame:
    """For each key in :data:`FOREIGN_KEYS`, count rows with dangling references that would be silently dropped.

    Both sides of every foreign key are unioned and aggregated by key and value, so each table is scanned once
    and no joins are needed.
    """

    def build_key_struct(foreign_key: str, value: Column, is_target: bool) -> Column:
        return struct(
            lit(foreign_key).alias("link"),
            rtrim(value).alias("value"),
            lit(is_target).alias("is_target"),
        )

    structs_by_table = defaultdict(list)
    for foreign_key, target in FOREIGN_KEYS.items():
        table, column = foreign_key.split(".")
        structs_by_table[table].append(
            build_key_struct(foreign_key, col(column), is_target=False)
        )
        structs_by_table[target.table].append(
            build_key_struct(
                foreign_key,
                when(expr(target.condition), col(target.column)),
                is_target=True,
            )
        )

    value_counts = (
        union_by_name(
            extracts[table].select(inline(array(*key_structs)))
            for table, key_structs in structs_by_table.items()
        )
        .filter(col("value") != "")
        .groupBy("link", "value")
        .agg(
            count_if(~col("is_target")).alias("referring_rows"),
            bool_or("is_target").alias("found"),
        )
    )
    foreign_key_counts = value_counts.groupBy("link").agg(
        F.sum("referring_rows").alias("referring_rows"),
        F.sum(when(~col("found"), col("referring_rows"))).alias("dangling_rows"),
        count_if(~col("found")).alias("dangling_values"),
    )
    return sum_by_condition(
        foreign_key_counts,
        "link",
        {foreign_key: col("link") == foreign_key for foreign_key in FOREIGN_KEYS},
        foreign_key_counts.columns[1:],
    )


def find_invoice_number_anomalies(invoices: DataFrame) -> DataFrame:
    """Find skipped number ranges ('gap') and duplicate numbers ('reused') for each invoice code."""
    number_counts = (
        invoices.select(
            rtrim_to_null("pjdm").alias("pjdm"),
            parse_unsigned_int(rtrim("pjhm"), 18).alias("number"),
        )
        .dropna()
        .groupBy("pjdm", "number")
        .agg(count("*").alias("quantity"))
    )
    duplicates = number_counts.filter(col("quantity") > 1).selectExpr(
        "pjdm",
        "number AS first_number",
        "number AS last_number",
        "'reused' AS finding",
        "quantity",
    )
    gaps = find_sequence_gaps(number_counts, "pjdm", "number")
    return duplicates.unionByName(
        gaps.selectExpr(
            "*", "'gap' AS finding", "last_number - first_number + 1 AS quantity"
        )
    )


def rank_unmapped_items(extracts: Extracts) -> DataFrame:
    """Rank items sent to the insurer with a blank catalogue code by total amount, descending."""
    lines = extracts["outpatient_lines"].selectExpr(
        "xh AS feedetl_sn", "rtrim(xmdm) AS item_code", "xmmc"
    )
    lines = with_catalogue_entry(
        extracts, lines.filter("item_code != ''"), "item_code", "feedetl_sn"
    )
    usage = (
        extracts.insurer("line")
        .join(lines.filter(isnull("entry")), "feedetl_sn")
        .groupBy("item_code")
        .agg(
            F.min("xmmc").alias("item_name"),
            count("*").alias("line_count"),
            count_distinct(rtrim("sjh")).alias("receipt_count"),
            total("det_item_fee_sumamt").alias("amount"),
        )
    )
    return number_rows(usage, [desc("amount"), "item_code"], into="priority")
