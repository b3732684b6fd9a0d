"""Find and classify the settlements that are due for billing.

A settlement is due once it is settled, belongs to a known encounter and has the evidence required for its
category. The first matching category applies:

1. insured: the insurer has recorded and settled the visit, and the settlement has an invoice;
2. insured reversal: the insurer has recorded the visit and cancelled the original, which has an invoice;
3. self-funded, normal or reversal: the settlement has the self-funded payer code and an invoice.

All evidence is first aggregated into one bitmask per receipt or settlement. This takes one shuffle instead
of one per evidence type, and partial aggregation collapses duplicate insurer responses before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from billrelay.codes import INPATIENT, NO, OUTPATIENT, VISIT_WITHDRAWN
from billrelay.functions.text import to_flag
from billrelay.operators.keyed import KEY, lookup, splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.parameters import DayWindow, Scope
from billrelay.plans.narrowing import narrow_extracts
from billrelay.plans.settlements import (
    INPATIENT_FACTS,
    OUTPATIENT_FACTS,
    inpatient_settlements,
    outpatient_settlements,
)
from billrelay.sources.extracts import Extracts
from billrelay.sources.staging_layouts import SOURCE_KEY

# Evidence columns of a classified settlement that each of the two insured categories requires.
INSURED_REQUIRED_EVIDENCE = ("has_visit", "has_settlement", "has_invoice")
REVERSAL_REQUIRED_EVIDENCE = (
    "original_has_visit",
    "original_has_cancellation",
    "original_has_invoice",
)

_EVIDENCE_BITS = {"visit": 1, "settlement": 2, "cancellation": 4, "invoice": 8}
_CLASS_COLUMNS = ("bill_time", "self_funded_flag", "rhred_flag")


def _build_evidence_bitmask(
    extracts: Extracts, key_expr: str, *response_kinds: str
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {bit}" for kind, bit in _EVIDENCE_BITS.items()
    )
    responses = extracts.insurer(*response_kinds).selectExpr(
        f"{key_expr} AS {KEY}", "kind"
    )
    invoices = extracts["invoices"].selectExpr(
        f"{key_expr} AS {KEY}", "'invoice' AS kind"
    )
    evidence = responses.unionByName(invoices).filter(isnotnull(KEY))
    return evidence.groupBy(KEY).agg(
        expr(f"bit_or(CASE kind {when_clauses} END) AS evidence")
    )


def _has_evidence_bit(bitmask_col: str, kind: str) -> str:
    return f"coalesce({bitmask_col}, 0) & {_EVIDENCE_BITS[kind]} > 0"


def _classify(
    settlements: DataFrame,
    evidence: DataFrame,
    join_key: str,
    original_key: str,
    visit_conditions: tuple[str, str],
) -> DataFrame:
    """Classify settlements. ``visit_conditions`` are SQL checks for the current and original insurer visits."""
    joined_df = settlements.join(
        evidence.withColumnRenamed(KEY, join_key), join_key, "left"
    )
    flagged_df = lookup(
        joined_df, original_key, evidence, into="original", spread_by=join_key
    ).selectExpr(
        "* EXCEPT (evidence, original)",
        f"{visit_conditions[0]} AS has_visit",
        f"{_has_evidence_bit('evidence', 'settlement')} AS has_settlement",
        f"{_has_evidence_bit('evidence', 'invoice')} AS has_invoice",
        f"{visit_conditions[1]} AS original_has_visit",
        f"{_has_evidence_bit('original.evidence', 'cancellation')} AS original_has_cancellation",
        f"{_has_evidence_bit('original.evidence', 'invoice')} AS original_has_invoice",
    )
    is_insured, is_cancelled = (
        expr(" AND ".join(required))
        for required in (INSURED_REQUIRED_EVIDENCE, REVERSAL_REQUIRED_EVIDENCE)
    )
    return flagged_df.withColumns(
        {
            "has_evidence": is_insured
            | is_cancelled
            | expr("is_self_funded AND has_invoice"),
            "self_funded_flag": to_flag(~is_insured & ~is_cancelled),
            "rhred_flag": to_flag(~is_insured & (is_cancelled | col("is_reversal"))),
            "bill_time": col("settled_at"),
        }
    )


def get_active_insurer_visits(extracts: Extracts) -> DataFrame:
    """Return the insurer's inpatient visits whose status is neither withdrawn nor null."""
    return extracts.insurer("visit").filter(col("ybdjzt") != VISIT_WITHDRAWN)


def classify_outpatient(extracts: Extracts, settlements: DataFrame) -> DataFrame:
    """Add a column per evidence type, ``has_evidence`` (whether any category matches) and the category's flags."""
    evidence = _build_evidence_bitmask(
        extracts, "rtrim(sjh)", "visit", "settlement", "cancellation"
    )
    visit_conditions = (
        _has_evidence_bit("evidence", "visit"),
        _has_evidence_bit("original.evidence", "visit"),
    )
    return _classify(
        settlements, evidence, "receipt", "original_receipt", visit_conditions
    )


def classify_inpatient(extracts: Extracts, settlements: DataFrame) -> DataFrame:
    """Classify settlements like :func:`classify_outpatient`, but match insurer visits at the admission level."""
    evidence = _build_evidence_bitmask(extracts, "jsxh", "settlement", "cancellation")
    insured_admissions = (
        get_active_insurer_visits(extracts).selectExpr(f"syxh AS {KEY}").distinct()
    )
    joined_df = lookup(
        settlements,
        "admission",
        insured_admissions,
        into="cover",
        spread_by="settlement",
    )
    visit_conditions = ("cover IS NOT NULL", "cover IS NOT NULL")
    return _classify(
        joined_df, evidence, "settlement", "original_settlement", visit_conditions
    ).drop("cover")


def _filter_settled_in_window(settlements: DataFrame, window: DayWindow) -> DataFrame:
    return settlements.filter(
        col("is_settled")
        & window.holds_source_time("source_time")
        & col("settled_at").isNotNull()
    )


def _find_outpatient_bills(extracts: Extracts, window: DayWindow) -> DataFrame:
    registrations = extracts.registrations.selectExpr(
        "xh AS his_ghxh", "rtrim(jssjh) AS registration_receipt"
    )
    zero = lit(0).cast("bigint")
    due_df = classify_outpatient(
        extracts, _filter_settled_in_window(outpatient_settlements(extracts), window)
    ).filter("has_evidence")
    return (
        splittable_join(due_df, registrations, "registration_receipt")
        .withColumns({"his_jssjh": col("receipt"), "his_syxh": zero, "his_jsxh": zero})
        .select(*SOURCE_KEY, *_CLASS_COLUMNS, *OUTPATIENT_FACTS)
    )


def _find_inpatient_bills(extracts: Extracts, window: DayWindow) -> DataFrame:
    return (
        classify_inpatient(
            extracts, _filter_settled_in_window(inpatient_settlements(extracts), window)
        )
        .filter("has_evidence")
        .join(
            extracts.admissions.selectExpr("xh AS admission"), "admission", "left_semi"
        )
        .withColumns(
            {
                "his_ghxh": lit(0).cast("bigint"),
                "his_jssjh": lit("0"),
                "his_syxh": col("admission"),
                "his_jsxh": col("settlement"),
            }
        )
        .select(*SOURCE_KEY, *_CLASS_COLUMNS, *INPATIENT_FACTS)
    )


def discover_bills(
    extracts: Extracts,
    scope: Scope,
    window: DayWindow,
    include_self_funded: bool = True,
) -> DataFrame:
    """Return the window's due bills with their source key, ``bill_time``, category flags and settlement attributes.

    An outpatient receipt produces one bill per registration on its registration receipt.
    """
    extracts = narrow_extracts(extracts, scope, window)
    finders = {OUTPATIENT: _find_outpatient_bills, INPATIENT: _find_inpatient_bills}
    bills = union_by_name(
        finders[visit_type](extracts, window) for visit_type in scope.visit_types
    )
    return bills if include_self_funded else bills.filter(col("self_funded_flag") == NO)
