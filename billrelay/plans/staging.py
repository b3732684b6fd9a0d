"""Build one query plan per staging table, covering all visit and funding types in a worklist."""

from collections.abc import Callable, Collection
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billrelay.codes import INPATIENT, NO, OUTPATIENT, YES
from billrelay.operators.rows import FAULT, union_by_name
from billrelay.plans import inpatient, outpatient
from billrelay.sources.extracts import Extracts
from billrelay.sources.staging_layouts import BILL_DAY, RECORD_LAYOUTS

Builder = Callable[[Extracts, DataFrame], DataFrame]

# A bill class is a (visit type, self-funded flag) pair.
BillClass = tuple[str, str]
ALL_CLASSES = tuple(product((OUTPATIENT, INPATIENT), (NO, YES)))

_INSURED = (NO,)
_SELF_FUNDED = (YES,)
_EITHER = (NO, YES)


class StagingRule(NamedTuple):
    """Maps a staging table, visit type and self-funded flags to a record builder."""

    table: str
    visit_type: str
    self_funded_flags: tuple[str, ...]
    build: Builder


STAGING_RULES = (
    StagingRule("visit", OUTPATIENT, _INSURED, outpatient.insured_visits),
    StagingRule("visit", OUTPATIENT, _SELF_FUNDED, outpatient.self_funded_visits),
    StagingRule("visit", INPATIENT, _INSURED, inpatient.insured_visits),
    StagingRule("visit", INPATIENT, _SELF_FUNDED, inpatient.self_funded_visits),
    StagingRule("bill", OUTPATIENT, _EITHER, outpatient.bill_records),
    StagingRule("bill", INPATIENT, _EITHER, inpatient.bill_records),
    StagingRule("diagnosis", OUTPATIENT, _EITHER, outpatient.diagnoses),
    StagingRule("diagnosis", INPATIENT, _EITHER, inpatient.diagnoses),
    StagingRule("fee", OUTPATIENT, _INSURED, outpatient.insured_fees),
    StagingRule("fee", OUTPATIENT, _SELF_FUNDED, outpatient.self_funded_fees),
    StagingRule("fee", INPATIENT, _INSURED, inpatient.insured_fees),
    StagingRule("fee", INPATIENT, _SELF_FUNDED, inpatient.self_funded_fees),
    StagingRule("surgery", INPATIENT, _EITHER, inpatient.surgeries),
)

# Source extracts required to build the bills of each visit type.
_SHARED_SOURCES = (
    "encounters",
    "insurer_records",
    "invoices",
    "diagnoses",
    "code_lists",
)
SOURCES = {
    OUTPATIENT: ("outpatient_settlements", "outpatient_lines", *_SHARED_SOURCES),
    INPATIENT: (
        "inpatient_settlements",
        "inpatient_fees",
        "surgeries",
        *_SHARED_SOURCES,
    ),
}


def get_applicable_rules(
    table: str, bill_classes: Collection[BillClass]
) -> list[StagingRule]:
    """Return the staging rules for ``table`` that match any of the given bill classes."""
    return [
        rule
        for rule in STAGING_RULES
        if rule.table == table
        and any(
            (rule.visit_type, flag) in bill_classes for flag in rule.self_funded_flags
        )
    ]


def build_records(
    extracts: Extracts,
    worklist: DataFrame,
    table: str,
    bill_classes: Collection[BillClass] = ALL_CLASSES,
) -> DataFrame:
    """Build the worklist's records for one staging table, including ``bill_day`` and ``fault``.

    Pass only the ``bill_classes`` present in the worklist to avoid reading sources for the other classes.
    """
    record_dfs = (
        rule.build(extracts, worklist.filter(col("mdtrt_type") == rule.visit_type))
        for rule in get_applicable_rules(table, bill_classes)
    )
    return union_by_name(record_dfs).selectExpr(
        *RECORD_LAYOUTS[table].columns, BILL_DAY, FAULT
    )
