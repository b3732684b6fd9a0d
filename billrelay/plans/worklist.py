"""Build the staging and publishing worklists by comparing bills with the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rtrim, when

from billrelay.codes import AWAITING_PUBLISH, FULLY_STAGED, NEW, OUTPATIENT, STAGING
from billrelay.functions.ids import derived_id
from billrelay.functions.times import day_of
from billrelay.parameters import DayWindow, Institution, Scope
from billrelay.sources.staging_layouts import (
    BILL_DAY,
    BILL_ID,
    LEDGER,
    SOURCE_KEY,
    VISIT_ID,
)


def normalize_source_key() -> list[Column]:
    """Normalize the ledger's source key for joins: trim padding and zero the other visit type's columns."""
    is_outpatient = col("mdtrt_type") == OUTPATIENT
    return [
        col("mdtrt_type"),
        when(is_outpatient, col("his_ghxh")).otherwise(0).alias("his_ghxh"),
        when(is_outpatient, rtrim("his_jssjh")).otherwise("0").alias("his_jssjh"),
        when(is_outpatient, 0).otherwise(col("his_syxh")).alias("his_syxh"),
        when(is_outpatient, 0).otherwise(col("his_jsxh")).alias("his_jsxh"),
    ]


def _build_ledger_struct() -> Column:
    return expr(f"struct({', '.join(LEDGER.columns)})")


def compare_with_ledger(
    bills: DataFrame, ledger: DataFrame, window: DayWindow
) -> DataFrame:
    """Add ``upload_stas`` to discovered bills: '0' if new, '1' if partially staged, null if already staged.

    For a partially staged bill, ``resumed`` holds its ledger row (the one with the smallest ID if several match).
    Ledger rows outside the window are ignored. ``ledger`` may be the journal, since only the highest state is used.
    """
    state = col("upload_stas")
    ledger_states = (
        ledger.filter(window.holds("bill_time") & state.isin(STAGING, *FULLY_STAGED))
        .select(
            *normalize_source_key(),
            state,
            when(state == STAGING, _build_ledger_struct()).alias("row"),
        )
        .groupBy(*SOURCE_KEY)
        .agg(F.max(state).alias("furthest"), F.min("row").alias("resumed"))
    )
    planned_state = when(col("furthest").isNull(), NEW).when(
        col("furthest") == STAGING, STAGING
    )
    return (
        bills.join(ledger_states, list(SOURCE_KEY), "left")
        .withColumn("upload_stas", planned_state)
        .drop("furthest")
    )


def plan_staging(
    bills: DataFrame, ledger: DataFrame, window: DayWindow, institution: Institution
) -> DataFrame:
    """Build the staging worklist of new and partially staged bills, with bill ID, visit ID and ``bill_day``.

    A resumed bill keeps the IDs and date of its ledger row. New IDs include the bill time, because
    a bill re-dated outside the window gets a second ledger entry. They also include the institution
    code, because hospitals that share an exchange number their bills independently.
    """
    namespace = f"'{institution.code.encode().hex()}'"

    def resolve_id(id_col: str) -> Column:
        new_id = derived_id(
            id_col,
            namespace,
            "mdtrt_type",
            "his_ghxh",
            "his_syxh",
            "his_jsxh",
            "bill_time",
            "his_jssjh",
        )
        return coalesce(f"resumed.{id_col}", new_id)

    return (
        compare_with_ledger(bills, ledger, window)
        .filter(col("upload_stas").isNotNull())
        .withColumns(
            {
                BILL_ID: resolve_id(BILL_ID),
                VISIT_ID: resolve_id(VISIT_ID),
                BILL_DAY: day_of("coalesce(resumed.bill_time, bill_time)"),
            }
        )
    )


def build_ledger_rows(worklist: DataFrame, created: str) -> DataFrame:
    """Convert the worklist to ledger rows. Resumed bills keep their stored row, even if planned values differ."""
    with_audit_cols = worklist.withColumns(
        {"crte_time": lit(created), "updt_time": lit(None).cast("string")}
    )
    return with_audit_cols.select(
        coalesce("resumed", _build_ledger_struct()).alias("row")
    ).select("row.*")


def filter_pending_publish(ledger: DataFrame) -> DataFrame:
    """Return ledger rows that are staged, or whose publishing started but did not complete."""
    return ledger.filter(col("upload_stas").isin(*AWAITING_PUBLISH))


def plan_publishing(ledger: DataFrame, scope: Scope, window: DayWindow) -> DataFrame:
    """Build the publishing worklist from the pending ledger rows in the given scope and window."""
    return filter_pending_publish(ledger).filter(
        scope.holds_bill() & window.holds("bill_time")
    )
