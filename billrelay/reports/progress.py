"""Job progress reports: backlog counts, days to backfill and publishing latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
)

from billrelay.codes import AWAITING_PUBLISH, NEW, PUBLISHED, STAGING
from billrelay.functions.money import total
from billrelay.functions.times import (
    parse_audit_timestamp,
    day_of,
    month_of,
    parse_standard_timestamp,
)
from billrelay.operators.ordered import exact_percentiles
from billrelay.operators.rows import union_by_name
from billrelay.parameters import DayWindow, Scope
from billrelay.plans.discovery import discover_bills
from billrelay.plans.worklist import compare_with_ledger
from billrelay.reports.tallies import aggregate_by_scope
from billrelay.sources.extracts import Extracts


def _union_due_and_ledger_bills(
    extracts: Extracts, ledger: DataFrame, window: DayWindow
) -> DataFrame:
    """Union the window's due bills (state in ``planned``) with its ledger rows (state in ``recorded``)."""
    due_bills = compare_with_ledger(
        discover_bills(extracts, Scope.ALL, window), ledger, window
    )
    ledger_bills = ledger.filter(Scope.ALL.holds_bill() & window.holds("bill_time"))
    return union_by_name(
        [
            due_bills.selectExpr(
                "mdtrt_type", "bill_time", "bill_total", "upload_stas AS planned"
            ),
            ledger_bills.selectExpr(
                "mdtrt_type", "bill_time", "upload_stas AS recorded"
            ),
        ]
    )


def _count_in_states(column: str, *states: str) -> Column:
    return count_if(col(column).isin(*states))


def work_counts(extracts: Extracts, ledger: DataFrame, window: DayWindow) -> DataFrame:
    """Count the window's due, pending-staging, pending-publish and published bills, per scope and in total."""
    measures = {
        "eligible": count_if(isnull("recorded")),
        "to_open": _count_in_states("planned", NEW),
        "to_resume": _count_in_states("planned", STAGING),
        "to_publish": _count_in_states("recorded", *AWAITING_PUBLISH),
        "published": _count_in_states("recorded", PUBLISHED),
    }
    return aggregate_by_scope(
        _union_due_and_ledger_bills(extracts, ledger, window), measures
    )


def days_to_rerun(
    extracts: Extracts, ledger: DataFrame, window: DayWindow
) -> DataFrame:
    """Return days with unfinished bills. These need a backfill, as the daily run processes only the previous day."""
    return (
        _union_due_and_ledger_bills(extracts, ledger, window)
        .groupBy("mdtrt_type", day_of("bill_time").alias("bill_day"))
        .agg(
            _count_in_states("planned", NEW).alias("missed_bills"),
            _count_in_states("planned", STAGING).alias("half_staged_bills"),
            _count_in_states("recorded", *AWAITING_PUBLISH).alias("unpublished_bills"),
            total(when(isnotnull("planned"), col("bill_total"))).alias(
                "unstaged_amount"
            ),
            (_count_in_states("recorded", PUBLISHED) > 0).alias("day_was_run"),
        )
        .filter("missed_bills + half_staged_bills + unpublished_bills > 0")
    )


def publish_delay(ledger: DataFrame) -> DataFrame:
    """Compute settlement-to-publish latency in seconds (exact median, p95 and max) per month and visit type."""
    group_cols = ["bill_month", "mdtrt_type"]
    delays = (
        ledger.filter(col("upload_stas") == PUBLISHED)
        .withColumns(
            {
                "settled": parse_standard_timestamp("bill_time"),
                "delivered": parse_audit_timestamp("updt_time"),
            }
        )
        .select(
            month_of("bill_time").alias("bill_month"),
            "mdtrt_type",
            (col("delivered") - col("settled")).cast("bigint").alias("seconds"),
            datediff("delivered", "settled").alias("days"),
        )
    )
    counts = delays.groupBy(*group_cols).agg(
        count("*").alias("bills"),
        count("seconds").alias("timed_bills"),
        count_if(col("days") <= 1).alias("by_next_day"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return counts.join(
        exact_percentiles(delays, group_cols, "seconds", percentiles),
        group_cols,
        "left",
    )
