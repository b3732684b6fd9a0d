"""Staging job: load bills from the hospital's extracts into the staging store.

There are no multi-table transactions, so crash safety relies on write order: bills are inserted into the
ledger in state 1, their records are written, and only then do they move to state 2. The number of Spark
actions does not depend on the number of bills.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billrelay.codes import NEW, STAGED, STAGING
from billrelay.jobs.run import Run
from billrelay.parameters import DayWindow, Institution, Scope, audit_time
from billrelay.plans.discovery import discover_bills
from billrelay.plans.narrowing import EVIDENCE_TABLES, NarrowedExtracts, narrow_extracts
from billrelay.plans.staging import SOURCES, build_records, get_applicable_rules
from billrelay.plans.worklist import build_ledger_rows, plan_staging
from billrelay.runtime import ScratchSpace, run_in_parallel
from billrelay.sources.extracts import Extracts
from billrelay.sources.stores import StagingStore

#: Runs above this threshold already produce large files, so their records are written without repartitioning.
MAX_GATHERED_BILLS = 100_000

_TABLE_WRITE_ORDER = ("fee", "visit", "bill", "diagnosis", "surgery")


def generate(
    extracts: Extracts,
    staging: StagingStore,
    scope: Scope,
    window: DayWindow,
    institution: Institution,
    *,
    self_funded: bool = False,
    run_time: datetime | None = None,
    by_key: bool = False,
) -> Run:
    """Stage the eligible bills in the scope and window that are not yet staged. Rerunning is a no-op.

    Only insured bills are included unless ``self_funded`` is set. Invalid rows do not block
    their bill; ``staging.rejects()`` lists them with their rejection reasons. A source schema mismatch or a
    concurrent writer on the store aborts the run before any write.

    For short windows, source rows are fetched by key. ``by_key`` forces this for long windows too, which helps
    when the extracts cover an even longer period.
    """
    now = audit_time(run_time)
    source_tables = [
        table for visit_type in scope.visit_types for table in SOURCES[visit_type]
    ]
    extracts.check(source_tables)
    with staging.writing() as staging, ScratchSpace(staging.spark) as scratch:
        extracts = narrow_extracts(extracts, scope, window, scratch.keep, always=by_key)
        worklist = scratch.keep(
            load_staging_worklist(
                extracts, staging, scope, window, institution, self_funded
            )
        )
        run = Run.over(worklist)
        if run.had_work:
            run_in_parallel(
                staging.spark,
                [
                    partial(open_bills, staging, worklist, run, now),
                    partial(extracts.check, source_tables),
                ],
            )
            write_records(extracts, staging, worklist, run)
            mark_staged(staging, worklist, run, now)
    return run


def load_staging_worklist(
    extracts: Extracts,
    staging: StagingStore,
    scope: Scope,
    window: DayWindow,
    institution: Institution,
    self_funded: bool,
) -> DataFrame:
    """Build the staging worklist by comparing the discovered bills with the stored ledger."""
    extracts.check(EVIDENCE_TABLES)
    journal = staging.ledger.journal.read(window).filter(scope.holds_bill())
    if isinstance(extracts, NarrowedExtracts):
        journal = extracts.own_entries(journal, staging.ledger.journal.path)
    return plan_staging(
        discover_bills(extracts, scope, window, self_funded),
        journal,
        window,
        institution,
    )


def open_bills(staging: StagingStore, worklist: DataFrame, run: Run, now: str) -> None:
    """Insert new bills in state 1, and roll back the records that earlier runs wrote for resumed bills."""
    steps = {
        NEW: partial(
            staging.ledger.advance,
            build_ledger_rows(worklist, created=now),
            STAGING,
            run.id,
            updated=None,
        ),
        STAGING: partial(
            staging.withdraw, worklist.filter(col("upload_stas") == STAGING)
        ),
    }
    run_in_parallel(
        staging.spark, [step for state, step in steps.items() if run.bills(state=state)]
    )


def write_records(
    extracts: Extracts,
    staging: StagingStore,
    worklist: DataFrame,
    run: Run,
    tables: Sequence[str] = _TABLE_WRITE_ORDER,
) -> None:
    """Build and store the bills' records and rejects, with one write per table."""
    should_repartition = run.bills() <= MAX_GATHERED_BILLS
    writes = (
        partial(
            staging.append,
            table,
            build_records(extracts, worklist, table, run.classes),
            should_repartition,
        )
        for table in tables
        if get_applicable_rules(table, run.classes)
    )
    run_in_parallel(staging.spark, writes)


def mark_staged(staging: StagingStore, worklist: DataFrame, run: Run, now: str) -> None:
    """Move the bills to state 2, making them eligible for publishing."""
    staging.ledger.advance(
        build_ledger_rows(worklist, created=now), STAGED, run.id, updated=now
    )
