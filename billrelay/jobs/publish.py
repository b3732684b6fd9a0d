"""Publishing job: deliver bills from the staging store to the insurer's exchange tables.

State 3 is recorded before the first row is delivered and state 4 after the last. A bill that is already in
state 3 may be partially delivered, so its exchange rows are rolled back and rewritten.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import cache, partial
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billrelay.codes import PUBLISHED, PUBLISHING, STAGED
from billrelay.jobs.run import Run
from billrelay.parameters import ALL_DATES, DayWindow, Institution, Scope, audit_time
from billrelay.plans.exchange import ExchangeRows, RecordReader, with_bill_record
from billrelay.plans.worklist import plan_publishing
from billrelay.runtime import run_in_parallel, materialized
from billrelay.sources.stores import StagingStore

_TABLE_WRITE_ORDER = (
    "fee",
    "header",
    "relation",
    "diagnosis",
    "surgery",
    "file",
    "status",
)


class Exchange(Protocol):
    """A sink for published bills: an ``ExchangeStore`` or an ``ExchangeDatabase``."""

    def of(self, institution: Institution) -> Self:
        """Return the exchange scoped to one hospital. Different hospitals may write concurrently."""

    def writing(self) -> AbstractContextManager[Self]:
        """Open the hospital's exchange for writing by one job, for the duration of a ``with`` block."""

    def read(self, table: str, window: DayWindow = ALL_DATES) -> DataFrame:
        """Read a table's rows for the bills in the window. The result may include other rows too."""

    def append(self, table: str, rows: DataFrame) -> None:
        """Append the rows for a batch of bills to a table."""

    def withdraw(self, bills: DataFrame) -> None:
        """Remove all rows that belong to the given bills."""


def publish(
    staging: StagingStore,
    exchange: Exchange,
    scope: Scope,
    window: DayWindow,
    institution: Institution,
    *,
    run_time: datetime | None = None,
    records: RecordReader | None = None,
) -> Run:
    """Deliver the staged bills in the scope and window and mark them published. Rerunning is a no-op.

    Bills that lack the records for a header are listed in ``staging.headerless_bills()``. ``records`` overrides the
    reader for staged records, so that a staging dump can be published after copying only its
    ledger into the store.
    """
    records = records or partial(staging.read, window=window)
    with staging.writing() as staging, exchange.of(institution).writing() as exchange:
        return publish_bills(
            staging,
            exchange,
            load_publish_worklist(staging, scope, window),
            records,
            institution,
            run_time,
        )


def publish_bills(
    staging: StagingStore,
    exchange: Exchange,
    worklist: DataFrame,
    records: RecordReader,
    institution: Institution,
    run_time: datetime | None = None,
) -> Run:
    """Deliver the bills in a worklist of current ledger rows, and mark them published.

    The caller must open both stores for writing before it reads the worklist.
    """
    now = audit_time(run_time)
    records = cache(records)
    with materialized(with_bill_record(worklist, records)) as pending:
        run = Run.over(pending)
        if run.had_work:
            begin_delivery(staging, exchange, pending, run, now)
            finish_delivery(
                staging, exchange, ExchangeRows(pending, records, institution, now), run
            )
    return run


def load_publish_worklist(
    staging: StagingStore, scope: Scope, window: DayWindow
) -> DataFrame:
    """Build the publishing worklist from the stored ledger."""
    return plan_publishing(staging.ledger.read(window), scope, window)


def begin_delivery(
    staging: StagingStore, exchange: Exchange, pending: DataFrame, run: Run, now: str
) -> None:
    """Move staged bills to state 3, and roll back the delivered rows of bills already in that state."""
    steps = {
        STAGED: partial(
            staging.ledger.advance, pending, PUBLISHING, run.id, updated=now
        ),
        PUBLISHING: partial(
            exchange.withdraw, pending.filter(col("upload_stas") == PUBLISHING)
        ),
    }
    run_in_parallel(
        staging.spark, [step for state, step in steps.items() if run.bills(state=state)]
    )


def finish_delivery(
    staging: StagingStore, exchange: Exchange, rows: ExchangeRows, run: Run
) -> None:
    """Write all rows for the bills, then move them to state 4. The bills must have no existing exchange rows."""
    tables = [
        table
        for table in _TABLE_WRITE_ORDER
        if table != "surgery" or run.bills(Scope.INPATIENT)
    ]
    writes = [
        partial(deliver, exchange, rows, tables),
        lambda: staging.note_headerless(rows.headerless()),
    ]
    run_in_parallel(staging.spark, writes)
    staging.ledger.advance(rows.bills, PUBLISHED, run.id, updated=rows.published_at)


def deliver(
    exchange: Exchange, rows: ExchangeRows, tables: Sequence[str] = _TABLE_WRITE_ORDER
) -> None:
    """Write the bills' rows, with one write per table."""
    run_in_parallel(
        rows.bills.sparkSession,
        (partial(exchange.append, table, rows.table(table)) for table in tables),
    )
