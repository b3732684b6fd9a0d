"""Staging and exchange tables, stored as append-only Parquet partitioned by bill month.

Parquet does not support updates or deletes, and rewriting a table would make each daily run as expensive as
processing the full history. Runs therefore only append:

* The ledger is a change log. Each state transition appends a new row for the bill, and the current state is
  the most advanced one since the bill was last reopened.
* Before a bill is rewritten, a tombstone is appended to ``withdrawn`` under the next attempt number.
  Reads filter out the bill's rows from earlier attempts.

An interrupted write is therefore safe. Its bills remain in state 1 or 3, and the next run tombstones
their partial output. Jobs write through :meth:`BillStore.writing`, which rejects concurrent writers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    desc,
    explode,
    lit,
    struct,
    to_json,
)

from billrelay.codes import PUBLISHING
from billrelay.functions.money import or_zero
from billrelay.functions.times import day_of
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import FAULT, union_by_name
from billrelay.parameters import ALL_DATES, DayWindow, Institution
from billrelay.runtime import run_in_parallel, make_folder, glob_paths, sparing_driver
from billrelay.sources.exchange_layouts import EXCHANGE_LAYOUTS
from billrelay.sources.layout import Layout
from billrelay.sources.lease import Lease, WriterConflict
from billrelay.sources.monthly import (
    UNDATED,
    DateFilter,
    MonthlyTable,
    WriterPartition,
    MonthSet,
    bill_month,
)
from billrelay.sources.staging_layouts import (
    BILL_DAY,
    BILL_ID,
    LEDGER,
    RECORD_LAYOUTS,
    REJECT_REASONS,
    SOURCE_KEY,
    VISIT_ID,
)

_TOMBSTONE_TABLE = "withdrawn"
_TOMBSTONE_SCHEMA = f"{BILL_ID} string, {VISIT_ID} string, {BILL_DAY} string, only_rejects boolean, attempt int"


class Ledger:
    """Tracks each bill's state in an append-only change log.

    In addition to the ledger columns, each entry has ``run_id``, the run that wrote it, and ``found_stas``, the
    bill's state when that run read it. Both are null on imported rows. ``reopened`` counts how many times the
    bill has been reopened for redelivery.
    """

    def __init__(self, partition: WriterPartition) -> None:
        ddl = f"{LEDGER.ddl}, run_id string, found_stas string, reopened int"
        self.journal = MonthlyTable(
            partition,
            "ledger",
            ddl,
            order=("mdtrt_type", "his_jsxh", "his_jssjh", BILL_ID),
        )

    def read(
        self,
        window: DateFilter = ALL_DATES,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the current entry for each bill in ``window``.

        ``scan_filter`` filters the raw scan by settlement key or bill id, which are the change log's sort keys.
        """
        return _get_most_advanced_entries(scan_filter(self.journal.read(window)))

    def left_by(self, run_id: str, window: DayWindow = ALL_DATES) -> DataFrame:
        """Return a run's final entry for each bill it processed."""
        return _get_most_advanced_entries(
            self.journal.read(window).filter(col("run_id") == run_id)
        )

    def add(self, rows: DataFrame) -> None:
        """Import ledger rows as is. Re-importing a row, or an older state of it, does not affect the current state."""
        null_string = lit(None).cast("string")
        self._append(rows, run_id=null_string, found_stas=null_string)

    def advance(
        self, rows: DataFrame, state: str, run_id: str, updated: str | None
    ) -> None:
        """Transition ledger rows to ``state``, skipping those already at or past it."""
        self._append(
            rows.filter(col("upload_stas") < state),
            **_build_state_transition(state, run_id, updated),
        )

    def reopen(
        self, rows: DataFrame, run_id: str, updated: str, state: str = PUBLISHING
    ) -> DataFrame:
        """Reset bills to ``state``, even if already published, and return their new entries.

        ``rows`` are the bills' current entries. From state 3, a bill's next delivery replaces all its exchange rows.
        """
        return self._append(
            rows,
            reopened=or_zero("reopened") + 1,
            **_build_state_transition(state, run_id, updated),
        )

    def _append(self, rows: DataFrame, **updates: Column) -> DataFrame:
        defaults = {} if "reopened" in rows.columns else {"reopened": lit(0)}
        entries = rows.withColumns(
            {**defaults, **updates, BILL_DAY: day_of("bill_time")}
        )
        self.journal.append(entries)
        return entries


def _build_state_transition(
    state: str, run_id: str, updated: str | None
) -> dict[str, Column]:
    return {
        "run_id": lit(run_id),
        "found_stas": col("upload_stas"),
        "upload_stas": lit(state),
        "updt_time": lit(updated).cast("string"),
    }


def _get_most_advanced_entries(entries: DataFrame) -> DataFrame:
    """Return each bill's most advanced entry since it was last reopened.

    A bill has roughly one entry per state, so window partitions stay small.
    """
    sort_order = (or_zero("reopened").desc(), desc("upload_stas"), desc("updt_time"))
    row_number = F.row_number().over(Window.partitionBy(BILL_ID).orderBy(*sort_order))
    return entries.withColumn("_place", row_number).filter("_place = 1").drop("_place")


class BillStore:
    """A folder of tables whose rows can be replaced per bill.

    Tables are stored in a versioned ``edition=N`` subfolder. Recreating the store populates the next edition and
    writes its completion marker last. Older editions must be cleaned up manually.
    """

    layouts: ClassVar[Mapping[str, Layout]]
    _shared: ClassVar[bool] = False

    def __init__(self, folder: str, partition: WriterPartition) -> None:
        self.spark = partition.spark
        self.folder = folder
        self.path = partition.path
        self._section = partition
        self._own_attempt = self._last_attempt() if partition.lease else None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        populate: Callable[[Self], object] | None = None,
    ) -> Self:
        """Create the tables and optionally load them with ``populate``, replacing existing ones only on success."""
        with Lease(spark, folder) as lease, sparing_driver(spark):
            edition = _get_max_partition_number(spark, f"{folder}/edition=*") + 1
            store = cls(
                folder,
                WriterPartition(spark, f"{folder}/edition={edition}", cls._shared),
            )
            for table in store._tables():
                make_folder(spark, table.path)
            if populate:
                populate(store)
            lease.check()
            make_folder(spark, f"{store.path}/_complete")
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the latest complete edition of the store in ``folder``."""
        if not cls.exists(spark, folder):
            raise FileNotFoundError(f"{folder} holds no store; create one first")
        edition = _get_max_partition_number(spark, f"{folder}/edition=*/_complete")
        return cls(
            folder, WriterPartition(spark, f"{folder}/edition={edition}", cls._shared)
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a complete edition of a store."""
        return bool(glob_paths(spark, f"{folder}/edition=*/_complete"))

    @contextmanager
    def writing(self) -> Iterator[Self]:
        """Acquire the write lease and yield the store. Raise ``WriterConflict`` if another job holds it.

        The job tracks its own attempt number while it holds the lease. If a job that was presumed dead still
        completes a write, the tombstones of the job that took over invalidate it.
        """
        if self._section.lease:
            yield self
            return
        with Lease(
            self.spark, self.folder, self._section.institution or ""
        ) as lease, sparing_driver(self.spark):
            if self.open(self.spark, self.folder).path != self.path:
                raise WriterConflict(f"{self.folder} has been replaced; open it again")
            yield type(self)(self.folder, replace(self._section, lease=lease))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, which must have the table's columns plus ``bill_day``."""
        self._table(table).append(self._with_attempt(rows))

    def withdraw(self, bills: DataFrame, only_rejects: Column | bool = False) -> None:
        """Tombstone these bills' existing rows in all tables so that they can be rewritten."""
        folder = self._section.folder_to_write(_TOMBSTONE_TABLE)
        self._own_attempt = self._last_attempt() + 1
        tombstones = bills.select(
            BILL_ID, VISIT_ID, BILL_DAY, lit(only_rejects).alias("only_rejects")
        )
        tombstones.write.parquet(f"{folder}/attempt={self._own_attempt}")

    def read(self, table: str, window: DateFilter = ALL_DATES) -> DataFrame:
        """Read the table's current rows for the bills in ``window``."""
        return self.present(table, window).selectExpr(*self.layouts[table].columns)

    def present(self, table: str, window: DateFilter = ALL_DATES) -> DataFrame:
        """Read the non-tombstoned rows, including the ``bill_day`` and ``attempt`` metadata columns."""
        return self._not_withdrawn(
            self._table(table).read(window), self.layouts[table].owner, window
        )

    def subtotals(
        self, table: str, aggs: Mapping[str, Column], window: DateFilter = ALL_DATES
    ) -> DataFrame:
        """Compute additive partial aggregates of :meth:`read` by ledger id. An id may have several result rows.

        An attempt's rows are tombstoned together, so they are pre-aggregated before the anti-join with the tombstones.
        """
        df, owner_col = self._table(table).read(window), self.layouts[table].owner
        df = df.filter("NOT rejected") if "rejected" in df.columns else df
        metadata_cols = (
            name
            for name in ("attempt", "institution", "rejected")
            if name in df.columns
        )
        aggregated = df.groupBy(owner_col, *metadata_cols).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        return self._not_withdrawn(aggregated, owner_col, window).select(
            owner_col, *aggs
        )

    @property
    def has_withdrawals(self) -> bool:
        """Whether reads may need to filter out tombstoned rows."""
        return self._last_attempt() > 0

    def compact(self, months: Collection[str] | None = None) -> list[str]:
        """Compact ``yyyy-MM`` months into a few large files, dropping tombstoned rows, and return those months.

        Defaults to the months with new tombstones since their last compaction. No other month is read. Rows are
        written to a new revision that is committed only after all tables are written, so an interrupted
        compaction has no visible effect. Older revision folders must be cleaned up manually.
        """
        if months is not None and not all(
            re.fullmatch(rf"\d{{4}}-\d\d|{UNDATED}", month) for month in months
        ):
            raise ValueError(f"a month is yyyy-mm or '{UNDATED}'")
        with self.writing() as store:
            months = sorted(
                store._months_with_withdrawals() if months is None else set(months)
            )
            if months:
                # Revisions and attempts share a sequence, so a month's revision shows which tombstones were applied.
                revision = store._own_attempt = store._last_attempt() + 1
                make_folder(
                    self.spark,
                    f"{store._section.folder_to_write(_TOMBSTONE_TABLE)}/attempt={revision}",
                )
                rewrites = zip(
                    store._tables(),
                    store._contents(MonthSet(frozenset(months))),
                    strict=True,
                )
                run_in_parallel(
                    self.spark,
                    [partial(table.append, df, revision) for table, df in rewrites],
                )
                for month in months:
                    store._section.switch(month, revision)
        return months

    def _withdrawals(self) -> DataFrame:
        """Return the tombstones not yet applied by compaction."""
        tombstones = self._section.read(_TOMBSTONE_TABLE, _TOMBSTONE_SCHEMA)
        return tombstones.filter(col("attempt") > self._section.revision(bill_month()))

    def _months_with_withdrawals(self) -> list[str]:
        months = (
            self._withdrawals().select(bill_month()).distinct().collect()
            if self._last_attempt()
            else []
        )
        return [month for (month,) in months]

    def _not_withdrawn(
        self, rows: DataFrame, owner_col: str, window: DateFilter
    ) -> DataFrame:
        if not self._last_attempt():
            return rows
        tombstones = self._withdrawals().filter(window.holds(BILL_DAY))
        tombstones = tombstones.selectExpr(
            owner_col, "attempt AS next_attempt", "institution AS own", "only_rejects"
        )
        conditions = [
            "attempt < next_attempt",
            *(["institution = own"] if self._shared else []),
        ]
        conditions.append(
            "(rejected OR NOT only_rejects)"
            if "rejected" in rows.columns
            else "NOT only_rejects"
        )
        return splittable_join(
            rows, tombstones, owner_col, "left_anti", also=" AND ".join(conditions)
        )

    def _with_attempt(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "attempt",
            lit(self._own_attempt if self._section.lease else self._last_attempt()),
        )

    def _table(self, table: str) -> MonthlyTable:
        return MonthlyTable(
            self._section,
            table,
            f"{self.layouts[table].ddl}, attempt int",
            gather=False,
        )

    def _tables(self) -> list[MonthlyTable]:
        return [self._table(table) for table in self.layouts]

    def _contents(self, window: DateFilter) -> list[DataFrame]:
        return [self.present(table, window) for table in self.layouts]

    def _last_attempt(self) -> int:
        return _get_max_partition_number(
            self.spark, f"{self._section.pattern(_TOMBSTONE_TABLE)}/attempt=*"
        )


class ExchangeStore(BillStore):
    """The seven exchange tables shared by all hospitals.

    Every table is partitioned by institution. The store reads all hospitals' rows, while :meth:`of` scopes it to
    one hospital, with its own writer, tombstones and compactions. Hospitals can therefore deliver concurrently,
    and a stalled or failed run does not block the others.
    """

    layouts = EXCHANGE_LAYOUTS
    _shared = True

    def of(self, institution: Institution) -> Self:
        """Return the store scoped to one hospital's partition."""
        if not institution.code:
            raise ValueError("an institution needs a code")
        # Escape the code, which may contain characters that are invalid in a folder name.
        escaped_code = re.sub(
            "[^A-Za-z0-9-]",
            lambda match: f"_{match[0].encode().hex()}",
            institution.code,
        )
        if escaped_code == self._section.institution:
            return self
        return type(self)(
            self.folder, replace(self._section, institution=escaped_code, lease=None)
        )


class StagingStore(BillStore):
    """The ledger and the five record tables, plus rejected rows and bills without a header.

    Rejected rows are quarantined in their table's ``rejected=true`` partition. This lets a single pass over the
    sources write both valid and rejected rows, and a bill's rejects are tombstoned along with its records.
    """

    layouts = RECORD_LAYOUTS

    def __init__(self, folder: str, partition: WriterPartition) -> None:
        super().__init__(folder, partition)
        self.ledger = Ledger(partition)
        self._headerless = MonthlyTable(
            partition, "headerless", f"{BILL_ID} string, reason string, attempt int"
        )

    def append(self, table: str, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows with the table's columns plus ``bill_day`` and ``fault``. A non-null fault marks a reject.

        Disable ``rebalance`` to skip the shuffle by day when the rows would fill many files anyway.
        """
        self._table(table, rebalance).append(
            self._with_attempt(rows.withColumn("rejected", col(FAULT).isNotNull()))
        )

    def read(self, table: str, window: DateFilter = ALL_DATES) -> DataFrame:
        """Read the table's current valid records for the bills in ``window``."""
        return (
            self.present(table, window)
            .filter("NOT rejected")
            .selectExpr(*self.layouts[table].columns)
        )

    def rejects(self, window: DayWindow = ALL_DATES) -> DataFrame:
        """Return the rejected rows of all tables, in the schema of :func:`to_reject_rows`."""
        return union_by_name(
            to_reject_rows(table, self.present(table, window).filter("rejected"))
            for table in self.layouts
        )

    def rejects_with_bills(self, window: DayWindow = ALL_DATES) -> DataFrame:
        """Return the rejects with their bills' source keys, so they can be corrected in the source system."""
        return with_source_key(self.rejects(window), self.ledger.read(window))

    def note_headerless(self, bills: DataFrame) -> None:
        """Record bills as published without a header. ``bills`` must include ``reason`` and ``bill_day``."""
        self._headerless.append(self._with_attempt(bills))

    def headerless_bills(self, window: DayWindow = ALL_DATES) -> DataFrame:
        """Return the distinct bills published without a header and not restaged since."""
        return self._present_headerless(window).drop("attempt").distinct()

    def _present_headerless(self, window: DateFilter) -> DataFrame:
        return self._not_withdrawn(self._headerless.read(window), BILL_ID, window)

    def _table(self, table: str, rebalance: bool = True) -> MonthlyTable:
        layout = self.layouts[table]
        ddl = f"{layout.ddl}, attempt int, {FAULT} string, rejected boolean"
        return MonthlyTable(
            self._section,
            table,
            ddl,
            partitions=("rejected",),
            order=(layout.owner,),
            gather=rebalance,
        )

    def _tables(self) -> list[MonthlyTable]:
        return [*super()._tables(), self.ledger.journal, self._headerless]

    def _contents(self, window: DateFilter) -> list[DataFrame]:
        return [
            *super()._contents(window),
            self.ledger.read(window),
            self._present_headerless(window),
        ]


def to_reject_rows(table: str, rows: DataFrame) -> DataFrame:
    """Convert a record table's invalid rows to the common reject schema.

    ``owner_id`` is the ledger id the row references, ``reason`` identifies what the bill is missing, ``fault``
    is the validation error, and ``record`` is the original row as JSON.
    """
    layout = RECORD_LAYOUTS[table]
    return rows.select(
        lit(table).alias("staging_table"),
        col(layout.owner).alias("owner_id"),
        lit(REJECT_REASONS[table]).alias("reason"),
        FAULT,
        to_json(struct(*layout.columns)).alias("record"),
    )


def with_source_key(rejects: DataFrame, bills: DataFrame) -> DataFrame:
    """Prepend the parent bill's source key columns to each reject. They are null for orphaned rows.

    A bill id may collide with another bill's visit id, so each reject is joined only on its table's foreign key.
    """
    owner_cols = create_map(
        *(
            lit(item)
            for name, layout in RECORD_LAYOUTS.items()
            for item in (name, layout.owner)
        )
    )
    keyed_rejects = rejects.withColumn(
        "owner", concat(owner_cols[col("staging_table")], "owner_id")
    )
    join_keys = array(*(concat(lit(name), name) for name in (BILL_ID, VISIT_ID)))
    keyed_bills = bills.select(*SOURCE_KEY, explode(join_keys).alias("owner"))
    return splittable_join(keyed_rejects, keyed_bills, "owner", "left").select(
        *SOURCE_KEY, *rejects.columns
    )


def _get_max_partition_number(spark: SparkSession, pattern: str) -> int:
    """Return the highest n in the last ``key=n`` segment of the paths matching ``pattern``, or 0 if none match."""
    partition_values = (
        path.rpartition("=")[2].partition("/")[0] for path in glob_paths(spark, pattern)
    )
    return max(map(int, partition_values), default=0)
