"""Append-only Parquet tables partitioned by bill month, and their single-writer partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, try_element_at, when

from billrelay.functions.money import or_zero
from billrelay.functions.times import month_of
from billrelay.operators.file_ranges import index_new_files
from billrelay.operators.key_ranges import PAGE_ROWS
from billrelay.parameters import ALL_DATES, DayWindow
from billrelay.runtime import make_folder, glob_paths
from billrelay.sources.layout import Layout
from billrelay.sources.lease import Lease
from billrelay.sources.staging_layouts import BILL_DAY

_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}"
UNDATED = "undated"
# Ids are random hex strings: Snappy cannot compress them, while Zstandard halves them but is slow on very small pages.
_LARGE_PAGE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 4 * PAGE_ROWS,
}


@dataclass(frozen=True)
class DaySet:
    """A filter on individual ``yyyy-MM-dd`` dates. Unlike a date window, it skips the days in between."""

    days: frozenset[str]

    def holds(self, column: str) -> Column:
        """Return a predicate matching the selected days."""
        return col(column).isin(sorted(self.days))

    def touches_month(self, column: str) -> Column:
        """Return a predicate matching the months that contain a selected day."""
        return col(column).isin(sorted({day[:7] for day in self.days}))


@dataclass(frozen=True)
class MonthSet:
    """A filter on whole ``yyyy-MM`` months. Rows with a missing or malformed date belong to the month 'undated'."""

    months: frozenset[str]

    def holds(self, column: str) -> Column:
        """Return a predicate matching the dates in the selected months."""
        return bill_month(column).isin(sorted(self.months))

    def touches_month(self, column: str) -> Column:
        """Return a predicate matching the selected months."""
        return col(column).isin(sorted(self.months))


DateFilter = DayWindow | DaySet | MonthSet


def bill_month(date_col: str = BILL_DAY) -> Column:
    """Derive the month partition value from a date column."""
    return when(col(date_col).rlike(_MONTH_PATTERN), month_of(date_col)).otherwise(
        UNDATED
    )


@dataclass(frozen=True)
class WriterPartition:
    """A single-writer partition of the tables under ``path``, optionally with the writer's ``lease``.

    It covers all rows unless the tables are ``shared``, in which case it covers one ``institution`` partition.
    For shared tables with no institution set, it spans all institutions and is read-only.

    Each month is stored under ``revision=0`` until compaction rewrites it to a higher revision.
    """

    spark: SparkSession
    path: str
    shared: bool = False
    institution: str | None = None
    lease: Lease | None = None

    def pattern(self, table: str) -> str:
        """Return a glob pattern for this partition's folders in a table."""
        return (
            f"{self.path}/{table}/institution={self.institution or '*'}"
            if self.shared
            else f"{self.path}/{table}"
        )

    def folder_to_write(self, table: str) -> str:
        """Return this partition's output folder for a table. Raise if it is read-only or the lease was lost."""
        if self.shared and not self.institution:
            raise ValueError(
                "these tables are shared; name the institution whose rows are to be written"
            )
        if self.lease:
            self.lease.check()
        return self.pattern(table)

    def read(self, table: str, ddl: str) -> DataFrame:
        """Read this partition of a table, adding an ``institution`` column that is null unless the table is shared."""
        ddl = f"{ddl}, institution string"
        base_path = f"{self.path}/{table}"
        folder = self.pattern(table) if self.institution else base_path
        if self.institution and not glob_paths(self.spark, folder):
            return Layout(table, ddl).empty(self.spark)
        return self.spark.read.schema(ddl).option("basePath", base_path).parquet(folder)

    def revision(self, month: Column) -> Column:
        """Return a month's current revision. Only partition columns are used, so older revisions are pruned."""
        latest: dict[str, int] = {}
        for marker_path in glob_paths(self.spark, f"{self.pattern('_revisions')}/*/*"):
            parent_folder, marker_month, revision = marker_path.split("/")[-3:]
            key = (
                f"{parent_folder.partition('=')[2]}/{marker_month}"
                if self.shared
                else marker_month
            )
            latest[key] = max(int(revision), latest.get(key, 0))
        if not latest:
            return lit(0)
        revisions = expr(
            f"map({', '.join(f'{key!r}, {revision}' for key, revision in latest.items())})"
        )
        return or_zero(
            try_element_at(
                revisions,
                concat_ws("/", "institution", month) if self.shared else month,
            )
        )

    def switch(self, month: str, revision: int) -> None:
        """Commit a month's new revision, so that subsequent reads and writes use it in all tables."""
        make_folder(
            self.spark, f"{self.folder_to_write('_revisions')}/{month}/{revision}"
        )


class MonthlyTable:
    """One writer partition of an append-only table with a ``bill_day`` column.

    Rows are clustered by day and sorted by the ``order`` columns, so readers can skip pages by date and key.
    With ``gather``, rows are first rebalanced by day to minimize the file count. Otherwise each task sorts and
    writes its own rows in larger, better-compressed pages, and only writes of a new revision are rebalanced.
    """

    def __init__(
        self,
        writer_partition: WriterPartition,
        name: str,
        ddl: str,
        *,
        partitions: Sequence[str] = (),
        order: Sequence[str] = (),
        gather: bool = True,
    ) -> None:
        self.path = f"{writer_partition.path}/{name}"
        self._section = writer_partition
        self._name = name
        self._order = order
        self._gather = gather
        self._layout = Layout(
            self.path, f"{ddl}, {BILL_DAY} string, bill_month string, revision int"
        )
        self._partitions = (*partitions, "bill_month", "revision")

    def append(self, df: DataFrame, revision: int | None = None) -> None:
        """Validate the schema of ``df`` and append it to ``revision``, by default each month's current revision."""
        df = df.withColumns(
            {"bill_month": bill_month(), "institution": lit(self._section.institution)}
        )
        df = df.withColumn(
            "revision",
            lit(revision) if revision else self._section.revision(col("bill_month")),
        )
        df = self._layout.check(df).selectExpr(*self._layout.columns)
        write_options = _LARGE_PAGE_WRITE_OPTIONS
        if self._gather or revision:
            df = df.hint("rebalance", BILL_DAY)
            write_options = {"parquet.page.row.count.limit": PAGE_ROWS}
        sorted_df = df.sortWithinPartitions(*self._partitions, BILL_DAY, *self._order)
        writer = sorted_df.write.mode("append").options(**write_options)
        writer.partitionBy(*self._partitions).parquet(
            self._section.folder_to_write(self._name)
        )

    def list_files(self, key_cols: Sequence[str]) -> None:
        """Index each new file's key ranges to support lookups without a date filter; see ``file_ranges``."""
        folder = self._section.folder_to_write(self._name)
        index_new_files(
            self._section.spark,
            folder,
            self._layout.ddl,
            key_cols,
            len(self._partitions),
        )

    def read(self, window: DateFilter = ALL_DATES) -> DataFrame:
        """Read the rows in ``window``, pruning months by partition and skipping days by file and page statistics."""
        month = col("bill_month")
        in_months = window.touches_month("bill_month")
        in_months = (
            in_months
            if isinstance(window, MonthSet)
            else in_months | (month == UNDATED)
        )
        is_current = col("revision") == self._section.revision(month)
        df = self._section.read(self._name, self._layout.ddl).filter(
            in_months & is_current & window.holds(BILL_DAY)
        )
        return df.drop(
            "bill_month", "revision", *([] if self._section.shared else ["institution"])
        )
