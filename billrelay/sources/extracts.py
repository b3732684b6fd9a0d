"""Read and write an extract folder, which contains one Parquet file or folder ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from billrelay.codes import (
    INPATIENT,
    OUTPATIENT,
    DEFAULT_SETTLEMENT_CODES,
    SettlementCodes,
)
from billrelay.functions.times import day_of, standard_time
from billrelay.operators.file_ranges import Files, in_files, index_new_files
from billrelay.operators.key_ranges import write_sorted
from billrelay.operators.key_sets import KeySet, KeyColumn
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.runtime import run_in_parallel, make_folder, glob_paths
from billrelay.sources.exchange_layouts import CONTROL
from billrelay.sources.hospital_layouts import (
    HOSPITAL_LAYOUTS,
    SORT_KEYS,
    OPTIONAL_COLUMNS,
    SECONDARY_SORT_KEYS,
)
from billrelay.sources.layout import Layout
from billrelay.sources.lease import Lease
from billrelay.sources.staging_layouts import BILL_DAY, LEDGER, RECORD_LAYOUTS

# Metadata columns of incrementally loaded extracts; see FetchLog.
FETCH, ROW_KEY = "fetch_number", "row_key"
# Keys that match tombstones to rows (default: xh). The two extracts without a natural key have a ``row_key``:
# the source system's line number for fees, and the source system identifier for diagnoses.
_PRIMARY_KEYS = {
    "encounters": ("mdtrt_type", "xh"),
    "outpatient_settlements": ("sjh",),
    "inpatient_fees": (ROW_KEY, "syxh"),
    "diagnoses": (
        ROW_KEY,
        "ghxh",
        "syxh",
        "zdlb",
        "zdlx",
        "zddm",
        "zdmc",
        "zdrq",
        "ysdm",
    ),
    "code_lists": ("kind", "mdtrt_type", "code", "name", "dydm_si21"),
}
# Hidden subfolders that are ignored when the table itself is read.
_SECOND_COPY = "_second_order/rows"
_REMOVED = "_removed/rows"

STAGED_RECORDS_TABLE = "staged_records"

#: A function that filters the rows of a scan.
RowFilter = Callable[[DataFrame], DataFrame]


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in an extract folder."""
    return f"{folder}/{table}.parquet"


def write_extract(
    rows: DataFrame,
    folder: str,
    table: str,
    *,
    fetch: int | None = None,
    mode: str = "error",
) -> None:
    """Write a table or one ``fetch`` partition sorted by key, plus a copy in the secondary sort order if defined."""
    path = table_path(folder, table)
    partition_suffix = f"/{FETCH}={fetch}" if fetch else ""
    sort_keys = list(SORT_KEYS[table])
    if table == "inpatient_fees":
        # Cluster unparseable timestamps, since a single one would widen the min/max range of its Parquet page.
        sort_keys.insert(1, isnotnull("cfrq") & standard_time("cfrq").isNull())

    def write_and_index(
        rows: DataFrame,
        path: str,
        sort_keys: Sequence[Column | str],
        *extra_index_columns: str,
    ) -> None:
        write_sorted(rows, f"{path}{partition_suffix}", sort_keys, mode)
        index_new_files(
            rows.sparkSession,
            path,
            rows.schema,
            [*_get_index_columns(table), *extra_index_columns],
            1 if fetch else 0,
        )

    if table in SECONDARY_SORT_KEYS:
        write_and_index(
            rows.withColumn("has_copy", lit(True)), path, sort_keys, "has_copy"
        )
        write_and_index(rows, f"{path}/{_SECOND_COPY}", SECONDARY_SORT_KEYS[table])
    else:
        write_and_index(rows, path, sort_keys)


def _get_index_columns(table: str) -> list[str]:
    return sorted({*SORT_KEYS[table], *SECONDARY_SORT_KEYS.get(table, ())})


@dataclass(frozen=True)
class FetchLog:
    """Commit log of incremental fetches into an extract folder. Adding a fetch requires the folder's ``lease``.

    Each fetch adds a numbered partition to the tables it changes and becomes visible once committed. It may also
    write tombstones for rows from earlier fetches. Tombstones contain the full row, so a lookup on any key
    matches both a row and its tombstone.
    """

    spark: SparkSession
    folder: str
    lease: Lease | None = None

    def begun(self) -> int:
        """Return the number of fetches that have been started."""
        return len(glob_paths(self.spark, f"{self.folder}/_fetches/*"))

    def complete(self) -> dict[int, str]:
        """Return the label of each committed fetch, keyed by fetch number."""
        commit_markers = (
            path.split("/")[-2:]
            for path in glob_paths(self.spark, f"{self.folder}/_fetches/*/*")
        )
        return {int(fetch_number): label for fetch_number, label in commit_markers}

    def begin(self) -> int:
        """Allocate the next fetch number. Numbers of interrupted fetches are never reused."""
        fetch_number = self.begun() + 1
        if fetch_number == 1 and any(
            glob_paths(self.spark, table_path(self.folder, name))
            for name in HOSPITAL_LAYOUTS
        ):
            raise ValueError(
                f"{self.folder} holds extracts that were not fetched step by step; use a new folder"
            )
        make_folder(self.spark, f"{self.folder}/_fetches/{fetch_number}")
        return fetch_number

    def remove(self, rows: DataFrame, table: str, fetch_number: int) -> None:
        """Write tombstones that mark rows from earlier fetches as deleted by this fetch."""
        path = f"{table_path(self.folder, table)}/{_REMOVED}"
        write_sorted(rows, f"{path}/{FETCH}={fetch_number}", SORT_KEYS[table])
        index_new_files(
            self.spark,
            path,
            HOSPITAL_LAYOUTS[table].ddl,
            _get_index_columns(table),
            partition_levels=1,
        )

    def finish(self, fetch_number: int, label: str) -> None:
        """Commit a fetch, making its changes visible atomically across all tables."""
        self.lease.check()
        make_folder(self.spark, f"{self.folder}/_fetches/{fetch_number}/{label}")


def read_fetched(
    spark: SparkSession, path: str, ddl: str, fetch_numbers: Iterable[int]
) -> DataFrame:
    """Read the given fetch partitions with their ``fetch_number``. The result is empty if the table does not exist."""
    layout = Layout(path, f"{ddl}, {FETCH} int")
    if not glob_paths(spark, path):
        return layout.empty(spark)
    return (
        spark.read.schema(layout.ddl)
        .parquet(path)
        .filter(col(FETCH).isin(list(fetch_numbers)))
    )


class Extracts:
    """The hospital's source tables. Each is loaded and validated against its schema on first use."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        codes: SettlementCodes = DEFAULT_SETTLEMENT_CODES,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.codes = codes
        self.has_chosen_settlements = False
        self._tables: dict[str, DataFrame] = {}
        self._own_scans: dict[str, DataFrame] = {}
        self._more: dict[str, Extracts] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.some(table, lambda rows: rows)

    def some(
        self,
        table: str,
        row_filter: RowFilter,
        second_order: bool = False,
        files: Files = None,
    ) -> DataFrame:
        """Read a table, applying ``row_filter`` to the raw scan before excluding deleted rows.

        ``second_order`` scans the copy in the secondary sort order instead, if one exists. ``files`` prunes the
        scan and must include every file that may contain a matching row.
        """
        if table not in self._tables:
            self._tables[table] = self._read(table)
        rows = row_filter(
            self._second_copy(table, files)
            if second_order
            else self._first_copy(table, files)
        )
        if FETCH in rows.columns:
            rows = self._without_removed(table, rows, row_filter, files).drop(
                FETCH, ROW_KEY
            )
        if table in self._more:
            additional_rows = self._more[table].some(
                table, row_filter, second_order, files
            )
            rows = union_by_name([rows, additional_rows]).dropDuplicates(
                _get_primary_key(table)
            )
        return rows

    def by_keys(
        self,
        table: str,
        keys: KeySet,
        *key_columns: KeyColumn,
        second_order: bool = False,
    ) -> DataFrame:
        """Read rows that match ``keys`` on any of ``key_columns``, skipping files and pages that cannot match."""
        return self.some(
            table,
            lambda rows: keys.rows_of(rows, *key_columns),
            second_order,
            keys.near_files(*key_columns),
        )

    def check(self, tables: Iterable[str]) -> None:
        """Eagerly open the given tables in parallel, raising on a schema mismatch."""
        run_in_parallel(
            self.spark,
            [
                partial(self.__getitem__, table)
                for table in set(tables) - set(self._tables)
            ],
        )

    @cached_property
    def fetches(self) -> list[int] | None:
        """The committed fetch numbers in this snapshot, or None if the extracts were written as a full load."""
        fetch_log = FetchLog(self.spark, self.folder)
        return sorted(fetch_log.complete()) if fetch_log.begun() else None

    def files(self, table: str) -> DataFrame | None:
        """List the ``path``, ``length`` and ``modificationTime`` of a table's files without opening them."""
        path = table_path(self.folder, table)
        if not glob_paths(self.spark, path):
            return None
        files = self.spark.read.format("binaryFile").load(path)
        files = (
            files.filter(col(FETCH).isin(self.fetches))
            if FETCH in files.columns
            else files
        )
        return files.select("path", "length", "modificationTime")

    def _read(self, table: str) -> DataFrame:
        scan = self._own_scans[table] = self._scan(
            table, table_path(self.folder, table)
        )
        return scan

    def _scan(self, table: str, path: str) -> DataFrame:
        layout = HOSPITAL_LAYOUTS[table]
        optional_columns = OPTIONAL_COLUMNS.get(table, {})
        if self.fetches is not None:
            columns = [
                layout.ddl,
                *(f"{name} {sql_type}" for name, sql_type in optional_columns.items()),
                f"{ROW_KEY} bigint",
            ]
            return read_fetched(self.spark, path, ", ".join(columns), self.fetches)
        rows = layout.check(self.spark.read.parquet(path))
        optional_exprs = (
            (
                name
                if name in rows.columns
                else f"CAST(NULL AS {optional_columns[name]}) AS {name}"
            )
            for name in optional_columns
        )
        return rows.selectExpr(*layout.columns, *optional_exprs)

    def _first_copy(self, table: str, files: Files) -> DataFrame:
        """Read the primary copy, skipping file pruning if a view replaced the table with rows not backed by its files."""
        rows = self._tables[table]
        is_source_scan = rows is self._own_scans.get(table)
        return (
            in_files(rows, table_path(self.folder, table), files)
            if is_source_scan
            else rows
        )

    def _second_copy(self, table: str, files: Files) -> DataFrame:
        """Read the secondary copy, plus any externally added files, which exist only in the primary copy."""
        layout = HOSPITAL_LAYOUTS[table]
        path = table_path(self.folder, table)
        copy_path = f"{path}/{_SECOND_COPY}"
        if self.fetches is None and not glob_paths(self.spark, f"{copy_path}/_SUCCESS"):
            return self._first_copy(table, files)
        secondary_rows = in_files(self._scan(table, copy_path), copy_path, files)
        if self.fetches is not None:
            return secondary_rows
        external_rows = (
            self.spark.read.schema(f"{layout.ddl}, has_copy boolean")
            .parquet(path)
            .filter("has_copy IS NULL")
        )
        return union_by_name(
            [
                secondary_rows,
                in_files(external_rows, path, "lowest.has_copy IS NULL").drop(
                    "has_copy"
                ),
            ]
        )

    def _without_removed(
        self, table: str, rows: DataFrame, row_filter: RowFilter, files: Files
    ) -> DataFrame:
        path = f"{table_path(self.folder, table)}/{_REMOVED}"
        primary_key = struct(*_get_primary_key(table))
        if not glob_paths(self.spark, path):
            return rows
        tombstones = row_filter(in_files(self._scan(table, path), path, files))
        tombstones = tombstones.select(
            primary_key.alias("row"), col(FETCH).alias("removed_by")
        )
        rows = rows.withColumn("row", primary_key)
        return splittable_join(
            rows, tombstones, "row", "left_anti", f"{FETCH} < removed_by"
        ).drop("row")

    def afresh(self) -> Extracts:
        """Return a fresh snapshot of the folder, since already loaded tables do not pick up new files."""
        return Extracts(self.spark, self.folder, self.codes)

    def with_more(self, other: Extracts, tables: Iterable[str]) -> Extracts:
        """Return a view that unions the given keyed tables with those of ``other``, deduplicated by primary key."""
        view = self._view({})
        view._more = {**self._more, **dict.fromkeys(tables, other)}
        return view

    def with_settlements(self, tables: Mapping[str, DataFrame]) -> Extracts:
        """Return a view that replaces the settlement tables with the given DataFrames."""
        view = self._view(tables)
        view.has_chosen_settlements = True
        return view

    def _view(self, tables: Mapping[str, DataFrame]) -> Extracts:
        view = copy(self)
        view._tables = {**self._tables, **tables}
        return view

    @property
    def registrations(self) -> DataFrame:
        """The outpatient encounters."""
        return self["encounters"].filter(col("mdtrt_type") == OUTPATIENT)

    @property
    def admissions(self) -> DataFrame:
        """The inpatient encounters."""
        return self["encounters"].filter(col("mdtrt_type") == INPATIENT)

    def lines(self, kind: str) -> DataFrame:
        """Return outpatient lines of the given kind: 'registration' or 'prescription'."""
        return self["outpatient_lines"].filter(col("kind") == kind)

    def insurer(self, *kinds: str) -> DataFrame:
        """Return insurer responses of the given kinds: 'visit', 'settlement', 'cancellation' or 'line'."""
        return self["insurer_records"].filter(col("kind").isin(*kinds))

    def code_list(self, *kinds: str) -> DataFrame:
        """Return code list entries of the given kinds: 'staff', 'catalogue', 'drug' or 'service'."""
        return self["code_lists"].filter(col("kind").isin(*kinds))

    def staff(self, visit_type: str) -> DataFrame:
        """Return the outpatient or inpatient system's staff list. A code may identify different people in each."""
        return self.code_list("staff").filter(
            coalesce(col("mdtrt_type") == visit_type, lit(True))
        )


def _get_primary_key(table: str) -> list[str]:
    return list(_PRIMARY_KEYS.get(table, ("xh",)))


def get_dump_id_columns(layout: Layout) -> dict[str, str]:
    """Map a record table's ID columns to their names in a dump. Omits ``parent_id`` if ``owner`` equals ``key``."""
    return {layout.owner: "parent_id", layout.key: "record_id"}


class StagingDump:
    """An existing staging store, exported as ``ledger`` and ``staged_records``, the union of its record tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per bill registered by a previous run, with its ``bill_day``."""
        rows = self.spark.read.parquet(table_path(self.folder, LEDGER.name))
        return (
            LEDGER.check(rows)
            .selectExpr(*LEDGER.columns)
            .withColumn(BILL_DAY, day_of("bill_time"))
        )

    @cached_property
    def _stacked(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, STAGED_RECORDS_TABLE))

    def read(self, table: str) -> DataFrame:
        """Read the records of one kind using the schema of their staging table."""
        layout = RECORD_LAYOUTS[table]
        column_renames = {
            dump_name: name for name, dump_name in get_dump_id_columns(layout).items()
        }
        rows = self._stacked.filter(col("kind") == table).withColumnsRenamed(
            column_renames
        )
        return layout.check(rows).selectExpr(*layout.columns)


def read_delivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exchange export, which combines the control columns of all exchange tables in a single table."""
    return CONTROL.check(
        spark.read.parquet(table_path(folder, CONTROL.name))
    ).selectExpr(*CONTROL.columns)
