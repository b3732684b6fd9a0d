"""Sandboxed runs of the jobs on a folder of extracts.

Each query runs the real job against new stores in the shared scratch folder and returns results read from
those stores. The input folder, including its staging dump, is never modified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from billrelay import defaults
from billrelay.audits.delivery import read_control_rows
from billrelay.codes import NEW, STAGING
from billrelay.defaults import INSTITUTION, RUN_TIME, WINDOW
from billrelay.functions.money import total
from billrelay.functions.times import day_of, month_of
from billrelay.jobs.fetch import fetch_sources, store_extracts
from billrelay.jobs.generate import (
    load_staging_worklist,
    generate,
    mark_staged,
    open_bills,
    write_records,
)
from billrelay.jobs.migrate import import_dump, import_exchange, load_dump
from billrelay.jobs.publish import deliver, publish
from billrelay.jobs.repair import repair
from billrelay.jobs.run import Run
from billrelay.operators.rows import rejected, union_by_name
from billrelay.operators.summaries import aggregate_by_label
from billrelay.parameters import DayWindow, Institution, Scope, audit_time
from billrelay.plans.discovery import discover_bills
from billrelay.plans.exchange import ExchangeRows, with_bill_record
from billrelay.plans.records import is_reversal, is_self_funded
from billrelay.plans.staging import build_records
from billrelay.plans.worklist import (
    filter_pending_publish,
    plan_staging,
    normalize_source_key,
)
from billrelay.reports.tallies import (
    aggregate_by_scope,
    sum_columns,
    with_counts_and_totals,
)
from billrelay.runtime import (
    run_in_parallel,
    materialize,
    materialized,
    new_scratch_path,
    sparing_driver,
)
from billrelay.sources.exchange_layouts import AMOUNT_COLUMNS, EXCHANGE_LAYOUTS
from billrelay.sources.extracts import Extracts, StagingDump, read_delivered_rows
from billrelay.sources.hospital_layouts import CODE_LISTS, HOSPITAL_LAYOUTS
from billrelay.sources.staging_layouts import (
    BILL_ID,
    INPATIENT_KEY,
    LEDGER,
    OUTPATIENT_KEY,
    RECORD_LAYOUTS,
    SOURCE_KEY,
    VISIT_ID,
)
from billrelay.sources.stores import (
    ExchangeStore,
    StagingStore,
    to_reject_rows,
    with_source_key,
)

_BILL_CONTENT_TABLES = ("header", "diagnosis", "fee", "surgery")
_HEADER_COLUMNS = ("psn_name", "chfpdr_name", "medfee_amt")
_EXTRACT_COLUMNS = """kind mdtrt_type xh sjh jssjh ghxh syxh jsxh has_patient sfzh hzxm ysdm xmdm xmmc zdrq pjhm zje
    det_item_fee_sumamt hifp_pay team_size code name dydm_si21""".split()
_SOURCE_COLUMNS = "kind mdtrt_type xh sjh jssjh ghxh syxh jsxh zddm zdrq ypdm zxrq cfrq zje det_item_fee_sumamt".split()


def _row_count_columns(tables: Sequence[str]) -> list[str]:
    return [f"{table}_rows" for table in tables]


def _create_scratch_staging(spark: SparkSession, folder: str) -> StagingStore:
    return import_dump(StagingDump(spark, folder), new_scratch_path(spark, "staging"))


def _create_scratch_exchange(spark: SparkSession) -> ExchangeStore:
    return ExchangeStore.create(spark, new_scratch_path(spark, "exchange"))


def _stage_and_summarize_bills(
    spark: SparkSession,
    folder: str,
    scope: Scope,
    window: DayWindow,
    key_columns: Sequence[str],
    child_tables: Sequence[str],
) -> DataFrame:
    staging = _create_scratch_staging(spark, folder)
    run = generate(
        Extracts(spark, folder),
        staging,
        scope,
        window,
        INSTITUTION,
        self_funded=True,
        run_time=RUN_TIME,
    )

    bill_columns = ("bill_no", "medfee_amt", "hifp_pay_amt")
    bills = (
        staging.ledger.left_by(run.id, window)
        .select(
            *normalize_source_key(),
            BILL_ID,
            VISIT_ID,
            (col("found_stas") == STAGING).alias("resumed"),
            "upload_stas",
        )
        .join(
            staging.read("bill", window).select(BILL_ID, *bill_columns).hint("merge"),
            BILL_ID,
            "left",
        )
    )
    return (
        with_counts_and_totals(bills, staging, ["visit", *child_tables], window)
        .withColumn("has_visit", col("visit_rows") > 0)
        .select(
            *key_columns,
            BILL_ID,
            "resumed",
            "upload_stas",
            "has_visit",
            *bill_columns,
            *_row_count_columns(child_tables),
            "fee_total",
        )
    )


def generate_outpatient(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Stage the window's outpatient bills, including self-funded ones, and return one summary row per bill."""
    return _stage_and_summarize_bills(
        spark, folder, Scope.OUTPATIENT, window, OUTPATIENT_KEY, ["diagnosis", "fee"]
    )


def generate_inpatient(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Stage the window's inpatient bills, including self-funded ones, and return one summary row per bill."""
    return _stage_and_summarize_bills(
        spark,
        folder,
        Scope.INPATIENT,
        window,
        INPATIENT_KEY,
        ["diagnosis", "surgery", "fee"],
    )


def generate_all_scopes(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Stage insured outpatient and inpatient bills in one run, and return metrics per scope."""
    staging = _create_scratch_staging(spark, folder)
    run = generate(
        Extracts(spark, folder),
        staging,
        Scope.ALL,
        window,
        INSTITUTION,
        run_time=RUN_TIME,
    )

    measures = {
        "new_bills": count_if(col("found_stas") == NEW),
        "resumed_bills": count_if(col("found_stas") == STAGING),
        **{name: F.sum(name) for name in _row_count_columns(RECORD_LAYOUTS)},
        "fee_total": total("fee_total"),
    }
    bills = with_counts_and_totals(
        staging.ledger.left_by(run.id, window), staging, list(RECORD_LAYOUTS), window
    )
    return aggregate_by_scope(bills, measures).withColumn(
        "had_work", col("new_bills") + col("resumed_bills") > 0
    )


def generate_restart(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Simulate a staging failure after the visit and fee writes, rerun the job, and report each bill's recovery."""
    extracts = Extracts(spark, folder)
    interrupted_store = _create_scratch_staging(spark, folder)
    with sparing_driver(spark):
        worklist = materialize(
            load_staging_worklist(
                extracts,
                interrupted_store,
                Scope.ALL,
                window,
                INSTITUTION,
                self_funded=True,
            )
        )
        interrupted_run = Run.over(worklist)
        open_bills(interrupted_store, worklist, interrupted_run, audit_time(RUN_TIME))
        write_records(
            extracts, interrupted_store, worklist, interrupted_run, ["visit", "fee"]
        )
    before_restart = materialize(
        interrupted_store.ledger.read(window)
        .join(worklist.hint("merge"), BILL_ID, "left_semi")
        .select(
            *normalize_source_key(),
            col("upload_stas").alias("state_at_stop"),
            array(BILL_ID, VISIT_ID).alias("ids"),
        )
    )

    staging = StagingStore.open(spark, interrupted_store.folder)
    run = generate(
        extracts,
        staging,
        Scope.ALL,
        window,
        INSTITUTION,
        self_funded=True,
        run_time=RUN_TIME,
    )

    after_restart = staging.ledger.left_by(run.id, window).select(
        *normalize_source_key(), BILL_ID, VISIT_ID, "upload_stas"
    )
    return (
        before_restart.join(
            with_counts_and_totals(
                after_restart, staging, list(RECORD_LAYOUTS), window
            ),
            list(SOURCE_KEY),
            "left",
        )
        .withColumn("ids_kept", col("ids") == array(BILL_ID, VISIT_ID))
        .select(
            *SOURCE_KEY,
            "state_at_stop",
            "upload_stas",
            "ids_kept",
            *_row_count_columns(RECORD_LAYOUTS),
            "fee_total",
        )
    )


def generate_rejects(
    spark: SparkSession,
    folder: str,
    window: DayWindow = WINDOW,
    rejects_path: str | None = None,
) -> DataFrame:
    """Count the rows a staging run would reject, by bill and reason, so that the source data can be corrected.

    Nothing is staged. The rejected rows themselves are written to a new table at ``rejects_path``.
    """
    extracts = Extracts(spark, folder)
    path = rejects_path or new_scratch_path(spark, "rejects")
    extracts.check(HOSPITAL_LAYOUTS)
    bills = discover_bills(extracts, Scope.ALL, window)
    planned_bills = plan_staging(
        bills, StagingDump(spark, folder).ledger, window, INSTITUTION
    )
    with sparing_driver(spark), materialized(planned_bills) as worklist:

        def build_rejects(table: str) -> DataFrame:
            return with_source_key(
                to_reject_rows(
                    table, rejected(build_records(extracts, worklist, table))
                ),
                worklist,
            )

        tables = ("fee", "visit", "bill", "surgery")
        writes = (
            partial(materialize, build_rejects(table), f"{path}/part={table}")
            for table in tables
        )
        rejects = union_by_name(run_in_parallel(spark, writes))
    return rejects.groupBy(*SOURCE_KEY, "reason").agg(count("*").alias("rejected_rows"))


def ledger_upsert(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Run only the staging job's ledger upsert; return all ledger rows, labeled 'added', 'resumed' or 'kept'."""
    staging = import_dump(
        StagingDump(spark, folder), new_scratch_path(spark, "staging"), tables=()
    )
    extracts = Extracts(spark, folder)
    with materialized(
        load_staging_worklist(
            extracts, staging, Scope.ALL, window, INSTITUTION, self_funded=True
        )
    ) as worklist:
        run = Run.over(worklist)
        now = audit_time(RUN_TIME)
        open_bills(staging, worklist, run, now)
        mark_staged(staging, worklist, run, now)

    initial_state = col("found_stas")
    return staging.ledger.read().select(
        BILL_ID,
        VISIT_ID,
        when(~initial_state.eqNullSafe(NEW), col(BILL_ID)).alias("old_setl_bill_id"),
        *SOURCE_KEY,
        *(
            name
            for name in LEDGER.columns
            if name not in (BILL_ID, VISIT_ID, *SOURCE_KEY)
        ),
        when(initial_state == NEW, "added")
        .when(initial_state == STAGING, "resumed")
        .otherwise("kept")
        .alias("outcome"),
    )


def _count_staging_rows(staging: StagingStore) -> DataFrame:
    """Return ``stored_rows`` and ``rejected_rows`` per ``staging_table``, six rows in total."""
    tables = {
        LEDGER.name: staging.ledger.read(),
        **{table: staging.read(table) for table in RECORD_LAYOUTS},
    }
    labeled_dfs = [
        df.select(lit(table).alias("stored_in")) for table, df in tables.items()
    ]
    count_exprs = {
        table: {
            "stored_rows": count_if(col("stored_in") == table),
            "rejected_rows": count_if(col("staging_table") == table),
        }
        for table in tables
    }
    return aggregate_by_label(
        union_by_name([*labeled_dfs, staging.rejects()]), "staging_table", count_exprs
    )


def staging_init_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six staging tables, load the dump with required-column validation, and count the rows."""
    staging = StagingStore.create(spark, new_scratch_path(spark, "staging"))
    initial_counts = materialize(
        _count_staging_rows(staging).selectExpr(
            "staging_table", "stored_rows AS rows_after_init"
        )
    )
    load_dump(StagingDump(spark, folder), staging, check_required=True)
    return initial_counts.join(_count_staging_rows(staging), "staging_table")


def _publish_dump(
    spark: SparkSession, folder: str, scope: Scope, window: DayWindow
) -> tuple[DataFrame, ExchangeStore]:
    """Publish the dump; return the run's ledger rows and exchange. Only the ledger is modified, so only it is copied."""
    dump = StagingDump(spark, folder)
    exchange = _create_scratch_exchange(spark)
    staging = import_dump(dump, new_scratch_path(spark, "staging"), tables=())
    run = publish(
        staging,
        exchange,
        scope,
        window,
        INSTITUTION,
        run_time=RUN_TIME,
        records=dump.read,
    )
    return staging.ledger.left_by(run.id, window), exchange


def publish_outpatient(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Publish the window's staged outpatient bills and return one delivery summary row per bill."""
    tables = ("header", "file", "status", "relation", "diagnosis", "fee")
    bills = with_counts_and_totals(
        *_publish_dump(spark, folder, Scope.OUTPATIENT, window), tables
    )
    return bills.select(
        BILL_ID, "upload_stas", "updt_time", *_row_count_columns(tables), "fee_total"
    )


def publish_inpatient(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Publish the window's staged inpatient bills and return one delivery summary row per bill."""
    tables = ("header", "file", "status", "relation", "diagnosis", "surgery", "fee")
    bills = with_counts_and_totals(
        *_publish_dump(spark, folder, Scope.INPATIENT, window), tables
    )
    return bills.select(
        BILL_ID, "upload_stas", "updt_time", *_row_count_columns(tables), "fee_total"
    )


def publish_all_scopes(
    spark: SparkSession, folder: str, window: DayWindow = WINDOW
) -> DataFrame:
    """Publish staged outpatient and inpatient bills in one run, and return row counts per scope and exchange table."""
    measures = {"pending_bills": count("*")}
    for table in EXCHANGE_LAYOUTS:
        measures[f"{table}_rows"] = F.sum(f"{table}_rows")
        measures[f"{table}_bills"] = count_if(col(f"{table}_rows") > 0)
    table_metrics = (
        struct(
            lit(table).alias("exchange_table"),
            col("pending_bills"),
            (col("pending_bills") > 0).alias("had_work"),
            col(f"{table}_rows").alias("written_rows"),
            col(f"{table}_bills").alias("bills_with_rows"),
        )
        for table in EXCHANGE_LAYOUTS
    )
    bills = with_counts_and_totals(
        *_publish_dump(spark, folder, Scope.ALL, window), list(EXCHANGE_LAYOUTS)
    )
    return aggregate_by_scope(bills, measures).select(
        "scope", inline(array(*table_metrics))
    )


def repair_delivery(
    spark: SparkSession, folder: str, unrepaired_path: str | None = None
) -> DataFrame:
    """Repair a copy of the folder's exchange from its staging dump, and return all rows with a ``repaired`` flag.

    Unresolved discrepancies are written to a new table at ``unrepaired_path``.
    """
    dump = StagingDump(spark, folder)
    delivered = read_delivered_rows(spark, folder)
    copy_exchange = partial(
        import_exchange,
        delivered,
        dump,
        new_scratch_path(spark, "exchange"),
        INSTITUTION,
    )
    staging, exchange = run_in_parallel(
        spark, [partial(_create_scratch_staging, spark, folder), copy_exchange]
    )
    repair(
        staging,
        exchange,
        INSTITUTION,
        unrepaired_path or new_scratch_path(spark, "unrepaired"),
        RUN_TIME,
    )
    return read_control_rows(exchange.present, keep=["attempt"]).selectExpr(
        "exchange_table",
        "row_id",
        "bill_code",
        "bill_no",
        "amount",
        "crte_time",
        "attempt > 0 AS repaired",
    )


def _union_extracts(
    extracts: Extracts, tables: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    extracts.check(tables)

    def select_columns(table: str) -> DataFrame:
        df = extracts[table].withColumns(
            {"team_size": size("team")} if table == "surgeries" else {}
        )
        return df.select(
            lit(table).alias("extract_table"), *(set(columns) & set(df.columns))
        )

    return union_by_name(map(select_columns, tables)).select("extract_table", *columns)


def fetch_bill_sources(
    spark: SparkSession, folder: str, window: DayWindow = defaults.LAST_DAY
) -> DataFrame:
    """Store the extracts sorted by key, fetch the window's source rows, and return their main columns."""
    sorted_extracts = store_extracts(
        Extracts(spark, folder), new_scratch_path(spark, "extracts")
    )
    sources = fetch_sources(sorted_extracts, window, new_scratch_path(spark, "sources"))
    return _union_extracts(
        sources,
        [table for table in HOSPITAL_LAYOUTS if table != CODE_LISTS.name],
        _SOURCE_COLUMNS,
    )


def _with_delivery_summary(bills: DataFrame, exchange: ExchangeStore) -> DataFrame:
    headers = exchange.read("header").select(BILL_ID, *_HEADER_COLUMNS).hint("merge")
    return with_counts_and_totals(
        bills.join(headers, BILL_ID, "left"), exchange, _BILL_CONTENT_TABLES
    )


class _SimulatedRunFailure(Exception):
    """Raised to abort a run when testing failure recovery."""


@dataclass(frozen=True)
class _StallingExchange:
    """A fault-injecting exchange that writes only headers, blocks on the ``meanwhile`` callback, and then fails."""

    store: ExchangeStore
    meanwhile: Callable[[], object]

    def of(self, institution: Institution) -> _StallingExchange:
        return replace(self, store=self.store.of(institution))

    @contextmanager
    def writing(self) -> Iterator[_StallingExchange]:
        with self.store.writing() as store:
            yield replace(self, store=store)

    def withdraw(self, bills: DataFrame) -> None:
        self.store.withdraw(bills)

    def append(self, table: str, rows: DataFrame) -> None:
        if table == "header":
            self.store.append(table, rows)
            self.meanwhile()
            raise _SimulatedRunFailure
