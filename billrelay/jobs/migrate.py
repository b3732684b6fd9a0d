"""Import staging and exchange dumps into new stores, and export a staging store as a dump."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from billrelay.audits.delivery import with_owning_bill_id
from billrelay.jobs.generate import MAX_GATHERED_BILLS
from billrelay.operators.key_ranges import write_sorted
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import mark_faults, union_by_name
from billrelay.parameters import ALL_DATES, DayWindow, Institution
from billrelay.runtime import run_in_parallel, materialized
from billrelay.sources.exchange_layouts import AMOUNT_COLUMNS, EXCHANGE_LAYOUTS, ROW_IDS
from billrelay.sources.extracts import (
    STAGED_RECORDS_TABLE,
    StagingDump,
    get_dump_id_columns,
    table_path,
)
from billrelay.sources.staging_layouts import BILL_DAY, BILL_ID, LEDGER, RECORD_LAYOUTS
from billrelay.sources.stores import ExchangeStore, StagingStore


def import_dump(
    dump: StagingDump,
    folder: str,
    *,
    check_required: bool = False,
    tables: Sequence[str] = tuple(RECORD_LAYOUTS),
) -> StagingStore:
    """Atomically create a staging store in ``folder``, populated from the dump."""
    populate = partial(load_dump, dump, check_required=check_required, tables=tables)
    return StagingStore.create(dump.spark, folder, populate)


def load_dump(
    dump: StagingDump,
    staging: StagingStore,
    *,
    check_required: bool,
    tables: Sequence[str] = tuple(RECORD_LAYOUTS),
) -> None:
    """Append the dump's ledger and its records for ``tables``, with all values unchanged.

    If ``check_required`` is set, records with a null in a required column are rejected.
    """
    should_repartition = not tables or dump.ledger.count() <= MAX_GATHERED_BILLS

    def load_table(table: str) -> None:
        required_columns = RECORD_LAYOUTS[table].required if check_required else ()
        null_checks = {f"no_{column}": isnull(column) for column in required_columns}
        staging.append(
            table,
            mark_faults(_with_bill_day(dump, table), null_checks),
            should_repartition,
        )

    run_in_parallel(
        dump.spark,
        [
            partial(staging.ledger.add, dump.ledger),
            *(partial(load_table, table) for table in tables),
        ],
    )


def import_exchange(
    delivered: DataFrame, dump: StagingDump, folder: str, institution: Institution
) -> ExchangeStore:
    """Create an exchange store in ``folder`` from a hospital's delivered control columns; other columns are null.

    Each row is linked to its parent bill in the dump, so that it is replaced when that bill is redelivered.
    """
    rows_with_bill_id = with_owning_bill_id(delivered, dump.ledger, dump.read)
    with materialized(
        splittable_join(
            rows_with_bill_id, dump.ledger.select(BILL_ID, BILL_DAY), BILL_ID, "left"
        )
    ) as rows:

        def load_table(exchange: ExchangeStore, table: str) -> None:
            layout = EXCHANGE_LAYOUTS[table]
            column_map = {
                name: name if name in rows.columns else None for name in layout.columns
            }
            column_map |= {ROW_IDS[table]: "row_id"} | (
                {AMOUNT_COLUMNS[table]: "amount"} if table in AMOUNT_COLUMNS else {}
            )
            table_rows = rows.filter(col("exchange_table") == table)
            exchange.append(
                table,
                layout.conform(
                    table_rows, column_map, nullable=layout.columns, keep=(BILL_DAY,)
                ),
            )

        def populate(exchange: ExchangeStore) -> None:
            run_in_parallel(
                dump.spark,
                [
                    partial(load_table, exchange.of(institution), table)
                    for table in EXCHANGE_LAYOUTS
                ],
            )

        return ExchangeStore.create(dump.spark, folder, populate)


def export_dump(
    staging: StagingStore, folder: str, window: DayWindow = ALL_DATES
) -> None:
    """Export the window's ledger rows and records to ``folder``, which must not already contain a dump."""
    records = union_by_name(
        staging.read(table, window)
        .withColumnsRenamed(get_dump_id_columns(layout))
        .withColumn("kind", lit(table))
        for table, layout in RECORD_LAYOUTS.items()
    )
    write_sorted(
        records,
        table_path(folder, STAGED_RECORDS_TABLE),
        ("kind", "parent_id", "record_id"),
    )
    staging.ledger.read(window).select(*LEDGER.columns).write.parquet(
        table_path(folder, LEDGER.name)
    )


def _with_bill_day(dump: StagingDump, table: str) -> DataFrame:
    """Add the bill day from the ledger. Records without a ledger row are kept with a null day."""
    join_key = RECORD_LAYOUTS[table].owner
    return splittable_join(
        dump.read(table), dump.ledger.select(join_key, BILL_DAY), join_key, "left"
    )
