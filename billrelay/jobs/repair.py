"""Repair job: redeliver bills whose exchange rows do not match the staging store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from billrelay.audits.delivery import (
    read_control_rows,
    find_delivery_discrepancies,
    with_owning_bill_id,
)
from billrelay.codes import FULLY_STAGED, PUBLISHING
from billrelay.jobs.publish import Exchange, finish_delivery
from billrelay.jobs.run import Run
from billrelay.operators.keyed import splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.parameters import Institution, audit_time
from billrelay.plans.exchange import (
    ExchangeRows,
    make_bill_record_reader,
    with_bill_record,
)
from billrelay.runtime import ScratchSpace
from billrelay.sources.exchange_layouts import ROW_IDS, LAYOUTS_WITHOUT_BILL_ID
from billrelay.sources.staging_layouts import BILL_ID
from billrelay.sources.stores import StagingStore


def repair(
    staging: StagingStore,
    exchange: Exchange,
    institution: Institution,
    unrepaired_path: str,
    run_time: datetime | None = None,
) -> Run:
    """Replace all exchange rows of every staged bill that has a discrepancy and a bill record, regardless of date.

    Bills are reset to state 3 before any row is modified, and move to state 4 after the last write. If the job is
    interrupted, the next repair or publishing run completes them. Discrepancies that redelivery cannot fix, such as
    orphan rows and bills with missing records, are written to a new table at ``unrepaired_path``; their rows are unchanged.
    """
    now, spark = audit_time(run_time), staging.spark
    with staging.writing() as staging, exchange.of(
        institution
    ).writing() as exchange, ScratchSpace(spark) as scratch:
        ledger = scratch.keep(staging.ledger.read())
        rows_with_bill_id = scratch.keep(
            with_owning_bill_id(read_control_rows(exchange.read), ledger, staging.read)
        )
        discrepancies = scratch.keep(
            find_delivery_discrepancies(ledger, staging.read, rows_with_bill_id)
        )

        interrupted_repairs = ledger.filter(
            (col("upload_stas") == PUBLISHING) & (col("reopened") > 0)
        )
        ids_to_repair = (
            discrepancies.select(BILL_ID)
            .union(interrupted_repairs.select(BILL_ID))
            .distinct()
        )
        staged_bills = ledger.filter(col("upload_stas").isin(*FULLY_STAGED)).join(
            ids_to_repair, BILL_ID, "left_semi"
        )
        bills = scratch.keep(
            with_bill_record(staged_bills, staging.read).filter("has_bill")
        )
        splittable_join(
            discrepancies, bills.select(BILL_ID), BILL_ID, "left_anti"
        ).write.parquet(unrepaired_path)

        run = Run.over(bills)
        if run.had_work:
            reopened = staging.ledger.reopen(bills, run.id, now)
            exchange.withdraw(
                union_by_name(
                    [reopened, _expand_by_delivered_ids(reopened, rows_with_bill_id)]
                )
            )
            rows = ExchangeRows(
                reopened,
                make_bill_record_reader(reopened, staging.read),
                institution,
                now,
            )
            finish_delivery(staging, exchange, rows, run)
    return run


def _expand_by_delivered_ids(
    bills: DataFrame, rows_with_bill_id: DataFrame
) -> DataFrame:
    """Return one bill row per delivered status or relation id, since an exchange may use these ids as delete keys."""
    table = col("exchange_table")
    delivered = rows_with_bill_id.filter(table.isin(*LAYOUTS_WITHOUT_BILL_ID)).select(
        BILL_ID, table, "row_id"
    )
    id_columns = {
        ROW_IDS[name]: when(table == name, col("row_id"))
        for name in LAYOUTS_WITHOUT_BILL_ID
    }
    return splittable_join(delivered, bills, BILL_ID).withColumns(id_columns)
