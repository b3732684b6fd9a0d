"""Per-bill row counts and control totals computed from a job's stored output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billrelay.functions.money import TOTAL, or_zero, total
from billrelay.operators.rows import union_by_name
from billrelay.operators.summaries import sum_by_condition
from billrelay.parameters import ALL_DATES, DayWindow, Scope
from billrelay.sources.stores import BillStore

# Maps each control total to its source table and column.
CONTROL_TOTALS = {
    "medfee_total": ("header", "medfee_amt"),
    "fund_total": ("header", "hifp_pay_amt"),
    "fee_total": ("fee", "detitem_fee_sumamt"),
}


def with_counts_and_totals(
    bills: DataFrame,
    store: BillStore,
    tables: Sequence[str],
    window: DayWindow = ALL_DATES,
) -> DataFrame:
    """Add a ``<table>_rows`` count and the control totals for each table, defaulting to 0.

    Tables that share a join key are aggregated together, so at most two joins are needed.
    """
    total_sources = {
        name: source for name, source in CONTROL_TOTALS.items() if source[0] in tables
    }

    def read_measures(table: str) -> DataFrame:
        amount_columns = {
            name: column
            for name, (source, column) in total_sources.items()
            if source == table
        }
        measure_exprs = {f"{table}_rows": "1", **amount_columns}
        if table == "fee" and store.has_withdrawals:
            # Only the fee table has enough rows per bill to benefit from pre-aggregation.
            return store.subtotals(
                table,
                {name: F.expr(f"sum({expr})") for name, expr in measure_exprs.items()},
                window,
            )
        select_exprs = (f"{expr} AS {name}" for name, expr in measure_exprs.items())
        return store.read(table, window).selectExpr(
            store.layouts[table].owner, *select_exprs
        )

    for join_key in sorted({store.layouts[table].owner for table in tables}):
        rows = union_by_name(
            read_measures(table)
            for table in tables
            if store.layouts[table].owner == join_key
        )
        sums = rows.groupBy(join_key).agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in rows.columns
                if name != join_key
            )
        )
        bills = bills.join(sums.hint("merge"), join_key, "left")
    counts = {f"{table}_rows": or_zero(f"{table}_rows") for table in tables}
    return bills.withColumns(
        {**counts, **{name: or_zero(name).cast(TOTAL) for name in total_sources}}
    )


def sum_columns(*names: str) -> list[Column]:
    """Build sum aggregates for the given count and control total columns, preserving their names."""
    return [
        (total(name) if name in CONTROL_TOTALS else or_zero(F.sum(name))).alias(name)
        for name in names
    ]


def aggregate_by_scope(rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Aggregate additive ``measures`` by ``mdtrt_type`` into the 'outpatient', 'inpatient' and 'all' scopes.

    Always returns three rows, with zeros for empty scopes.
    """
    by_type = rows.groupBy("mdtrt_type").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return sum_by_condition(
        by_type,
        "scope",
        {scope.value: scope.holds_bill() for scope in Scope},
        list(measures),
    )
