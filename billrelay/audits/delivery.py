"""Two-way, row-level reconciliation of the exchange tables against the ledger and staged records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from billrelay.codes import PUBLISHED
from billrelay.functions.money import or_zero
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.rows import all_matching_rules, union_by_name
from billrelay.parameters import ALL_DATES, DayWindow, Institution
from billrelay.plans.exchange import ExchangeRows, RecordReader, with_bill_record
from billrelay.sources.exchange_layouts import (
    AMOUNT_COLUMNS,
    DECLARED_COUNT_COLUMNS,
    CONTROL,
    EXCHANGE_LAYOUTS,
    ROW_IDS,
)
from billrelay.sources.staging_layouts import BILL_ID, VISIT_ID

_BILL_RECORD_KEYED_TABLES = ("status", "relation")
_INVOICE_KEY = "if(rtrim(bill_code) != '' AND rtrim(bill_no) != '', to_json(array(bill_code, bill_no)), NULL)"
_DISTRIBUTION_COLUMNS = "row_id, bill_no, amount, crte_time"
# Control columns do not depend on the publishing institution.
_PLACEHOLDER_INSTITUTION = Institution("", "", "", "")


def read_control_rows(
    read_table: Callable[[str], DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union the control columns of all seven exchange tables, including the bill ID where available."""

    def select_control_columns(table: str) -> DataFrame:
        df = read_table(table)
        missing_columns = {
            name: lit(None).cast("string")
            for name in (*CONTROL.columns, BILL_ID)
            if name not in df.columns
        }
        column_exprs = {
            "exchange_table": f"'{table}'",
            "row_id": ROW_IDS[table],
            "amount": AMOUNT_COLUMNS.get(table),
        }
        return CONTROL.conform(
            df.withColumns(missing_columns),
            column_exprs,
            nullable=CONTROL.columns,
            keep=(BILL_ID, *keep),
        )

    return union_by_name(map(select_control_columns, EXCHANGE_LAYOUTS))


def with_owning_bill_id(
    delivered_rows: DataFrame, ledger: DataFrame, read_records: RecordReader
) -> DataFrame:
    """Add the owning ledger row's ``setl_bill_id`` to each control row, or null for orphan rows.

    Rows are matched on bill ID or visit ID. A status or relation row with neither is matched to the bill record
    that references it, falling back to the owner of a file row with the same invoice. If multiple bills match,
    the smallest ID is used.
    """
    table = col("exchange_table")
    bill_id = (
        col(BILL_ID) if BILL_ID in delivered_rows.columns else lit(None).cast("string")
    )
    join_key = (
        when(table.isin(*DECLARED_COUNT_COLUMNS), concat(lit("visit:"), VISIT_ID))
        .when(~table.isin(*_BILL_RECORD_KEYED_TABLES), concat(lit("bill:"), "row_id"))
        .otherwise(
            coalesce(concat(lit("bill:"), bill_id), concat(table, lit(":"), "row_id"))
        )
    )
    id_columns = {
        "bill": BILL_ID,
        "visit": VISIT_ID,
        **{name: ROW_IDS[name] for name in _BILL_RECORD_KEYED_TABLES},
    }
    ledger_keys = explode(
        array(*(concat(lit(f"{kind}:"), column) for kind, column in id_columns.items()))
    )
    bills_by_key = with_bill_record(ledger, read_records).select(
        ledger_keys.alias(KEY), BILL_ID
    )
    file_rows = delivered_rows.filter(table == "file").selectExpr(
        f"{_INVOICE_KEY} AS {KEY}", f"row_id AS {BILL_ID}"
    )

    def select_min_bill_id(candidates: DataFrame) -> DataFrame:
        return (
            candidates.filter(isnotnull(KEY))
            .groupBy(KEY)
            .agg(F.min(BILL_ID).alias("owner"))
        )

    df = delivered_rows.filter(table.isin(*EXCHANGE_LAYOUTS)).select(
        *CONTROL.columns, join_key.alias("reference")
    )
    df = lookup(
        df,
        "reference",
        select_min_bill_id(bills_by_key),
        into="named",
        spread_by=_DISTRIBUTION_COLUMNS,
    )
    fallback_key = f"if(named IS NULL AND exchange_table IN {_BILL_RECORD_KEYED_TABLES}, {_INVOICE_KEY}, NULL)"
    bills_by_invoice = select_min_bill_id(file_rows.join(ledger, BILL_ID, "left_semi"))
    df = lookup(
        df,
        fallback_key,
        bills_by_invoice,
        into="filed",
        spread_by=_DISTRIBUTION_COLUMNS,
    )
    return df.select(
        *CONTROL.columns, coalesce("named.owner", "filed.owner").alias(BILL_ID)
    )


def find_delivery_discrepancies(
    ledger: DataFrame,
    read_records: RecordReader,
    delivered_rows: DataFrame,
    window: DayWindow = ALL_DATES,
) -> DataFrame:
    """Return one row per bill, exchange table, row ID and ``finding``, given rows from :func:`with_owning_bill_id`.

    For a published bill that still has its bill record, the *expected* rows are those republishing would produce.

    * 'missing': an expected row is absent;
    * 'unexpected': such a bill has a row that is not expected;
    * 'changed': a copy of an expected row has a different amount, invoice code or invoice number;
    * 'doubled': a row is duplicated;
    * 'miscounted': the row counts declared in a published bill's header differ from the expected counts or, if
      its staged records no longer exist, from the delivered counts;
    * 'unfinished': the row's bill is not marked as published in the ledger;
    * 'orphan': the row has no matching ledger row. Orphans are reported regardless of ``window``.
    """
    bills = with_bill_record(ledger.filter(window.holds("bill_time")), read_records)
    is_published = col("upload_stas") == PUBLISHED
    expected_rows = read_control_rows(
        ExchangeRows(
            bills.filter(is_published), read_records, _PLACEHOLDER_INSTITUTION, ""
        ).table
    )

    content_hash = xxhash64(to_json(struct("bill_code", "bill_no", "amount")))
    declared_counts_hash = _counts_digest(
        [or_zero(name) for name in DECLARED_COUNT_COLUMNS.values()]
    )
    row_stats = (
        union_by_name(
            [
                delivered_rows.withColumn("is_due", lit(False)),
                expected_rows.withColumn("is_due", lit(True)),
            ]
        )
        .groupBy(BILL_ID, "exchange_table", "row_id")
        .agg(
            count_if("is_due").alias("due_rows"),
            count_if(~col("is_due")).alias("delivered_rows"),
            (F.min(content_hash) != F.max(content_hash)).alias("contents_differ"),
            (F.min(declared_counts_hash) != F.max(declared_counts_hash)).alias(
                "counts_differ"
            ),
            F.min(declared_counts_hash).alias("announced"),
        )
    )
    delivered_counts_hash = _counts_digest(
        [count_if(col("exchange_table") == table) for table in DECLARED_COUNT_COLUMNS]
    )
    bill_stats = bills.join(
        delivered_rows.groupBy(BILL_ID).agg(delivered_counts_hash.alias("children")),
        BILL_ID,
        "left",
    )
    bill_stats = bill_stats.select(
        col(BILL_ID).alias(KEY), "upload_stas", "has_bill", "children"
    )

    is_expected = col("due_rows") > 0
    has_count_mismatch = col("counts_differ") | (
        isnull("has_bill") & (col("announced") != col("children"))
    )
    finding_rules = {
        "missing": col("delivered_rows") == 0,
        "unexpected": is_published & col("has_bill") & ~is_expected,
        "changed": is_expected & col("contents_differ"),
        "doubled": col("delivered_rows") > 1,
        "miscounted": is_published
        & (col("exchange_table") == "header")
        & has_count_mismatch,
        "unfinished": ~is_published,
        "orphan": isnull(BILL_ID),
    }
    return (
        lookup(row_stats, BILL_ID, bill_stats, into="bill", spread_by="row_id")
        .filter(isnotnull("bill") | isnull(BILL_ID))
        .select("*", "bill.*")
        .withColumn("finding", explode(all_matching_rules(finding_rules)))
        .select(
            BILL_ID,
            "upload_stas",
            "exchange_table",
            "row_id",
            "finding",
            "due_rows",
            "delivered_rows",
        )
    )


def _counts_digest(counts: Sequence[Column]) -> Column:
    return xxhash64(*(count.cast("bigint") for count in counts))
