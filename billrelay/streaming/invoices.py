"""Streaming join that emits outpatient settlements as soon as a matching invoice is available.

Either side may arrive first, with unbounded delay. Join state lives in two tables instead of the streaming state
store: deduplicated settlements, and invoices that arrived before their settlement. Both are sorted by receipt
number, so each micro-batch reads only the pages for its own receipts. The joins tolerate skewed receipt keys.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from billrelay.codes import SETTLED
from billrelay.functions.times import standard_time
from billrelay.operators.key_sets import KeySet, KeyColumn, extract_keys
from billrelay.operators.keyed import KEY, first_per_key, splittable_join
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, run_in_parallel
from billrelay.streaming.landing import BatchTable, Landing

_SETTLEMENT_SCHEMA = "sjh string, bill_time string, zje decimal(16,2)"
_INVOICE_SCHEMA = "invoice_xh bigint, sjh string, pjdm string, pjhm string"
_MATCH_SCHEMA = "invoice_xh bigint, sjh string, bill_time string, zje decimal(16,2), pjdm string, pjhm string"
_RECEIPT_LINK = KeyColumn("receipt", "sjh")


def match_invoices(
    landing: Landing, checkpoint: str, *, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Join settled receipts to their invoices and append each pair to the table at ``path`` exactly once.

    Duplicate settlements and invoices are ignored.
    """
    spark = landing.spark
    matches = BatchTable(spark, path, _MATCH_SCHEMA, order=("sjh", "invoice_xh"))
    settlement_state = BatchTable(
        spark, f"{checkpoint}/settlements", _SETTLEMENT_SCHEMA, order=("sjh",)
    )
    invoice_state = BatchTable(
        spark,
        f"{checkpoint}/early_invoices",
        _INVOICE_SCHEMA,
        order=("sjh", "invoice_xh"),
    )

    def match_batch(batch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        settled = batch_dfs["outpatient_settlements"].filter(col("ybjszt") == SETTLED)
        settled = first_per_key(
            settled, "rtrim(sjh)", ["sfrq", "zje"], ["sfrq", "zje"]
        ).select(col(KEY).alias("sjh"), standard_time("sfrq").alias("bill_time"), "zje")
        invoices = batch_dfs["invoices"].selectExpr(
            "xh AS invoice_xh", "rtrim(sjh) AS sjh", "pjdm", "pjhm"
        )
        invoices = invoices.filter(isnotnull("sjh"))
        receipt_keys = KeySet(
            extract_keys(settled, _RECEIPT_LINK), extract_keys(invoices, _RECEIPT_LINK)
        )
        with ScratchSpace(spark) as scratch:
            state_dfs = (
                table.by_keys(receipt_keys, _RECEIPT_LINK, batch_id)
                for table in (settlement_state, invoice_state, matches)
            )
            prior_settled, buffered, matched = run_in_parallel(
                spark, [partial(scratch.keep, df) for df in state_dfs]
            )
            seen_ids = union_by_name([buffered, matched]).select("invoice_xh")
            invoices = scratch.keep(
                invoices.dropDuplicates(["invoice_xh"]).join(
                    seen_ids, "invoice_xh", "left_anti"
                )
            )
            new_settled = scratch.keep(settled.join(prior_settled, "sjh", "left_anti"))
            all_settled = union_by_name([prior_settled, new_settled])
            appends = {
                matches: union_by_name(
                    [
                        splittable_join(invoices, all_settled, "sjh"),
                        splittable_join(buffered, new_settled, "sjh"),
                    ]
                ),
                invoice_state: splittable_join(
                    invoices, all_settled, "sjh", "left_anti"
                ),
                settlement_state: new_settled,
            }
            run_in_parallel(
                spark,
                [partial(table.append, df, batch_id) for table, df in appends.items()],
            )

    return landing.for_each_batch(
        ("outpatient_settlements", "invoices"),
        match_batch,
        checkpoint,
        trigger_interval,
    )


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the settlement-invoice pairs committed by :func:`match_invoices`."""
    return BatchTable(spark, path, _MATCH_SCHEMA).read()
