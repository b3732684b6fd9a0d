"""Streaming aggregations that persist running totals of settlements and fee lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from billrelay.functions.money import TOTAL, negate_if, or_zero, total
from billrelay.functions.times import day_of, standard_time
from billrelay.operators.file_ranges import index_new_files
from billrelay.operators.intervals import IntervalJoinSpec, interval_join
from billrelay.operators.key_ranges import write_sorted
from billrelay.operators.key_sets import KeySet, extract_keys
from billrelay.operators.rows import union_by_name
from billrelay.plans.narrowing import ADMISSION_KEY
from billrelay.plans.settlements import inpatient_settlements, outpatient_settlements
from billrelay.runtime import ScratchSpace, make_folder
from billrelay.sources.extracts import RowFilter, Extracts
from billrelay.sources.layout import Layout
from billrelay.streaming.landing import Landing, start


class TotalsTable:
    """Append-only table of running totals by key.

    Each micro-batch appends only the totals it changed, and reads return the latest record per key. Replays are
    idempotent because they append the same values. Set ``order`` to sort and index the files for key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._layout = Layout(path, f"{ddl}, batch bigint")
        self._keys = keys
        self._order = order
        make_folder(spark, path)

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append the totals changed by a micro-batch."""
        df = self._layout.check(
            updates_df.withColumn("batch", lit(batch_id).cast("bigint"))
        )
        write_sorted(df, self.path, self._order, mode="append")
        if self._order:
            index_new_files(self.spark, self.path, self._layout.ddl, self._order)

    def read(
        self, before_batch: int | None = None, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest totals for the keys selected by ``row_filter``, optionally prior to ``before_batch``."""
        df = row_filter(self.spark.read.schema(self._layout.schema).parquet(self.path))
        if before_batch is not None:
            df = df.filter(col("batch") < before_batch)
        value_cols = [
            name for name in self._layout.columns if name not in (*self._keys, "batch")
        ]
        latest = max_by(struct(*value_cols), "batch").alias("latest")
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")


def daily_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the sink table for :func:`start_daily_totals_stream`."""
    ddl = """mdtrt_type string, bill_day string, settlements bigint, reversals bigint, self_funded bigint,
        net_amount decimal(26,2)"""
    return TotalsTable(spark, path, ddl, keys=("mdtrt_type", "bill_day"))


def start_daily_totals_stream(
    landing: Landing, checkpoint: str, *, table: TotalsTable, every: str | None = None
) -> StreamingQuery:
    """Aggregate incoming settlements by visit type and day to track the volume of each daily run.

    The state store holds two rows per calendar day. Unparseable timestamps are grouped under the day 'unreadable'.
    """
    totals_df = (
        union_by_name([outpatient_settlements(landing), inpatient_settlements(landing)])
        .filter("is_settled")
        .groupBy(
            "mdtrt_type",
            coalesce(day_of("settled_at"), lit("unreadable")).alias("bill_day"),
        )
        .agg(
            count("*").alias("settlements"),
            count_if("is_reversal").alias("reversals"),
            count_if("is_self_funded").alias("self_funded"),
            total("bill_total").alias("net_amount"),
        )
    )
    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(table.update),
        checkpoint,
        every,
    )


def period_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the sink table for :func:`start_period_totals_stream`."""
    ddl = "xh bigint, syxh bigint, fee_lines bigint, fee_total decimal(26,2), last_fee_time string"
    return TotalsTable(spark, path, ddl, keys=("xh", "syxh"), order=("syxh", "xh"))


def start_period_totals_stream(
    landing: Landing,
    checkpoint: str,
    *,
    extracts: Extracts,
    table: TotalsTable,
    every: str | None = None,
) -> StreamingQuery:
    """Add incoming fee lines to the totals of the settled periods in ``extracts`` to surface late-arriving lines.

    All state lives in the sink table. A stateful stream cannot use adaptive query execution, so a skewed ward
    account would send a full day of fee lines to a single task. Each micro-batch reads only the periods and
    totals for the admissions it contains.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(landing.spark) as scratch:
            fees_df = scratch.keep(batch_df)
            keys = KeySet(extract_keys(fees_df, ADMISSION_KEY))
            matched_df = scratch.keep(
                extracts.by_keys(
                    "inpatient_settlements", keys, ADMISSION_KEY, second_order=True
                )
            )
            periods_df = inpatient_settlements(
                extracts.with_settlements({"inpatient_settlements": matched_df})
            )
            previous_totals_df = table.read(
                batch_id, lambda df: keys.stored_rows(df, table.path, ADMISSION_KEY)
            )
            update_totals(
                fees_df.withColumnRenamed("syxh", "admission"),
                periods_df,
                previous_totals_df,
                batch_id,
            )

    def update_totals(
        fees_df: DataFrame,
        periods_df: DataFrame,
        previous_totals_df: DataFrame,
        batch_id: int,
    ) -> None:
        batch_totals_df = (
            interval_join(
                fees_df,
                periods_df.filter("is_settled"),
                IntervalJoinSpec("admission", "zxrq"),
            )
            .groupBy(col("settlement").alias("xh"), col("admission").alias("syxh"))
            .agg(
                count("*").alias("new_lines"),
                total(negate_if(col("is_reversal"), col("zje"))).alias("new_total"),
                F.max(standard_time("zxrq").cast("timestamp_ntz"))
                .cast("string")
                .alias("new_time"),
            )
        )
        totals_df = batch_totals_df.join(
            previous_totals_df, ["xh", "syxh"], "left"
        ).select(
            "xh",
            "syxh",
            (or_zero("fee_lines") + col("new_lines")).alias("fee_lines"),
            (or_zero("fee_total") + col("new_total")).cast(TOTAL).alias("fee_total"),
            greatest("last_fee_time", "new_time").alias("last_fee_time"),
        )
        table.update(totals_df, batch_id)

    fee_stream = landing["inpatient_fees"].select("syxh", "zxrq", "zje")
    return start(fee_stream.writeStream.foreachBatch(process_batch), checkpoint, every)
