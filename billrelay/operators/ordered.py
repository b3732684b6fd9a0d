"""Running totals, ranks, quantiles and gaps that never sort a whole group in one task.

A plain window puts all rows of a group into one task. These operators split the sort order into blocks,
process the blocks in parallel, and combine the results using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from billrelay.functions.money import or_zero
from billrelay.operators.rows import union_by_name
from billrelay.runtime import ScratchSpace, materialize

_VALUE_BLOCK_BITS = 16
_GAP_LEVEL_BITS = (16, 40, 63)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` entry in ``sum_cols``.

    Totals are grouped by ``keys`` and ordered by ``order_by``. ``block`` must be non-decreasing in that order.
    Keys, blocks and summed columns must be non-null.
    """
    partition_cols = [*keys, "_block"]
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    blocked_df = df.withColumn("_block", block)
    block_offsets_df = (
        blocked_df.groupBy(*partition_cols)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .withColumns(
            {
                name: or_zero(F.sum(name).over(preceding_blocks_window))
                for name in sum_cols
            }
        )
    )
    return (
        blocked_df.join(block_offsets_df, partition_cols)
        .withColumns(
            {
                name: col(name) + F.sum(column).over(running_window)
                for name, column in sum_cols.items()
            }
        )
        .drop("_block")
    )


def add_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Mapping[str, str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Apply :func:`add_running_totals` with range partitions as blocks, so they are balanced for any distribution.

    The partitions are materialized in ``scratch`` because Spark picks their bounds by sampling.
    """
    partitioned_df = scratch.keep(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return add_running_totals(
        partitioned_df, keys, order_by, col("_range"), sum_cols
    ).drop("_range")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], into: str
) -> DataFrame:
    """Assign global row numbers starting at 1, sorted by ``order_by``, which must have no ties.

    The blocks are range partitions. They are materialized because Spark picks their bounds by sampling.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    numbered_df = add_running_totals(
        partitioned_df.withColumn("_one", lit(1)),
        [],
        order_by,
        col("_range"),
        {into: "_one"},
    )
    return numbered_df.drop("_range", "_one")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column for each group with at least one non-null value.

    With n values in ascending order, percentile p is the value at rank ``p * n / 100``, rounded up.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    cumulative_df = add_running_totals(
        histogram_df,
        keys,
        [value_col],
        shiftright(value_col, _VALUE_BLOCK_BITS),
        {"_place": "_rows"},
    )

    def percentile_expr(percent: int) -> Column:
        return F.min(
            when(col("_place") * 100 >= col("_size") * percent, col(value_col))
        )

    return (
        cumulative_df.join(group_sizes_df, list(keys))
        .groupBy(*keys)
        .agg(
            *(
                percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def find_sequence_gaps(df: DataFrame, key: str, sequence_col: str) -> DataFrame:
    """Return the gaps in each key's sequence numbers, as the missing range ``first_number`` to ``last_number``.

    ``df`` must have one row per key and non-negative number. Each of three levels finds the gaps within its
    blocks and passes one span per block to the next. No window exceeds 2^24 rows, whatever the distribution.
    """
    spans_df = df.select(
        key, col(sequence_col).alias("low"), col(sequence_col).alias("high")
    )
    gap_dfs = []
    for bits in _GAP_LEVEL_BITS:
        spans_df = spans_df.withColumn("block", shiftright("low", bits))
        previous_high = lag("high").over(
            Window.partitionBy(key, "block").orderBy("low")
        )
        gap_dfs.append(
            spans_df.select(
                key,
                (previous_high + 1).alias("first_number"),
                (col("low") - 1).alias("last_number"),
            )
        )
        spans_df = spans_df.groupBy(key, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_by_name(gap_dfs).filter(col("first_number") <= col("last_number"))
