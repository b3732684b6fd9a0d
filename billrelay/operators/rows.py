"""Row-level DataFrame operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    when,
)

FAULT = "fault"

_COPIES_IN_PLACE, _COPIES_PER_ARRAY = 64, 65_536


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of all matching rules."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def mark_faults(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``fault`` column with each row's first rejection reason, or null for valid rows.

    Flagging rows instead of splitting the DataFrame lets a single pass write both valid and rejected rows.
    """
    return df.withColumn(
        FAULT, first_matching_rule(rules) if rules else lit(None).cast("string")
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``fault`` column."""
    return df.filter(col(FAULT).isNull()).drop(FAULT)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, i.e. those with a non-null ``fault``."""
    return df.filter(col(FAULT).isNotNull())


def repeat_rows(
    df: DataFrame, count_col: str, number_as: str, spread_by: str
) -> DataFrame:
    """Replicate each row by the value in ``count_col``, numbering the copies from 1 in ``number_as``.

    Nearly all rows have small counts and are exploded without a shuffle. Larger counts are split into batches and
    repartitioned by batch start and ``spread_by`` (any high-cardinality column), so no single array or task has to
    hold all the copies. The partition count is explicit because adaptive query execution would otherwise coalesce
    partitions based on their size before the explode.
    """
    count = col(count_col)
    batch_start = col("_batch_start")
    low_count_df = df.filter(count.between(1, _COPIES_IN_PLACE)).withColumn(
        "_batch_start", lit(1)
    )
    high_count_df = (
        df.filter(count > _COPIES_IN_PLACE)
        .withColumn(
            "_batch_start", explode(sequence(lit(1), count, lit(_COPIES_PER_ARRAY)))
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            spread_by,
            batch_start,
        )
    )
    copy_numbers = sequence(
        batch_start, least(batch_start + (_COPIES_PER_ARRAY - 1), count)
    )
    return (
        union_by_name([low_count_df, high_count_df])
        .withColumn(number_as, explode(copy_numbers))
        .drop("_batch_start")
    )
