"""Skew-tolerant deduplication and joins by key. Keys, sort orders and columns are SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

KEY = "key"

_BLANK_KEY_SALT_BUCKETS = 1024


def first_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by non-null ``key``, keeping ``columns`` of the first row by ``order_by`` (ascending, nulls first).

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of skew.
    ``count_as`` names an optional extra column for the row count of each key.
    """
    first_row = expr(
        f"min_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS _first"
    )
    count_exprs = [count("*").alias(count_as)] if count_as else []
    keyed_df = df.withColumn(KEY, expr(key)).filter(f"{KEY} IS NOT NULL")
    return (
        keyed_df.groupBy(KEY)
        .agg(first_row, *count_exprs)
        .selectExpr("* EXCEPT (_first)", "_first.*")
    )


def splittable_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Run a skew-tolerant join on the column ``join_key`` (same type on both sides) and the predicate ``also``.

    Adaptive query execution splits a skewed partition only if the join reads two shuffles directly and no later
    step relies on its partitioning. Next to another join or an aggregation on the same key, Spark would
    reuse one shuffle, and one task would get all rows of a hot key. Also joining on the key's hash prevents that.
    """
    join_condition = expr(
        f"{join_key} = _other_key AND hash({join_key}) = hash(_other_key) AND {also}"
    )
    return left_df.join(
        right_df.withColumnRenamed(join_key, "_other_key"), join_condition, how
    ).drop("_other_key")


def lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, *, into: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup_df`` and add the matching row as the struct ``into``, or null if there is no match.

    ``lookup_df`` must be unique on its ``key`` column. No join hint is applied, so Spark
    broadcasts it only if it is small enough.

    Optional foreign keys are mostly null or blank. Those rows are salted across buckets by ``spread_by``, any
    high-cardinality column. All other keys use their hash as the bucket, as in :func:`splittable_join`.
    """
    key_type = dict(lookup_df.dtypes)[KEY]

    def is_missing(value: str) -> str:
        return (
            f"coalesce(rtrim({value}), '') = ''"
            if key_type == "string"
            else f"({value}) IS NULL"
        )

    value_cols = [name for name in lookup_df.columns if name != KEY] or [KEY]
    salted_df = lookup_df.selectExpr(
        f"{KEY} AS _key",
        f"explode(if({is_missing(KEY)}, sequence(0, {_BLANK_KEY_SALT_BUCKETS - 1}), array(hash({KEY})))) AS _lane",
        f"struct({', '.join(value_cols)}) AS {into}",
    )
    salt_expr = f"if({is_missing(join_key)}, pmod(hash({spread_by}), {_BLANK_KEY_SALT_BUCKETS}), hash(CAST({join_key} AS {key_type})))"
    return df.join(
        salted_df, expr(f"_key = ({join_key}) AND _lane = {salt_expr}"), "left"
    ).drop("_key", "_lane")


def flag_first(
    df: DataFrame, key: str, order_by: Sequence[str], row_id: str, into: str
) -> DataFrame:
    """Keep all rows and add the flag ``into``, true for each key's first row by ``order_by`` and then ``row_id``."""
    first_rows_df = first_per_key(df, key, [*order_by, row_id], [row_id])
    joined_df = lookup(df, key, first_rows_df, into="_first", spread_by=row_id)
    return joined_df.selectExpr(
        "* EXCEPT (_first)", f"{row_id} <=> _first.{row_id} AS {into}"
    )
