"""Aggregations that always return a fixed set of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from billrelay.functions.money import or_zero


def aggregate_by_label(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named aggregates per label in a single pass, even if the input is empty."""
    label_structs = (
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        for label, agg_exprs in aggregates.items()
    )
    return df.agg(array(*label_structs).alias("_labelled")).select(inline("_labelled"))


def sum_by_condition(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column], columns: list[str]
) -> DataFrame:
    """Return one row per label, summing ``columns`` over the rows matching its condition (0 if none match)."""
    dtypes = dict(df.dtypes)

    def build_sums(condition: Column) -> dict[str, Column]:
        return {
            name: or_zero(F.sum(when(condition, col(name)))).cast(dtypes[name])
            for name in columns
        }

    return aggregate_by_label(
        df,
        label_col,
        {label: build_sums(condition) for label, condition in conditions.items()},
    )
