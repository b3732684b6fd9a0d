"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    rtrim,
    when,
)

from billrelay.functions.money import AMOUNT
from billrelay.functions.text import is_blank, null_to_empty
from billrelay.functions.times import month_of

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}

# The quantile sketch stores doubles. Centring on zero keeps every 16-digit amount in cents exactly representable.
_CENTS_OFFSET = 5 * 10**15


def estimate_insured_persons(visits: DataFrame) -> DataFrame:
    """Count insurer visits and estimate distinct persons per scheme, both monthly and across all months."""
    monthly_sketches = (
        visits.filter(~is_blank("psn_no"))
        .groupBy(
            null_to_empty(rtrim("insutype")).alias("insutype"),
            null_to_empty(month_of("begntime")).alias("month"),
        )
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg(rtrim("psn_no"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("all_months", explode(array(lit(False), lit(True))))
        .withColumn("visit_month", when(col("all_months"), "").otherwise(col("month")))
        .groupBy("insutype", "visit_month", "all_months")
        .agg(
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("persons"),
        )
    )


def estimate_fee_amount_quantiles(fees: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of positive line amounts for each inpatient item."""
    centred_cents = (col("zje") * 100).cast("bigint") - _CENTS_OFFSET
    approx_quantiles = percentile_approx(
        centred_cents, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    item_stats = (
        fees.filter(~is_blank("ypdm") & (col("zje") > 0))
        .groupBy(rtrim("ypdm").alias("item_code"))
        .agg(
            count("*").alias("fee_lines"),
            F.min("zje").alias("min_amount"),
            approx_quantiles.alias("quantiles"),
            F.max("zje").alias("max_amount"),
        )
    )
    quantile_cols = (
        expr(
            f"CAST((quantiles[{index}] + {_CENTS_OFFSET}) * 0.01 AS {AMOUNT}) AS {name}"
        )
        for index, name in enumerate(_QUANTILES)
    )
    return item_stats.select(
        "item_code", "fee_lines", "min_amount", *quantile_cols, "max_amount"
    )
