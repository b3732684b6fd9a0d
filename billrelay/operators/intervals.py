"""Interval joins that match facts to periods with the same key where ``start <= time < end``.

Times are raw source values, compared as right-trimmed strings whether or not they can be parsed.
Nulls never match. The facts, the periods or both may be heavily skewed towards one key.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    rtrim,
    sequence,
    struct,
    substring,
    unix_date,
    when,
)

from billrelay.functions.money import negate_if, or_zero
from billrelay.functions.times import parse_leading_date
from billrelay.operators.keyed import KEY, lookup, splittable_join
from billrelay.operators.ordered import add_running_totals
from billrelay.operators.rows import union_by_name
from billrelay.operators.sieve import (
    MAX_BLOOM_FILTER_KEYS,
    BlockedBloomFilter,
    bloom_key_expr,
)

# Days are bucketed modulo this value, which caps the number of slots per period regardless of its length.
_DAY_SLOTS = 256
_UNDATED_SLOT = -1

# A period row holds IDs and times, about 200 bytes, so this many exploded day rows take about 100 MB.
MAX_BROADCAST_DAYS = 500_000

# Totals and counts use a pairwise join for keys with up to this many periods, and a sweep line above that.
MAX_PAIRED_PERIODS = 64

_JoinStrategy = Callable[[DataFrame, DataFrame], DataFrame]


class IntervalJoinSpec(NamedTuple):
    """Interval join columns: the join ``key``, the fact's ``time``, and the period's ``start`` and ``end``."""

    key: str
    time: str
    start: str = "period_start"
    end: str = "period_end"


def _day_number(time_col: str) -> Column:
    return unix_date(parse_leading_date(time_col))


def _slot(day_number: Column) -> Column:
    return coalesce(pmod(day_number, _DAY_SLOTS), lit(_UNDATED_SLOT))


def _filter_non_empty_periods(periods: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    return periods.filter(isnotnull(on.key) & (rtrim(on.start) < rtrim(on.end)))


def _prefilter_facts_by_key(
    facts: DataFrame, periods: DataFrame, key: str, period_count: int
) -> DataFrame:
    """Prefilter facts with a Bloom filter of the period keys, unless the key types differ and would hash differently."""
    if facts.schema[key].dataType != periods.schema[key].dataType:
        return facts
    return BlockedBloomFilter.of(
        periods.selectExpr(bloom_key_expr("key", key)), count=period_count
    ).keep(facts, bloom_key_expr("key", key))


def interval_join(
    facts: DataFrame, periods: DataFrame, on: IntervalJoinSpec, how: str = "inner"
) -> DataFrame:
    """Join each fact to every period with its key that contains it; ``how`` also supports semi and anti joins.

    Joining on both key and day splits a hot key and compares a fact only with the periods that overlap
    its day. A period with an unparseable bound is assigned to every day, and a fact with an unparseable
    time is compared with every period of its key, so the result is exact for arbitrary strings.

    Spark's size estimate does not account for exploding periods into days, so the exploded rows are counted
    here and broadcast only if there are few; otherwise a sort-merge join is used. Counting rereads the periods'
    key and times, so materialize periods that are expensive to compute. Before the shuffle, a Bloom filter
    drops facts whose key has no period, unless the join type returns unmatched facts.
    """
    first_day = col("_first_day")
    last_day = col("_last_day")
    covered_days = when(
        (last_day - first_day).between(0, _DAY_SLOTS - 1), sequence(first_day, last_day)
    )
    days = coalesce(covered_days, sequence(lit(1), lit(_DAY_SLOTS)))
    period_days_df = (
        _filter_non_empty_periods(periods, on)
        .withColumns(
            {"_first_day": _day_number(on.start), "_last_day": _day_number(on.end)}
        )
        .withColumn("_day", explode(array_append(days, lit(None).cast("int"))))
        .withColumn("_slot", _slot(col("_day")))
    )
    day_count, period_count = period_days_df.agg(
        count("*"), count_if(isnull("_day"))
    ).collect()[0]
    strategy = "broadcast" if day_count <= MAX_BROADCAST_DAYS else "merge"
    if (
        strategy == "merge"
        and how in ("inner", "left_semi")
        and period_count <= MAX_BLOOM_FILTER_KEYS
    ):
        facts = _prefilter_facts_by_key(
            facts, _filter_non_empty_periods(periods, on), on.key, period_count
        )
    fact_time = rtrim(on.time)
    period_days_df = period_days_df.withColumnRenamed(on.key, "_period_key").hint(
        strategy
    )
    same_key_and_slot = (col(on.key) == col("_period_key")) & (
        col("_fact_slot") == col("_slot")
    )
    in_period = (
        isnotnull(on.time)
        & (rtrim(on.start) <= fact_time)
        & (fact_time < rtrim(on.end))
    )
    return (
        facts.withColumn("_fact_slot", _slot(_day_number(on.time)))
        .join(period_days_df, same_key_and_slot & in_period, how)
        .drop("_period_key", "_fact_slot", "_slot", "_day", "_first_day", "_last_day")
    )


def _build_boundary_events(periods: DataFrame, on: IntervalJoinSpec) -> DataFrame:
    """Return two events per non-empty period: ``_step`` is 1 at its start ``_moment`` and -1 at its end."""
    boundaries = [
        struct(_moment(time_col).alias("_moment"), lit(step).alias("_step"))
        for time_col, step in ((on.start, 1), (on.end, -1))
    ]
    return _filter_non_empty_periods(periods, on).select(
        "*", inline(array(*boundaries))
    )


def _moment(time_col: str) -> Column:
    """Encode a time as a non-null sort key. Null sorts before even the empty string, so it falls in no period."""
    return coalesce(concat(lit("@"), rtrim(time_col)), lit(""))


def _sweep(
    facts: DataFrame,
    boundaries_df: DataFrame,
    on: IntervalJoinSpec,
    measures: Sequence[str],
    sum_cols: dict[str, str],
) -> DataFrame:
    """Return one row per key and fact or boundary time, with its measures and the running totals in ``sum_cols``."""
    fact_events_df = facts.select(on.key, _moment(on.time).alias("_moment"), *measures)
    timeline_df = (
        union_by_name(
            [
                fact_events_df.filter(isnotnull(on.key)),
                boundaries_df.select(on.key, "_moment", "_step"),
            ]
        )
        .groupBy(on.key, "_moment")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in (*measures, "_step")))
    )
    return add_running_totals(
        timeline_df,
        [on.key],
        ["_moment"],
        substring("_moment", 1, len("@yyyyMMdd")),
        sum_cols,
    )


def _compute_sweep_totals(
    facts: DataFrame,
    periods: DataFrame,
    on: IntervalJoinSpec,
    period_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute each period's sum as the running total before its end minus the running total before its start."""
    boundaries_df = _build_boundary_events(
        periods.select(period_id, on.key, on.start, on.end), on
    )
    timeline_df = _sweep(
        facts,
        boundaries_df,
        on,
        measures,
        {f"_{name}_so_far": name for name in measures},
    )

    def exclusive_prefix_sum(name: str) -> Column:
        return col(f"_{name}_so_far") - col(name)

    return (
        boundaries_df.join(timeline_df.drop("_step"), [on.key, "_moment"])
        .groupBy(period_id)
        .agg(
            *(
                F.sum(negate_if(col("_step") > 0, exclusive_prefix_sum(name))).alias(
                    name
                )
                for name in measures
            )
        )
    )


def _dispatch_by_key_skew(
    facts: DataFrame,
    periods: DataFrame,
    on: IntervalJoinSpec,
    pairwise_strategy: _JoinStrategy,
    sweep_strategy: _JoinStrategy,
) -> DataFrame:
    """Apply ``pairwise_strategy`` to keys with few periods and ``sweep_strategy`` to any skewed keys.

    A pairwise join is several times cheaper, but only the sweep line stays linear when a key has very many periods.
    """
    skewed_keys_df = (
        periods.groupBy(on.key)
        .count()
        .filter(isnotnull(on.key) & (col("count") > MAX_PAIRED_PERIODS))
    )
    if skewed_keys_df.isEmpty():
        return pairwise_strategy(facts, periods)
    return union_by_name(
        strategy(
            *(
                splittable_join(df, skewed_keys_df, on.key, join_type)
                for df in (facts, periods)
            )
        )
        for strategy, join_type in (
            (pairwise_strategy, "left_anti"),
            (sweep_strategy, "left_semi"),
        )
    )


def sum_by_period(
    facts: DataFrame,
    periods: DataFrame,
    on: IntervalJoinSpec,
    period_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum the facts' ``measures`` by ``period_id``. Periods without facts may be omitted."""

    def sum_pairwise(facts: DataFrame, periods: DataFrame) -> DataFrame:
        sum_exprs = (or_zero(F.sum(name)).alias(name) for name in measures)
        return interval_join(facts, periods, on).groupBy(period_id).agg(*sum_exprs)

    sum_by_sweep = partial(
        _compute_sweep_totals, on=on, period_id=period_id, measures=measures
    )
    return _dispatch_by_key_skew(facts, periods, on, sum_pairwise, sum_by_sweep)


def count_covering_periods(
    facts: DataFrame, periods: DataFrame, on: IntervalJoinSpec, measures: Sequence[str]
) -> DataFrame:
    """Return the key, ``measures`` and number of covering ``periods`` for facts with a non-null key.

    The result is meant to be summed: facts with the same time may be merged, and rows of zeros may be added.
    """

    def count_pairwise(facts: DataFrame, periods: DataFrame) -> DataFrame:
        span = struct(rtrim(on.start).alias("start"), rtrim(on.end).alias("end"))
        spans_df = (
            _filter_non_empty_periods(periods, on)
            .groupBy(col(on.key).alias(KEY))
            .agg(collect_list(span).alias("spans"))
        )
        fact_time = rtrim(on.time)
        covering_spans = F.filter(
            "_own.spans",
            lambda span: (span["start"] <= fact_time) & (fact_time < span["end"]),
        )
        joined_df = lookup(
            facts.filter(isnotnull(on.key)),
            on.key,
            spans_df,
            into="_own",
            spread_by=on.time,
        )
        return joined_df.select(
            on.key, *measures, or_zero(array_size(covering_spans)).alias("periods")
        )

    def count_by_sweep(facts: DataFrame, periods: DataFrame) -> DataFrame:
        timeline_df = _sweep(
            facts,
            _build_boundary_events(periods, on),
            on,
            measures,
            {"periods": "_step"},
        )
        return timeline_df.select(on.key, *measures, "periods")

    return _dispatch_by_key_skew(facts, periods, on, count_pairwise, count_by_sweep)
