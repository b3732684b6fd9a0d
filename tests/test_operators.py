"""Test the DataFrame operators against brute-force results on random data with one skewed key."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, spark_partition_id

from billrelay.operators.graphs import connected_components, find_roots
from billrelay.operators.intervals import (
    MAX_BROADCAST_DAYS,
    MAX_PAIRED_PERIODS,
    IntervalJoinSpec,
    count_covering_periods,
    interval_join,
    sum_by_period,
)
from billrelay.operators.keyed import first_per_key, flag_first, lookup, splittable_join
from billrelay.operators.ordered import (
    exact_percentiles,
    find_sequence_gaps,
    number_rows,
)
from billrelay.operators.rows import repeat_rows
from billrelay.operators.similarity import find_similar_texts
from tests.support import bag, get_physical_plan

RANGE_CONDITION = IntervalJoinSpec("account", "time", "start", "end")


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_first_per_key_sorts_nulls_first_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [("a ", 2, 1), ("a", None, 3), ("a", None, 2), ("b", 9, 4), (None, 1, 5)],
        "code string, grade int, xh int",
    )
    deduplicated_df = first_per_key(
        df, "rtrim(code)", ["grade", "xh"], ["xh"], count_as="rows"
    )
    assert bag(deduplicated_df) == {("a", 3, 2): 1, ("b", 1, 4): 1}
    flagged_df = flag_first(df, "rtrim(code)", ["grade"], "xh", into="first")
    assert dict(flagged_df.select("xh", "first").collect()) == {
        1: False,
        2: True,
        3: False,
        4: True,
        5: False,
    }


def test_lookup_matches_empty_string_keys_but_not_null_keys(spark):
    df = spark.range(3000).selectExpr(
        "id", "element_at(array('', NULL, 'a'), CAST(id % 3 + 1 AS int)) AS link"
    )
    lookup_df = spark.createDataFrame(
        [("", 1), (None, 2), ("a", 3)], "key string, value int"
    )
    result_df = lookup(df, "link", lookup_df, into="found", spread_by="id")
    assert bag(result_df, "link", "found.value") == {
        ("", 1): 1000,
        (None, None): 1000,
        ("a", 3): 1000,
    }


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup(
            df, "key", lookup_df, into="found", spread_by="id"
        ).select("id", "key", "found.*"),
        lambda df, lookup_df: splittable_join(df, lookup_df, "key", "left"),
    ],
    ids=["lookup", "splittable_join"],
)
def test_aqe_skew_join_applies_between_two_aggregations(spark, join):
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(1000).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        per_key_df = (
            join(skewed_df, lookup_df)
            .groupBy("key")
            .agg(F.sum("count").alias("count"), F.sum("id").alias("id"))
        )
        totals_df = per_key_df.agg(F.sum("count"), F.sum("id"))
        assert totals_df.collect() == [(100_500, sum(range(200_000)))]
    assert "skew=true" in get_physical_plan(totals_df)


def test_repeat_rows_numbers_copies_across_batches(spark):
    df = spark.createDataFrame([(0,), (None,), (1,), (150_000,)], "times bigint")
    grouped = repeat_rows(df, "times", "copy", spread_by="times").groupBy("times")
    assert set(bag(grouped.agg(count("*"), count_distinct("copy"), F.max("copy")))) == {
        (1,) * 4,
        (150_000,) * 4,
    }


def test_repeat_rows_distributes_copies_of_one_row_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.sql("SELECT 4000000 AS times"), "times", "copy", spread_by="times"
    )
    partition_sizes = [
        row["count"]
        for row in repeated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 1_200_000


@pytest.fixture(
    scope="module",
    params=[MAX_PAIRED_PERIODS // 2, MAX_PAIRED_PERIODS * 4],
    ids=["few", "crowded"],
)
def timeline(request, spark):
    """Return fact and period DataFrames, plus each fact's matching period IDs. Account 0 is the skewed key."""
    rng = random.Random(3)

    def generate_timestamp():
        day = date(2024, 12, 25) + timedelta(
            rng.choice((rng.randrange(12), rng.randrange(700), 256))
        )
        timestamp = f"{day:%Y%m%d}{rng.choice(('', '00:00:00', '08:00:00 ', 'x'))}"
        edge_cases = (None, "", "2025", "20250132", "2025-01-03", "z", "99991231")
        return rng.choice(edge_cases) if rng.random() < 0.2 else timestamp

    facts = [
        (
            rng.choice((0, 0, 1, 2, 3, None)),
            generate_timestamp(),
            rng.choice((None, 1, 5, -2)),
            1,
        )
        for _ in range(1500)
    ]
    accounts = [0] * request.param + [1, 2, 4, None] * 5
    periods = [
        (period_id, account, generate_timestamp(), generate_timestamp())
        for period_id, account in enumerate(accounts)
    ]

    def is_match(period, fact):
        non_null = None not in (*period, *fact[:2])
        return (
            non_null
            and period[1] == fact[0]
            and period[2].rstrip() <= fact[1].rstrip() < period[3].rstrip()
        )

    return (
        spark.createDataFrame(facts, "account int, time string, amount int, lines int"),
        spark.createDataFrame(
            periods, "period int, account int, start string, end string"
        ),
        [
            (fact, [period[0] for period in periods if is_match(period, fact)])
            for fact in facts
        ],
    )


@pytest.mark.parametrize(
    "limit, strategy",
    [(MAX_BROADCAST_DAYS, "BroadcastHashJoin"), (10, "SortMergeJoin")],
)
def test_interval_join_matches_brute_force(timeline, monkeypatch, limit, strategy):
    monkeypatch.setattr("billrelay.operators.intervals.MAX_BROADCAST_DAYS", limit)
    facts_df, periods_df, matches = timeline
    expected = Counter(
        (period_id, *fact) for fact, period_ids in matches for period_id in period_ids
    )
    joined_df = interval_join(facts_df, periods_df, RANGE_CONDITION)
    assert bag(joined_df, "period", *facts_df.columns) == expected
    assert strategy in get_physical_plan(joined_df)


def test_sum_by_period_matches_brute_force(timeline):
    facts_df, periods_df, matches = timeline
    line_counts, amounts = Counter(), Counter()
    for fact, period_ids in matches:
        line_counts.update(period_ids)
        amounts.update(dict.fromkeys(period_ids, fact[2] or 0))
    totals_df = sum_by_period(
        facts_df, periods_df, RANGE_CONDITION, "period", ["lines", "amount"]
    ).filter("lines > 0")
    assert bag(totals_df) == Counter(
        (period_id, line_counts[period_id], amounts[period_id])
        for period_id in line_counts
    )


def test_count_covering_periods_matches_brute_force(timeline):
    facts_df, periods_df, matches = timeline
    expected = Counter(
        (fact[0], len(period_ids))
        for fact, period_ids in matches
        if fact[0] is not None
    )
    grouped = (
        count_covering_periods(facts_df, periods_df, RANGE_CONDITION, ["lines"])
        .filter("lines > 0")
        .groupBy("account", "periods")
    )
    assert {
        (account, period_count): line_count
        for account, period_count, line_count in grouped.sum("lines").collect()
    } == expected


def test_number_rows_follows_sort_order_with_many_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice((0, 0, rng.randrange(50))), item) for item in range(3000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            spark.createDataFrame(rows, "amount int, item int"),
            [desc("amount"), "item"],
            "place",
        )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert bag(numbered_df) == Counter(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    )


def test_exact_percentiles_uses_nearest_rank_method(spark):
    rng = random.Random(6)
    groups = {
        n: sorted(rng.choice((7, rng.randint(-(10**7), 10**7))) for _ in range(n))
        for n in (1, 2, 20, 999)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "size int, value bigint")
    result_df = exact_percentiles(df, ["size"], "value", {"a": 50, "b": 95})
    assert set(bag(result_df)) == {
        (n, *(values[-(-n * p // 100) - 1] for p in (50, 95)))
        for n, values in groups.items()
    }


def test_find_sequence_gaps_detects_gaps_across_block_boundaries(spark):
    rng = random.Random(7)
    starts = (0, 2**21 - 3, 2**22, 2**42 - 3, 10**17)
    numbers = sorted({start + rng.randint(0, 6) for start in starts for _ in range(4)})
    df = spark.createDataFrame(
        [("a", number) for number in numbers] + [("b", 5)], "book string, number bigint"
    )
    expected = Counter(
        ("a", low + 1, high - 1) for low, high in pairwise(numbers) if high > low + 1
    )
    assert bag(find_sequence_gaps(df, "book", "number")) == expected


def test_find_roots_resolves_any_depth_and_returns_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 70)}
    star = dict.fromkeys(range(100, 400), 30)
    cycles = {
        500: 500,
        501: 502,
        502: 503,
        503: 501,
        **{node: node - 1 for node in range(504, 700)},
    }
    edges_df = spark.createDataFrame(
        list((chain | star | cycles).items()), "node int, parent int"
    )
    expected = [
        *((node, 0, node) for node in chain),
        *((n, 0, 31) for n in star),
        *((n, None, None) for n in cycles),
    ]
    assert bag(find_roots(edges_df)) == Counter(expected)


def test_connected_components_matches_brute_force(spark):
    rng = random.Random(8)
    path = rng.sample(range(1000, 1040), 40)
    edges = [
        *pairwise(path),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
        (3, 3),
        (4, None),
    ]
    component_by_node = {}
    for edge in edges[:-1]:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert bag(result_df) == Counter(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_find_similar_texts_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(9)
    left, right = (
        [
            None,
            *(
                "".join(rng.choices("abC片𠮷 (", k=rng.randint(0, 9)))
                for _ in range(200)
            ),
        ]
        for _ in "lr"
    )
    long_text = "".join(rng.choices("defghijklmnopqrstuvw", k=160))
    left, right = (
        texts + [long_text[: rng.randint(10, 160)] for _ in range(25)]
        for texts in (left, right)
    )

    def get_bigrams(text):
        normalized = re.sub(r"\W", "", text or "").lower()
        return set(map("".join, pairwise(normalized))) or set(normalized)

    overlaps = (
        (a, b, get_bigrams(a) & get_bigrams(b), get_bigrams(a) | get_bigrams(b))
        for a in set(left)
        for b in set(right)
    )
    scores = (
        (a, b, len(intersection) / len(union))
        for a, b, intersection, union in overlaps
        if intersection
    )
    input_dfs = (
        spark.createDataFrame(zip(texts), f"{name} string")
        for name, texts in (("a", left), ("b", right))
    )
    assert bag(find_similar_texts(*input_dfs, threshold)) == Counter(
        pair for pair in scores if pair[2] >= threshold
    )
