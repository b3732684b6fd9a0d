"""Tests for source mixing against a single-node weighted fair queuing reference. All texts are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from billrelay.llm.mixing import (
    count_words,
    assign_cyclic_weights,
    measure_documents,
    mix_sources,
)
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column
from tests.support import bag, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1, "middling": 3, "small": 2, "tiny": 5, None: 1}


def compute_reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping each source at its epoch limit and redistributing the excess."""
    capped_targets = {}
    while uncapped := [source for source in sizes if source not in capped_targets]:
        budget_per_weight = Fraction(
            budget - sum(capped_targets.values()), sum(map(weights.get, uncapped))
        )
        over_limit = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return capped_targets | {
                source: float(budget_per_weight * weights[source])
                for source in uncapped
            }
        capped_targets |= {source: max_epochs * sizes[source] for source in over_limit}
    return capped_targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    sources = (
        ["hot"] * 500
        + ["middling"] * 200
        + ["small"] * 65
        + ["tiny"] * 5
        + [None] * 130
    )
    rows = [
        (doc_id, source, "word " * rng.randint(1, 30))
        for doc_id, source in enumerate(sources)
    ]
    # Disable AQE partition coalescing so each source spans several partitions, as it would at production scale.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(measure_documents(docs), WEIGHTS)


def test_schedule_matches_reference_fair_queue(docs, mix):
    sort_keys = array(
        *(
            xxhash64(lit(0), lit(epoch), "doc_id", xxhash64("text"))
            for epoch in range(3)
        )
    )
    queues, sizes = {source: [] for source in WEIGHTS}, Counter()
    for row in docs.withColumn("draws", sort_keys).collect():
        sizes[row.source] += len(row.text.split())
        queues[row.source] += [
            (epoch, sort_key, row.doc_id, len(row.text.split()))
            for epoch, sort_key in enumerate(row.draws)
        ]
    targets = compute_reference_targets(sizes, WEIGHTS, sizes.total(), 3)
    assert [source for source in WEIGHTS if targets[source] == 3 * sizes[source]] == [
        "small",
        "tiny",
    ]
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )

    queues, scheduled_words, expected = (
        {source: sorted(queue) for source, queue in queues.items()},
        Counter(),
        [],
    )

    def get_priority(source):
        _, sort_key, _, size = queues[source][0]
        return (scheduled_words[source] + size) / targets[source], sort_key

    while True:
        source = min(filter(queues.get, queues), key=get_priority)
        epoch, _, doc_id, size = queues[source].pop(0)
        if scheduled_words.total() + size > sizes.total():
            break
        expected.append((scheduled_words.total(), doc_id, epoch))
        scheduled_words[source] += size
    assert sorted(bag(mix.schedule, "start", "doc_id", "epoch")) == expected
    assert (
        dict(mix.per_document().groupBy("source").sum("taken").collect())
        == scheduled_words
    )


def test_every_prefix_preserves_source_proportions(docs, mix):
    mixed_df = mix.documents(docs)
    assert "Python" not in get_physical_plan(mixed_df) + get_physical_plan(
        mix.per_document()
    )
    rows = mixed_df.collect()
    targets = dict(mix.sources.select("source", "target").collect())
    assert [row.start for row in rows] == list(
        accumulate((len(row.text.split()) for row in rows[:-1]), initial=0)
    )
    for source, target in targets.items():
        running_totals = accumulate(
            len(row.text.split()) * (row.source == source) for row in rows
        )
        assert all(
            abs(total - row.start * target / sum(targets.values())) < 60
            for row, total in zip(rows, running_totals)
        )


def test_texts_are_shuffled_only_once_before_the_sort(docs, mix):
    sort_merge_mix = replace(mix, schedule=mix.schedule.hint("merge"))
    # The hint simulates a schedule too large to broadcast, so the schedule accounts for one of the two shuffles.
    assert (
        get_physical_plan(sort_merge_mix.documents(docs)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_order_depends_on_seed_but_not_partitioning(docs, mix):
    repartitioned_df = measure_documents(docs.repartition(5))
    same_seed_order, other_seed_order = (
        bag(
            mix_sources(repartitioned_df, WEIGHTS, seed=seed).schedule,
            "start",
            "doc_id",
        )
        for seed in (0, 1)
    )
    assert same_seed_order == bag(mix.schedule, "start", "doc_id") != other_seed_order


def test_count_words_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "a\vb\fc", "long " * 500_000]
    assert evaluate_column(spark, texts, count_words("text")) == [
        len(re.findall("[^ \t-\r]+", text or "")) for text in texts
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "other"),
        (None, None, "no id"),
        (2, "", None),
        (3, "é", ""),
    ]
    rows += [(4, "Z", "not wanted")]
    docs = (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .coalesce(1)
        .withColumns({"size": lit(1), "row": lit(2)})
    )
    doc_sizes_df = measure_documents(docs)
    assert dict(assign_cyclic_weights(doc_sizes_df, (1, 2, 3)).collect()) == {
        "": 1,
        "Z": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }

    mix = mix_sources(
        doc_sizes_df,
        {"a": 1, None: 1, "": 1, "Z": float("nan"), "absent": 9},
        budget=99,
        max_epochs=2,
    )
    assert bag(mix.per_document(), "doc_id", "target", "taken") == Counter(
        [
            (1, 10, 4),
            (1, 10, 4),
            (1, 10, 2),
            (None, 4, 4),
            (2, 0, 0),
            (3, 0, 0),
            (4, 0, 0),
        ]
    )
    assert bag(mix.documents(docs), "text") == {
        ("x y",): 4,
        ("other",): 2,
        ("no id",): 2,
    }


def test_document_exceeding_budget_is_skipped_not_truncated(spark):
    doc_sizes_df = measure_documents(
        spark.createDataFrame([(1, "a", "long " * 500_000)], DOCUMENT_SCHEMA).coalesce(
            1
        )
    )
    assert bag(
        mix_sources(doc_sizes_df, {"a": 1}, budget=10).per_document(), "size", "taken"
    ) == {(500_000, 0): 1}
