"""Shards stay balanced for any link graph, and linked documents are co-located."""

import random
from collections import Counter, defaultdict
from graphlib import TopologicalSorter
from itertools import combinations, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from billrelay.llm.rings import find_cycles
from billrelay.llm.sharding import (
    assign_shards,
    find_duplicate_links,
    find_cross_shard_links,
    write_shards,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents
from tests.support import bag, get_physical_plan

EDGE_SCHEMA = "left long, right long"


def get_validated_shards(assignments, num_shards):
    """Map each doc_id to its shard, asserting that shard sizes differ by at most one and slots are contiguous."""
    rows = assignments.collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.shard for row in rows}


def test_duplicates_are_colocated_and_oversized_group_is_split(spark):
    texts = (
        [f"pair {n // 2}" for n in range(40)]
        + [f"single {n}" for n in range(361)]
        + ["hot"] * 200
    )
    docs = documents(spark, texts)
    assignments = assign_shards(
        docs, find_duplicate_links(docs), shards=5, max_rounds=3
    )
    assert "Python" not in get_physical_plan(assignments)
    shards = get_validated_shards(assignments, 5)
    assert len(shards) == len(texts)
    assert all(shards[n] == shards[n + 1] for n in range(0, 40, 2))
    assert (
        100 <= Counter(shards[n] for n in range(401, 601)).most_common(1)[0][1] <= 121
    )


def test_groups_are_not_split_when_shards_are_near_capacity(spark):
    long_text = "long " * 400_000
    texts = [f"group {n % 96}" for n in range(9600)] + [
        f"single {n}" for n in range(2397)
    ]
    texts += [long_text, long_text, f"{long_text}!"]
    docs = documents(spark, texts)
    links = find_duplicate_links(docs)
    shards = get_validated_shards(assign_shards(docs, links, shards=24), 24)
    assert len({(text, shards[doc_id]) for doc_id, text in enumerate(texts)}) == len(
        set(texts)
    )
    assert links.count() == 96 * 99 + 1


@pytest.mark.parametrize("seed", [1, 2])
def test_edge_cut_matches_brute_force_minimum_on_small_graphs(spark, seed):
    rng = random.Random(seed)
    cluster = dict(zip(rng.sample(range(12), 12), [0, 1] * 6))
    edges = [
        (a, b)
        for a, b in combinations(range(12), 2)
        if rng.random() < (0.8 if cluster[a] == cluster[b] else 0.1)
    ]
    min_cut = min(
        sum((a in half) != (b in half) for a, b in edges)
        for half in combinations(range(12), 6)
    )
    links = spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(1)
    shards = get_validated_shards(
        assign_shards(spark.range(12).toDF("doc_id"), links, shards=2), 2
    )
    assert sum(shards[a] != shards[b] for a, b in edges) == min_cut > 0


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 60 * 60 + rng.randrange(60)) for n in range(240) for _ in range(8)
    ]
    docs = spark.range(240).toDF("doc_id")
    links = spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(2)
    initial, propagated = (
        assign_shards(docs, links, shards=4, max_rounds=rounds) for rounds in (0, 6)
    )
    shards = get_validated_shards(propagated, 4)
    cut_size = sum(shards[left] != shards[right] for left, right in edges)
    assert cut_size == find_cross_shard_links(links, propagated).count()
    assert cut_size < 0.7 * find_cross_shard_links(links, initial).count()


def test_full_shards_use_cyclic_moves_when_no_pairwise_swap_exists(spark, monkeypatch):
    # Three cliques fill three shards, but the last document of each is initially assigned to the next shard.
    edges = [(a, b) for a, b in combinations(range(15), 2) if a // 5 == b // 5]
    initial = spark.range(15, numPartitions=1).selectExpr(
        "id AS node", "int((id + 1) DIV 5 % 3) AS shard"
    )
    monkeypatch.setattr("billrelay.llm.sharding._seeds", lambda *_: initial)
    links = spark.createDataFrame(edges, EDGE_SCHEMA).coalesce(1)
    shards = get_validated_shards(
        assign_shards(spark.range(15).toDF("doc_id"), links, shards=3), 3
    )
    assert shards == {n: n // 5 for n in range(15)}


def test_find_cycles_preserves_shard_sizes_and_leaves_acyclic_graph():
    for rng in map(random.Random, range(300)):
        edges = permutations(range(rng.randint(1, 9)), 2)
        pending_moves = {
            edge: rng.randint(0, 6) for edge in edges if rng.random() < 0.4
        }
        remaining = Counter(pending_moves)
        for cycle, count in find_cycles(pending_moves):
            assert count > 0 and sorted(source for source, _ in cycle) == sorted(
                target for _, target in cycle
            )
            remaining.subtract(dict.fromkeys(cycle, count))
        assert min(remaining.values(), default=0) >= 0
        sorter = TopologicalSorter()
        for source, target in +remaining:
            sorter.add(target, source)
        sorter.prepare()


def test_edge_case_rows_and_links_are_sharded_independently_of_partitioning(
    spark, tmp_path
):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (None, "same"),
        (None, "x"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"shard": lit("mine"), "node": lit(0)}
    )
    assert bag(find_duplicate_links(docs)) == {(1, 2): 1}
    links = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 1), (1, None), (3, 99)], EDGE_SCHEMA
    )
    assignments = assign_shards(docs, links, shards=3)
    shards = get_validated_shards(assignments, 3)
    assert set(shards) == {None, 1, 2, 3, 4, 5} and shards[1] == shards[2]
    assert bag(assign_shards(docs.repartition(5), links.coalesce(1), shards=3)) == bag(
        assignments
    )

    write_shards(docs, assignments, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(written_df, "doc_id", "text", "shard") == Counter(
        (n, text, shards[n]) for n, text in rows
    )
    for path in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_accepts_empty_input_and_rejects_invalid_shard_count(spark):
    docs = documents(spark, [])
    links = spark.createDataFrame([], EDGE_SCHEMA)
    assert assign_shards(docs, links, shards=24).collect() == []
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs, links, shards=0)
