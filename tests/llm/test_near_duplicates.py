"""Tests that the prefix-tree similarity join exactly matches an all-pairs comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from billrelay.llm.arrays import lengths_to_offsets
from billrelay.llm.leader_groups import LeaderGroups
from billrelay.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from billrelay.llm.prefix_tree import SetJoin
from billrelay.llm.relays import ShuffleRoute, deserialize_bundles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_random_words,
)
from tests.support import bag, counted_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def is_near_duplicate(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(texts, threshold, width):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(1, len(words) - width + 1))
                if words
            }
        )
    component_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if is_near_duplicate(
            shingle_sets[a], shingle_sets[b], Fraction(str(threshold))
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = (
                [low if c == high else c for c in component_ids]
                if low < high
                else component_ids
            )
    return {
        (n, len(shingle_sets[n]), component_ids[n], link_counts[n]): 1
        for n in range(len(shingle_sets))
    }


def generate_corpus(rng):
    """Generate near-duplicate clusters, a chain of overlapping texts, frequent duplicates and shared boilerplate."""
    texts = list(EDGE_CASE_TEXTS)
    boilerplate = generate_random_words(rng, 25)
    for size, num_copies in ((6, 4), (30, 10), (120, 70), (700, 6)):
        original = generate_random_words(rng, size)
        for _ in range(num_copies):
            words = original[: size - rng.randrange(size // 6 + 1)]
            for _ in range(rng.randrange(size // 25 + 1)):
                words[rng.randrange(len(words))] = rng.choice(["one", "two", "three"])
            texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    chain_words = generate_random_words(rng, 200)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 6)]
    texts += [
        " ".join(boilerplate + generate_random_words(rng, rng.randrange(30)))
        for _ in range(40)
    ]
    texts += ["The Hot Text", "the hot  text", "Ü x", "ü x"] * 20
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, sizes",
    [
        (0.75, 5, {"chunk_bytes": 20_000, "block_tokens": 9_000}),
        (0.75, 5, {"chunk_bytes": 2_000}),
        (0.4, 2, {}),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, threshold, width, sizes):
    texts = generate_corpus(random.Random(4))
    groups = group_near_duplicates(documents(spark, texts), threshold, width, **sizes)
    assert bag(groups, *COLUMNS) == brute_force_components(texts, threshold, width)


@pytest.mark.parametrize("block_tokens", [600, 3_000])
def test_groups_match_brute_force_without_link_counts(spark, block_tokens):
    texts = generate_corpus(random.Random(6))
    groups = group_near_duplicates(
        documents(spark, texts), count_links=False, block_tokens=block_tokens
    )
    assert "n_links" not in groups.columns
    assert bag(groups, *COLUMNS[:3]) == {
        row[:3]: 1 for row in brute_force_components(texts, 0.75, 5)
    }


@pytest.fixture
def sets_sent(monkeypatch):
    """Record the number of sets sent to tasks in each join pass."""
    counts, original_join = [], LeaderGroups._join

    def counting_join(self, members, partners):
        counts.append(members.select(explode(partners)).count())
        return original_join(self, members, partners)

    monkeypatch.setattr(LeaderGroups, "_join", counting_join)
    return counts


def test_shared_boilerplate_does_not_cause_all_pairs_join(spark, sets_sent):
    boilerplate = generate_random_words(random.Random(7), 84)
    texts = [
        " ".join(
            boilerplate + [f"{n}.{word_index}" for word_index in range(15 + n % 10)]
        )
        for n in range(600)
    ]
    # This text is short enough to be a near-duplicate of some of the others, although none of those match each other.
    texts.append(" ".join([*boilerplate, *"and seven more words of its own".split()]))
    groups = group_near_duplicates(documents(spark, texts), block_tokens=9_000)
    assert bag(groups, *COLUMNS) == brute_force_components(texts, 0.75, 5)
    assert groups.filter("doc_id = 600").first().n_links == 300
    assert sum(sets_sent) < 2 * len(texts)


def test_large_cluster_is_connected_without_joining_all_blocks(spark, sets_sent):
    original = generate_random_words(random.Random(8), 200)
    edit_positions = list(combinations(range(0, 200, 4), 2))
    texts = [
        " ".join(
            "changed" if i in positions else word for i, word in enumerate(original)
        )
        for positions in edit_positions
    ]
    groups = group_near_duplicates(
        documents(spark, texts), count_links=False, block_tokens=15_000
    )
    assert bag(groups, "component_id") == {(0,): len(texts)}
    assert sum(sets_sent) < 20 * len(texts)
    assert sets_sent[1:] == [0]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_finds_each_similar_pair_once(seed):
    rng = random.Random(seed)
    threshold = Fraction(rng.randint(3, 10), 10)
    vocab_size = rng.choice([8, 150, 3000])
    base_sets = [
        rng.sample(range(vocab_size), rng.randint(1, vocab_size // 2)) for _ in range(4)
    ]
    sets = [
        {token for token in rng.choice(base_sets) if rng.random() < 0.93}
        | {rng.randrange(vocab_size)}
        for _ in range(40)
    ]
    join = SetJoin(
        np.concatenate([sorted(s) for s in sets]),
        lengths_to_offsets([len(s) for s in sets]),
        threshold,
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(range(40), 2)
        if is_near_duplicate(sets[a], sets[b], threshold)
    ]

    def find_pairs(*args):
        return sorted(
            tuple(sorted((n, neighbor)))
            for n, neighbors in join.links(*args)
            for neighbor in neighbors.tolist()
        )

    assert find_pairs(np.arange(40)) == expected_pairs
    assert find_pairs(np.arange(15, 40), np.arange(15)) == [
        (a, b) for a, b in expected_pairs if a < 15 <= b
    ]
    assert find_pairs(np.arange(40), None, np.arange(0, vocab_size, 2)) == [
        (a, b) for a, b in expected_pairs if min(sets[a] & sets[b]) % 2 == 0
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    prefix = generate_random_words(rng, 60_000)
    long_texts = [
        " ".join(prefix + generate_random_words(rng, suffix_length))
        for suffix_length in (0, 10_000, 40_000)
    ]
    texts = ["a b c d e f g h", "a b c d e f g", "b c d e f g", *long_texts]
    groups = group_near_duplicates(documents(spark, texts))
    assert sorted(bag(groups, "doc_id", "component_id")) == list(
        enumerate([0, 0, 2, 3, 3, 5])
    )


def test_large_templated_cluster_is_joined_as_one_node(spark):
    template = " ".join(generate_random_words(random.Random(13), 40))
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"'{template} no.' || id AS text"
    )
    assert bag(group_near_duplicates(docs), "component_id", "n_links") == {
        (0, 59_999): 60_000
    }


def test_keeps_one_row_per_group_with_edge_case_ids_and_column_collisions(spark):
    rows = [
        (5, "a b"),
        (3, "A  B"),
        (3, "A  B"),
        (None, "a b"),
        (3, "other"),
        (None, "no id"),
        (7, None),
        (8, None),
    ]
    colliding_columns = {
        name: lit(name)
        for name in ("id", "key", "row", "rows", "text_key", "is_first", "chunk")
    }
    docs = (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumns(colliding_columns)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [(3, "A  B"), *rows[4:]], 1
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    expected = {(n, 0, n, 0): 1 for n in range(len(texts))}
    assert bag(group_near_duplicates(documents(spark, texts)), *COLUMNS) == expected


@pytest.mark.parametrize("groups, hops", [(1, 1), (8, 1), (50, 2), (200, 3)])
def test_all_to_all_shuffle_delivers_rows_with_bounded_fan_out(groups, hops):
    route = ShuffleRoute.between(
        groups, 8, "chunk long, bucket long", "chunk", "bucket"
    )
    rows_by_group = {
        chunk: pa.table({"chunk": [chunk] * groups, "bucket": range(groups)})
        for chunk in range(groups)
    }
    for hop in range(1, hops + 1):
        bundles = pa.concat_tables(
            route.bundle(rows, hop) for rows in rows_by_group.values()
        ).combine_chunks()
        assert len(bundles) <= 8 * groups
        destinations = bundles["stop"].to_numpy()
        rows_by_group = {
            dest: deserialize_bundles(bundles.filter(destinations == dest))
            for dest in set(destinations.tolist())
        }
    actual = {
        dest: sorted(zip(*rows.to_pydict().values()))
        for dest, rows in rows_by_group.items()
    }
    assert actual == {
        bucket: [(chunk, bucket) for chunk in range(groups)] for bucket in range(groups)
    }


def test_shuffle_size_scales_linearly_with_near_duplicate_count(spark, tmp_path):
    def measure_shuffle_bytes(num_copies):
        rng = random.Random(5)
        original = generate_random_words(rng, 200)
        replacements = generate_random_words(rng, 4)

        def generate_near_duplicate():
            # Reuse a small set of edits so no copy has unique shingles and the copies cannot collapse into one node.
            edits = {
                position: rng.choice(replacements)
                for position in rng.sample(range(200), 2)
            }
            return " ".join(
                edits.get(position, word) for position, word in enumerate(original)
            )

        docs = documents(spark, [generate_near_duplicate() for _ in range(num_copies)])
        with counted_rows(spark, tmp_path / str(num_copies)) as metrics:
            assert bag(
                group_near_duplicates(docs, count_links=False), "component_id"
            ) == {(0,): num_copies}
        return metrics["shuffled bytes"]

    assert measure_shuffle_bytes(12_000) <= 2.2 * measure_shuffle_bytes(6_000)
