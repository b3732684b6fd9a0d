"""Tests that the q-gram filter misses no leak found by brute-force alignment. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from billrelay.llm.decontamination import LeakRule, drop_contaminated, mark_leaks
from billrelay.runtime import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    edit_distances,
    generate_random_words,
    add_typos,
)
from tests.support import bag

QUESTION = "Which of the nine invented moons of Quorvath is said to rise twice in every night of the long winter?"


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(item, text, rule):
    """Return the edit distance of the item's closest window, or None if it is over budget or the item is too short."""
    item, text = normalize_text(item), normalize_text(text)
    last_start = max(0, len(item) - rule.window)
    windows = [
        item[start : start + rule.window]
        for start in {*range(0, last_start, rule.step), last_start}
    ]
    edits = min(min(edit_distances(window, text, anywhere=True)) for window in windows)
    return (
        edits
        if len(item) >= rule.shortest and edits <= rule.edit_budget(len(windows[0]))
        else None
    )


@pytest.mark.parametrize(
    "rule, block_chars", [(LeakRule(), 10**6), (LeakRule(3, 30, 7, 9), 150)]
)
def test_leaks_match_brute_force_alignment(spark, rule, block_chars):
    rng = random.Random(2)
    items = [
        " ".join(generate_random_words(rng, num_words))
        for num_words in (1, 3, 6, 11, 14, 16)
    ] + ["ab " * 25]
    texts = []
    for _ in range(90):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, 0, len(item) // 4]) :]
        passage = add_typos(rng, excerpt, rng.randrange(len(item) // 5 + 1))
        prefix, suffix = (
            generate_random_words(rng, rng.choice([0, 2])) for _ in range(2)
        )
        texts.append(" ".join([*prefix, passage, *suffix]))
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, text, rule)) is not None
    }
    assert (
        20 < len({doc_id for doc_id, _ in expected}) < 85
        and max(expected.values()) >= 6
    )

    marked_df = mark_leaks(
        documents(spark, texts),
        benchmark(spark, enumerate(items)),
        rule,
        block_chars=block_chars,
    )
    actual = {}
    for row in marked_df.collect():
        for leak in sorted(row.leaks, key=lambda leak: -leak.edits):
            actual[row.doc_id, leak.item_id] = leak.edits
    assert actual == expected


def test_leak_spans_use_original_text_offsets(spark):
    noisy_question = QUESTION.upper().replace(" ", "!!\n ")[:-1]
    filler = "Ünrelated wörds, 🎉 again. " * 60_000
    text = f"{noisy_question}. {filler}{QUESTION}"
    (row,) = mark_leaks(
        documents(spark, [text]), benchmark(spark, [(7, QUESTION)])
    ).collect()
    assert [
        (leak.item_id, text[leak.start : leak.end], leak.edits) for leak in row.leaks
    ] == [
        (7, noisy_question, 0),
        (7, QUESTION[:-1], 0),
    ]


def test_repetitive_text_with_millions_of_qgram_matches_yields_one_leak(spark):
    (row,) = mark_leaks(
        documents(spark, ["a" * 40_000]), benchmark(spark, [(1, "a" * 80)])
    ).collect()
    assert [(leak.start, leak.end) for leak in row.leaks] == [(0, 40_000)]


def test_short_items_are_reported_separately_on_exact_match(spark):
    question = "九个月亮中哪一个每晚升起两次？"
    docs = documents(
        spark, [f"他问{question}没人知道", "Her eyes say YES, yes.", "Her eyes.", None]
    )
    items = benchmark(spark, [(1, question), (2, " Yes!"), (3, "yes")])
    actual = [
        [
            (item.item_id, row.text[item.start : item.end])
            for item in row.short_items + row.leaks
        ]
        for row in mark_leaks(docs, items).orderBy("doc_id").collect()
    ]
    assert actual == [[(1, question[:-1])], [(2, "YES"), (3, "YES")], [], []]
    assert [
        drop_contaminated(docs, items, short_items_too=strict).count()
        for strict in (False, True)
    ] == [4, 2]


def test_multiple_blocks_match_single_block_without_materializing_text(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_keep = ScratchSpace.keep
    stored_cols = set()
    texts = [" ".join(generate_random_words(rng, 12)) for _ in range(10)] + ["short"]
    docs = documents(
        spark, [*(f"{a} and {b}" for a, b in zip(texts, texts[3:])), "Clean.", None] * 2
    )
    docs, items = docs.withColumnRenamed("text", "body"), benchmark(
        spark, enumerate(texts)
    )
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda self, df: stored_cols.update(df.columns) or original_keep(self, df),
    )
    multi_block, single_block = (
        mark_leaks(docs, items, text_col="body", block_chars=size)
        for size in (90, 10**6)
    )
    assert sorted(multi_block.collect()) == sorted(single_block.collect())
    assert "leaks" in stored_cols and not stored_cols & {"body", "row"}


def test_leak_cannot_span_two_documents(spark):
    docs = documents(spark, [QUESTION[:50], QUESTION[50:]], partitions=1)
    assert drop_contaminated(docs, benchmark(spark, [(1, QUESTION)])).count() == 2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "yes"),
        (None, "yes"),
        (None, QUESTION),
        (0, QUESTION),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"leaks": lit(1), "row": lit(2), "a.b": lit(3)}
    )
    items = benchmark(
        spark,
        [
            (None, QUESTION),
            (None, QUESTION),
            (1, None),
            (2, ""),
            (3, "yes"),
            (4, "!" * 40),
        ],
    )
    clean_df = drop_contaminated(docs.coalesce(2), items)
    assert clean_df.columns == docs.columns
    assert bag(clean_df) == bag(docs.filter(~col("text").eqNullSafe(QUESTION)))
    marked_df = mark_leaks(docs.filter(col("text") == QUESTION).coalesce(1), items)
    assert marked_df.columns == ["doc_id", "text", "row", "a.b", "leaks", "short_items"]
    assert [[leak.item_id for leak in row.leaks] for row in marked_df.collect()] == [
        [None],
        [None],
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, [QUESTION]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        mark_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).collect()
        == []
    )
