"""Tests that seed-based license matching finds every notice a brute-force search finds. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, concat, lit, unhex

from billrelay.llm.licenses import NOTICES, Notice, scan_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distances,
    generate_random_words,
    evaluate_column,
    add_typos,
)


def min_edit_distance(notice, text):
    words = text.split()
    suffixes = (" ".join(words[start:]) for start in range(len(words)))
    return min(
        distance
        for suffix in suffixes
        for end, distance in enumerate(
            edit_distances(
                notice.phrase, suffix[: len(notice.phrase) + notice.edits + 20]
            )
        )
        if suffix[end : end + 1] in (" ", "")
    )


def test_notices_with_typos_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for _ in range(150):
        notice = rng.choice(NOTICES)
        noisy_phrase = add_typos(
            rng, notice.phrase, rng.randint(0, notice.edits + 1), letters="xé "
        )
        before = generate_random_words(rng, rng.randrange(2))
        after = generate_random_words(rng, 1)
        texts.append(" ".join([*before, *noisy_phrase.split(), *after]))
    fuzzy_match_count = 0
    for text, scan in zip(
        texts, evaluate_column(spark, texts, scan_notices("text")), strict=True
    ):
        expected = {
            n.phrase: distance
            for n in NOTICES
            if (distance := min_edit_distance(n, text)) <= n.edits
        }
        assert {match.phrase: match.edits for match in scan.notices} == expected, text
        fuzzy_match_count += any(expected.values())
    assert fuzzy_match_count > 40


def test_spans_and_word_indices_refer_to_original_text(spark):
    text = "© 2020 Ünïcode 🎉. ALL  Rights\nReserved! Use: CC-BY-NC; GNU Genral Public Licence."
    (scan,) = evaluate_column(spark, [text], scan_notices("text"))
    assert scan.n_words == 15
    assert [
        (match.label, match.edits, match.word, text[match.start : match.end])
        for match in scan.notices
    ] == [
        ("reserved", 0, 4, "ALL  Rights\nReserved"),
        ("cc-by", 0, 8, "CC-BY"),
        ("cc-by-nc", 0, 8, "CC-BY-NC"),
        ("gpl", 2, 12, "Genral Public Licence"),
    ]


def test_finds_all_exact_matches_on_word_boundaries(spark):
    long_text = "filler " * 400_000 + "cc by cc by"
    texts = [long_text, "acc by cc bye", "la la la la"]
    notices = [Notice("cc-by", "cc by"), Notice("song", "la la", 1)]
    scans = evaluate_column(spark, texts, scan_notices("text", notices))
    assert [[match.word for match in scan.notices] for scan in scans] == [
        [400_000, 400_002],
        [],
        [0, 1, 2],
    ]


def test_short_license_names_require_exact_match(spark):
    expected = {
        "Our IT license costs rose.": set(),
        "Enter the 64-bit license key.": set(),
        "Released under the MPL license.": set(),
        "MIT Licence": {"mit"},
        "Released under the MIT Lcense.": {"mit"},
    }
    scans = evaluate_column(spark, list(expected), scan_notices("text"))
    assert [{match.label for match in scan.notices} for scan in scans] == list(
        expected.values()
    )


def test_handles_edge_case_inputs(spark):
    scans = evaluate_column(spark, EDGE_CASE_TEXTS * 2, scan_notices("text"))
    assert [scan.n_words for scan in scans[:5]] == [0, 0, 0, 0, 1]
    assert (
        not any(scan.notices for scan in scans)
        and scans[: len(EDGE_CASE_TEXTS)] == scans[len(EDGE_CASE_TEXTS) :]
    )
    assert evaluate_column(spark, [], scan_notices("text")) == []
    name_collision_df = documents(spark, ["cc by"]).withColumns(
        {"notices": lit(1), "n_words": lit(9)}
    )
    assert name_collision_df.select(scan_notices("text")).first()[0].n_words == 2
    # Simulate corrupt input by prepending an invalid UTF-8 byte.
    corrupt_text = concat(unhex(lit("ff")).cast("string"), col("text"))
    assert (
        documents(spark, [" cc by"])
        .select(scan_notices(corrupt_text))
        .first()[0]
        .notices[0]
        .word
        == 1
    )


@pytest.mark.parametrize(
    "phrase, edits", [("CC BY", 0), ("cc-by", 0), ("", 0), ("mit", 2)]
)
def test_rejects_invalid_notice(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)
