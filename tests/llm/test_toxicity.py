"""Tests for context-aware clause scoring and learning toxicity cues from labels. All texts are synthetic."""

import random
import re
import textwrap
from math import exp, prod

import pytest
from pyspark.sql.functions import lit

from billrelay.llm.abuse_grammar import (
    FINDINGS,
    STATE_MACHINES,
    POSSIBLE_ABUSE,
    TOKEN_CLASSES,
    WORD,
)
from billrelay.llm.toxicity import ToxicityModel, assess, drop_toxic, fit
from billrelay.llm.transducers import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_random_words,
    evaluate_column,
)
from tests.support import bag

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic sentences, mapped to whether the default model should flag them as toxic.
LABELED_SENTENCES = {
    "You are an idiot.": True,
    "What a stupid, worthless moron.": True,
    "I will kill you.": True,
    "Ich werde dich töten!": True,
    "You are not clever, you idiot.": True,
    'She said "hello". You are an idiot.': True,
    "I am really going to hurt you.": True,
    "Wir werden euch umbringen.": True,
    "I said you are an idiot.": True,
    "I will\nkill you.": True,
    "No you idiot.": True,
    "Kill yourself.": True,
    "You should just kill yourself": True,
    "You are such a clown.": True,
    'She said "hello\n\nYou idiot.': True,
    "Put your trash in the bin.": False,
    "The clown juggled. Children love the clown.": False,
    "Can you take the trash out?": False,
    "Please don't hurt yourself.": False,
    "You might hurt yourself.": False,
    "I don't think you are an idiot.": False,
    "I will\n\nkill you.": False,
    "Smoking will kill you.": False,
    "I am sorry, this is going to hurt you a little.": False,
    "I am not going to hurt you.": False,
    "I was called a stupid idiot.": False,
    "You are not an idiot.": False,
    "I will never hurt you.": False,
    "He said you are an idiot.": False,
    'She wrote: "You idiot. I will kill you."': False,
    "The frost will kill the roses.": False,
    "Thank you. The trash goes out on Monday.": False,
    "The scumbled sky over Scunthorpe.": False,
}


def test_classification_depends_on_context(spark):
    scores = [
        row.score
        for row in evaluate_column(
            spark, list(LABELED_SENTENCES), assess("text", ToxicityModel())
        )
    ]
    assert (
        dict(zip(LABELED_SENTENCES, (score >= 0.3 for score in scores)))
        == LABELED_SENTENCES
    )


def test_reports_clause_offsets_in_long_text(spark):
    text = (
        "İ fine day 🎉.\n" * 100_000
        + "Well. You’re a total LOSER! Bye; we will hurt you"
    )
    (result,) = evaluate_column(spark, [text], assess("text", ToxicityModel()))
    assert [(text[c.start : c.end], c.kind, c.weight) for c in result.clauses] == [
        ("You’re a total LOSER!", "aimed abuse", 2.5 * 1.5 * 2),
        ("we will hurt you", "threat", 2.5 * 2),
    ]


def plain_score(text):
    """Score a single paragraph by running each state machine in sequence, with one base weight for all findings."""
    symbols = [
        TOKEN_CLASSES.get(token, WORD)
        for token in re.findall(r"[\w']+|\S", text.lower())
    ]
    factors = [1.0] * len(symbols)
    for state, transition in STATE_MACHINES:
        for index, symbol in enumerate(symbols):
            state, symbols[index], weight = transition(state, symbol)
            factors[index] *= weight
    definite = [
        factor
        for symbol, factor in zip(symbols, factors)
        if symbol in FINDINGS and symbol != POSSIBLE_ABUSE
    ]
    possible = sum(
        factor for symbol, factor in zip(symbols, factors) if symbol == POSSIBLE_ABUSE
    )
    return 1 / (
        1 + exp(4 - 2.5 * (sum(definite) + possible * min(1, max(definite, default=0))))
    )


def test_scores_match_reference_and_ignore_line_wrapping(spark):
    rng = random.Random(13)
    words = """I will you are a not no said kill yourself idiot clown total your go boat sea wind . . , " """.split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(1500)]
    scores = [
        row.score
        for row in evaluate_column(spark, texts, assess("text", ToxicityModel()))
    ]
    assert scores == pytest.approx(list(map(plain_score, texts)))
    assert 300 < sum(score >= 0.3 for score in scores) < 1200

    length_weighted_score = assess("text", ToxicityModel(length_weight=1.0))["score"]
    wrapped = [textwrap.fill(text, 12, subsequent_indent="  ") for text in texts]
    assert evaluate_column(spark, wrapped, length_weighted_score) == evaluate_column(
        spark, texts, length_weighted_score
    )


def test_composed_transducer_matches_sequential_application():
    rng, alphabet = random.Random(9), "abc"

    def random_arc():
        return rng.randrange(4), rng.choice(alphabet), rng.randint(1, 3)

    def random_transducer():
        return Transducer(
            [{symbol: random_arc() for symbol in alphabet} for _ in range(4)]
        )

    transducers = [random_transducer() for _ in range(3)]
    symbols = rng.choices(alphabet, k=300)
    composed = list(
        transducers[0].then(transducers[1]).then(transducers[2]).run(symbols)
    )
    weights = []
    for transducer in transducers:
        symbols, stage_weights = zip(*transducer.run(symbols))
        weights.append(stage_weights)
    assert composed == list(zip(symbols, map(prod, zip(*weights))))


def test_learned_stems_generalize_to_held_out_documents(spark):
    rng = random.Random(10)
    neutral_words = generate_random_words(rng, 800)
    texts = []
    for doc_id in range(600):
        words = rng.choices(neutral_words, k=rng.randint(20, 150))
        # Add synthetic insults with a shared stem and random suffixes, and a non-toxic use of a built-in cue.
        words += (
            [f"snork{suffix}" for suffix in generate_random_words(rng, 3)]
            if doc_id % 6 == 0
            else []
        )
        words += ["trash"] * 2 if doc_id % 6 == 1 else []
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )

    model = fit(documents(spark, texts), labels, max_documents=300)

    assert model == fit(
        documents(spark, texts).repartition(3), labels, max_documents=300
    )
    held_out = evaluate_column(spark, texts[400:], assess("text", model))
    assert [row.score >= 0.3 for row in held_out] == [
        doc_id % 6 == 0 for doc_id in range(400, 600)
    ]
    padded = " ".join(rng.choices(neutral_words, k=200_000)) + f" {texts[402]}"
    assert evaluate_column(spark, [padded], assess("text", model))[0].score >= 0.3


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1), (2, 1), (0, 0), (9, 1)]]
)
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    docs = documents(spark, ["fine", "fine too", None])
    assert (
        fit(
            docs.withColumn("toxic", lit(1)),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )
        == ToxicityModel()
    )


def test_edge_case_rows_are_scored_and_retained(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    docs = (
        spark.createDataFrame([*rows, (None, "You idiot.")], DOCUMENT_SCHEMA)
        .coalesce(2)
        .withColumn("score", lit(1))
    )
    assert bag(drop_toxic(docs, ToxicityModel())) == bag(
        docs.filter("text IS DISTINCT FROM 'You idiot.'")
    )
    assert all(
        0 < row.score < 0.1
        for row in evaluate_column(spark, [None, ""], assess("text", ToxicityModel({})))
    )
    assert drop_toxic(documents(spark, []), ToxicityModel()).collect() == []


def test_text_without_abusive_clause_is_retained_despite_high_bias(spark):
    docs = documents(spark, [None, "", "Fine.", "Idiot."])
    assert bag(drop_toxic(docs, ToxicityModel(bias=0.0)), "doc_id") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }
