"""Tests that the recursive BPE query matches tiktoken and that decoding restores the original text."""

import random
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from billrelay.llm import bpe
from billrelay.llm.word_cache import ID_LISTS, WordCache, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words, evaluate_column

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def encode_with_reference(vocabulary, texts):
    ranks = dict(
        zip(
            vocabulary.tokens["bytes"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(" \n\t 　\u0085\x1c'sa1é!", k=40)) for _ in range(200)
    ]
    texts += [" ".join(rng.choices(generate_random_words(rng, 3_000), k=200_000))]
    texts += ["a" * 301, "".join(generate_random_words(rng, 40))]
    texts += [
        "a" * 20_001,
        " " * 5_000 + "x",
        "".join(generate_random_words(rng, 3_000)),
    ]
    results = evaluate_column(spark, texts, bpe.round_trip("text", vocabulary))
    assert [row.ids for row in results] == encode_with_reference(vocabulary, texts)
    assert [row.decoded for row in results] == [(text or "").encode() for text in texts]


def test_merges_leftmost_lowest_rank_pair_with_shuffled_ranks(spark):
    rng = random.Random(8)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    shuffled = bpe.Vocabulary.from_ranks(
        SINGLE_BYTES | {t: 256 + n for n, t in enumerate(rng.sample(tokens, 35))}
    )
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 40)] * 5 + [1_500]
    ]
    assert evaluate_column(
        spark, texts, bpe.encode("text", shuffled)
    ) == encode_with_reference(shuffled, texts)


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(spark):
    id_lists = [[104, 105], [0xC3], [], None, [104, None], [104, 999], [-1]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<long>"
    ).coalesce(1)
    decoded = (
        df.select("n", bpe.decode("ids", bpe.Vocabulary.from_ranks(SINGLE_BYTES)))
        .orderBy("n")
        .collect()
    )
    assert [row[1] for row in decoded] == [b"hi", b"\xc3", b"", None, None, None, None]


def test_cache_encodes_each_word_once_until_eviction():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([list(word.encode()) for word in words.to_pylist()], ID_LISTS)

    cache = WordCache(encode_words, max_bytes=200)
    for texts in (["a b b", "", "a b"], ["a c"], ["x" * 100], ["a"]):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    assert cache_misses == ["a", " b", " c", "x" * 100, "a"]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert evaluate_column(spark, [], bpe.encode("text", vocabulary)) == []
    assert [
        tuple(row)
        for row in evaluate_column(spark, [None], bpe.round_trip("text", vocabulary))
    ] == [([], b"")]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
