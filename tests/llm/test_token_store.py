"""Round-trip tests for Elias-Fano sequences and token stores."""

import random
from itertools import accumulate
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from billrelay.llm.elias_fano import EliasFano
from billrelay.llm.token_store import read_tokens, write_tokens
from billrelay.llm.word_cache import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_random_words,
)


def library_ids(vocab_file, texts, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocab_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0],
        [7] * 600,
        list(range(1000)),
        [0, 1, 2, 2**62],
        [0] * 300 + [10**6] * 300 + [10**12],
    ],
    ids=["empty", "zero", "equal", "dense", "huge", "clustered"],
)
def test_select_supports_random_access(values):
    indices = np.random.default_rng(1).permutation(len(values))
    assert EliasFano.encode(values).select(indices).tolist() == [
        values[index] for index in indices
    ]


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(2).integers(1, 3000, 20_000))
    encoded = EliasFano.encode(offsets)
    assert np.array_equal(encoded.select(np.arange(20_000)), offsets)
    assert 8 * encoded.nbytes / encoded.count < 2.5 + log2(offsets[-1] / encoded.count)


def test_rejects_invalid_sequences_and_indices():
    for values in ([2, 1], [-1, 0]):
        with pytest.raises(ValueError):
            EliasFano.encode(values)
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


@pytest.mark.parametrize(
    "file, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_store_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, file, end_id
):
    rng = random.Random(6)
    path = str(tmp_path / "store")
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_random_words(rng, num_words))
        for num_words in [*range(120), 30_000]
    ]
    texts += ["".join(rng.choices(" \n\t 　\u0085'sa1é!", k=40)) for _ in range(200)]
    docs = documents(spark, texts).orderBy(F.hash("doc_id"))
    write_tokens(
        docs, path, vocabulary_path(file), end_id, part_bytes=30_000, block_tokens=2_000
    )

    ids = library_ids(file, texts, end_id)
    expected = list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert sorted(map(tuple, read_tokens(spark, path).collect())) == expected
    subset = sorted(read_tokens(spark, path, [100, 3, 9999], packed=True).collect())
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in subset] == [
        expected[3],
        expected[100],
    ]


def test_preserves_null_and_duplicate_doc_ids(spark, tmp_path):
    rows = [(2, "b"), (-5, "a"), (2, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"part": lit("x"), "ids": lit("y")}
    )
    write_tokens(docs, str(tmp_path / "store"), vocabulary_path("byte_bpe_50k.json"), 2)
    stored = read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in stored] == [
        (None, 0),
        (-5, 2),
        (2, 4),
        (2, 6),
    ]


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        vocabulary_path("byte_bpe_50k.json"),
        2,
    )
    write_tokens(*args)
    assert read_tokens(spark, str(tmp_path / "store")).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(*args)
