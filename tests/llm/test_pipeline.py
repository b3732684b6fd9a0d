"""Tests that each pipeline stage filters out exactly the documents it targets. All texts are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, generate_random_words
from tests.support import bag


def write_input_tables(spark, path, docs, benchmark_text):
    colliding_columns = {
        name: lit(name) for name in ("score", "leaks", "component_id", "coded", "ids")
    }
    tables = {
        "documents": spark.createDataFrame(docs, DOCUMENT_SCHEMA).withColumns(
            colliding_columns
        ),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(12)
    first, second, third, benchmark_text = (
        " ".join(generate_random_words(rng, num_words))
        for num_words in (200, 200, 200, 20)
    )
    long_text = " ".join(generate_random_words(rng, 150_000))
    docs = [
        (1, f"{first} You stupid idiot."),
        (2, first),
        (3, second),
        (4, second),
        (5, f"{second} and one more line"),
        (6, f"{third} {benchmark_text.upper()}"),
        (7, None),
        (8, ""),
        (9, "twice"),
        (9, "twice"),
        (10, long_text),
        (11, f"{long_text[::-1]} {benchmark_text}"),
    ]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("planted"), docs, benchmark_text
    ), dict(docs)


def test_each_stage_filters_previous_stage_output(spark, planted, tmp_path):
    input_dir, _ = planted
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids_by_stage = [
        [2, 3, 4, 5, 6, 7, 8, 9, 9, 10, 11],
        [2, 3, 6, 7, 8, 9, 10, 11],
        [2, 3, 7, 8, 9, 10],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage(spark, docs, input_dir).write.parquet(str(tmp_path / name))
        previous_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == previous_docs.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == expected


def test_pipeline_encodes_retained_documents(spark, planted):
    input_dir, texts = planted
    expected = {
        (doc_id, hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()): 1
        for doc_id in (2, 3, 7, 8, 9, 10)
    }
    assert (
        bag(corpus_pipeline.run(spark, input_dir), "doc_id", "decoded_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], None)
        ).collect()
        == []
    )
