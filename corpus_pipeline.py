"""Corpus preprocessing pipeline: remove toxic, near-duplicate and contaminated documents, then tokenize.

Each stage takes a Spark session, the previous stage's output, and the input directory containing the ``labels``
and ``benchmark`` tables. The first three stages are filters that preserve all input columns. Documents with null
or empty text pass every filter and produce no tokens, and very long texts are processed without truncation. The
second stage also deduplicates rows with the same id and text. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from billrelay.llm.decontamination import drop_contaminated
from billrelay.llm.near_duplicates import drop_near_duplicates
from billrelay.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_documents,
    fit_toxicity,
    read_table,
)
from billrelay.llm.toxicity import drop_toxic
from billrelay.runtime import ScratchSpace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using weights fitted on the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each filter's output is materialized as Parquet in shared storage and read back by the next stage, so losing
    an executor never forces earlier stages to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filters:
            docs = scratch.keep(stage(spark, docs, sf_dir), instead_of=docs)
        return last_stage(spark, scratch.hand_over(docs), sf_dir)
