"""Token storage for training: one concatenated token id array, with Elias-Fano encoded document boundaries.

Documents are range-partitioned by id into *parts*, one file each, and each part is split into *blocks* of whole
documents. A block holds its slice of the token id array as raw little-endian integers of 2 or 4 bytes, and its
document boundaries in about 13 bits each instead of 64. Blocks are stored as Parquet rows, so they can be
written to any file system that Spark supports, and task retries leave no orphaned output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from itertools import accumulate, chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from billrelay.llm import elias_fano
from billrelay.llm.arrays import lengths_to_offsets, pack, ranges, iter_batch_slices
from billrelay.llm.batches import iter_text_slices, sanitize_text
from billrelay.llm.elias_fano import EliasFano
from billrelay.llm.word_cache import ID_LISTS, WordCache

BLOCK_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    f"boundaries {elias_fano.SPARK_TYPE}, id_bytes int, ids binary"
)

#: Readers keep one offset per part in memory. A corpus that would exceed this limit gets larger parts.
MAX_PARTS = 1 << 20

_WORDS_PER_CALL = 256
# Blocks are large values, so the Parquet writer must check its buffer sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = 128 << 20,
    block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each full text, append ``eos_token_id``, and write to the new directory ``path`` in document id order.

    ``tokenizer_file`` is a ``tokenizers`` library file, read only on the driver. No other special tokens are added,
    and special token strings in a text are encoded as ordinary text. Each part covers about ``part_bytes`` of text.

    A null or empty text produces only the EOS token. A text longer than a block gets its own block. Null ids sort
    first. Rows with duplicate ids are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces a store with no blocks.
    """
    if not 0 <= eos_token_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_json, eos_token_id)
            for block in encoder.blocks(batch, block_tokens):
                location = {
                    "part": batch["part"][0].as_py(),
                    "start_in_part": tokens_written,
                }
                yield pa.RecordBatch.from_pylist([location | block], arrow_schema)
                tokens_written += block["n_tokens"]

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        col(text_col).cast("string").alias("text"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_parts = min(
        MAX_PARTS,
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            ceil(total_bytes / part_bytes),
        ),
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    (
        texts.repartitionByRange(num_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            spark_partition_id().alias("part"),
            "doc_id",
            sanitize_text("text").alias("text"),
        )
        .mapInArrow(to_blocks, schema)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )


def read_tokens(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for the stored documents.

    If ``doc_ids`` is given, only those documents are returned, and only the blocks that may contain them are read.
    ``ids`` is an array or, if ``packed``, little-endian unsigned 32-bit integers as bytes.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    part_sizes = dict(sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect()))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    requested_ids = None if doc_ids is None else sorted(set(doc_ids))
    if requested_ids is not None:
        in_range = (col("last_doc_id") >= min(requested_ids, default=0)) & (
            col("first_doc_id") <= max(requested_ids, default=0)
        )
        blocks = blocks.where(
            in_range & arrays_overlap("doc_ids", lit(requested_ids).cast("array<long>"))
        )

    def to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (block,) = batch.slice(row_index, 1).to_pylist()
                yield _extract_block_documents(
                    block, part_starts[block["part"]], requested_ids, packed
                )

    ids_type = "binary" if packed else "array<int>"
    return blocks.mapInArrow(
        to_documents, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _extract_block_documents(
    block: dict, part_start: int, requested_ids: list[int] | None, packed: bool
) -> pa.RecordBatch:
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    doc_indices = np.arange(len(doc_ids))
    if requested_ids is not None:
        doc_indices = np.flatnonzero(
            pc.is_in(doc_ids, pa.array(requested_ids, pa.int64()))
        )
    boundaries = EliasFano(**block["boundaries"])
    starts = boundaries.select(doc_indices)
    lengths = boundaries.select(doc_indices + 1) - starts
    block_token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    ids = (
        block_token_ids
        if requested_ids is None
        else block_token_ids[ranges(starts, lengths)]
    ).astype("<i4")
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": part_start + block["start_in_part"] + starts,
            "n_tokens": lengths,
            "ids": (
                pack(ids, offsets) if packed else pa.ListArray.from_arrays(offsets, ids)
            ),
        }
    )


class _Encoder:
    """Per-task tokenizer that encodes texts into token blocks."""

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_token_id
        vocabulary = self._tokenizer.get_vocab()
        self._token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_bytes = (
            2 if max(len(self._token_lengths) - 1, eos_token_id) < 1 << 16 else 4
        )
        self._encode: Callable[[pa.Array], pa.ListArray] = (
            WordCache(self._encode_words).encode
            if _is_plain_byte_level(self._tokenizer)
            else self._encode_texts
        )

    def blocks(self, batch: pa.RecordBatch, block_tokens: int) -> Iterator[dict]:
        for row_slice in iter_text_slices(batch["text"]):
            doc_ids = batch["doc_id"][row_slice]
            id_lists = self._encode(batch["text"][row_slice])
            lengths = id_lists.value_lengths().to_numpy()
            for block_slice in iter_batch_slices(lengths + 1, block_tokens):
                ids = np.insert(
                    id_lists[block_slice].flatten().to_numpy(),
                    np.cumsum(lengths[block_slice]),
                    self._end_id,
                )
                yield {
                    "n_tokens": len(ids),
                    "first_doc_id": pc.min(doc_ids[block_slice]).as_py(),
                    "last_doc_id": pc.max(doc_ids[block_slice]).as_py(),
                    "doc_ids": doc_ids[block_slice].to_pylist(),
                    "boundaries": asdict(
                        EliasFano.encode(lengths_to_offsets(lengths[block_slice] + 1))
                    ),
                    "id_bytes": self._id_bytes,
                    "ids": ids.astype(f"<u{self._id_bytes}").tobytes(),
                }

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            ID_LISTS,
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words in batches. Tokens have one character per byte, so their lengths give the word boundaries."""
        word_batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([word_batch], is_pretokenized=True, add_special_tokens=False)[0]
            for word_batch in word_batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), word_offsets),
            ids,
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer encodes words independently and represents each byte as one character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
