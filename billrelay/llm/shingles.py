"""Build each document's set of word shingles, sorted in one global order of ascending frequency.

The order needs each shingle's corpus-wide frequency, and there are about as many shingles as words. Documents are
therefore hash-partitioned into *chunks* and shingles into *buckets*, both of bounded size. Each chunk pre-aggregates
its shingle counts and sends each bucket one packed row, about four bytes per distinct shingle. The bucket sums the
counts and returns frequencies only for shingles that occur more than once. A passage shared by a third of all
documents thus costs one entry per chunk, and no shingle table is ever broadcast. When there are so many chunks that
these rows would be tiny, they are bundled and routed through a multi-stage shuffle (see ``relays``).

A shingle is a 56-bit hash. Counting uses only some of those bits, so collisions can overestimate a frequency. The
error is the same in every document, so the order stays consistent and no link is lost.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billrelay.llm.arrays import (
    distinct,
    lengths_to_offsets,
    pack,
    ranges,
    run_start_mask,
    unpack,
)
from billrelay.llm.batches import sanitize_text
from billrelay.llm.relays import ShuffleRoute, deserialize_bundles

SETS_SCHEMA = "doc_id long, text_key long, rows long, size long, digest binary, tokens binary, prefix array<long>, n_early long"

_HASH_BITS = 56
_MIXING_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Frequencies are quantized to logarithmic levels that fit in the seven bits above a hash.
_LEVELS_PER_DOUBLING, _HIGHEST_LEVEL = 3, 127
_ROW_OVERHEAD_BYTES = 64
# A chunk's fan-out is one bundle of counts per _BYTES_PER_BUNDLE of text, but _FEWEST_BUNDLES are always allowed.
_BYTES_PER_BUNDLE, _FEWEST_BUNDLES = 8 << 10, 8


def text_key(text: Column | str) -> Column:
    """Return a hash of the sanitized text, to distinguish rows that have the same id."""
    return xxhash64(sanitize_text(text))


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return one row per distinct ``doc_id`` and ``text``, with its count of ``rows`` and its shingle set's ``size``.

    Two sets that meet the threshold have their first common token within the first ``size - ceil(threshold *
    size) + 1`` tokens of each (prefix filtering). ``prefix`` holds those that also occur in other documents. If there
    are none, as for most documents, the set has no links and its ``digest`` is null. A link to a set of equal or
    greater size needs a larger overlap, so it must begin within the first ``n_early`` tokens of ``prefix``.

    Sets with the same digest link to each other and to the same other sets: they are either equal, or of equal size
    and differ only in a few shingles unique to their document, as templated pages do. ``tokens`` (the full ordered
    set as 64-bit integers) and ``prefix`` are populated only on the first row of each digest in a chunk.
    """
    total_bytes = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_buckets = num_chunks = max(1, ceil((total_bytes or 0) / chunk_bytes))
    schema = StructType.fromDDL(SETS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    make_route = partial(
        ShuffleRoute.between,
        num_chunks,
        max(_FEWEST_BUNDLES, chunk_bytes // _BYTES_PER_BUNDLE),
    )
    counts_route = make_route(
        "chunk long, bucket long, cells binary, counts binary", "chunk", "bucket"
    )
    levels_route = make_route(
        "chunk long, bucket long, cells binary, levels binary", "bucket", "chunk"
    )

    def count_chunk_shingles(docs: pa.Table) -> pa.Table:
        return counts_route.bundle(_counts(docs, width, num_buckets))

    def aggregate_bucket(counts: pa.Table) -> pa.Table:
        return levels_route.bundle(
            _compute_frequency_levels(deserialize_bundles(counts))
        )

    def order_chunk_shingles(docs: pa.Table, level_bundles: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _order_shingles_by_frequency(
                    docs,
                    deserialize_bundles(level_bundles),
                    width,
                    num_buckets,
                    threshold,
                )
            ),
            arrow_schema,
        )

    # Both passes over the chunks reuse the same shuffle.
    by_chunk = (
        texts.select("doc_id", sanitize_text("text").alias("text"))
        .withColumn("chunk", pmod(xxhash64("doc_id", "text"), lit(num_chunks)))
        .repartition("chunk")
        .groupBy("chunk", "doc_id", "text")
        .agg(F.count("*").alias("rows"))
        .withColumn("text_key", xxhash64("text"))
        .groupBy("chunk")
    )
    level_bundles = counts_route.deliver(
        by_chunk.applyInArrow(count_chunk_shingles, counts_route.schema)
    ).applyInArrow(aggregate_bucket, levels_route.schema)
    return by_chunk.cogroup(levels_route.deliver(level_bundles)).applyInArrow(
        order_chunk_shingles, schema
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, after ASCII lowercasing and splitting on ASCII whitespace.

    A text of fewer than ``width`` words has one shingle, and a text without words has none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that a short one still yields a complete shingle.
    lengths = word_lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], lengths)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes ^= padded[offset : offset + len(hashes)]
        hashes *= _MIXING_FACTOR
        hashes ^= hashes >> np.uint64(32)
    hashes = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    counts = np.maximum(lengths - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _compute_counter_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket in the high bits and its cell in the low 32 bits."""
    return ((hashes >> 32) * num_buckets >> (_HASH_BITS - 32) << 32) | (
        hashes & 0xFFFFFFFF
    )


def _counts(docs: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count this chunk's shingles by cell and return one packed row per bucket."""
    counter_keys = np.sort(
        _compute_counter_keys(
            np.concatenate(compute_shingle_sets(docs["text"].combine_chunks(), width)),
            num_buckets,
        )
    )
    run_starts = np.flatnonzero(run_start_mask(counter_keys))
    counter_keys, counts = counter_keys[run_starts], np.diff(
        run_starts, append=len(counter_keys)
    )
    offsets = np.append(
        np.flatnonzero(run_start_mask(counter_keys >> 32)), len(counter_keys)
    )
    return pa.table(
        {
            "chunk": pa.repeat(docs["chunk"][0], len(offsets) - 1),
            "bucket": counter_keys[offsets[:-1]] >> 32,
            "cells": pack(counter_keys.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _compute_frequency_levels(counts: pa.Table) -> pa.Table:
    """Return each chunk's cells in this bucket whose corpus-wide count exceeds one, with their frequency levels."""
    cells, offsets = unpack(counts["cells"], np.uint32)
    _, cell_indices = np.unique(cells, return_inverse=True)
    totals = np.bincount(cell_indices, weights=unpack(counts["counts"], np.uint32)[0])[
        cell_indices
    ]
    is_repeated = totals > 1
    levels = np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(totals[is_repeated]), _HIGHEST_LEVEL
    ).astype(np.uint8)
    offsets = lengths_to_offsets(is_repeated)[offsets]
    packed_columns = {
        "cells": pack(cells[is_repeated], offsets),
        "levels": pack(levels, offsets),
    }
    return pa.table(
        {"chunk": counts["chunk"], "bucket": counts["bucket"], **packed_columns}
    ).filter(np.diff(offsets) > 0)


def _order_shingles_by_frequency(
    docs: pa.Table,
    frequency_levels: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> Iterator[dict]:
    frequency_levels = frequency_levels.sort_by("bucket")
    cells, offsets = unpack(frequency_levels["cells"], np.uint32)
    repeated_keys = np.append(
        np.repeat(frequency_levels["bucket"].to_numpy(), np.diff(offsets)) << 32
        | cells,
        1 << 62,
    )
    levels = np.append(unpack(frequency_levels["levels"], np.uint8)[0], 0).astype(
        np.int64
    )

    digests_seen = set()
    rows = docs.select(["doc_id", "text_key", "rows"]).to_pylist()
    for row, hashes in zip(
        rows, compute_shingle_sets(docs["text"].combine_chunks(), width)
    ):
        size = row["size"] = len(hashes)
        counter_keys = _compute_counter_keys(hashes, num_buckets)
        indices = np.searchsorted(repeated_keys, counter_keys)
        is_shared = repeated_keys[indices] == counter_keys
        num_shared = int(np.count_nonzero(is_shared))
        prefix = slice(size - num_shared, size - ceil(threshold * size) + 1)
        if size and prefix.start < prefix.stop:
            min_same_size_overlap = ceil(2 * threshold / (1 + threshold) * size)
            n_early = max(0, num_shared - min_same_size_overlap + 1)
            digest = row["digest"] = xxhash.xxh3_128_digest(
                hashes[is_shared] if n_early else hashes, size
            )
            if digest not in digests_seen:
                digests_seen.add(digest)
                tokens = np.sort((levels[indices] * is_shared) << _HASH_BITS | hashes)
                row |= {
                    "tokens": tokens.tobytes(),
                    "prefix": tokens[prefix],
                    "n_early": n_early,
                }
        yield row
