"""Byte-level BPE encoding and decoding using recursive DuckDB queries within each Spark partition.

Text is pre-tokenized into pieces with the vocabulary's split pattern. A piece found in the vocabulary maps directly
to its id. Every other piece is exploded into one row per byte. Each recursive step joins these token-position rows to
the merge table and merges each piece's leftmost lowest-rank pair, until no mergeable pair remains. Decoding joins the
ids to the vocabulary and concatenates their bytes in order. The ids match those of the tiktoken library.

No shuffle is needed. Every task has its own in-memory database and encodes each distinct word once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from billrelay.llm.arrays import lengths_to_offsets, ranges, iter_batch_slices, unpack
from billrelay.llm.batches import BatchFunction, as_column, map_texts
from billrelay.llm.word_cache import ID_LISTS, WordCache, regroup

#: Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Each recursive step merges one pair per piece, so the cost is quadratic in piece length. Longer pieces,
#: which are not natural-language words, use a heap-based implementation of the same merge rule.
MAX_RECURSIVE_PIECE_LENGTH = 1024

_BATCH_BYTES = 1 << 20
_ROWS_PER_QUERY = 1 << 18

# Each row stores the next token to avoid a sort at every step. The pair's right row becomes the merged token.
MERGE_PIECES_SQL = """
WITH RECURSIVE contracted (piece, place, token, next_token, finished) AS (
    SELECT piece, place, token, next_token, false FROM piece_bytes
    UNION ALL
    SELECT
        piece,
        CASE WHEN place > pair_place THEN place - 1 ELSE place END,
        CASE WHEN place = pair_place + 1 THEN merged ELSE token END,
        CASE WHEN place = pair_place - 1 THEN merged ELSE next_token END,
        pair_place IS NULL
    FROM contracted
    LEFT JOIN (
        SELECT piece, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS pair_place
        FROM (
            SELECT piece, min((rank::BIGINT << 32) | place) AS best
            FROM contracted JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT finished
            GROUP BY piece
        )
    ) USING (piece)
    WHERE NOT finished AND place IS DISTINCT FROM pair_place
)
SELECT piece, token FROM contracted WHERE finished ORDER BY piece, place
"""

# Tokens may split a multi-byte character, so their bytes are concatenated as hex strings.
DECODE_TOKENS_SQL = """
SELECT sequence, unhex(string_agg(digits, '' ORDER BY place)) AS decoded, count(*) AS known
FROM sequence_tokens JOIN vocabulary USING (token)
GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: ``tokens`` (token, bytes) and ``merges`` (every mergeable token pair and its rank)."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, which also serve as ids. Each of the 256 bytes must be a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks.keys(), pa.binary()),
                }
            ),
            pa.table({"left_token": left, "right_token": right, "rank": rank}),
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``.tiktoken`` file, with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids, without truncation or special tokens. Null or empty text yields an empty array.

    Like the other Spark functions here, this returns a column expression: duplicate rows get identical results,
    an empty DataFrame stays empty, and other columns do not affect the result.
    """
    return map_texts(
        text, lambda: _Codec(vocabulary).encode, "array<int>", _BATCH_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = None
        for id_lists in batches:
            codec = codec or _Codec(vocabulary)
            yield codec.decode(id_lists)

    return arrow_udf(decode_ids, "binary")(as_column(ids).cast("array<int>"))


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``ids`` (see :func:`encode`) and ``decoded`` (see :func:`decode`) in one Python pass."""

    def make_batch_fn() -> BatchFunction:
        codec = _Codec(vocabulary)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    return map_texts(
        text, make_batch_fn, "struct<ids: array<int>, decoded: binary>", _BATCH_BYTES
    )


class _Codec:
    """Per-task BPE codec backed by DuckDB. Uses one thread, as the task has one core, and never spills to disk."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_tokens", vocabulary.tokens)
        self._database.register("given_merges", vocabulary.merges)
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS digits FROM given_tokens"
        )
        self._database.execute("CREATE TABLE merges AS FROM given_merges")
        self._tokens = vocabulary.tokens
        self._ranks = dict(
            zip(
                vocabulary.tokens["bytes"].to_pylist(),
                vocabulary.tokens["token"].to_pylist(),
            )
        )
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        sequence_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        positions = np.arange(len(sequence_ids), dtype=np.int32)
        rows = pa.table(
            {"sequence": sequence_ids, "place": positions, "token": id_lists.flatten()}
        )
        decoded_chunks = [[] for _ in lengths]
        unknown_counts = lengths.copy()
        for start in range(0, len(rows), _ROWS_PER_QUERY):
            self._database.register(
                "sequence_tokens", rows.slice(start, _ROWS_PER_QUERY)
            )
            for sequence_id, decoded, known_count in self._database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                decoded_chunks[sequence_id].append(decoded)
                unknown_counts[sequence_id] -= known_count
        is_undecodable = (unknown_counts > 0) | id_lists.is_null().to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            list(map(b"".join, decoded_chunks)), pa.binary(), mask=is_undecodable
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        split_words = map(self._split, words.to_numpy(zero_copy_only=False))
        pieces = pa.array(list(chain.from_iterable(split_words)), pa.binary())
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return regroup(
            ids,
            np.searchsorted(unpack(pieces, np.uint8)[1], unpack(words, np.uint8)[1]),
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        vocab_ids = (
            self._tokens["token"]
            .take(pc.index_in(pieces, self._tokens["bytes"]))
            .fill_null(-1)
            .to_numpy()
        )
        lengths = pc.binary_length(pieces).to_numpy()
        matched_idx = np.flatnonzero(vocab_ids >= 0)
        short_idx = np.flatnonzero(
            (vocab_ids < 0) & (lengths <= MAX_RECURSIVE_PIECE_LENGTH)
        )
        long_idx = np.flatnonzero(
            (vocab_ids < 0) & (lengths > MAX_RECURSIVE_PIECE_LENGTH)
        )
        ids = [
            pa.ListArray.from_arrays(
                np.arange(len(matched_idx) + 1), vocab_ids[matched_idx]
            ),
            *(
                self._contract(pieces.take(short_idx[batch_slice]))
                for batch_slice in iter_batch_slices(
                    lengths[short_idx], _ROWS_PER_QUERY
                )
            ),
            pa.array(
                [
                    merge_pairs_with_heap(piece, self._ranks)
                    for piece in pieces.take(long_idx).to_pylist()
                ],
                ID_LISTS,
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([matched_idx, short_idx, long_idx]))
        )

    def _contract(self, pieces: pa.BinaryArray) -> pa.ListArray:
        byte_values, offsets = unpack(pieces, np.uint8)
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[byte_values]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "place": ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        self._database.register("piece_bytes", pa.table(columns))
        rows = self._database.execute(MERGE_PIECES_SQL).fetchnumpy()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows["piece"])), rows["token"]
        )


def merge_pairs_with_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no mergeable pair remains, in ``O(n log n)`` time."""
    size = len(piece)
    ends = list(
        range(1, size + 1)
    )  # End offset of the token starting at each byte; 0 once merged into the previous one
    prev_starts = list(range(-1, size))
    pair_heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and ends[start] < size:
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(pair_heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while pair_heap:
        _, start, end = heapq.heappop(pair_heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
