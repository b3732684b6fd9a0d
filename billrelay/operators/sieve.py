"""Bloom filtering to prune a large table against a large key set before any shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr

from billrelay.operators.rows import union_by_name

#: Maximum key count used to size a filter. At two bytes per key this is 32 MB, still small enough to broadcast.
MAX_BLOOM_FILTER_KEYS = 1 << 24

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
# A broadcast row costs several times as much as one word, so pack many words per row to amortize the overhead.
_WORDS_PER_ROW = 64


def bloom_key_expr(namespace: str, value_expr: str) -> str:
    """Return SQL that hashes ``value_expr`` into a Bloom filter key within ``namespace``. Nulls stay null."""
    return f"if(({value_expr}) IS NULL, NULL, xxhash64('{namespace}', {value_expr}))"


def _bits(key_expr: str) -> str:
    bit_positions = (
        f"int(shiftright({key_expr}, {32 + 6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"


def _row_index_expr(key_expr: str, num_rows: int) -> str:
    return f"(({key_expr} & 4294967295) DIV {_WORDS_PER_ROW}) % {num_rows}"


def _word_index_expr(key_expr: str) -> str:
    return f"int(pmod({key_expr}, {_WORDS_PER_ROW}))"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter, stored as a DataFrame of at most ``size`` rows, each with an array of 64-bit words.

    It has no false negatives and a false positive rate of about 1 in 200, so it reduces the input to a downstream
    join but does not replace the join.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, *tables: DataFrame, count: int | None = None) -> BlockedBloomFilter:
        """Build a filter from tables of :func:`bloom_key_expr` keys, sized for ``count`` keys (counted if omitted)."""
        keys = union_by_name(
            df.select(explode(array("*")).alias("key")) for df in tables
        ).filter("key IS NOT NULL")
        count = min(keys.count() if count is None else count, MAX_BLOOM_FILTER_KEYS)
        num_rows = max(1, ceil(count / (_KEYS_PER_WORD * _WORDS_PER_ROW)))
        words = (
            keys.groupBy(
                expr(_row_index_expr("key", num_rows)).alias("row"),
                expr(_word_index_expr("key")).alias("word"),
            )
            .agg(expr(f"bit_or({_bits('key')}) AS bits"))
            .groupBy("row")
            .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS used"))
            .selectExpr(
                "row",
                f"transform(sequence(0, {_WORDS_PER_ROW - 1}), word -> coalesce(used[word], 0L))",
            )
        )
        return cls(words, num_rows)

    def keep(self, df: DataFrame, *key_exprs: str) -> DataFrame:
        """Return the rows where any of ``key_exprs`` (see :func:`bloom_key_expr`) might be in the filter."""
        probed_df, predicates = df, []
        for i, key_expr in enumerate(key_exprs):
            words = broadcast(self.words.toDF(f"_row_{i}", f"_words_{i}"))
            probed_df = probed_df.withColumn(f"_key_{i}", expr(key_expr))
            probed_df = probed_df.join(
                words,
                expr(f"_row_{i} = {_row_index_expr(f'_key_{i}', self.size)}"),
                "left",
            )
            predicates.append(
                f"({_bits(f'_key_{i}')} & ~_words_{i}[{_word_index_expr(f'_key_{i}')}]) = 0"
            )
        return probed_df.filter(" OR ".join(predicates)).select(*df.columns)
