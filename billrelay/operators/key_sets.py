"""Fetch exactly the rows that match a set of keys, at a cost that scales with the key count, not the table size.

Filtering has three stages. Key ranges are pushed down to the scan to skip pages. If there are too many keys to
broadcast, a Bloom filter drops nearly all non-matching rows before the shuffle. A join then makes the result exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from billrelay import runtime
from billrelay.operators.file_ranges import in_files
from billrelay.operators.key_ranges import cover, sortable_key_expr
from billrelay.operators.keyed import KEY, lookup
from billrelay.operators.rows import union_by_name
from billrelay.operators.sieve import (
    MAX_BLOOM_FILTER_KEYS,
    BlockedBloomFilter,
    bloom_key_expr,
)

# A job runs about this many concurrent lookups. The driver holds all their broadcasts, so they share one budget.
_MAX_LOOKUPS_AT_ONCE = 10
# Column metadata that lists the kinds a key table can contain, so a lookup can skip the tables of other kinds.
_KINDS = "kinds"


class KeyColumn(NamedTuple):
    """A column that holds keys of one ``kind`` on the rows that satisfy the SQL predicate ``only_if``.

    Keys of a kind are all integers or all strings. Trailing spaces and null keys are ignored. ``period`` optionally
    names two string columns that restrict a key to the half-open time interval ``[start, end)``.
    """

    kind: str
    column: str
    only_if: str = "true"
    period: tuple[str, str] | None = None

    def is_number(self, df: DataFrame) -> bool:
        """Return whether this column of ``df`` holds integers rather than strings."""
        return df.schema[self.column].dataType.typeName() != "string"

    def key(self, df: DataFrame) -> str:
        """Return a SQL expression for the key of each row of ``df``."""
        return f"if({self.only_if}, {self.column if self.is_number(df) else f'rtrim({self.column})'}, NULL)"


def extract_keys(
    df: DataFrame, *key_cols: KeyColumn, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per key, with its ``kind``, ``number`` or ``text``, and the SQL expressions ``keep``."""

    def build_key_struct(key_col: KeyColumn) -> str:
        number, text = (
            (key_col.key(df), "NULL")
            if key_col.is_number(df)
            else ("NULL", key_col.key(df))
        )
        start, end = (
            (f"rtrim({time_col})" for time_col in key_col.period)
            if key_col.period
            else ["string(NULL)"] * 2
        )
        return f"""struct('{key_col.kind}' AS kind, bigint({number}) AS number, string({text}) AS text,
            if({start} < {end}, {start}, NULL) AS since, if({start} < {end}, {end}, NULL) AS until)"""

    keys_df = df.selectExpr(
        f"inline(array({', '.join(map(build_key_struct, key_cols))}))", *keep
    )
    keys_df = keys_df.withMetadata(
        "kind", {_KINDS: [key_col.kind for key_col in key_cols]}
    )
    return keys_df.filter("number IS NOT NULL OR text IS NOT NULL")


class KeySet:
    """A set of keys from :func:`extract_keys` results. The inputs are reread on every use, so materialize them first.

    Construction runs two Spark actions to count the keys and compute their ranges. The keys stay distributed.
    """

    def __init__(self, *keys: DataFrame) -> None:
        key_expr = f"coalesce(text, {sortable_key_expr('number', is_number=True)})"
        span_exprs = (
            "kind",
            "text IS NULL AS is_number",
            f"{key_expr} AS low",
            f"{key_expr} AS high",
            "since",
            "until",
        )
        self._covers = cover(union_by_name(keys).selectExpr(*span_exprs))
        self._tables = {
            kind: [df for df in keys if kind in df.schema["kind"].metadata[_KINDS]]
            for kind in self._covers
        }

    def __or__(self, other: KeySet) -> KeySet:
        """Return the union of two key sets, which must have no kinds in common."""
        if common_kinds := self._covers.keys() & other._covers.keys():
            raise ValueError(f"both sets have keys of the kinds {sorted(common_kinds)}")
        merged = copy(self)
        merged._tables, merged._covers = (
            self._tables | other._tables,
            self._covers | other._covers,
        )
        return merged

    def __contains__(self, kind: str) -> bool:
        return kind in self._covers

    def count(self, kind: str) -> int:
        """Return an upper bound on the number of keys of this kind."""
        return self._covers[kind].count if kind in self else 0

    def near(self, *key_cols: KeyColumn, times: Sequence[str] = ()) -> str:
        """Build a pushdown predicate that keeps at least the rows with a matching key in any of ``key_cols``.

        With ``times``, one of those columns must also fall in or near the key's period.
        """
        active_cols = (key_col for key_col in key_cols if key_col.kind in self)
        predicates = (
            f"({key_col.only_if}) AND {self._covers[key_col.kind].condition(key_col.column, times)}"
            for key_col in active_cols
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def near_files(self, *key_cols: KeyColumn, times: Sequence[str] = ()) -> str:
        """Build a ``file_ranges.in_files`` predicate that keeps every file with a row matching :meth:`near`."""
        active_cols = (key_col for key_col in key_cols if key_col.kind in self)
        predicates = (
            self._covers[key_col.kind].condition(key_col.column, times, of_files=True)
            for key_col in active_cols
        )
        return " OR ".join(predicates) or "false"

    def stored_rows(
        self, scan_df: DataFrame, path: str, *key_cols: KeyColumn
    ) -> DataFrame:
        """Apply :meth:`rows_of` to a scan of the table at ``path``, skipping indexed files that cannot match."""
        return self.rows_of(
            in_files(scan_df, path, self.near_files(*key_cols)), *key_cols
        )

    def likely_rows_of(self, df: DataFrame, *key_cols: KeyColumn) -> DataFrame:
        """Filter like :meth:`rows_of` without shuffling ``df``. The caller's join must drop any false positives."""
        return (
            self._sifted(df, key_cols)
            if self._are_many(key_cols)
            else self.rows_of(df, *key_cols)
        )

    def rows_of(self, df: DataFrame, *key_cols: KeyColumn) -> DataFrame:
        """Return the rows with a matching key in any of ``key_cols``. As in a semi join, rows are never duplicated."""
        candidates_df = self._sifted(df, key_cols)
        exceeds_broadcast_limit = self._are_many(key_cols)
        keys_by_col = {
            key_col: self._of_kind(key_col.kind)
            for key_col in key_cols
            if key_col.kind in self
        }
        if not keys_by_col:
            return candidates_df
        if not exceeds_broadcast_limit or len(keys_by_col) == 1:
            # Sorted keys compress so well on disk that, without a hint, Spark would broadcast millions of them.
            hinted_keys = {
                key_col: keys_df.hint(
                    "merge" if exceeds_broadcast_limit else "broadcast"
                )
                for key_col, keys_df in keys_by_col.items()
            }
            return candidates_df.filter(
                reduce(
                    or_,
                    (
                        expr(key_col.key(df)).isin(keys_df)
                        for key_col, keys_df in hinted_keys.items()
                    ),
                )
            )

        # Most rows populate only one key column, so an unsalted shuffle on the others would send them all to one task.
        salt_expr = ", ".join(key_col.column for key_col in key_cols)
        match_cols = [f"_found_{i}" for i in range(len(keys_by_col))]
        for (key_col, keys_df), match_col in zip(
            keys_by_col.items(), match_cols, strict=True
        ):
            candidates_df = lookup(
                candidates_df,
                key_col.key(df),
                keys_df.distinct().hint("merge"),
                into=match_col,
                spread_by=salt_expr,
            )
        return candidates_df.filter(
            " OR ".join(f"{match_col} IS NOT NULL" for match_col in match_cols)
        ).drop(*match_cols)

    def _are_many(self, key_cols: Sequence[KeyColumn]) -> bool:
        return (
            sum(self.count(key_col.kind) for key_col in key_cols) * _MAX_LOOKUPS_AT_ONCE
            > runtime.MAX_BROADCAST_KEYS
        )

    def _sifted(self, df: DataFrame, key_cols: Sequence[KeyColumn]) -> DataFrame:
        """Prefilter rows by key range and, if there are too many keys to broadcast, with a Bloom filter."""
        candidates_df = df.filter(self.near(*key_cols))
        active_cols = [key_col for key_col in key_cols if key_col.kind in self]
        key_count = sum(self.count(key_col.kind) for key_col in active_cols)
        if not self._are_many(active_cols) or key_count > MAX_BLOOM_FILTER_KEYS:
            return candidates_df
        hash_dfs = (
            self._of_kind(key_col.kind).selectExpr(bloom_key_expr(key_col.kind, KEY))
            for key_col in active_cols
        )
        probe_exprs = (
            bloom_key_expr(key_col.kind, self._typed(key_col, df))
            for key_col in active_cols
        )
        return BlockedBloomFilter.of(*hash_dfs, count=key_count).keep(
            candidates_df, *probe_exprs
        )

    def _of_kind(self, kind: str) -> DataFrame:
        column = "number" if self._covers[kind].is_number else "text"
        return (
            union_by_name(self._tables[kind])
            .filter(col("kind") == kind)
            .selectExpr(f"{column} AS {KEY}")
        )

    @staticmethod
    def _typed(key_col: KeyColumn, df: DataFrame) -> str:
        """Return the key expression with integers cast to bigint, since narrower types would hash differently."""
        return (
            f"bigint({key_col.key(df)})" if key_col.is_number(df) else key_col.key(df)
        )
