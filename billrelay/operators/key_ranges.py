"""Write tables sorted by key and build key-range predicates to push down to their scans.

Parquet stores min/max statistics for every page, so in a table sorted by key, a predicate on the key skips all
non-matching pages. However, a join pushes no predicate down to the scan, and there may be too many keys for an IN list.
The keys are therefore covered with a few ranges. Billing systems assign IDs sequentially, so the keys of a day or a
micro-batch form a few dense runs, regardless of how much history there is. Scattered keys only produce wider
ranges, and a table with a different sort order is simply scanned in full: neither affects correctness.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

#: Rows per Parquet page, and so the minimum that a lookup reads. Smaller pages would compress poorly.
PAGE_ROWS = 512
#: Maximum number of ranges per key kind. Each adds a few comparisons to the scan filter.
MAX_RANGES = 64

# Keys are bucketed by prefix, by dropping this many trailing characters. The first length gives a single bucket.
_TRUNCATION_LENGTHS = (1 << 30, 12, 8, 6, 5, 4, 3, 2, 1, 0)
# Approximate limit on the number of buckets per kind collected to the driver.
_MAX_BUCKETS = 1000
# Ranges that are no more than this many keys apart share their pages anyway.
_NEGLIGIBLE_GAP = 16
_NUMERIC_SUFFIX_PATTERN = re.compile(rb"(.*?)([0-9]{1,18})", re.DOTALL)


def write_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column | str], mode: str = "error"
) -> None:
    """Write Parquet files with small pages, range-partitioned and sorted by ``order_by``."""
    computed_cols = {
        f"_order_{i}": key for i, key in enumerate(order_by) if isinstance(key, Column)
    }
    sort_cols = [
        key if isinstance(key, str) else f"_order_{i}" for i, key in enumerate(order_by)
    ]
    sorted_df = (
        df.withColumns(computed_cols).orderBy(*sort_cols).drop(*computed_cols)
        if sort_cols
        else df
    )
    sorted_df.write.mode(mode).option(
        "parquet.page.row.count.limit", PAGE_ROWS
    ).parquet(path)


def sortable_key_expr(key: str, is_number: bool) -> str:
    """Return a SQL expression that encodes a key as an order-preserving string."""
    return (
        f"lpad(hex(bigint({key}) ^ shiftleft(1L, 63)), 16, '0')" if is_number else key
    )


class _Range(NamedTuple):
    low: bytes
    high: bytes
    since: bytes | None
    until: bytes | None


@dataclass(frozen=True)
class KeyRangeCover:
    """At most :data:`MAX_RANGES` ranges that cover all keys of one kind. ``count`` includes duplicate keys."""

    is_number: bool
    ranges: Sequence[_Range]
    count: int

    def condition(
        self, column: str, times: Sequence[str] = (), of_files: bool = False
    ) -> str:
        """Build a SQL predicate for Parquet or JDBC pushdown that matches every covered key, padded or not.

        With ``times``, one of those columns must also lie between the range's ``since`` and ``until``. The
        predicate is nested as a binary search, so a row needs about a dozen comparisons rather than two per range.

        ``of_files`` instead tests whether a matching row could lie between a file's ``lowest`` and ``highest`` structs.
        """
        min_prefix, max_prefix = ("lowest.", "highest.") if of_files else ("", "")

        def at_least(low: bytes) -> str:
            key = max_prefix + column
            return (
                f"{key} >= {int(low, 16) - 2**63}L"
                if self.is_number
                else _text_lower_bound(key, low)
            )

        def at_most(high: bytes) -> str:
            key = min_prefix + column
            return (
                f"{key} <= {int(high, 16) - 2**63}L"
                if self.is_number
                else _text_upper_bound(key, high)
            )

        def build_search(ranges: Sequence[_Range]) -> str:
            """Build the remaining conditions for a key that is already within the outer bounds of ``ranges``."""
            if len(ranges) > 1:
                lower = ranges[: len(ranges) // 2]
                upper = ranges[len(ranges) // 2 :]
                return f" AND ({at_most(lower[-1].high)}{build_search(lower)} OR {at_least(upper[0].low)}{build_search(upper)})"
            since, until = ranges[0].since, ranges[0].until
            time_predicates = (
                f"{_text_lower_bound(max_prefix + t, since)} AND {_text_upper_bound(min_prefix + t, until)}"
                for t in times
            )
            return f" AND ({' OR '.join(time_predicates)})" if times else ""

        candidates = [
            key_range for key_range in self.ranges if key_range.until or not times
        ]
        return (
            f"({at_least(candidates[0].low)} AND {at_most(candidates[-1].high)}{build_search(candidates)})"
            if candidates
            else "false"
        )


def cover(spans_df: DataFrame) -> dict[str, KeyRangeCover]:
    """Compute ranges that cover the key spans of each ``kind`` in the input.

    A span runs from ``low`` to ``high`` inclusive, both encoded by :func:`sortable_key_expr`, with ``is_number``
    marking numeric keys. It may also have a time period, given by the strings ``since`` and ``until``.

    The first pass estimates the bucket count for each truncation length. The second computes exact bucket bounds at the
    finest granularity within the bucket limit. Tasks shuffle only sketches and buckets, however many keys they read.
    """
    bound_aggs = {"low": F.min, "high": F.max, "since": F.min, "until": F.max}
    estimates_sql = ", ".join(
        f"approx_count_distinct({_prefix_bucket_expr(length)}, 0.15)"
        for length in _TRUNCATION_LENGTHS
    )
    estimates = spans_df.groupBy("kind").agg(expr(f"array({estimates_sql})")).collect()
    if not estimates:
        return {}
    truncations = {
        kind: min(
            length
            for length, bucket_count in zip(_TRUNCATION_LENGTHS, counts)
            if bucket_count <= _MAX_BUCKETS
        )
        for kind, counts in estimates
    }
    truncation_expr = f"CASE kind {' '.join(f'WHEN {kind!r} THEN {length}' for kind, length in truncations.items())} END"
    buckets_df = (
        spans_df.groupBy(
            "kind",
            "is_number",
            expr(_prefix_bucket_expr(truncation_expr)).alias("cell"),
        )
        .agg(
            *(
                agg_fn(name).cast("binary").alias(name)
                for name, agg_fn in bound_aggs.items()
            ),
            F.count("*").alias("keys"),
        )
        .drop("cell")
    )
    covers = {}
    for kind, group in groupby(
        sorted(buckets_df.collect(), key=lambda bucket: bucket.kind),
        lambda bucket: bucket.kind,
    ):
        buckets = list(group)
        ranges = _merge_buckets(
            (_Range(*(bucket[name] for name in bound_aggs)) for bucket in buckets),
            buckets[0].is_number,
        )
        covers[kind] = KeyRangeCover(
            buckets[0].is_number, ranges, sum(bucket["keys"] for bucket in buckets)
        )
    return covers


def _prefix_bucket_expr(truncation_length: int | str) -> str:
    return f"left(low, length(low) - {truncation_length})"


def _merge_buckets(buckets: Iterable[_Range], is_number: bool) -> list[_Range]:
    """Merge adjacent buckets into ranges, splitting only at the widest gaps."""
    buckets = sorted(buckets, key=lambda bucket: bucket.low)
    running_max = list(accumulate((bucket.high for bucket in buckets), max))
    gaps = {
        i: _estimate_gap(running_max[i - 1], buckets[i].low, is_number)
        for i in range(1, len(buckets))
    }
    split_points = nlargest(
        MAX_RANGES - 1, (i for i in gaps if gaps[i] > _NEGLIGIBLE_GAP), key=gaps.get
    )

    def merge_group(group: list[_Range]) -> _Range:
        timed_buckets = [bucket for bucket in group if bucket.until]
        since, until = (
            (
                min(bucket.since for bucket in timed_buckets),
                max(bucket.until for bucket in timed_buckets),
            )
            if timed_buckets
            else (None, None)
        )
        return _Range(group[0].low, max(bucket.high for bucket in group), since, until)

    return [
        merge_group(buckets[start:stop])
        for start, stop in pairwise([0, *sorted(split_points), len(buckets)])
    ]


def _estimate_gap(low: bytes, high: bytes, is_number: bool) -> int:
    """Estimate how many keys fit between two keys, using the numeric suffix of strings such as 'S000123'."""
    if is_number:
        return int(high, 16) - int(low, 16)
    low_match = _NUMERIC_SUFFIX_PATTERN.fullmatch(low)
    high_match = _NUMERIC_SUFFIX_PATTERN.fullmatch(high)
    if (
        low_match
        and high_match
        and low_match[1] == high_match[1]
        and len(low) == len(high)
    ):
        return int(high_match[2]) - int(low_match[2])
    return int.from_bytes(high[:32].ljust(32, b"\0")) - int.from_bytes(
        low[:32].ljust(32, b"\0")
    )


def _text_lower_bound(column: str, low: bytes) -> str:
    return _build_bound_predicate(column, ">=", low)


def _text_upper_bound(column: str, high: bytes) -> str:
    """Build an upper-bound predicate that matches every string up to ``high``, even with trailing padding."""
    return _build_bound_predicate(
        column, "<", re.split(rb"[\0- ]", high, maxsplit=1)[0] + b"!"
    )


def _build_bound_predicate(column: str, op: str, bound: bytes) -> str:
    """Build a comparison with ``bound``. Scans accept only valid UTF-8, so any other bound is left open."""
    return (
        f"{column} {op} string(X'{bound.hex()}')"
        if bound.decode(errors="ignore").encode() == bound
        else "true"
    )
