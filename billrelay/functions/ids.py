"""Deterministic 26-character IDs for bills and their records, and row checksums."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

ID_LENGTH = 26


def derived_id(kind: str, *key_columns: str) -> Column:
    """Build a deterministic ID from ``kind`` and the key columns, so task retries produce the same IDs.

    The ID contains 100 bits of a SHA-256 digest, with a leading zero that makes it a valid ULID.
    ``key_columns`` must be non-null and uniquely identify the row within its ``kind``; only the last may be free text.
    """
    digest = f"sha2(concat_ws('|', '{kind}', {', '.join(key_columns)}), 256)"
    return expr(f"'0' || upper(substr({digest}, 1, {ID_LENGTH - 1}))")


def content(columns: Iterable[str]) -> str:
    """Return a SQL expression that serializes the columns to one string, length-prefixing values to avoid ambiguity."""
    return " || ',' || ".join(
        f"coalesce(length(string({name})) || ':' || {name}, '')" for name in columns
    )


def row_checksum(columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit row hash. Summing it gives an order-independent checksum that counts duplicates."""
    return expr(
        f"CAST(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}) AS decimal(28,0))"
    )
