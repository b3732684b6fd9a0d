"""File-level data skipping for large tables, based on min/max key statistics.

Parquet stores its own statistics in each file's footer, so a lookup in a table of 100,000 files issues 100,000 reads,
nearly all of them wasted. The table's writer therefore maintains a small index alongside the data, with the ``lowest``
and ``highest`` keys of each file. A lookup filters the index and adds a file name predicate to the scan, which lets
Spark prune files at planning time without opening them.

As a table grows through fetches or micro-batches, a new index segment (a listing) is written whenever enough files
have accumulated. Listings are compacted using a binary counter scheme, so a lookup reads about log n of n listings.

A file is only pruned if its write is covered by a complete listing. All other files are always read, so a missing or
partially written listing slows the lookup but never drops rows.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StructType

from billrelay.runtime import count_paths, glob_paths

#: Maximum number of files left unindexed. Opening this many costs no more than reading a listing.
FEW_FILES = 32

#: Predicate on the ``lowest`` and ``highest`` values of a file's indexed keys; None selects all files.
Files = Column | str | None

_LISTINGS = "_file_ranges"
_FILE_NAME_COLUMN = "_metadata.file_name"
# Spark names its files part-<task>-<write UUID>-...
_PART_FILE_PATTERN = (
    "^part-[0-9]+-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-.0-9a-z]*$"
)
_WRITE_ID_EXPR = (
    f"substr({_FILE_NAME_COLUMN}, locate('-', {_FILE_NAME_COLUMN}, 6) + 1, 36)"
)


class _Listing(NamedTuple):
    folder: str
    files_of_table: int


def index_new_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    partition_levels: int = 0,
) -> None:
    """Record the min/max of ``keys`` (SQL expressions) for each unindexed file, if there are more than ``FEW_FILES``.

    Call this only from the table's single writer, between writes, because a write's files must be indexed together.
    """
    file_count = count_paths(spark, f"{path}{'/*=*' * partition_levels}/part-*")
    if file_count <= FEW_FILES:
        return
    listings = _load_listings(spark, path)
    latest_number = max(listings, default=0)
    if (
        latest_number
        and abs(file_count - listings[latest_number].files_of_table) <= FEW_FILES
    ):
        return
    df = (
        spark.read.schema(schema)
        .parquet(path)
        .filter(col(_FILE_NAME_COLUMN).rlike(_PART_FILE_PATTERN))
    )
    df = in_files(df, path, "false").selectExpr(
        f"{_WRITE_ID_EXPR} AS write", f"{_FILE_NAME_COLUMN} AS file", *keys
    )
    min_keys, max_keys = (
        struct(*(agg_fn(key).alias(key) for key in df.columns[2:]))
        for agg_fn in (F.min, F.max)
    )
    ranges_df = df.groupBy("write", "file").agg(
        min_keys.alias("lowest"), max_keys.alias("highest")
    )
    if numbers_to_merge := listings.keys() & set(
        _get_active_listing_numbers(latest_number)
    ) - set(_get_active_listing_numbers(latest_number + 1)):
        ranges_df = ranges_df.unionByName(
            spark.read.parquet(
                *(listings[number].folder for number in numbers_to_merge)
            )
        )
    ranges_df.hint("rebalance").write.parquet(
        f"{path}/{_LISTINGS}/{latest_number + 1}-{file_count}-{uuid.uuid4().hex}"
    )


def in_files(scan_df: DataFrame, path: str, file_filter: Files) -> DataFrame:
    """Prune indexed files whose key ranges do not match ``file_filter`` from a scan of the table at ``path``.

    Write IDs and matching file names are collected to the driver, which has already listed every file to plan the scan.
    """
    spark = scan_df.sparkSession
    if file_filter is None or not (listings := _load_listings(spark, path)):
        return scan_df
    ranges_df = spark.read.parquet(
        *(
            listings[number].folder
            for number in _get_active_listing_numbers(max(listings))
            if number in listings
        )
    )
    file_filter = expr(file_filter) if isinstance(file_filter, str) else file_filter
    index_rows = (
        ranges_df.select("write", when(file_filter, col("file"))).distinct().collect()
    )
    indexed_write_ids = {write_id for write_id, _ in index_rows}
    matching_files = {file for _, file in index_rows if file}
    return scan_df.filter(
        f"{_build_in_predicate(_FILE_NAME_COLUMN, matching_files)} OR NOT {_build_in_predicate(_WRITE_ID_EXPR, indexed_write_ids)}"
    )


def _load_listings(spark: SparkSession, path: str) -> dict[int, _Listing]:
    """Return the table's complete listings, keyed by sequence number."""
    listings = {}
    for marker_path in glob_paths(spark, f"{path}/{_LISTINGS}/*-*-*/_SUCCESS"):
        number, file_count, _ = marker_path.split("/")[-2].split("-")
        listings[int(number)] = _Listing(
            marker_path.removesuffix("/_SUCCESS"), int(file_count)
        )
    return listings


def _get_active_listing_numbers(number: int) -> Iterator[int]:
    """Yield the numbers of the listings that together cover everything up to ``number``, e.g. 13, 12 and 8 for 13."""
    while number:
        yield number
        number &= number - 1


def _build_in_predicate(text: str, names: Iterable[str]) -> str:
    literals = ", ".join(map(repr, sorted(names)))
    return f"({text} IN ({literals}))" if literals else "false"
