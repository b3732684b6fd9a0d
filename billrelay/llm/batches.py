"""Helpers for passing text columns to Python UDFs in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from billrelay.llm.arrays import iter_batch_slices

#: Spark batches by row count. Batches are split again by byte size so long texts cannot exhaust a worker's memory.
BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], pa.Array | Sequence]


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def sanitize_text(text: Column | str) -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    text: Column | str,
    make_batch_fn: Callable[[], BatchFunction],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch function to the output of :func:`sanitize_text`, returning a column with one result per row.

    ``make_batch_fn`` is called once per non-empty task. It sets up any per-task state and returns
    the function that maps a batch of texts to their results.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def for_each_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in batches:
            batch_fn = batch_fn or make_batch_fn()
            for batch_slice in iter_text_slices(texts, batch_bytes):
                yield pa.array(batch_fn(texts[batch_slice]), arrow_type)

    return arrow_udf(for_each_text, spark_type)(sanitize_text(text))
