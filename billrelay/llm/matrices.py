"""Columns of equally long vectors as NumPy matrices, and sums of small matrices over all tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, transform, when

from billrelay.llm.batches import as_column

#: Integer sums are kept in this type, which no sum of longs can outgrow.
EXACT_SUM = "decimal(38,0)"
ARROW_EXACT_SUM = pa.decimal128(38, 0)


def quantize(vector: Column | str, steps: int, offset: int = 0) -> Column:
    """Each component x as the long ``floor(steps * x) + offset``. What a long cannot hold stops at its limits."""
    limits = np.iinfo(np.int64)
    low = lit(int(limits.min) - min(offset, 0))
    high = lit(int(limits.max) - max(offset, 0))

    def in_steps(x: Column) -> Column:
        return when(
            x.isNotNull(),
            least(greatest(floor(x.cast("double") * steps), low), high) + offset,
        )

    return transform(as_column(vector), in_steps)


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """One row for each vector that is not null."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )


def max_abs(integers: np.ndarray) -> int:
    """The largest absolute value, 0 if there is none."""
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def column_sums(integers: np.ndarray) -> np.ndarray:
    """The sums along the first axis as Python integers, which never overflow."""
    fits = max_abs(integers) * len(integers) < 2**63
    return np.asarray(integers.sum(axis=0, dtype=np.int64 if fits else object)).astype(
        object
    )


def distributed_sum(
    vectors: DataFrame,
    dimensions: int,
    term: Callable[[np.ndarray], np.ndarray],
    exact: bool = False,
) -> np.ndarray:
    """The sum of ``term`` over all batches of a table's one column of vectors; of integers if ``exact``.

    Each task adds up its own batches and the cluster adds up the tasks, entry by entry. The driver receives one
    array of the term's shape, however many tasks there are.
    """
    zero = term(np.zeros((0, dimensions), np.int64))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term(as_matrix(batch.column(0), dimensions)) for batch in batches), zero
        ).ravel()
        entries = np.flatnonzero(total)
        values = (
            pa.array(total[entries].tolist(), ARROW_EXACT_SUM)
            if exact
            else pa.array(total[entries], pa.float64())
        )
        yield pa.record_batch({"entry": entries, "value": values})

    parts = vectors.mapInArrow(
        add_up, f"entry long, value {EXACT_SUM if exact else 'double'}"
    )
    sums = parts.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(zero.size, object if exact else np.float64)
    total[sums["entry"].to_numpy()] = (
        list(map(int, sums["value"].to_pylist())) if exact else sums["value"].to_numpy()
    )
    return total.reshape(zero.shape)
