"""PCA whitening of embeddings using shifted CholeskyQR.

Eigendecomposition of the covariance matrix loses low-variance components, because forming that matrix squares the
condition number. This module instead factors the centred rows directly, as ``Y = Q R`` with orthonormal Q:

1. Each pass solves the rows against the triangular factors computed so far and aggregates their Gram matrix.
2. The Gram matrix's Cholesky factor becomes the next factor. A small diagonal shift prevents numerical breakdown
   while the rows are still far from orthogonal.
3. Once the Gram matrix is close to the identity, the factors are multiplied to form R. Its singular vectors are
   the principal components, and its singular values give their variances.

Q is never materialized, and only square matrices of the vectors' dimension are sent over the network. Based on
Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, "Shifted Cholesky QR for Computing the QR Factorization of
Ill-Conditioned Matrices" (2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, size, when
from pyspark.sql.types import IntegralType

from billrelay.llm.arrays import lengths_to_offsets
from billrelay.llm.batches import as_column
from billrelay.llm.matrices import as_matrix, column_sums, distributed_sum, max_abs
from billrelay.llm.vector_search import is_finite_vector
from billrelay.runtime import ScratchSpace

#: The triangular factors are sent to every task and take 128 MB each at this dimensionality.
MAX_DIMENSIONS = 4096

_EPSILON = np.finfo(np.float64).eps
# Each shifted pass divides the condition number by about 10,000, so this is enough for any float64 input.
# Rank-deficient input never becomes orthonormal and uses all the passes.
_MAX_PASSES = 5
_IDENTITY_TOLERANCE = 0.5


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors. The per-dimension ``sums`` are exact for integer input.

    Each row of ``components`` is a unit eigenvector of the population covariance, with its largest-magnitude entry
    positive. Rows are sorted by descending ``variances``. ``total_variance`` is the trace of the covariance.
    ``identity_error`` is the measured maximum absolute difference between the whitened covariance and the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def whiten(self, vector: Column | str) -> Column:
        """Centre the vector, project it onto each component and scale to unit variance.

        Returns null if the vector is null, has a null or non-finite entry, or differs in length from the training
        vectors. This is a column expression: duplicate rows get identical results, and other columns are ignored.
        """
        vector = as_column(vector)
        dimensions = len(self.sums)

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            whitened = self.project(as_matrix(vectors, dimensions))
            lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * len(
                self.components
            )
            offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, pa.array(whitened.ravel()), mask=vectors.is_null()
            )

        is_valid = is_finite_vector(vector) & (size(vector) == dimensions)
        return arrow_udf(whiten_batch, "array<double>")(when(is_valid, vector))

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Apply the :meth:`whiten` transform to the rows of a local matrix."""
        return _centre_rows(rows, self.sums, self.count) @ (
            self.components.T / np.sqrt(self.variances)
        )


def fit(
    vectors: DataFrame,
    components: int | None = None,
    *,
    vector_col: str = "embedding",
    distinct: bool = True,
) -> Whitening:
    """Fit a whitening transform with up to ``components`` leading components (default: all with non-zero variance).

    With ``distinct``, vectors are deduplicated first so that duplicates cannot bias the components. Vectors that
    are null, empty, or have a null or non-finite entry are dropped. Only vectors of the most common length are used,
    with ties going to the shortest. The order of components with equal variance is unspecified. Empty input or a
    single vector yields no components. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1")
    rows = vectors.select(col(vector_col).alias("vector")).filter(
        is_finite_vector("vector") & (size("vector") > 0)
    )
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    rows = rows.select(
        col("vector").cast("array<long>" if is_integral else "array<double>")
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        rows = scratch.keep(rows.distinct()) if distinct else rows
        length_counts = (
            rows.groupBy(size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
        )
        dimensions, count = length_counts.first() or (0, 0)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"the vectors have {dimensions} dimensions, but at most {MAX_DIMENSIONS} can be whitened"
            )
        if not count:
            return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
        rows = rows.filter(size("vector") == dimensions)
        sums = distributed_sum(
            rows,
            dimensions,
            column_sums if is_integral else lambda batch: batch.sum(axis=0),
            is_integral,
        )

        r_factor, sum_sq = _triangular_factor(rows, sums, count)
        _, singular_values, directions = np.linalg.svd(r_factor)
        # Centring adds rounding error proportional to the input's magnitude for floats, but not for integers.
        error_scale = sqrt(sum_sq) + (
            0.0 if is_integral else np.linalg.norm(sums) / sqrt(count)
        )
        rank = np.count_nonzero(
            singular_values > 8 * dimensions * _EPSILON * error_scale
        )
        directions, singular_values = (
            directions[:rank][:components],
            singular_values[:rank][:components],
        )
        signs = np.sign(
            directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)]
        )
        whitening = Whitening(
            count,
            sums,
            directions * signs[:, None],
            singular_values**2 / count,
            sum_sq / count,
        )
        return replace(whitening, identity_error=_identity_error(rows, whitening))


def _centre_rows(rows: np.ndarray, sums: np.ndarray, count: int) -> np.ndarray:
    """Subtract the mean. For integer rows, subtract its integer part first to preserve precision at large offsets."""
    if sums.dtype != object or rows.dtype.kind == "f":
        return rows - (sums / count).astype(np.float64)
    mean_floor = (sums // count).astype(np.int64)
    rows = rows if max_abs(rows) + max_abs(mean_floor) < 2**63 else rows.astype(object)
    return (rows - mean_floor).astype(np.float64) - (sums % count / count).astype(
        np.float64
    )


def _triangular_factor(
    rows: DataFrame, sums: np.ndarray, count: int
) -> tuple[np.ndarray, float]:
    """Return the R factor of the centred rows and their total sum of squares."""
    dimensions = len(sums)

    def compute_gram(factors: Sequence[np.ndarray]) -> np.ndarray:
        def compute_batch_gram(batch: np.ndarray) -> np.ndarray:
            solved = reduce(
                _solve_triangular, factors, _centre_rows(batch, sums, count)
            )
            return solved.T @ solved

        return distributed_sum(rows, dimensions, compute_batch_gram)

    gram = compute_gram([])
    sum_sq = float(np.trace(gram))
    if not sum_sq:
        return gram, sum_sq
    factors = [_shifted_cholesky(gram, count)]
    while len(factors) < _MAX_PASSES:
        gram = compute_gram(factors)
        if np.linalg.norm(gram - np.eye(dimensions)) < _IDENTITY_TOLERANCE:
            factors.append(np.linalg.cholesky(gram).T)
            break
        factors.append(_shifted_cholesky(gram, count))
    return reduce(np.matmul, reversed(factors)), sum_sq


def _shifted_cholesky(gram: np.ndarray, count: int) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram + shift * I``, with a shift just above the rounding error bound."""
    shift = 11 * (sqrt(count) + len(gram)) * _EPSILON * np.trace(gram) - 2 * min(
        np.linalg.eigvalsh(gram)[0], 0
    )
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def _solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper == rows`` by recursive block substitution, so that most of the work is matrix products."""
    if len(upper) == 1:
        return rows / upper[0, 0]
    half = len(upper) // 2
    left = _solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            _solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def _identity_error(rows: DataFrame, whitening: Whitening) -> float:
    def compute_moment_sums(batch: np.ndarray) -> np.ndarray:
        whitened = whitening.project(batch)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    moments = (
        distributed_sum(rows, len(whitening.sums), compute_moment_sums)
        / whitening.count
    )
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
