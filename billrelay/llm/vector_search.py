"""Exact top-k inner-product search by columnar branch and bound.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one pair of blocks.
It stores the candidates in columnar layout, one row per dimension, and accumulates scores over a few dimensions
at a time. The contribution of the remaining dimensions is bounded by the product of the two vectors' remaining
norms. Pairs that can no longer reach the query's k-th best score are pruned, and the rest are compacted so that
later dimensions are read only for them. Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed
Data" (2002).

Neither side is broadcast or collected, and each task emits at most k rows per query.
"""

from math import ceil
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from billrelay.llm.batches import as_column

_DIMENSIONS_PER_STEP = 16
_QUERY_BATCH_SIZE = 128
_NARROWEST_STRIP, _WIDEST_STRIP = 64, 2048
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering those pairs.
_COMPACTION_THRESHOLD = 0.05
_ROUNDING_MARGIN = 1e-9


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN component."""
    is_finite = forall(
        as_column(vector), lambda x: F.abs(x.cast("double")) < float("inf")
    )
    return coalesce(is_finite, lit(False))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's k highest inner products.

    Ties are broken by the smaller id. If both sides hold integers, scores are longs and are exact within that
    type's range; otherwise they are doubles. Each block holds about ``block_values`` components, or fewer if
    needed to use all cores.

    Rows with a null id or a vector that fails :func:`is_finite_vector` are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Short vectors are zero-padded; oversized vectors are scored in full without padding
    the others to match. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type = "long" if is_integral else "double"
    inputs = [
        df.filter(col("id").isNotNull() & is_finite_vector("vector")) for df in inputs
    ]
    shapes = [df.agg(count("*"), F.ceil(avg(size("vector")))).first() for df in inputs]
    dimensions = max(1, min(avg_length or 0 for _, avg_length in shapes))
    query_blocks, candidate_blocks = (
        max(1, ceil(row_count * dimensions / block_values)) for row_count, _ in shapes
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    chunk_count = shapes[1][0] // _WIDEST_STRIP
    candidate_blocks = max(
        candidate_blocks, min(ceil(parallelism / query_blocks), chunk_count)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        block_count: int,
        other_block_col: str,
        other_block_count: int,
    ):
        zeros = array_repeat(lit(0), dimensions - size("vector"))
        padded = concat(col("vector").cast(f"array<{score_type}>"), zeros)
        return (
            df.groupBy("id")
            .agg(F.min(padded).alias("vector"))
            .withColumn(block_col, pmod(F.hash("id"), lit(block_count)))
            .withColumn(
                other_block_col, explode(sequence(lit(0), lit(other_block_count - 1)))
            )
            .groupBy("query_block", "candidate_block")
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search(
            tile_queries, tile_candidates.sort_by("id"), dimensions, k, skip_own_id
        )

    tile_results = (
        group_by_tile(
            inputs[0], "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_tile(
                inputs[1],
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class _VectorBlock:
    """Vectors in columnar layout, with each vector's remaining norm before every step.

    Components beyond ``dimensions`` form a vector's tail, which is included in the norms but never read in a step.
    """

    def __init__(
        self, table: pa.Table, dimensions: int, order: np.ndarray | None = None
    ) -> None:
        self.ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks()
        self.rows = (
            pc.list_slice(vectors, 0, dimensions)
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        self.has_tail = vectors.value_lengths().to_numpy() > dimensions
        self.whole = {
            row: vectors[row].values.to_numpy()
            for row in np.flatnonzero(self.has_tail).tolist()
        }
        tail_energy = np.zeros(len(self.ids))
        tail_energy[self.has_tail] = [
            np.square(vec[dimensions:], dtype=np.float64).sum()
            for vec in self.whole.values()
        ]
        squares = np.square(self.rows, dtype=np.float64).T
        # Order dimensions by descending energy (sum of squares), so that the bounds tighten early.
        self.order = np.argsort(-squares.sum(axis=1)) if order is None else order
        self.columns = np.ascontiguousarray(self.rows.T[self.order], np.float64)
        energy = np.add.reduceat(
            squares[self.order], np.arange(0, dimensions, _DIMENSIONS_PER_STEP)
        )
        self.norms_left = np.sqrt(
            np.vstack([energy[::-1].cumsum(axis=0)[::-1], np.zeros(len(self.ids))])
            + tail_energy
        )


def _search(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top k candidates for each query. ``candidates`` must be sorted by id."""
    block = _VectorBlock(candidates, dimensions)
    batches = (
        queries.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, max(1, len(queries)), _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        _scan_top_k(_VectorBlock(batch, dimensions, block.order), block, k, skip_own_id)
        for batch in batches
    )


def _scan_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, skip_own_id: bool
) -> pa.Table:
    """Scan the candidates in growing chunks. Early chunks are small, since they only seed the pruning thresholds."""
    query_idx, cand_idx = np.empty((2, 0), np.int64)
    scores = np.empty(0, candidates.rows.dtype)
    thresholds = np.full(len(queries.ids), -np.inf)
    start, chunk_size = 0, _NARROWEST_STRIP
    while start < len(candidates.ids):
        new_query_idx, new_cand_idx = _prune_candidates(
            queries, candidates, slice(start, start + chunk_size), thresholds
        )
        if skip_own_id:
            not_self = queries.ids[new_query_idx] != candidates.ids[new_cand_idx]
            new_query_idx = new_query_idx[not_self]
            new_cand_idx = new_cand_idx[not_self]
        scores = np.concatenate(
            [
                scores,
                _compute_exact_scores(queries, candidates, new_query_idx, new_cand_idx),
            ]
        )
        query_idx, cand_idx = np.concatenate(
            [query_idx, new_query_idx]
        ), np.concatenate([cand_idx, new_cand_idx])

        order = np.lexsort((cand_idx, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == k - 1]
        thresholds[query_idx[kth]] = scores[kth]
        query_idx, cand_idx, scores = (
            values[order[ranks < k]] for values in (query_idx, cand_idx, scores)
        )
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _WIDEST_STRIP)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[cand_idx],
            "score": scores,
        }
    )


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    chunk: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the query and candidate indices of pairs in ``chunk`` whose score may reach the query's threshold."""
    columns = candidates.columns[:, chunk]
    norms_left = candidates.norms_left[:, chunk]
    cutoffs = (
        thresholds - _ROUNDING_MARGIN * queries.norms_left[0] * norms_left[0].max()
    )
    steps = enumerate(
        (
            slice(d, d + _DIMENSIONS_PER_STEP)
            for d in range(0, len(columns), _DIMENSIONS_PER_STEP)
        ),
        1,
    )

    partial = np.zeros((len(cutoffs), columns.shape[1]))
    for step, dim_slice in steps:
        partial += queries.columns[dim_slice].T @ columns[dim_slice]
        active = (
            partial + np.outer(queries.norms_left[step], norms_left[step])
            >= cutoffs[:, None]
        )
        if np.count_nonzero(active) <= _COMPACTION_THRESHOLD * active.size:
            break
    (query_idx, cand_idx), partial = np.nonzero(active), partial[active]
    for step, dim_slice in steps:
        partial += np.einsum(
            "dp,dp->p",
            queries.columns[dim_slice][:, query_idx],
            columns[dim_slice][:, cand_idx],
        )
        active = (
            partial + queries.norms_left[step][query_idx] * norms_left[step][cand_idx]
            >= cutoffs[query_idx]
        )
        query_idx = query_idx[active]
        cand_idx = cand_idx[active]
        partial = partial[active]
    return query_idx, cand_idx + chunk.start


def _compute_exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query_idx: np.ndarray,
    cand_idx: np.ndarray,
) -> np.ndarray:
    """Compute scores in the vectors' original dtype and dimension order, so that equal vectors tie across blocks."""
    scores = np.empty(len(query_idx), candidates.rows.dtype)
    int64_max = np.iinfo(np.int64).max
    may_overflow = (
        queries.norms_left[0][query_idx] * candidates.norms_left[0][cand_idx]
        > int64_max / 2
    )
    for start in range(0, len(query_idx), _WIDEST_STRIP):
        chunk = slice(start, start + _WIDEST_STRIP)
        left = queries.rows[query_idx[chunk]]
        right = candidates.rows[cand_idx[chunk]]
        if scores.dtype == np.int64 and may_overflow[chunk].any():
            scores[chunk] = np.clip(
                (left.astype(object) * right).sum(axis=1), -int64_max, int64_max
            )
        else:
            scores[chunk] = (left * right).sum(axis=1)
    for pair in np.flatnonzero(
        queries.has_tail[query_idx] & candidates.has_tail[cand_idx]
    ):
        score = sum(
            map(
                mul,
                queries.whole[query_idx[pair]].tolist(),
                candidates.whole[cand_idx[pair]].tolist(),
            )
        )
        scores[pair] = (
            min(max(score, -int64_max), int64_max)
            if scores.dtype == np.int64
            else score
        )
    return scores
