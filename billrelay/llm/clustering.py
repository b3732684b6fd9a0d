"""k-means on integer vectors, with geometric bound updates that are tighter than the full centroid drift.

Each vector stores an upper bound on the distance to its assigned centroid and a lower bound on the distance to all
others. When the centroids move, ``drift`` uses each cluster's bounding sphere to compute how much its lower bounds
must decrease. A vector whose bounds still do not overlap keeps its assignment. The rest are ambiguous and are
compared exactly with every centroid. The result therefore matches Lloyd's algorithm, and integer arithmetic makes
it reproducible on any Spark cluster.

A cluster's radius tends to grow with its size, and a sphere that reaches a moving centroid gives no tighter bound.
Each cluster therefore has concentric spheres of decreasing radius, and a vector uses the smallest that contains it.

Each iteration is one pass over the vectors, which are never shuffled. Each task also computes partial aggregates
per cluster, and only those are combined. Each pass is checkpointed to shared storage, replacing the previous one,
so losing an executor only reruns that executor's tasks for one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from billrelay.llm.drift import half_gaps, loosening
from billrelay.llm.matrices import ARROW_EXACT_SUM, as_matrix, column_sums, max_abs
from billrelay.runtime import ScratchSpace

#: Maximum total number of centroid components (64 MB), since the centroids are sent to every task.
MAX_CENTROID_VALUES = 1 << 23

_DISTANCES_PER_BATCH = 1 << 22
# Approximate number of sphere and centroid components compared per task, which takes a few seconds.
_GEOMETRY_PER_TASK = 1 << 27
# Radii of a cluster's concentric spheres, as fractions of the distance to its farthest vector.
_NEST = 0.5 ** (np.arange(32) / 2)
# Bounds are doubles. Each step pads them by this fraction of the vectors' extent to absorb rounding error.
_ROUNDING_MARGIN = 1e-12

# A pass outputs one row per vector. Each task then emits one aggregate row per cluster, with the radius in ``upper``.
# Its ``tally`` holds the member count, the scanned count, the sum of squared distances and the component sums.
_PASS_SCHEMA = pa.schema(
    {
        "is_tally": pa.bool_(),
        "id": pa.int64(),
        "vector": pa.list_(pa.int64()),
        "cluster": pa.int32(),
        "upper": pa.float64(),
        "lower": pa.float64(),
        "distance": pa.int64(),
        "tally": pa.list_(ARROW_EXACT_SUM),
    }
)
_MEMBERS = 0
_SCANNED = 1
_INERTIA = 2
_COMPONENTS = slice(3, None)
_INT64_LIMIT = 2**63


@dataclass(frozen=True)
class Clustering:
    """k-means result. ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its centroid.

    ``centroids``, ``sizes`` and ``inertias`` (sums of squared distances) are indexed by cluster. ``scanned`` counts
    the vectors compared with all centroids in each assignment pass. Values that overflow a long are null.
    """

    members: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int | None]
    scanned: list[int]

    @property
    def inertia(self) -> int | None:
        """Sum of squared distances over all vectors."""
        return None if None in self.inertias else _long_or_none(sum(self.inertias))


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    *,
    seed: int = 0,
    start: Sequence[Sequence[int]] | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Run ``rounds`` k-means iterations and a final assignment pass. Convert floats with ``matrices.quantize`` first.

    Centroids are initialized from ``start``, or else from the first k vectors ordered by SHA-256 of ``<seed>:<id>``.
    Each iteration assigns every vector to its nearest centroid (lowest index on ties) and updates each centroid to
    the floored mean of its members. An empty cluster keeps its centroid. Iteration stops early on convergence.

    Vectors that are null, contain a null or do not have ``dimensions`` components are dropped. All other rows are
    used, including duplicates and rows with a null id; null ids sort last during initialization. With fewer than
    k vectors there is one centroid per vector, so empty input gives none. Other columns are ignored.
    """
    if k < 1 or dimensions < 1 or rounds < 0 or k * dimensions > MAX_CENTROID_VALUES:
        raise ValueError(
            f"k * dimensions must be from 1 to {MAX_CENTROID_VALUES}, and rounds not negative"
        )
    if start is not None and [len(centroid) for centroid in start] != [dimensions] * k:
        raise ValueError(f"start must be {k} centroids of {dimensions} components")
    df = vectors_df.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    if not isinstance(df.schema["vector"].dataType.elementType, IntegralType):
        raise ValueError(f"{vector_col} must hold integers")
    df = df.withColumn("vector", col("vector").cast("array<long>"))
    df = df.where((size("vector") == dimensions) & forall("vector", isnotnull))

    initial_centroids = _seeds(df, k, seed) if start is None else start
    step = _AssignmentPass(
        np.array(initial_centroids, np.int64).reshape(-1, dimensions)
    )
    scan_counts = []
    with ScratchSpace(vectors_df.sparkSession) as scratch:
        while True:
            df = scratch.keep(
                _filter_vector_rows(df).mapInArrow(
                    step.run, from_arrow_schema(_PASS_SCHEMA)
                ),
                instead_of=df,
            )
            stats, radii = _aggregate_cluster_stats(df, *step.centroids.shape)
            scan_counts.append(sum(stats[:, _SCANNED]))
            new_centroids = _floored_means(stats, step.centroids)
            if len(scan_counts) > rounds or np.array_equal(
                new_centroids, step.centroids
            ):
                break
            step = _AssignmentPass(
                new_centroids,
                _CentroidShift.between(
                    vectors_df.sparkSession, step.centroids, new_centroids, radii
                ),
            )
        members_df = _filter_vector_rows(scratch.hand_over(df)).selectExpr(
            "id AS vec_id", "cluster", "distance"
        )
    inertias = list(map(_long_or_none, stats[:, _INERTIA]))
    return Clustering(
        members_df,
        step.centroids.tolist(),
        stats[:, _MEMBERS].tolist(),
        inertias,
        scan_counts,
    )


def _long_or_none(number: int) -> int | None:
    return number if number < _INT64_LIMIT else None


def _seeds(rows: DataFrame, k: int, seed: int) -> list[list[int]]:
    digest = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    return [
        row.vector for row in rows.orderBy(digest.asc_nulls_last(), "vector").take(k)
    ]


def _filter_vector_rows(rows: DataFrame) -> DataFrame:
    return rows.where("NOT is_tally").drop("tally") if "tally" in rows.columns else rows


def _aggregate_cluster_stats(
    rows: DataFrame, k: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-cluster statistics and radii. Grouping by array element keeps a large cluster from being a hot key."""
    totals = (
        rows.where("is_tally")
        .select("cluster", "upper", posexplode("tally").alias("entry", "value"))
        .groupBy("cluster", "entry")
        .agg(F.sum("value").alias("value"), F.max("upper").alias("radius"))
        .toArrow()
    )
    stats = np.zeros((k, _COMPONENTS.start + dimensions), object)
    radii = np.zeros(k)
    cluster_ids = totals["cluster"].to_numpy()
    stats[cluster_ids, totals["entry"].to_numpy()] = list(
        map(int, totals["value"].to_pylist())
    )
    radii[cluster_ids] = totals["radius"].to_numpy()
    return stats, radii


def _floored_means(stats: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    new_centroids = centroids.copy()
    non_empty = np.flatnonzero(stats[:, _MEMBERS])
    new_centroids[non_empty] = (
        stats[non_empty, _COMPONENTS] // stats[non_empty, _MEMBERS, None]
    )
    return new_centroids


@dataclass(frozen=True)
class _CentroidShift:
    """Bound adjustments after a centroid update, for the vectors in each of a cluster's ``spheres``."""

    spheres: np.ndarray
    loosening: np.ndarray
    half_gaps: np.ndarray
    margin: float

    @classmethod
    def between(
        cls, spark: SparkSession, old: np.ndarray, new: np.ndarray, radii: np.ndarray
    ) -> _CentroidShift:
        """Compare every sphere with every centroid, distributing the work to executors if it exceeds one task."""
        margin = _ROUNDING_MARGIN * (
            radii.max() + max(max_abs(old), max_abs(new)) * old.shape[1]
        )
        old, new = old.astype(np.float64), new.astype(np.float64)
        spheres = np.outer(radii, _NEST[: MAX_CENTROID_VALUES // len(old)])

        def compute_bounds(cluster_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return loosening(
                old, new, spheres + margin, cluster_ids
            ) + margin, half_gaps(new, cluster_ids)

        def compute_partition_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                decreases, gaps = compute_bounds(batch["id"].to_numpy())
                yield pa.record_batch(
                    {"id": batch["id"], "falls": list(decreases), "gap": gaps}
                )

        n_tasks = -(-len(old) * (old.size + spheres.size) // _GEOMETRY_PER_TASK)
        if n_tasks == 1:
            return cls(spheres, *compute_bounds(np.arange(len(old))), margin)
        clusters_df = spark.range(len(old), numPartitions=n_tasks)
        bounds = (
            clusters_df.mapInArrow(
                compute_partition_bounds, "id long, falls array<double>, gap double"
            )
            .toArrow()
            .sort_by("id")
        )
        decreases = as_matrix(bounds["falls"].combine_chunks(), spheres.shape[1])
        return cls(spheres, decreases, bounds["gap"].to_numpy(), margin)

    def fall(self, cluster: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Return the decrease in each vector's lower bound, given its distance to its centroid before the update."""
        sphere_idx = (
            np.count_nonzero(self.spheres[cluster] >= distance[:, None], axis=1) - 1
        )
        return self.loosening[cluster, sphere_idx]


@dataclass(frozen=True)
class _AssignmentPass:
    """One assignment pass over the vectors. If ``move`` is None, there are no bounds yet and all are scanned."""

    centroids: np.ndarray
    move: _CentroidShift | None = None

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = self.centroids.shape
        stats = np.zeros((k, _COMPONENTS.start + dimensions), object)
        radii = np.zeros(k)
        for batch in batches:
            points = as_matrix(batch["vector"], dimensions)
            cluster, sq_distances, lower, scanned = self._assign(batch, points)
            upper = np.sqrt(sq_distances.astype(np.float64))
            np.maximum.at(radii, cluster, upper)
            distances = (
                np.minimum(sq_distances, _INT64_LIMIT)
                if sq_distances.dtype == object
                else sq_distances.astype(np.int64)
            )
            point_stats = np.column_stack(
                [np.ones(len(points), np.int64), scanned, distances, points]
            )
            order = np.argsort(cluster)
            cluster_ids, starts = np.unique(cluster[order], return_index=True)
            for cluster_id, members in zip(cluster_ids, np.split(order, starts[1:])):
                stats[cluster_id] += column_sums(point_stats[members])
            distances = (
                list(map(_long_or_none, distances))
                if distances.dtype == object
                else distances
            )
            yield _build_pass_batch(
                cluster,
                upper,
                id=batch["id"],
                vector=batch["vector"],
                lower=lower,
                distance=distances,
            )
        non_empty = np.flatnonzero(stats[:, _MEMBERS])
        yield _build_pass_batch(
            non_empty, radii[non_empty], tally=stats[non_empty].tolist()
        )

    def _assign(
        self, batch: pa.RecordBatch, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each vector's cluster, squared distance to its centroid, lower bound and whether it was scanned."""
        # Use doubles when they are exact, since they multiply fastest. Otherwise fall back to Python integers.
        fits_float64 = (max_abs(points) + max_abs(self.centroids)) ** 2 * points.shape[
            1
        ] < 2**53
        points, centroids = (
            values.astype(np.float64 if fits_float64 else object)
            for values in (points, self.centroids)
        )
        if self.move is None:
            cluster = np.zeros(len(points), np.int32)
            lower = np.zeros(len(points))
            sq_distances = np.zeros(len(points), points.dtype)
            needs_scan = np.ones(len(points), bool)
        else:
            cluster = batch["cluster"].to_numpy().copy()
            lower = batch["lower"].to_numpy() - self.move.fall(
                cluster, batch["upper"].to_numpy()
            )
            sq_distances = np.square(points - centroids[cluster]).sum(axis=1)
            upper = np.sqrt(sq_distances.astype(np.float64)) + self.move.margin
            needs_scan = upper >= np.maximum(lower, self.move.half_gaps[cluster])

        scan_idx = np.flatnonzero(needs_scan)
        chunk_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
        for chunk in np.split(scan_idx, range(chunk_size, len(scan_idx), chunk_size)):
            cluster[chunk], sq_distances[chunk], lower[chunk] = _scan(
                points[chunk], centroids
            )
        return cluster, sq_distances, lower, needs_scan


def _scan(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, the squared distance to it, and the distance to the second nearest."""
    sq_distances = (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )
    nearest = np.arange(len(points)), sq_distances.argmin(axis=1)
    other_sq_distances = sq_distances.astype(np.float64)
    other_sq_distances[nearest] = np.inf
    return nearest[1], sq_distances[nearest], np.sqrt(other_sq_distances.min(axis=1))


def _build_pass_batch(
    cluster: np.ndarray, upper: np.ndarray, **extra_cols
) -> pa.RecordBatch:
    """Build a record batch with ``_PASS_SCHEMA``, filling omitted columns with nulls."""
    cols = {
        "is_tally": np.full(len(cluster), "tally" in extra_cols),
        "cluster": cluster,
        "upper": upper,
        **extra_cols,
    }
    null_cols = {
        field.name: pa.nulls(len(cluster), field.type) for field in _PASS_SCHEMA
    }
    return pa.record_batch(null_cols | cols, _PASS_SCHEMA)
