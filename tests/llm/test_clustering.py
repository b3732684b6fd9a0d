"""Tests that distance bounds prune scans while producing the same result as standard k-means."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from billrelay.llm import clustering
from billrelay.llm.clustering import cluster_vectors
from billrelay.llm.drift import distance_decrease_bound
from billrelay.llm.matrices import quantize
from tests.support import bag

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def table(spark, points, partitions=3):
    return spark.createDataFrame(list(enumerate(points)), VECTOR_SCHEMA).repartition(
        partitions
    )


def reference_k_means(points, k, rounds):
    """Run brute-force integer k-means and return the final centroids and each point's cluster and squared distance."""
    seed_ids = sorted(
        range(len(points)),
        key=lambda vec_id: hashlib.sha256(f"0:{vec_id}".encode()).hexdigest(),
    )
    centroids = [points[vec_id] for vec_id in seed_ids[:k]]

    def find_nearest(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        assignments = [find_nearest(point)[0] for point in points]
        for cluster_id in set(assignments):
            members = [
                point
                for point, cluster in zip(points, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest(point)) for vec_id, point in enumerate(points)
    ]


@pytest.mark.parametrize(
    "dimensions, extent",
    [(2, 1000), (3, 2), (40, 50), (2, 1 << 27)],
    ids=["plane", "ties", "wide", "beyond doubles"],
)
def test_matches_reference_k_means(spark, dimensions, extent):
    points = (
        np.random.default_rng(1).integers(-extent, extent, (300, dimensions)).tolist()
    )
    points += [points[0]] * 150
    centroids, members = reference_k_means(points, 9, rounds=5)
    result = cluster_vectors(table(spark, points), 9, dimensions, rounds=5)
    assert result.centroids == centroids
    assert sorted(bag(result.members)) == members
    assert result.sizes == [
        sum(cluster == i for _, cluster, _ in members) for i in range(9)
    ]
    assert result.inertias == [
        sum(sq_dist for _, cluster, sq_dist in members if cluster == i)
        for i in range(9)
    ]


def test_distance_decrease_bound_holds_and_is_tight_for_distant_centroids():
    rng = np.random.default_rng(2)
    old = rng.normal(size=(2000, 3)) * rng.choice([0.5, 3, 300], (2000, 1))
    new = old + rng.normal(size=old.shape) * rng.choice([0, 0.1, 5], (2000, 1))
    directions = rng.normal(size=(1500, 1, 3))
    points = (
        directions
        / np.linalg.norm(directions, axis=2, keepdims=True)
        * rng.choice([1, 0.6], (1500, 1, 1))
    )
    decreases = (
        np.linalg.norm(points - old, axis=2) - np.linalg.norm(points - new, axis=2)
    ).max(axis=0)

    bounds = distance_decrease_bound(np.zeros(3), 1.0, old, new)
    drifts = np.linalg.norm(new - old, axis=1)
    assert (decreases <= bounds + 1e-12).all() and (bounds <= drifts).all()
    is_distant = np.linalg.norm(old, axis=1) > 200
    assert (bounds - decreases <= 0.05 * drifts)[is_distant].all() and (
        bounds < 0
    ).any()


def test_geometric_bounds_prune_more_scans_than_max_drift_bounds(spark, monkeypatch):
    def compute_max_drift(old, new, radii, clusters):
        drifts = np.linalg.norm(new - old, axis=1)
        return np.array(
            [
                np.full(radii.shape[1], np.delete(drifts, cluster).max())
                for cluster in clusters
            ]
        )

    df = table(
        spark,
        np.random.default_rng(3).integers(0, 10_000, (3000, 2)).tolist(),
        partitions=1,
    )
    tight = cluster_vectors(df, 30, 2, rounds=6)
    monkeypatch.setattr(clustering, "loosening", compute_max_drift)
    loose = cluster_vectors(df, 30, 2, rounds=6)
    assert tight.centroids == loose.centroids
    assert (
        tight.scanned[0] == 3000
        and sum(tight.scanned[1:]) < 0.9 * sum(loose.scanned[1:]) < 6 * 3000
    )


def test_outliers_do_not_loosen_bounds_for_other_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.integers(0, [10_000, 10_000, 1], (3000, 3))
    points[:120, 2] = rng.choice([-5000, 5000], 120)
    df = table(spark, points.tolist(), partitions=1)
    initial_centroids = points[-30:].tolist()
    nested_radii = cluster_vectors(df, 30, 3, rounds=5, start=initial_centroids)
    monkeypatch.setattr(clustering, "_NEST", np.ones(1))
    single_radius = cluster_vectors(df, 30, 3, rounds=5, start=initial_centroids)
    assert (nested_radii.centroids, bag(nested_radii.members)) == (
        single_radius.centroids,
        bag(single_radius.members),
    )
    assert sum(nested_radii.scanned[1:]) < 0.9 * sum(single_radius.scanned[1:])


def test_distributed_bound_computation_prunes_the_same_scans(spark, monkeypatch):
    points = np.random.default_rng(4).integers(0, 10_000, (600, 2)).tolist()
    df = table(spark, points, partitions=1)
    baseline = cluster_vectors(df, 20, 2, rounds=2)
    monkeypatch.setattr(clustering, "_GEOMETRY_PER_TASK", 5000)
    distributed = cluster_vectors(df, 20, 2, rounds=2)
    assert (
        distributed.centroids,
        sorted(bag(distributed.members)),
    ) == reference_k_means(points, 20, rounds=2)
    assert distributed.scanned == baseline.scanned and distributed.scanned[-1] < len(
        points
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (None, [-3, 0]),
        (2, None),
        (3, [1, None]),
        (4, []),
        (5, [7] * 200_000),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        {"tally": lit(1), "vector": lit(2), "id": lit(3)}
    )
    result = cluster_vectors(df.coalesce(2), 5, 2, rounds=9)
    assert (result.centroids, result.sizes, result.scanned) == (
        [[0, 0], [0, 0], [-3, 0]],
        [2, 0, 1],
        [3],
    )
    assert bag(result.members) == {(1, 0, 0): 2, (None, 2, 0): 1}

    empty_result = cluster_vectors(df.limit(0), 5, 2, rounds=2)
    assert (
        empty_result.members.collect(),
        empty_result.centroids,
        empty_result.inertia,
    ) == ([], [], 0)


def test_uses_initial_centroids_and_returns_null_on_distance_overflow(spark):
    float_df = spark.createDataFrame(
        [(1, [-0.3]), (2, [1e30])], "vec_id long, embedding array<float>"
    ).coalesce(1)
    result = cluster_vectors(
        float_df.withColumn("embedding", quantize("embedding", 4)),
        2,
        1,
        0,
        start=[[0], [9]],
    )
    assert bag(result.members) == {(1, 0, 4): 1, (2, 1, None): 1}
    assert (result.inertias, result.inertia) == ([4, None], None)
    with pytest.raises(ValueError, match="integers"):
        cluster_vectors(float_df, 2, 1, 0)
