"""Bounds on how much a centroid update can reduce that centroid's distance to any vector in another cluster.

The triangle inequality bounds the decrease by the full drift, as if every centroid moved directly toward every
vector. A cluster's bounding sphere gives a tighter bound. The sphere's center and the old and new centroid positions
span a plane that contains the point of greatest decrease. In that plane, points with equal decrease form a
hyperbola with the two positions as foci, and the tangent to the sphere gives the bounding hyperbola. A centroid
that moves past a cluster loosens its lower bound only slightly, and one that moves away raises it.

Based on Ryšavý and Hamerly, "Geometric Methods to Accelerate k-Means Algorithms" (2016).
"""

import numpy as np

# Safety margin applied to every angle, since arccos is only accurate to about 1e-8 near -1 and 1.
_ANGLE_MARGIN = 1e-6


def distance_decrease_bound(
    center: np.ndarray, radius: float | np.ndarray, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Return, per centroid, an upper bound on ``|x - old| - |x - new|`` over all x within ``radius`` of ``center``.

    The bound never exceeds the centroid's drift, and is negative if the centroid moved away from the entire sphere.
    Passing a column vector of radii returns one row of bounds per radius.
    """
    shifts = new - old
    drifts = np.linalg.norm(shifts, axis=1)

    def compute_max_cosine(apexes: np.ndarray) -> np.ndarray:
        """Return the cosine of the smallest angle between each shift and any ray from its apex into the sphere."""
        to_center = center - apexes
        distances = np.linalg.norm(to_center, axis=1)
        is_outside = (distances > radius * (1 + _ANGLE_MARGIN)) & (drifts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            center_angle = np.arccos(
                np.clip(
                    np.einsum("kd,kd->k", to_center, shifts) / (distances * drifts),
                    -1,
                    1,
                )
            )
            tangent_angle = center_angle - np.arcsin(radius / distances) - _ANGLE_MARGIN
        return np.where(is_outside, np.cos(np.maximum(tangent_angle, 0)), 1.0)

    # Ahead of the shift's midpoint, a hyperbola lies within its asymptotes. Behind it, distance is convex in the shift.
    return drifts * np.minimum(
        np.maximum(compute_max_cosine(old + shifts / 2), 0), compute_max_cosine(old)
    )


def loosening(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Bound the decrease in distance to the nearest other centroid, for each sphere of each given cluster.

    ``radii`` has one row per centroid, containing the radii of its spheres.
    """
    decreases = np.zeros((len(cluster_ids), radii.shape[1]))
    for i, cluster in enumerate(cluster_ids):
        bounds = np.delete(
            distance_decrease_bound(old[cluster], radii[cluster, :, None], old, new),
            cluster,
            axis=1,
        )
        decreases[i] = bounds.max(axis=1) if bounds.size else 0.0
    return decreases


def half_gaps(centroids: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
    """Return half of each given centroid's nearest-neighbor distance. A vector within it has no closer centroid."""
    gaps = (
        np.delete(np.linalg.norm(centroids - centroids[cluster], axis=1), cluster)
        for cluster in cluster_ids
    )
    return np.array([distances.min(initial=np.inf) / 2 for distances in gaps])
