"""K-means clustering with multiple restarts to reduce sensitivity to initialization."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINE_CLUSTERS_PER_CLUSTER = 16
N_RESTARTS = 100
MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE = 1e-4


def vectors(values: np.ndarray) -> Column:
    """Convert a NumPy matrix to a literal array of vectors."""
    return F.from_json(F.lit(str(values.tolist())), "array<array<double>>")


def squared_distance(left: str | Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two numeric arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def nearest_centroid(features: str, centroids: np.ndarray) -> Column:
    """Return the zero-based index of the centroid closest to each row's features."""
    distances = F.transform(
        vectors(centroids),
        lambda centroid, index: F.struct(
            squared_distance(features, centroid), index.alias("index")
        ),
    )
    return F.array_min(distances)["index"]


def _fit_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means++ with restarts on a small set of weighted points and return the lowest-cost centroids."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        sampling_weights, seed_indices = weights, []
        while len(seed_indices) < k and sampling_weights.any():
            seed_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[seed_indices]).min(
                axis=1
            )
        centroids, previous = points[seed_indices], None
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            member_weights = member_weights[member_weights.any(axis=1)]
            centroids, previous = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (fit_once() for _ in range(N_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def k_means(
    df: DataFrame, features: str, n_features: int, k: int, seed: int = 0
) -> tuple[Column, np.ndarray]:
    """Cluster rows by a numeric array column of length ``n_features``.

    Returns the cluster assignment column and the exact mean of each cluster. MLlib first summarizes
    the data as many fine-grained clusters, which are cheap to recluster with many restarts. The best
    result is then refined on the full dataset. ``df`` is read several times and should be materialized.
    """
    if df.isEmpty():
        return F.lit(None).cast("int"), np.empty((0, n_features))
    # Only the row solver handles having fewer distinct rows than clusters.
    estimator = KMeans(
        k=k * FINE_CLUSTERS_PER_CLUSTER, maxIter=3, seed=seed, solver="row"
    )
    fine_model = estimator.fit(df.select(array_to_vector(features).alias("features")))
    fine_centroids = np.array(fine_model.clusterCenters())
    means = _fit_weighted_k_means(
        fine_centroids,
        np.array(fine_model.summary.clusterSizes[: len(fine_centroids)], dtype=float),
        k,
        seed,
    )
    mean_vector = F.expr(
        f"array({', '.join(f'avg({features}[{index}])' for index in range(n_features))})"
    )
    for _ in range(MAX_ITERATIONS):
        centroids = means.copy()
        cluster = nearest_centroid(features, means)
        for index, mean in df.groupBy(cluster).agg(mean_vector).collect():
            means[index] = mean
        if (
            np.abs(means - centroids).max()
            <= CONVERGENCE_TOLERANCE * np.abs(centroids).max()
        ):
            break
    return cluster, means
