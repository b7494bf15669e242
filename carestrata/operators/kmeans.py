"""K-means over a ``vector`` column, with results independent of the input partitioning.

MLlib's estimator runs a single partition-dependent initialization, does not accept initial
centroids, and tests convergence on centroid movement rather than on cluster reassignments. Here,
candidates are sampled from all rows, as in k-means|| (Bahmani et al., 2012). Several
initializations are built from them and scored on all rows, and the best is refined with Lloyd
iterations. Only centroids are collected and broadcast.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from carestrata.operators.matrices import (
    as_matrix,
    as_vectors,
    find_nearest_centroids,
    squared_norms,
)

INIT_PASSES = 3
OVERSAMPLING_FACTOR = 16
INIT_RESTARTS = 8
INIT_MAX_ITERATIONS = 25
SETTLED_SHARE = 0.99
MAX_ITERATIONS = 100


class ConvergenceWarning(RuntimeWarning):
    """K-means reached the iteration limit before cluster assignments converged."""


class IterationResult(NamedTuple):
    """Cluster means, cluster sizes and the number of reassigned points from one Lloyd iteration."""

    means: np.ndarray
    sizes: np.ndarray
    moved: int


def run_kmeans(
    points: DataFrame, key: str, k: int, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a zero-based cluster ID, ``cell``, and the squared ``distance`` to the cluster mean.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer. ``key``
    identifies a row. ``points`` is read once per iteration, so it should be materialized or cheap
    to compute. Emits a :class:`ConvergenceWarning` if more than 1% of the points are still being
    reassigned after ``max_passes`` iterations.
    """
    centroids = _init_centroids(points, key, k)
    if centroids is None:
        return points.withColumns({"cell": lit(0), "distance": lit(0.0)})
    result = run_lloyd_iteration(points, centroids)
    for _ in range(max_passes):
        means = result.means.copy()
        is_empty = result.sizes == 0
        if is_empty.any():
            means[is_empty] = _find_farthest_points(
                points, means[~is_empty], int(is_empty.sum())
            )
        next_result = run_lloyd_iteration(points, means, before=centroids)
        if (
            not is_empty.any()
            and next_result.moved <= (1 - SETTLED_SHARE) * result.sizes.sum()
        ):
            break
        centroids, result = means, next_result
    else:
        message = f"{result.moved} points still moved in pass {max_passes} of k-means"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return assign_clusters(points, centroids, measure_from=result.means)


def assign_clusters(
    points: DataFrame, centroids: np.ndarray, measure_from: np.ndarray | None = None
) -> DataFrame:
    """Add the index of the nearest centroid, ``cell``, and the squared ``distance`` to it.

    With ``measure_from``, the distance is measured to the cluster's row of that matrix instead.
    """
    reference_points = centroids if measure_from is None else measure_from
    centroids_bc = points.sparkSession.sparkContext.broadcast(
        (centroids, reference_points)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment_centroids, distance_centroids = centroids_bc.value
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            labels = find_nearest_centroids(vectors, assignment_centroids)
            labeled_batch = batch.append_column("cell", pa.array(labels, pa.int32()))
            distances = squared_norms(vectors - distance_centroids[labels])
            yield labeled_batch.append_column("distance", pa.array(distances))

    schema = (
        StructType(list(points.schema)).add("cell", "integer").add("distance", "double")
    )
    return points.mapInArrow(assign_partition, schema)


def run_lloyd_iteration(
    points: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None
) -> IterationResult:
    """Compute the mean of the points nearest each centroid. An empty cluster keeps its centroid.

    Each task pre-aggregates its points, so the shuffle size does not depend on cluster size.
    A point counts as moved if the previous centroids, ``before``, assign it to another cluster.
    """
    centroids_bc = points.sparkSession.sparkContext.broadcast((centroids, before))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centroids_bc.value
        sums = np.zeros((len(current), current.shape[1] + 2))
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            labels = find_nearest_centroids(vectors, current)
            moved = labels != (
                labels
                if previous is None
                else find_nearest_centroids(vectors, previous)
            )
            sums += _sum_by_cluster(
                labels,
                np.column_stack([np.ones(len(labels)), moved, vectors]),
                len(current),
            )
        non_empty = np.flatnonzero(sums[:, 0])
        yield pa.record_batch({"cell": non_empty, "sums": as_vectors(sums[non_empty])})

    totals = (
        points.select("vector")
        .mapInArrow(compute_partial_sums, "cell long, sums array<double>")
        .select("cell", posexplode("sums"))
        .groupBy("cell", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    cluster_stats = np.zeros((len(centroids), centroids.shape[1] + 2))
    cluster_stats[totals["cell"].to_numpy(), totals["pos"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    sizes = cluster_stats[:, :1]
    means = np.divide(
        cluster_stats[:, 2:], sizes, out=centroids.copy(), where=sizes > 0
    )
    return IterationResult(means, sizes.ravel(), int(cluster_stats[:, 1].sum()))


def sample_vectors(
    points: DataFrame, key: str, sample_size: int, total_rows: int = 0
) -> np.ndarray | None:
    """Sample up to ``sample_size`` vectors by a hash of ``key``. Return None if there are no rows.

    If ``total_rows`` is given, rows are prefiltered so each partition sends only its share.
    """
    candidate_df = (
        points.filter(
            _deterministic_uniform(key) <= (2 * sample_size + 100) / total_rows
        )
        if total_rows
        else points
    )
    sample = (
        candidate_df.orderBy(_deterministic_uniform(key), key)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return as_matrix(sample["vector"]) if sample.num_rows else None


def _deterministic_uniform(key: str, seed: int = 0) -> Column:
    """Return a uniform value in (0, 1] that, unlike ``rand``, is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 11) + 1) / 2.0**53


def _init_centroids(points: DataFrame, key: str, k: int) -> np.ndarray | None:
    candidates = _sample_candidates(points, key, k)
    if candidates is None:
        return None
    means, sizes, _ = run_lloyd_iteration(points, candidates)
    non_empty = sizes > 0
    centroid_sets = [
        _fit_weighted_kmeans(means[non_empty], sizes[non_empty], k, seed)
        for seed in range(INIT_RESTARTS)
    ]
    return centroid_sets[
        _compute_costs(points, centroid_sets).astype(np.float32).argmin()
    ]


def _sample_candidates(points: DataFrame, key: str, k: int) -> np.ndarray | None:
    """Sample distinct vectors in passes, weighted by squared distance to the nearest candidate."""
    samples_per_pass = OVERSAMPLING_FACTOR * k
    candidates = sample_vectors(points, key, samples_per_pass)
    if candidates is None:
        return None
    candidates = np.unique(candidates, axis=0)
    num_passes = 1
    while num_passes < INIT_PASSES or len(candidates) < k:
        remaining_df = assign_clusters(points.select(key, "vector"), candidates).filter(
            col("distance") > 0
        )
        sampling_key = -log(_deterministic_uniform(key, num_passes)) / col("distance")
        sample = (
            remaining_df.orderBy(sampling_key, key)
            .limit(samples_per_pass)
            .select("vector")
            .toArrow()
        )
        merged_candidates = np.unique(
            np.vstack([candidates, *sample["vector"].to_numpy()]), axis=0
        )
        if len(merged_candidates) == len(candidates):
            break
        candidates = merged_candidates
        num_passes = num_passes + 1
    return candidates


def _compute_costs(points: DataFrame, centroid_sets: list[np.ndarray]) -> np.ndarray:
    """Return the sum of squared distances to the nearest centroid, for each set of centroids."""

    def compute_partial_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            costs = [
                squared_norms(
                    vectors - centroids[find_nearest_centroids(vectors, centroids)]
                ).sum()
                for centroids in centroid_sets
            ]
            yield pa.record_batch(
                {"start": np.arange(len(centroid_sets)), "cost": costs}
            )

    costs_df = points.select("vector").mapInArrow(
        compute_partial_costs, "start long, cost double"
    )
    return (
        costs_df.groupBy("start")
        .sum("cost")
        .toArrow()
        .sort_by("start")
        .column(1)
        .to_numpy()
    )


def _find_farthest_points(
    points: DataFrame, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the ``n`` distinct vectors that are farthest from their nearest centroid."""

    def find_farthest_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            distances = squared_norms(
                vectors - centroids[find_nearest_centroids(vectors, centroids)]
            )
            top_indices = np.flatnonzero(distances >= np.unique(distances)[-n:][0])
            unique_vectors, first_indices = np.unique(
                vectors[top_indices], axis=0, return_index=True
            )
            yield pa.record_batch(
                {
                    "vector": as_vectors(unique_vectors),
                    "distance": distances[top_indices[first_indices]],
                }
            )

    candidate_df = points.select("vector").mapInArrow(
        find_farthest_per_batch, "vector array<double>, distance double"
    )
    farthest_df = candidate_df.distinct().orderBy(desc("distance"), "vector").limit(n)
    return as_matrix(farthest_df.toArrow()["vector"])


def _fit_weighted_kmeans(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit weighted k-means locally, seeded by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    centroid_indices = [rng.choice(len(sample), p=weights / weights.sum())]
    costs = weights * squared_norms(sample - sample[centroid_indices[0]])
    while len(centroid_indices) < k and costs.any():
        trials = {
            index: np.minimum(costs, weights * squared_norms(sample - sample[index]))
            for index in rng.choice(len(sample), size=4, p=costs / costs.sum())
        }
        best_index, costs = min(trials.items(), key=lambda trial: trial[1].sum())
        centroid_indices.append(best_index)
    centroids = sample[centroid_indices]
    weighted_sample = np.column_stack([weights, sample * weights[:, None]])
    for _ in range(INIT_MAX_ITERATIONS):
        sums = _sum_by_cluster(
            find_nearest_centroids(sample, centroids), weighted_sample, len(centroids)
        )
        means = np.divide(
            sums[:, 1:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids


def _sum_by_cluster(
    labels: np.ndarray, values: np.ndarray, num_clusters: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, column, num_clusters) for column in values.T]
    )
