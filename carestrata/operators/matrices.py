"""NumPy routines that a task applies to one batch of vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DISTANCES_PER_BLOCK = 1 << 19
_MIN_ROWS_PER_BLOCK = 32

RELATIVE_TOLERANCE = 1e-10
"""A safe bound on the rounding error of a distance computed by matrix multiplication."""


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def iter_distance_blocks(points: np.ndarray, targets: np.ndarray):
    """Yield ``(row slice, squared distances)`` from each block of ``points`` to all ``targets``.

    Each block is computed with one matrix multiplication of bounded size.
    """
    right = np.column_stack(
        [-2 * targets, squared_norms(targets), np.ones(len(targets))]
    ).T
    left = np.column_stack([points, np.ones(len(points)), squared_norms(points)])
    block_size = max(_MIN_ROWS_PER_BLOCK, _DISTANCES_PER_BLOCK // len(targets))
    for start in range(0, len(points), block_size):
        row_slice = slice(start, start + block_size)
        yield row_slice, left[row_slice] @ right


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    blocks = iter_distance_blocks(points, centroids)
    return np.concatenate([distances.argmin(axis=1) for _, distances in blocks])


def find_k_nearest(
    queries: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return exact nearest neighbours as ``(query row, 1-based rank, item row, squared distance)``.

    Matrix multiplication only selects candidates. Distances are then recomputed from the vector
    differences, so identical vectors tie exactly. Ties are broken by the lowest item index.
    """
    # The k-th smallest minimum over disjoint item segments is an upper bound on the k-th distance.
    segment_starts = np.arange(0, len(items), max(1, len(items) // (4 * k)))
    kth = min(k, len(segment_starts)) - 1
    query_sq_norms = squared_norms(queries)
    hits = []
    for row_slice, approx in iter_distance_blocks(queries, items):
        bound = np.partition(
            np.minimum.reduceat(approx, segment_starts, axis=1), kth, axis=1
        )[:, kth]
        bound += RELATIVE_TOLERANCE * (query_sq_norms[row_slice] + np.abs(bound))
        query_idx, item_idx = np.divmod(
            np.flatnonzero(approx <= bound[:, None]), len(items)
        )
        query_idx += row_slice.start
        batches = np.array_split(np.arange(len(query_idx)), 1 + len(query_idx) // 4096)
        exact = np.concatenate(
            [squared_norms(queries[query_idx[b]] - items[item_idx[b]]) for b in batches]
        )
        order = np.lexsort((item_idx, exact, query_idx))
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        top_k = order[rank <= k]
        hits.append((query_idx[top_k], rank[rank <= k], item_idx[top_k], exact[top_k]))
    return tuple(np.concatenate(column) for column in zip(*hits, strict=True))
