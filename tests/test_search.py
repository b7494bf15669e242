import re

import numpy as np
import pytest

from carestrata.operators import matrices
from tests import brute_force
from tests.support import (
    records,
    collect_tuples,
)


def load_embeddings(source_dir: str) -> tuple[dict, dict]:
    return (
        brute_force.get_valid_vectors(records(source_dir, "questions"), "question_id"),
        brute_force.get_valid_vectors(
            records(source_dir, "guideline_passages"), "passage_id"
        ),
    )


def assert_valid_hits_with_high_recall(
    hits_df, queries: dict, items: dict, skip_self: bool = False
) -> None:
    """Assert that hits are complete, sorted and unique, with correct distances and recall >= 0.9."""
    actual = collect_tuples(hits_df)
    exact = sorted(brute_force.find_nearest_neighbours(queries, items, 4, skip_self))
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in exact]
    assert actual == sorted(actual, key=lambda hit: (hit[0], hit[3], hit[2]))
    assert len({(query, item) for query, _, item, _ in actual}) == len(actual)
    true_distances = [
        ((queries[query] - items[item]) ** 2).sum() for query, _, item, _ in actual
    ]
    assert np.allclose([hit[3] for hit in actual], true_distances, rtol=1e-12, atol=0)
    assert not skip_self or all(query != item for query, _, item, _ in actual)
    kth_distance = {query: distance for query, _, _, distance in exact}
    assert (
        np.mean(
            [
                distance <= kth_distance[query] + 1e-12
                for query, _, _, distance in actual
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("offset", [0.0, 1e7])
@pytest.mark.parametrize(("size", "k"), [(1, 4), (3, 3), (17, 4), (500, 1), (500, 9)])
def test_find_k_nearest_is_exact_despite_ties_outliers_and_rounding(size, k, offset):
    rng = np.random.default_rng(size)
    items, queries = (rng.integers(-1, 2, (n, 4)) / 8 + offset for n in (size, 80))
    items[size // 2] = 1e30
    actual = zip(
        *(column.tolist() for column in matrices.find_k_nearest(queries, items, k)),
        strict=True
    )
    assert list(actual) == brute_force.find_nearest_neighbours(
        dict(enumerate(queries)), dict(enumerate(items)), k
    )
