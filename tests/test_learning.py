import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from carestrata.definitions import build_definition_sql
from carestrata.domain import LAB_TESTS
from carestrata.learning import queries
from carestrata.operators.frames import create_local_df
from carestrata.operators.kmeans import ConvergenceWarning, run_kmeans
from carestrata.sources.schemas import FEEDS
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    records,
    token,
    collect_tuples,
    write_sources,
)

CUTOFF = date(2024, 6, 30)
UNITS = {test.name: test.unit for test in LAB_TESTS}


def best_known_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across random restarts of standard k-means on all points."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(25):
            labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            unique_labels, labels = np.unique(labels, return_inverse=True)
            centroids = np.array(
                [
                    points[labels == label].mean(axis=0)
                    for label in range(len(unique_labels))
                ]
            )
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


def assert_good_clusters(result_df, vectors: dict, k: int) -> None:
    keys, labels, distances = map(
        np.array, zip(*collect_tuples(result_df), strict=True)
    )
    assert keys.tolist() == sorted(vectors)
    points = np.array([vectors[key] for key in keys])
    k = min(k, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(distances, squared_distances[np.arange(len(points)), labels])
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-9) >= 0.98
    assert distances.sum() <= 1.1 * best_known_cost(points, k) + 1e-9


@pytest.mark.parametrize("fixture", ["full_folder", "awkward_folder"])
def test_question_topics(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    vectors = brute_force.get_valid_vectors(records(folder, "questions"), "question_id")
    assert_good_clusters(queries.question_topics(spark, folder), vectors, 20)


@pytest.mark.parametrize("fixture", ["full_folder", "awkward_folder"])
def test_lab_profile_clusters(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    log_values = defaultdict(dict)
    with connect_duckdb(folder) as connection:
        latest_labs = connection.sql(build_definition_sql("latest_labs"))
        rows = latest_labs.select(
            "patient_id_raw, test_name, unit, result_value"
        ).fetchall()
    for patient_id, test, unit, value in rows:
        if (test, unit) in UNITS.items() and math.isfinite(value):
            log_values[token(patient_id)][test] = math.log1p(value)
    profiles = {
        key: [by_test[test] for test in UNITS]
        for key, by_test in log_values.items()
        if len(by_test) == 4
    }
    assert_good_clusters(queries.lab_profile_clusters(spark, folder), profiles, 4)


def run_clustering(spark, vectors: list, k: int, num_partitions: int = 3):
    points_df = create_local_df(
        spark, list(enumerate(vectors)), "key int, vector array<double>"
    )
    return run_kmeans(points_df.repartition(num_partitions), "key", k).drop("vector")


def test_rare_vectors_among_duplicates_get_separate_clusters(spark):
    vectors = [[0.1, 0.1]] * 30_000 + [[0.1, 0.2], [500.0, 0.0]]
    assert_good_clusters(run_clustering(spark, vectors, 4), dict(enumerate(vectors)), 4)


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 2)).tolist()
    assert_same_rows(
        run_clustering(spark, vectors, 5, 1),
        collect_tuples(run_clustering(spark, vectors, 5, 7)),
    )


def test_kmeans_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("carestrata.operators.kmeans.SETTLED_SHARE", 1.0)
    vectors = np.random.default_rng(0).normal(size=(3000, 8)).tolist()
    points_df = create_local_df(
        spark, list(enumerate(vectors)), "key int, vector array<double>"
    )
    with pytest.warns(ConvergenceWarning, match="still moved"):
        run_kmeans(points_df, "key", 5, max_passes=1)


def assert_calibrated_and_discriminative(
    rows: list[tuple[float, bool]], min_auc: float
) -> None:
    risks, outcomes = zip(*rows, strict=True)
    assert all(0 <= risk <= 1 for risk in risks)
    assert brute_force.area_under_roc(risks, outcomes) >= min_auc
    assert abs(np.mean(risks) - np.mean(outcomes)) <= 0.03


def test_churn_risk_on_held_out_patients(spark, full_folder):
    scored_df = queries.churn_risk(spark, full_folder)
    assert_matches_sql(
        scored_df.drop("risk"), build_definition_sql("churn_outcomes"), full_folder
    )
    assert_calibrated_and_discriminative(
        collect_tuples(scored_df.filter("held_out"), "risk", "churned"), 0.62
    )


def test_no_show_risk_on_visits_after_cutoff(spark, full_folder):
    scored_df = queries.no_show_risk(spark, full_folder)
    assert_matches_sql(
        scored_df.drop("risk"), build_definition_sql("no_show_outcomes"), full_folder
    )
    assert_calibrated_and_discriminative(
        collect_tuples(scored_df, "risk", "missed"), 0.65
    )


def test_risk_scores_do_not_leak_post_cutoff_data(spark, awkward_folder, tmp_path):
    tables = {feed: records(awkward_folder, feed) for feed in FEEDS}
    flipped_status = {"Completed": "No-Show", "No-Show": "Completed"}
    for patient in tables["patients"]:
        patient["is_active"] = not patient["is_active"]
    for subscription in tables["subscriptions"]:
        subscription["status"] = "Canceled"
    for visit in tables["clinical_visits"]:
        if visit["date"] and visit["date"] > CUTOFF:
            visit["status"] = flipped_status.get(visit["status"])
    tables["lab_results"] = [
        r for r in tables["lab_results"] if (r["date"] or CUTOFF) <= CUTOFF
    ]
    modified_folder = write_sources(tmp_path, **tables)
    for query, key in (
        (queries.churn_risk, "patient_token"),
        (queries.no_show_risk, "visit_id"),
    ):
        baseline = collect_tuples(query(spark, awkward_folder), key, "risk")
        assert_same_rows(query(spark, modified_folder).select(key, "risk"), baseline)


def group_lab_series(labs: list[dict]) -> dict[tuple, dict[date, list[dict]]]:
    """Group valid labs by patient, standard test and date, keeping series with 3+ dates."""
    series = defaultdict(lambda: defaultdict(list))
    for lab in labs:
        if (
            None
            not in (lab["lab_id"], lab["patient_id"], lab["date"], lab["result_value"])
            and (lab["test_name"], lab["unit"]) in UNITS.items()
            and 0 <= lab["result_value"] < math.inf
            and lab["date"].year <= 2024
        ):
            series[token(lab["patient_id"]), lab["test_name"]][lab["date"]].append(lab)
    return {
        key: labs_by_date
        for key, labs_by_date in series.items()
        if len(labs_by_date) >= 3
    }


def test_forecast_outperforms_last_value_baseline(spark, sample_folder):
    expected = []
    for key, labs_by_date in group_lab_series(
        records(sample_folder, "lab_results")
    ).items():
        *_, previous_date, last_date = sorted(labs_by_date)
        means = (
            np.mean([lab["result_value"] for lab in labs_by_date[day]])
            for day in (last_date, previous_date)
        )
        expected.append((*key, last_date, *map(float, means)))
    forecast_df = queries.next_lab_forecast(spark, sample_folder)
    assert_same_rows(forecast_df.drop("predicted"), expected)
    actual, previous, predicted = np.log1p(
        collect_tuples(forecast_df, "actual", "previous", "predicted")
    ).T
    assert np.abs(predicted - actual).mean() <= 0.95 * np.abs(previous - actual).mean()


def test_forecast_has_no_target_leakage(spark, awkward_folder, tmp_path):
    labs = records(awkward_folder, "lab_results")
    for labs_by_date in group_lab_series(labs).values():
        for lab in labs_by_date[max(labs_by_date)]:
            lab["result_value"] = 12345.0
    columns = ("patient_token", "test_name", "predicted")
    baseline = collect_tuples(
        queries.next_lab_forecast(spark, awkward_folder), *columns
    )
    assert baseline and all(0 <= predicted < math.inf for *_, predicted in baseline)
    forecast_df = queries.next_lab_forecast(
        spark, write_sources(tmp_path, lab_results=labs)
    )
    assert_same_rows(forecast_df.select(*columns), baseline)
