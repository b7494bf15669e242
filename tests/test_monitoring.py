"""Tests for feed, caseload and assistant monitoring reports, using hand-computed results."""

from datetime import date

from carestrata.quality.queries import arrival_delays, unknown_patient_ids
from carestrata.reports.queries import provider_caseloads
from tests import clinic
from tests.support import assert_same_rows, collect_tuples, write_sources


def test_unknown_id_gets_suggestion_only_for_unambiguous_match(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        patients=[
            clinic.make_patient(patient_id=id_)
            for id_ in ("ab", "ab", "cd", "Cd", None)
        ],
        lab_results=[
            clinic.lab("l", patient_id=id_) for id_ in ("ab", " AB", " AB", "CD", None)
        ],
    )
    assert collect_tuples(unknown_patient_ids(spark, folder)) == [
        ("lab_results", " AB", 2, "ab"),
        ("lab_results", "CD", 1, None),
    ]


def test_future_dated_and_undated_rows_have_no_arrival_delay(spark, tmp_path):
    visit_dates = [
        date(2024, 10, 3),
        date(2024, 9, 3),
        date(2024, 9, 2),
        date(2024, 10, 4),
        None,
    ]
    folder = write_sources(
        tmp_path, clinical_visits=[clinic.visit("v", day) for day in visit_dates]
    )
    expected = ("clinical_visits", date(2024, 10, 1), 5, 1, 1, 1, 30.0, 30.98, 31)
    assert_same_rows(arrival_delays(spark, folder), [expected])


def test_patient_is_assigned_to_provider_of_latest_completed_visit(spark, tmp_path):
    visits = [
        clinic.visit("seen", date(2024, 10, 1), provider_id="d2"),
        clinic.visit("seen last", date(2024, 10, 2), provider_id="d1"),
        clinic.visit("missed", date(2024, 11, 1), provider_id="d3", status="No-Show"),
        clinic.visit("not yet", date(2025, 1, 1), provider_id="d4"),
    ]
    patients = [clinic.make_patient(patient_id=id_) for id_ in "112"]
    tables = clinic.tables() | {"patients": patients, "clinical_visits": visits}
    caseloads_df = provider_caseloads(spark, write_sources(tmp_path, **tables))
    assert collect_tuples(caseloads_df) == [(None, 1, 1, 1, 0), ("d1", 1, 0, 1, 0)]
