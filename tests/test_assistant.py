"""Tests for assistant prompts and answers, using synthetic questions and stub models."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from carestrata.definitions import build_definition_sql
from carestrata.retrieval import queries
from carestrata.sources.schemas import FEEDS
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.mart import ACTIVITY_COLUMNS
from tests import brute_force, clinic
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    records,
    token,
    collect_tuples,
    write_sources,
)

NOT_FOUND_MESSAGE = "No patient context found."
TEMPLATE = "100% {{sure}}: {patient_context} // {guideline_context}"


def compute_expected_contexts(folder: str) -> dict[str, tuple]:
    pii_terms = brute_force.term_set(records(folder, "pii_terms"))
    with connect_duckdb(folder) as connection:
        mart = connection.sql(build_definition_sql("patient_context_mart"))
        summaries = dict(
            mart.aggregate("patient_token, min(rag_context_text)").fetchall()
        )

    def get_context(patient_token: str) -> tuple:
        if patient_token not in summaries:
            return "missing", NOT_FOUND_MESSAGE
        text, _ = brute_force.scrub(summaries[patient_token], pii_terms)
        return "no_text" if text is None else "found", text

    tokens = {row["patient_token"] for row in records(folder, "questions")} - {None}
    return {patient_token: get_context(patient_token) for patient_token in tokens}


def make_counting_model(calls_dir: Path):
    """Return a stub model that writes one marker file per call, and a function to count calls."""
    calls_dir.mkdir()

    def model(system, human, sampling):
        Path(calls_dir, uuid4().hex).touch()
        return human

    return model, lambda: len(list(calls_dir.iterdir()))


def make_numbered_prompts(spark, count: int):
    columns = [
        "id AS question_id",
        "'rules' AS system_message",
        "string(id) AS human_message",
    ]
    return spark.range(count).selectExpr(*columns)


def test_replay_uses_rows_received_before_last_refresh(spark, tmp_path):
    refresh_time = datetime(2024, 11, 10, 6)
    day = refresh_time.date()
    just_before = refresh_time - timedelta(microseconds=1)
    late_lab_fields = {"flag": "High", "result_value": 400.0, "date": day}
    tables = clinic.tables() | {
        "subscriptions": [clinic.make_subscription()] * 2,
        "lab_results": [
            clinic.lab("old", received_at=just_before),
            clinic.lab("new", **late_lab_fields, received_at=refresh_time),
            clinic.lab(
                "new", **late_lab_fields, received_at=refresh_time + timedelta(days=1)
            ),
        ],
        "clinical_visits": [
            clinic.visit("v1", day - timedelta(days=90), received_at=just_before),
            clinic.visit(
                "v2",
                day + timedelta(days=9),
                status="No-Show",
                received_at=refresh_time,
            ),
        ],
    }
    timestamps = [just_before - timedelta(hours=6), just_before, refresh_time]
    timestamps += [refresh_time + timedelta(days=days) for days in (1, 2)]
    questions = [
        {"question_id": question_id, "patient_token": token("1"), "asked_at": asked_at}
        for question_id, asked_at in enumerate(timestamps)
    ]
    questions.append(
        {"question_id": 9, "patient_token": "unknown", "asked_at": refresh_time}
    )
    source = write_sources(tmp_path, **tables, questions=questions)
    old_lab = date(2024, 9, 15), "Estradiol 162 pg/mL [IN THERAPEUTIC TARGET 100-200]"
    new_lab = day, "Estradiol 400 pg/mL [High — outside target]"
    assert collect_tuples(queries.question_context_replay(spark, source)) == [
        (0, datetime(2024, 11, 9, 6), None, None, None, None, 0),
        (1, datetime(2024, 11, 9, 6), None, None, None, None, 1),
        (2, refresh_time, *old_lab, 2, 0, 1),
        (3, datetime(2024, 11, 11, 6), *new_lab, 0, 2, 1),
        (4, datetime(2024, 11, 12, 6), *new_lab, 0, 2, 0),
        (9, refresh_time, None, None, None, None, None),
    ]


def test_replay_matches_point_in_time_mart(spark, any_folder, tmp_path):
    refresh_time = datetime(2024, 12, 20, 6)
    tables = {name: records(any_folder, name) for name in (*FEEDS, "state_policy")}
    snapshot_tables = {
        name: [
            row for row in rows if row.get("received_at", datetime.min) < refresh_time
        ]
        for name, rows in tables.items()
    }
    snapshot = Extract(
        spark, write_sources(tmp_path / "known", **snapshot_tables), refresh_time.date()
    )
    expected = sorted(
        set(
            collect_tuples(
                snapshot["patient_context_mart"], "patient_token", *ACTIVITY_COLUMNS
            )
        )
    )
    timestamps = [refresh_time + timedelta(hours=hour) for hour in range(24)]
    questions = [
        {
            "question_id": question_id,
            "patient_token": row[0],
            "asked_at": timestamps[question_id % 24],
        }
        for question_id, row in enumerate(expected)
    ]
    source = write_sources(tmp_path / "all", **tables, questions=questions)
    assert_same_rows(
        queries.question_context_replay(spark, source).drop("unseen_abnormal"),
        [
            (question_id, refresh_time, *row[1:])
            for question_id, row in enumerate(expected)
        ],
    )
