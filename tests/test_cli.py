from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from carestrata.cli import main
from carestrata.definitions import build_definition_sql
from carestrata.merges.labs import LabResultStore
from carestrata.merges.mart import IncrementalMart
from carestrata.merges.patients import PatientStore
from carestrata.merges.policy import PolicyHistory
from carestrata.plans.upkeep import STREAMS
from carestrata.sources.stored import StoredTable
from tests import clinic
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    token,
    collect_tuples,
    write_sources,
)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("patient_context_mart") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_end_to_end_pipeline_produces_cited_answer(spark, tmp_path):
    # The question, the person's name and the guideline are synthetic test data.
    question = {
        "question_id": 1,
        "patient_token": token("1"),
        "question": "Kip: estradiol target?",
    }
    terms = [{"term": "Kip", "entity": "PERSON"}]
    tables = clinic.tables() | {"questions": [question], "pii_terms": terms}
    source = write_sources(tmp_path / "in", **tables)
    documents = tmp_path / "documents"
    documents.mkdir()
    (documents / "guide.txt").write_text("Sleep well.\fKeep estradiol near its target.")
    warehouse, collections, answers = (str(tmp_path / name) for name in ("w", "c", "a"))

    assert main(["refresh", source, warehouse, "--as-of", "2024-12-31"]) == 0
    assert main(["index", str(documents), collections]) == 0
    assert (
        main(["answer", source, warehouse, collections, answers, "--profile", "strict"])
        == 0
    )

    (answer_row,) = StoredTable(spark, answers).read().collect()
    assert answer_row.human_message == "<PERSON>: estradiol target?"
    assert (
        clinic.EXPECTED_SUMMARY.replace("2024-09-15", "<DATE_TIME>")
        in answer_row.system_message
    )
    quote = '"Keep estradiol near its target."'
    assert answer_row.answer == f"The guideline says: {quote} [guide.txt, page 1]"

    statement = """SELECT rag_context_text, labs_overdue_90d FROM patient_context_mart
                   JOIN vw_clinical_dashboard USING (patient_token)"""
    output = str(tmp_path / "out")
    assert (
        main(["sql", warehouse, statement, "--as-of", "2024-10-01", "--output", output])
        == 0
    )
    assert collect_tuples(spark.read.parquet(output)) == [
        (clinic.EXPECTED_SUMMARY, False)
    ]


def test_failed_quality_check_returns_nonzero_exit_code(
    spark, awkward_folder, tmp_path, capsys
):
    assert main(["release", awkward_folder, str(tmp_path)]) == 1
    assert "checks failed on bronze_patients" in capsys.readouterr().err


def test_unused_lists_superseded_versions(spark, tmp_path, capsys):
    table = StoredTable(spark, f"{tmp_path}/gold/numbers")
    for _ in range(3):
        table.replace(spark.range(1))
    assert main(["unused", str(tmp_path)]) == 0
    assert capsys.readouterr().out.split() == table.unused_folders()
    assert len(table.unused_folders()) == 2


def test_query_accepts_as_of_date(spark, tmp_path):
    source = write_sources(tmp_path / "in", **clinic.tables())
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "dim_patient",
                source,
                "--as-of",
                "2030-01-01",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert pq.read_table(output)["age_years"].to_pylist() == [34]


@pytest.mark.parametrize(
    ("name", "register", "result"),
    [
        ("patients", PatientStore, "patient_upsert"),
        ("labs", LabResultStore, "lab_corrections_merge"),
    ],
)
def test_merge_creates_table_and_preserves_rows_on_empty_input(
    spark, awkward_folder, empty_folder, tmp_path, name, register, result
):
    for source in (awkward_folder, empty_folder):
        assert main(["merge", name, source, str(tmp_path)]) == 0
    assert_matches_sql(
        register(spark, str(tmp_path)).read(),
        build_definition_sql(result),
        awkward_folder,
    )


def test_policy_merge_supersedes_current_record(spark, tmp_path):
    day = date(2024, 8, 1)
    report = {
        "report_id": 1,
        "state": "CO",
        "policy_status": "Neutral",
        "observed_on": day,
    }
    source = write_sources(tmp_path / "in", **clinic.tables(), policy_reports=[report])
    assert main(["merge", "policy", source, f"{tmp_path}/out"]) == 0
    current_df = PolicyHistory(spark, f"{tmp_path}/out").read().filter("is_current")
    assert collect_tuples(current_df, "policy_status", "effective_date") == [
        ("Neutral", day)
    ]


def test_mart_merge_builds_then_updates_incrementally(spark, tmp_path):
    source = write_sources(tmp_path / "in", **clinic.tables())
    mart_path = f"{tmp_path}/out"
    for day, recent_visits in [("2024-12-30", 2), ("2024-12-31", 1)]:
        assert main(["merge", "mart", source, mart_path, "--as-of", day]) == 0
        assert collect_tuples(
            IncrementalMart(spark, mart_path).read(), "completed_90d"
        ) == [(recent_visits,)]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("lab_facts", "fact_lab_results"),
        ("latest_labs", "latest"),
        ("lab_alerts", "alerts"),
        ("weekly_visits", "weekly_counts"),
        ("care_episodes", "episodes"),
        ("prompts", "prompts"),
    ],
)
def test_stream_processes_each_file_exactly_once(spark, tmp_path, name, table):
    # The question is synthetic test data.
    row_by_table = {
        "lab_results": clinic.lab("l9", flag="High"),
        "clinical_visits": clinic.visit("v9", date(2024, 10, 1)),
        "questions": {
            "question_id": 1,
            "question": "Dose?",
            "asked_at": datetime(2024, 1, 2),
        },
    }
    source = write_sources(tmp_path / "in", **clinic.tables())
    landing = tmp_path / "landing"
    landing.mkdir()
    input_table = STREAMS[name].arriving
    pq.write_table(
        make_arrow_table(input_table, [row_by_table[input_table]]),
        landing / "first.parquet",
    )
    for _ in range(2):
        assert main(["stream", name, source, str(landing), f"{tmp_path}/out"]) == 0
    assert StoredTable(spark, f"{tmp_path}/out/{table}").read().count() == 1
