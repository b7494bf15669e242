import re
from datetime import date

import pytest

from carestrata.definitions import build_definition_sql
from carestrata.operators.sizing import SMALL_INPUT_BYTES
from carestrata.reports import queries as reports
from carestrata.serving import queries as serving
from carestrata.serving.panels import filter_by_tokens, build_summary_cards
from carestrata.warehouse import queries as warehouse
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.models import define_models
from tests import clinic
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    session_settings,
    token,
    collect_tuples,
    write_sources,
)


@pytest.fixture
def folder_with(spark, tmp_path):
    return lambda **overrides: write_sources(tmp_path, **clinic.tables() | overrides)


def test_summary_for_valid_patient(spark, folder_with):
    folder = folder_with()
    assert collect_tuples(
        warehouse.patient_context_mart(spark, folder), "rag_context_text"
    ) == [(clinic.EXPECTED_SUMMARY,)]
    dashboard_df = reports.clinical_dashboard(spark, folder)
    assert collect_tuples(dashboard_df, "labs_overdue_90d", "has_out_of_range_lab") == [
        (True, False)
    ]


def test_panels_for_valid_patient(spark, folder_with):
    same_patient_questions = [
        {"question_id": question_id, "patient_token": token("1")}
        for question_id in (1, 2)
    ]
    folder = folder_with(questions=same_patient_questions)
    cards_df = serving.patient_summary_cards(spark, folder)
    assert collect_tuples(cards_df, "tenure_text", "mrr_text", "policy_badge") == [
        ("14 mo", "$82", "green")
    ]
    assert collect_tuples(serving.lab_panel_lines(spark, folder), "line") == [
        ("Estradiol: 162.0 pg/mL ✅ Normal [IN TARGET: 100–200]",),
        ("Potassium: 4.1 mmol/L ✅ Normal",),
        ("Testosterone: 60.2 ng/dL ✅ Normal [OUT OF TARGET: 0–55]",),
    ]


def test_single_token_filter_is_pushed_down_to_stored_mart(spark, folder_with):
    mart_df = warehouse.patient_context_mart(spark, folder_with())
    card_df = build_summary_cards(filter_by_tokens(mart_df, [token("1")]))
    assert collect_tuples(card_df, "mrr_text") == [("$82",)]
    assert "EqualTo(patient_token" in get_executed_plan(card_df)


def test_missing_data_uses_fallback_text_and_leaves_columns_null(spark, folder_with):
    folder = folder_with(lab_results=[], clinical_visits=[], state_policy=[])
    (row,) = Extract(spark, folder)["patient_context_mart"].collect()
    assert (row.completed_90d, row.lab_text, row.policy_status) == (None, None, None)
    assert "CO (Unknown policy)" in row.rag_context_text
    assert row.rag_context_text.endswith(
        "No lab results on file. Visits last 90 days: 0 completed, 0 no-shows."
    )


def test_labs_with_null_dates_are_not_reported_as_missing(spark, folder_with):
    folder = folder_with(lab_results=[clinic.lab("a", date=None, flag=None)])
    mart_df = Extract(spark, folder)["patient_context_mart"]
    assert collect_tuples(mart_df, "lab_text", "rag_context_text") == [
        ("Estradiol 162 pg/mL [IN THERAPEUTIC TARGET 100-200]", None)
    ]


def test_as_of_date_determines_age_tenure_and_visit_window(spark, folder_with):
    mart_df = Extract(spark, folder_with(), date(2025, 6, 1))["patient_context_mart"]
    columns = ("age_years", "tenure_months", "completed_90d", "no_shows_90d")
    assert collect_tuples(mart_df, *columns) == [(29, 20, 0, 0)]


def test_filters_combine_and_empty_filter_keeps_nulls(spark, folder_with):
    folder = folder_with(
        patients=[clinic.make_patient(), clinic.make_patient(state=None)]
    )
    assert serving.filtered_patients(spark, folder, [], [], []).count() == 2
    assert (
        serving.filtered_patients(spark, folder, [], ["Feminising HRT"], ["CO"]).count()
        == 1
    )
    assert (
        serving.filtered_patients(spark, folder, ["Trans Man"], [], ["CO"]).count() == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.sample_patient,
        reports.clinical_dashboard,
        reports.lab_trends,
        reports.revenue_rollup,
    ],
)
def test_relational_plans_avoid_python_udfs_and_non_equi_joins(
    spark, sample_folder, query
):
    plan = get_executed_plan(query(spark, sample_folder))
    for operator in ("Python", "CartesianProduct", "NestedLoop"):
        assert operator not in plan


@pytest.mark.parametrize(
    "query",
    [serving.sample_patient, serving.patient_summary_cards, serving.lab_history],
)
def test_feeds_are_prefiltered_by_patient_with_broadcast_semi_join(
    spark, any_folder, query
):
    with session_settings(spark, {SMALL_INPUT_BYTES: 0}):
        result_df = query(spark, any_folder)
        assert re.search(
            r"BroadcastHashJoin \[patient_id#.*LeftSemi", get_executed_plan(result_df)
        )
        assert_matches_sql(result_df, build_definition_sql(query.__name__), any_folder)


def test_latest_labs_aggregates_and_prunes_columns_before_shuffle(spark, sample_folder):
    _, before_shuffle = get_executed_plan(
        warehouse.latest_labs(spark, sample_folder)
    ).split("Exchange")
    assert "partial_max" in before_shuffle
    assert "received_at" not in before_shuffle


def test_mart_is_identical_with_and_without_fact_tables(
    spark, awkward_folder, any_size
):
    extract = Extract(spark, awkward_folder)
    model = define_models(extract.as_of)["patient_context_mart"]
    expected_df = model.build(*(extract[name] for name in model.inputs))
    assert_same_rows(extract["patient_context_mart"], collect_tuples(expected_df))


def test_large_fact_table_joins_small_dimension_without_shuffle(spark, sample_folder):
    with session_settings(spark, {SMALL_INPUT_BYTES: 0}):
        plan = get_executed_plan(Extract(spark, sample_folder)["fact_lab_results"])
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
