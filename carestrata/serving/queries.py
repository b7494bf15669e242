"""Serving queries for the provider UI over a directory of source tables.

Per-patient panels are built for every patient referenced in the ``questions`` table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE
from carestrata.operators.sizing import materialize_aggregate
from carestrata.serving import panels, selector
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.gold import fact_lab_results
from carestrata.warehouse.mart import build_patient_roster


def active_patient_list(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the selector's first page: 500 subscribed patients ordered by token."""
    return selector.get_first_page(
        _build_selector_entries(Extract(spark, folder, as_of))
    )


def filtered_patients(
    spark: SparkSession,
    folder: str,
    genders: Sequence[str] = ("Trans Woman", "Non-binary"),
    categories: Sequence[str] = (),
    states: Sequence[str] = ("CA", "CO", "MA", "NY", "TX"),
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    """Return all subscribed patients matching the given genders, therapy categories and states."""
    entries = _build_selector_entries(Extract(spark, folder, as_of))
    return selector.filter_patients(entries, genders, categories, states)


def patient_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facet values for the selector's filters."""
    return selector.patient_facets(Extract(spark, folder)["dim_patient"])


def sample_patient(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return one subscribed patient on feminising therapy for smoke testing the assistant."""
    extract = Extract(spark, folder, as_of)
    first_candidate = (
        selector.get_sample_candidates(extract["dim_patient"])
        .orderBy("patient_token")
        .limit(1)
    )
    return selector.get_sample_patient(
        extract.narrowed_to(first_candidate)["patient_context_mart"]
    )


def patient_summary_cards(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the summary card for each patient."""
    extract = Extract.for_questions(spark, folder, as_of)
    requested_patients = panels.filter_by_tokens(
        extract["patient_context_mart"], extract["questions"]
    )
    return materialize_aggregate(panels.build_summary_cards(requested_patients))


def lab_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest lab results for each patient."""
    extract = Extract.for_questions(spark, folder)
    requested_patients = panels.filter_by_tokens(
        extract["dim_patient"], extract["questions"]
    )
    return panels.get_lab_history(
        fact_lab_results(extract["silver_lab_results"], requested_patients)
    )


def lab_panel_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest result per patient and test, formatted as a display line."""
    return panels.lab_panel_lines(lab_history(spark, folder))


def _build_selector_entries(extract: Extract) -> DataFrame:
    roster = build_patient_roster(extract["dim_patient"], extract["dim_state_policy"])
    return selector.get_selectable_patients(roster)
