"""Silver-layer cleaning of source records.

Invalid rows are dropped. Duplicates are retained so the data quality checks can detect them.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carestrata.domain import LAB_TESTS, LabTest
from carestrata.functions import patients as patient_rules
from carestrata.functions.labs import is_measured, lab_bounds
from carestrata.functions.visits import visit_category, visit_flags
from carestrata.sources.schemas import id_column


def has_required_ids(feed: str) -> Column:
    """Return whether a feed row has both a non-null record ID and a non-null patient ID."""
    return col(id_column(feed)).isNotNull() & col("patient_id").isNotNull()


def is_valid_row(feed: str) -> Column:
    """Return whether a feed row passes validation. A null result means the row is invalid."""
    if feed == "patients":
        return has_required_ids(feed) & col("start_date").isNotNull()
    if feed == "lab_results":
        return has_required_ids(feed) & is_measured(col("result_value"))
    return has_required_ids(feed)


def silver_patients(patients: DataFrame, as_of: date) -> DataFrame:
    """Return valid, enrolled patients with their token, age and HRT category."""
    return patients.filter(is_valid_row("patients")).select(
        patient_rules.tokenize_id(col("patient_id")).alias("patient_token"),
        col("patient_id").alias("patient_id_raw"),
        "state",
        "gender_identity",
        "hrt_regimen",
        "birth_date",
        "start_date",
        "is_active",
        patient_rules.age_years(col("birth_date"), as_of).alias("age_years"),
        patient_rules.hrt_category(col("hrt_regimen")).alias("hrt_category"),
    )


def silver_subscriptions(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return valid subscriptions with ARR, tenure and a churn flag."""
    tenure = patient_rules.tenure_months(col("start_date"), col("end_date"), as_of)
    return subscriptions.filter(is_valid_row("subscriptions")).select(
        "subscription_id",
        col("patient_id").alias("patient_id_raw"),
        "plan_type",
        "status",
        "mrr",
        "start_date",
        "end_date",
        patient_rules.annualise_mrr(col("mrr")).alias("arr"),
        tenure.alias("tenure_months"),
        patient_rules.is_churned(col("status")).alias("is_churned"),
    )


def silver_lab_results(
    labs: DataFrame, tests: Sequence[LabTest] = LAB_TESTS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return valid lab results with the reference range and therapeutic target of their test.

    ``flag`` is kept as reported by the laboratory. Columns in ``carry`` are passed through.
    """
    return labs.filter(is_valid_row("lab_results")).select(
        "lab_id",
        col("patient_id").alias("patient_id_raw"),
        col("date").alias("lab_date"),
        "test_name",
        col("result_value").cast("double").alias("result_value"),
        "unit",
        "flag",
        *lab_bounds(col("test_name"), tests),
        *carry,
    )


def silver_clinical_visits(visits: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return valid visits with status flags and a visit category.

    Columns in ``carry`` are passed through.
    """
    return visits.filter(is_valid_row("clinical_visits")).select(
        "visit_id",
        col("patient_id").alias("patient_id_raw"),
        "provider_id",
        col("date").alias("visit_date"),
        "visit_type",
        "status",
        *visit_flags(col("status")),
        visit_category(col("visit_type")).alias("visit_category"),
        *carry,
    )
