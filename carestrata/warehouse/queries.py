"""Query entry points that build the warehouse models from a folder of source tables.

Each query named after a model writes that model's table to a scratch warehouse and returns the
stored rows without the audit column.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE, LAB_TESTS, LabTest
from carestrata.sources.scratch import new_scratch_path
from carestrata.warehouse import gold, mart
from carestrata.warehouse.catalog import Extract, Warehouse


def bronze_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw patient records."""
    return _read_stored_model(Extract(spark, folder), "bronze_patients")


def bronze_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw subscription records."""
    return _read_stored_model(Extract(spark, folder), "bronze_subscriptions")


def bronze_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw lab results, without the arrival time column."""
    return _read_stored_model(Extract(spark, folder), "bronze_lab_results")


def bronze_clinical_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw visits, without the arrival time column."""
    return _read_stored_model(Extract(spark, folder), "bronze_clinical_visits")


def silver_patients(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return cleaned patients with token, age and HRT category."""
    return _read_stored_model(Extract(spark, folder, as_of), "silver_patients")


def silver_subscriptions(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return cleaned subscriptions with ARR, tenure and a churn flag."""
    return _read_stored_model(Extract(spark, folder, as_of), "silver_subscriptions")


def silver_lab_results(
    spark: SparkSession, folder: str, lab_tests: Sequence[LabTest] = LAB_TESTS
) -> DataFrame:
    """Return valid lab results with their reference range and therapeutic target."""
    return _read_stored_model(
        Extract(spark, folder, lab_tests=lab_tests), "silver_lab_results"
    )


def silver_clinical_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned visits with status flags and a visit category."""
    return _read_stored_model(Extract(spark, folder), "silver_clinical_visits")


def dim_patient(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the patient dimension with demographic, therapy and subscription attributes."""
    return _read_stored_model(Extract(spark, folder, as_of), "dim_patient")


def dim_state_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's care policy history with validity ranges."""
    return _read_stored_model(Extract(spark, folder), "dim_state_policy")


def fact_lab_results(
    spark: SparkSession, folder: str, lab_tests: Sequence[LabTest] = LAB_TESTS
) -> DataFrame:
    """Return the lab results fact table."""
    return _read_stored_model(
        Extract(spark, folder, lab_tests=lab_tests), "fact_lab_results"
    )


def fact_visits(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the visits fact table."""
    return _read_stored_model(Extract(spark, folder, as_of), "fact_visits")


def patient_context_mart(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return a text summary of each patient's therapy, subscription, labs, visits and state policy."""
    return _read_stored_model(Extract(spark, folder, as_of), "patient_context_mart")


def current_state_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy rows that have no expiry date."""
    return gold.get_current_policy(Extract(spark, folder)["dim_state_policy"])


def latest_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest lab result per patient and test."""
    return mart.latest_labs(Extract(spark, folder)["silver_lab_results"])


def lab_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-line summary of each patient's latest lab results."""
    return mart.lab_summaries(latest_labs(spark, folder))


def recent_visits(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each patient's completed and no-show visit counts for the last 90 days."""
    extract = Extract(spark, folder, as_of)
    visits = extract["silver_clinical_visits"]
    patients = extract["dim_patient"]
    return mart.count_recent_visit_facts(visits, patients, as_of)


def _read_stored_model(extract: Extract, name: str) -> DataFrame:
    model = extract.models[name]
    warehouse = Warehouse(extract.spark, new_scratch_path(extract.spark, "warehouse"))
    warehouse.store(
        model, extract[name], datetime.now(UTC), as_of=extract.as_of.isoformat()
    )
    return warehouse[name].drop(model.audit_column)
