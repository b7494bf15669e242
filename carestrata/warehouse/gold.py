"""Gold-layer star schema.

Joins are left outer and rows are not deduplicated, so data quality issues stay visible.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from carestrata.functions.dates import calendar_parts
from carestrata.functions.labs import is_in_target, target_deviation
from carestrata.functions.patients import age_band
from carestrata.operators.joins import many_to_many_left_join
from carestrata.sources.schemas import record_columns

OPEN_END_DATE = date(9999, 12, 31)

PATIENT_ATTRIBUTES = ("patient_id_raw", "patient_token", "hrt_category", "state")
"""Patient dimension columns included in both fact tables."""


def value_and_target_columns() -> tuple[Column, Column, Column]:
    """Return the columns for a lab result's value and its lower and upper target bounds."""
    return (
        col("result_value"),
        col("therapeutic_target_low"),
        col("therapeutic_target_high"),
    )


def dim_patient(patients: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Build one row per patient and subscription, retaining patients with no subscription."""
    renamed_subscriptions = subscriptions.withColumnsRenamed(
        {name: f"subscription_{name}" for name in ("status", "start_date", "end_date")}
    )
    return many_to_many_left_join(
        patients, renamed_subscriptions, "patient_id_raw"
    ).select(
        "patient_token",
        "patient_id_raw",
        "state",
        "gender_identity",
        "hrt_regimen",
        "hrt_category",
        "birth_date",
        "age_years",
        "start_date",
        "is_active",
        "subscription_status",
        "plan_type",
        "mrr",
        "arr",
        "tenure_months",
        "is_churned",
        "subscription_start_date",
        "subscription_end_date",
        age_band(col("age_years")).alias("age_band"),
    )


def dim_state_policy(policy: DataFrame) -> DataFrame:
    """Build the SCD Type 2 policy dimension. A row is current if it has no expiry date."""
    return policy.select(
        *record_columns("state_policy"),
        col("effective_date").alias("valid_from"),
        coalesce("expiry_date", lit(OPEN_END_DATE)).alias("valid_to"),
        col("expiry_date").isNull().alias("is_current"),
    )


def get_current_policy(policy_history: DataFrame) -> DataFrame:
    """Return the current rows of the policy dimension. A state may have none or several."""
    return policy_history.filter("is_current").select(
        "state", "policy_status", "restriction_type"
    )


def fact_lab_results(
    labs: DataFrame, patients: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Enrich lab results with patient attributes and compare them to the therapeutic target.

    Results with no matching patient are retained with a null token. Columns in ``carry`` are
    passed through.
    """
    attributes = patients.select(*PATIENT_ATTRIBUTES)
    return many_to_many_left_join(labs, attributes, "patient_id_raw").select(
        "lab_id",
        "patient_token",
        "patient_id_raw",
        "hrt_category",
        "state",
        "lab_date",
        "test_name",
        "result_value",
        "unit",
        "flag",
        "ref_range_low",
        "ref_range_high",
        "therapeutic_target_low",
        "therapeutic_target_high",
        is_in_target(*value_and_target_columns()).alias("is_in_therapeutic_target"),
        target_deviation(*value_and_target_columns()).alias(
            "deviation_from_target_midpoint"
        ),
        *calendar_parts(col("lab_date"), "lab"),
        *carry,
    )


def fact_visits(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Enrich visits with patient attributes. Unmatched visits are retained with a null token."""
    attributes = patients.select(*PATIENT_ATTRIBUTES, "age_band")
    return many_to_many_left_join(visits, attributes, "patient_id_raw").select(
        "visit_id",
        "patient_token",
        "patient_id_raw",
        "provider_id",
        "hrt_category",
        "state",
        "age_band",
        "visit_date",
        "visit_type",
        "visit_category",
        "status",
        "is_completed",
        "is_no_show",
        "is_canceled",
        *calendar_parts(col("visit_date"), "visit"),
    )
