"""The patient context mart: a one-line text summary of each patient's clinical state for RAG.

Labs and visits are aggregated to one row per patient before joining to the patient dimension.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from carestrata.domain import RECENT_DAYS, UNKNOWN_POLICY
from carestrata.functions.dates import recent_window_start
from carestrata.functions.labs import is_in_target
from carestrata.functions.numbers import format_one_decimal, whole_number_text
from carestrata.functions.patients import display_id
from carestrata.functions.text import fill_template
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import max_row_per_group
from carestrata.operators.sizing import repartition_by_size
from carestrata.warehouse.gold import get_current_policy, value_and_target_columns

LAB_RECENCY_ORDER = ("lab_date", "lab_id", "result_value", "unit", "flag")
"""Sort key for selecting the latest lab result. Columns after the date are tie-breakers."""

# Templates for the summary text.
LAB_TEMPLATE = "{test_name} {value} {unit} [{verdict}]"
IN_TARGET_TEMPLATE = "IN THERAPEUTIC TARGET {low}-{high}"
OFF_TARGET_TEMPLATE = "{flag} — outside target"
LAST_LABS_TEMPLATE = "Last labs ({latest_lab_date}): {lab_text}."
NO_LABS_TEXT = "No lab results on file."
CONTEXT_TEMPLATE = (
    "Patient {id}: {gender_identity}, age {age_years}, state: {state} ({policy}). "
    "HRT: {hrt_category} ({hrt_regimen}). "
    "Subscription: {status} ({plan}, ${mrr}/mo, {tenure} months tenure). "
    "{labs} "
    "Visits last 90 days: {completed} completed, {no_shows} no-shows."
)

PATIENT_COLUMNS = (
    "patient_token",
    "patient_id_raw",
    "state",
    "gender_identity",
    "hrt_regimen",
    "hrt_category",
    "age_years",
    "age_band",
    "subscription_status",
    "plan_type",
    "mrr",
    "tenure_months",
)
ACTIVITY_COLUMNS = ("latest_lab_date", "lab_text", "completed_90d", "no_shows_90d")


def latest_labs(labs: DataFrame) -> DataFrame:
    """Return the latest result per patient and test, from silver lab results or lab facts."""
    results = labs.select(
        "patient_id_raw",
        "test_name",
        "lab_id",
        "lab_date",
        "result_value",
        "unit",
        "flag",
        "therapeutic_target_low",
        "therapeutic_target_high",
    )
    return max_row_per_group(
        results, ["patient_id_raw", "test_name"], LAB_RECENCY_ORDER
    ).select(
        *results.columns,
        is_in_target(*value_and_target_columns()).alias("is_in_therapeutic_target"),
    )


def format_lab_result() -> Column:
    """Format a lab result as text, or null if any required field is null."""
    value, low, high = value_and_target_columns()
    in_target_text = fill_template(
        IN_TARGET_TEMPLATE,
        low=F.round(low).cast("long"),
        high=F.round(high).cast("long"),
    )
    target_status = when(col("is_in_therapeutic_target"), in_target_text).otherwise(
        fill_template(OFF_TARGET_TEMPLATE)
    )
    return fill_template(
        LAB_TEMPLATE,
        value=replace(format_one_decimal(value), lit(".0")),
        verdict=target_status,
    )


def lab_summaries(
    latest_results: DataFrame, per: Sequence[str] = ("patient_id_raw",)
) -> DataFrame:
    """Concatenate each patient's latest results in test name order and add the latest lab date."""
    formatted = latest_results.select(
        *per, "lab_date", "test_name", format_lab_result().alias("text")
    )
    fragment = when(col("text").isNotNull(), struct("test_name", "text"))
    aggregated = formatted.groupBy(*per).agg(
        F.max("lab_date").alias("latest_lab_date"),
        sort_array(collect_list(fragment)).alias("fragments"),
    )
    lab_text = when(size("fragments") > 0, array_join("fragments.text", ", "))
    return aggregated.select(*per, "latest_lab_date", lab_text.alias("lab_text"))


def recent_visits(visits: DataFrame, as_of: date, days: int = RECENT_DAYS) -> DataFrame:
    """Count recent completed and no-show visits per patient, including future-dated visits."""
    is_recent = col("visit_date") >= recent_window_start(as_of, days)
    return visits.groupBy("patient_id_raw").agg(
        count_if(is_recent & col("is_completed")).alias(f"completed_{days}d"),
        count_if(is_recent & col("is_no_show")).alias(f"no_shows_{days}d"),
    )


def count_recent_visit_facts(
    visits: DataFrame, patients: DataFrame, as_of: date
) -> DataFrame:
    """Compute from silver visits the counts :func:`recent_visits` returns for the visit facts.

    The fact join fans each visit out to one row per matching patient dimension row. Multiplying
    each patient's counts by that fan-out gives the same result without joining individual visits.
    """
    counts = recent_visits(visits, as_of)
    join_key, *measures = counts.columns
    duplicate_counts = patients.groupBy(join_key).count().filter(col("count") > 1)
    fan_out = coalesce("count", lit(1))
    return counts.join(duplicate_counts, join_key, "left").select(
        join_key, *((col(name) * fan_out).alias(name) for name in measures)
    )


def build_patient_roster(patients: DataFrame, policy_history: DataFrame) -> DataFrame:
    """Join patients to their state's current policy to form the base rows of the mart."""
    current_policy = get_current_policy(policy_history).select("state", "policy_status")
    return lookup_join(patients.select(*PATIENT_COLUMNS), current_policy, "state")


def format_patient_context() -> Column:
    """Format a patient's context as text, or null if a field with no default is null."""

    def fill_null(column_name: str, default: str | int) -> Column:
        return coalesce(column_name, lit(default))

    return fill_template(
        CONTEXT_TEMPLATE,
        id=display_id(col("patient_token")),
        policy=fill_null("policy_status", UNKNOWN_POLICY),
        status=fill_null("subscription_status", "Unknown"),
        plan=fill_null("plan_type", "Unknown"),
        mrr=whole_number_text(col("mrr")),
        tenure=fill_null("tenure_months", 0),
        labs=when(isnull("lab_text"), NO_LABS_TEXT).otherwise(
            fill_template(LAST_LABS_TEMPLATE)
        ),
        completed=fill_null("completed_90d", 0),
        no_shows=fill_null("no_shows_90d", 0),
    )


def assemble_mart(
    roster: DataFrame, summaries: DataFrame, visit_counts: DataFrame
) -> DataFrame:
    """Join per-patient lab summaries and visit counts to the roster and add the context text."""
    return lookup_join(roster, [summaries, visit_counts], "patient_id_raw").select(
        *PATIENT_COLUMNS,
        *ACTIVITY_COLUMNS,
        "policy_status",
        format_patient_context().alias("rag_context_text"),
    )


def patient_context_mart(
    patients: DataFrame,
    labs: DataFrame,
    visits: DataFrame,
    policy_history: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one summary per patient dimension row and current policy of the patient's state."""
    return assemble_mart(
        build_patient_roster(patients, policy_history),
        _build_latest_lab_summaries(labs),
        recent_visits(visits, as_of),
    )


def mart_without_facts(
    patients: DataFrame,
    labs: DataFrame,
    visits: DataFrame,
    policy_history: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build :func:`patient_context_mart` from silver labs and visits, skipping the fact joins."""
    return assemble_mart(
        build_patient_roster(patients, policy_history),
        _build_latest_lab_summaries(labs),
        count_recent_visit_facts(visits, patients, as_of),
    )


def _build_latest_lab_summaries(labs: DataFrame) -> DataFrame:
    """Build lab summaries with a partition count based on the size of ``labs``.

    The mart join reuses this partitioning.
    """
    return lab_summaries(
        repartition_by_size(latest_labs(labs), ["patient_id_raw"], sized_by=labs)
    )
