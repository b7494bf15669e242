"""Patient selector: the patient list, its filters and their facet values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, row_number

from carestrata.domain import FEMINISING
from carestrata.functions.patients import display_id, patient_label
from carestrata.operators.ranking import with_row_number

PAGE_SIZE = 500
FACETS = ("gender_identity", "hrt_category", "state")


def get_selectable_patients(mart: DataFrame) -> DataFrame:
    """Return selector entries for the mart rows with an active subscription."""
    token = col("patient_token")
    return _filter_subscribed(mart).select(
        token,
        display_id(token).alias("display_id"),
        *FACETS,
        "subscription_status",
        "age_band",
        patient_label(token, col("gender_identity"), col("state")).alias("label"),
    )


def get_first_page(entries: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first entries by token, numbered from 1. Only ``limit`` rows reach the global window."""
    sort_columns = ["patient_token", *FACETS, "age_band"]
    position = row_number().over(Window.orderBy(*sort_columns)).alias("position")
    return entries.orderBy(*sort_columns).limit(limit).select(position, "*")


def filter_patients(
    entries: DataFrame,
    genders: Sequence[str] = (),
    categories: Sequence[str] = (),
    states: Sequence[str] = (),
) -> DataFrame:
    """Keep the entries that match all three filters. An empty list disables its filter."""
    for facet, allowed_values in zip(
        FACETS, (genders, categories, states), strict=True
    ):
        if allowed_values:
            entries = entries.filter(col(facet).isin(*allowed_values))
    return entries


def patient_facets(patients: DataFrame) -> DataFrame:
    """Count subscribed patients per facet value, numbering each facet's values in sort order."""
    counts = (
        _filter_subscribed(patients)
        .unpivot("patient_id_raw", list(FACETS), "facet", "facet_value")
        .filter(col("facet_value").isNotNull())
        .groupBy("facet", "facet_value")
        .agg(count_distinct("patient_id_raw").alias("patient_count"))
    )
    return with_row_number(counts, ["facet_value"], groups=["facet"])


def get_sample_candidates(patients: DataFrame, category: str = FEMINISING) -> DataFrame:
    """Return the subscribed patients in a therapy category."""
    return _filter_subscribed(patients).filter(col("hrt_category") == category)


def get_sample_patient(mart: DataFrame, category: str = FEMINISING) -> DataFrame:
    """Return the first subscribed patient in a therapy category and their summary, for smoke tests."""
    return (
        get_sample_candidates(mart, category)
        .select("patient_token", "rag_context_text")
        .orderBy("patient_token", asc_nulls_last("rag_context_text"))
        .limit(1)
    )


def _filter_subscribed(patients: DataFrame) -> DataFrame:
    return patients.filter(col("subscription_status") == "Active")
