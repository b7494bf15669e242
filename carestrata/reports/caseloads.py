"""Provider caseloads. Each patient is assigned to the provider of their latest completed visit."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from carestrata.functions.categories import is_true
from carestrata.functions.dates import recent_window_start
from carestrata.operators.ranking import max_row_per_group
from carestrata.reports.care import with_lab_status


def get_assigned_providers(visits: DataFrame, as_of: date) -> DataFrame:
    """Return each patient's latest completed visit with a non-null provider, up to ``as_of``.

    Ties on the visit date are broken by the greatest ``provider_id``.
    """
    completed_visits = visits.filter(col("is_completed") & (col("visit_date") <= as_of))
    valid_visits = completed_visits.select(
        "patient_id_raw", "visit_date", "provider_id"
    ).dropna()
    return max_row_per_group(
        valid_visits, ["patient_id_raw"], ["visit_date", "provider_id"]
    )


def provider_caseloads(
    patients: DataFrame, latest_labs: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Count each provider's active patients and those who need follow-up.

    Patients with no assigned provider are counted under a null ``provider_id``.
    """
    active_patients = patients.filter("is_active").select("patient_id_raw").distinct()
    has_recent_visit = is_true(col("visit_date") >= recent_window_start(as_of))
    return (
        with_lab_status(active_patients, latest_labs, as_of)
        .join(get_assigned_providers(visits, as_of), "patient_id_raw", "left")
        .groupBy("provider_id")
        .agg(
            count("*").alias("patient_count"),
            count_if(~has_recent_visit).alias("not_seen_90d"),
            count_if("labs_overdue_90d").alias("labs_overdue_90d"),
            count_if("has_out_of_range_lab").alias("labs_out_of_range"),
        )
    )
