"""Care team dashboard and work lists for patients who need follow-up.

Data is reduced to one row per day before any per-patient window is applied. This bounds each window
partition to one row per calendar day and test, even under skew where a single patient has a third
of all results.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from carestrata.domain import PANEL_INTERVAL_DAYS
from carestrata.functions.categories import is_true
from carestrata.functions.labs import has_out_of_range, is_abnormal, is_lab_overdue
from carestrata.functions.patients import tokenize_id
from carestrata.operators.joins import lookup_join

FOLLOW_UP_DAYS = 30

# Maps each dashboard lab column to the (test, field) it takes from the latest results.
PIVOTED_LABS = {
    "latest_estradiol_value": ("Estradiol", "result_value"),
    "estradiol_unit": ("Estradiol", "unit"),
    "estradiol_flag": ("Estradiol", "flag"),
    "latest_testosterone_value": ("Testosterone", "result_value"),
    "testosterone_unit": ("Testosterone", "unit"),
    "testosterone_flag": ("Testosterone", "flag"),
    "latest_potassium_value": ("Potassium", "result_value"),
    "potassium_flag": ("Potassium", "flag"),
}


def pivot_latest_labs(latest_labs: DataFrame) -> DataFrame:
    """Pivot the latest hormone and potassium results to one row per patient."""
    return latest_labs.groupBy("patient_id_raw").agg(
        *(
            F.max(when(col("test_name") == test, col(field))).alias(name)
            for name, (test, field) in PIVOTED_LABS.items()
        ),
        F.max("lab_date").alias("latest_lab_date"),
    )


def with_lab_status(
    patients: DataFrame, latest_labs: DataFrame, as_of: date
) -> DataFrame:
    """Add the pivoted lab results and the overdue and out-of-range flags to patient rows."""
    flags = [col(name) for name, (_, field) in PIVOTED_LABS.items() if field == "flag"]
    return lookup_join(
        patients, pivot_latest_labs(latest_labs), "patient_id_raw"
    ).withColumns(
        {
            "labs_overdue_90d": is_lab_overdue(col("latest_lab_date"), as_of),
            "has_out_of_range_lab": has_out_of_range(*flags),
        }
    )


def clinical_dashboard(
    patients: DataFrame, latest_labs: DataFrame, as_of: date
) -> DataFrame:
    """Return each row of the patient dimension enriched with the patient's lab status."""
    patient_details = patients.select(
        "patient_id_raw",
        "patient_token",
        "gender_identity",
        "hrt_category",
        "hrt_regimen",
        "state",
        "age_band",
        "start_date",
        "tenure_months",
        "subscription_status",
        "plan_type",
        "mrr",
        "is_active",
    )
    return with_lab_status(patient_details, latest_labs, as_of).drop("patient_id_raw")


def care_outreach_list(
    patients: DataFrame, latest_labs: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """List active patients with overdue or out-of-range labs, with last and next visit dates."""
    day = col("visit_date")
    active_patients = patients.filter("is_active").select("patient_id_raw").distinct()
    flagged_patients = with_lab_status(active_patients, latest_labs, as_of).filter(
        col("labs_overdue_90d") | col("has_out_of_range_lab")
    )
    visit_dates = visits.groupBy("patient_id_raw").agg(
        F.max(when(col("is_completed") & (day <= as_of), day)).alias(
            "last_completed_visit"
        ),
        F.min(when(~col("is_canceled") & (day > as_of), day)).alias("next_visit"),
    )
    return flagged_patients.join(visit_dates, "patient_id_raw", "left").select(
        tokenize_id(col("patient_id_raw")).alias("patient_token"),
        "labs_overdue_90d",
        "has_out_of_range_lab",
        "latest_lab_date",
        "last_completed_visit",
        "next_visit",
        col("next_visit").isNull().alias("needs_booking"),
    )


def lab_schedule_adherence(
    patients: DataFrame,
    labs: DataFrame,
    as_of: date,
    interval_days: int = PANEL_INTERVAL_DAYS,
) -> DataFrame:
    """Count the full periods since enrolment that contain a lab result, per active patient."""
    enrolments = (
        patients.filter("is_active")
        .groupBy("patient_id_raw")
        .agg(F.min("start_date").alias("enrolled"))
    )
    days_enrolled = greatest(datediff(lit(as_of), "enrolled") + 1, lit(0))
    lab_days = labs.select("patient_id_raw", "lab_date").distinct()
    period_index = floor(datediff("lab_date", "enrolled") / interval_days)
    periods = (
        enrolments.withColumn("periods_due", floor(days_enrolled / interval_days))
        .join(lab_days, "patient_id_raw", "left")
        .withColumn(
            "met", when(period_index.between(0, col("periods_due") - 1), period_index)
        )
    )
    patient_window = Window.partitionBy("patient_id_raw").orderBy("met")
    period_delta = col("met") - coalesce(lag("met").over(patient_window), lit(-1))
    trailing_gap = col("periods_due") - 1 - coalesce(F.max("met"), lit(-1))
    return (
        periods.withColumn("step", period_delta)
        .groupBy("patient_id_raw", "periods_due")
        .agg(
            count_if(col("step") > 0).alias("periods_met"),
            greatest(F.max("step") - 1, trailing_gap).alias("longest_miss"),
        )
        .select(
            tokenize_id(col("patient_id_raw")).alias("patient_token"),
            "periods_due",
            "periods_met",
            try_divide("periods_met", "periods_due").alias("adherence"),
            "longest_miss",
        )
    )


def abnormal_lab_followup(
    labs: DataFrame, visits: DataFrame, within_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Find the next completed visit and repeat test for each day with an abnormal result."""
    test_days = (
        labs.dropna(subset=["test_name", "lab_date"])
        .groupBy("patient_id_raw", "test_name", col("lab_date").alias("day"))
        .agg(bool_or(is_abnormal(col("flag"))).alias("is_abnormal"))
    )
    window = Window.partitionBy("patient_id_raw", "test_name").orderBy("day")
    abnormal = test_days.withColumn("next_test", lead("day").over(window)).filter(
        "is_abnormal"
    )
    visit_days = (
        visits.filter(col("is_completed") & col("visit_date").isNotNull())
        .select("patient_id_raw", "visit_date")
        .distinct()
        .withColumn("day", col("visit_date"))
    )
    # With labs and visits in descending date order, the running min visit date is the next visit.
    desc_window = Window.partitionBy("patient_id_raw").orderBy(desc("day"))
    timeline = abnormal.unionByName(visit_days, allowMissingColumns=True).withColumn(
        "next_visit", F.min("visit_date").over(desc_window)
    )
    days_to_follow_up = datediff(least("next_visit", "next_test"), "day")
    return timeline.filter("is_abnormal").select(
        tokenize_id(col("patient_id_raw")).alias("patient_token"),
        "test_name",
        col("day").alias("lab_date"),
        "next_visit",
        "next_test",
        datediff("next_visit", "day").cast("long").alias("days_to_visit"),
        is_true(days_to_follow_up <= within_days).alias("followed_up"),
    )
