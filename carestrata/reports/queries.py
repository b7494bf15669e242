"""Report entry points that read from a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE
from carestrata.operators.ranking import with_row_number
from carestrata.reports import care, caseloads, census, labs, revenue, visits
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.mart import latest_labs


def clinical_dashboard(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return each patient with their latest hormone and potassium results and lab status flags."""
    extract = Extract(spark, folder, as_of)
    latest_results = latest_labs(extract["silver_lab_results"])
    return care.clinical_dashboard(extract["dim_patient"], latest_results, as_of)


def care_outreach_list(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """List active patients to contact about overdue or out-of-range labs."""
    extract = Extract(spark, folder, as_of)
    return care.care_outreach_list(
        extract["silver_patients"],
        latest_labs(extract["silver_lab_results"]),
        extract["silver_clinical_visits"],
        as_of,
    )


def lab_schedule_adherence(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Measure each active patient's adherence to the 91-day lab panel schedule."""
    extract = Extract(spark, folder, as_of)
    return care.lab_schedule_adherence(
        extract["silver_patients"], extract["silver_lab_results"], as_of
    )


def abnormal_lab_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each abnormal result was followed by a visit or repeat test within 30 days."""
    extract = Extract(spark, folder)
    return care.abnormal_lab_followup(
        extract["silver_lab_results"], extract["silver_clinical_visits"]
    )


def lab_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly lab statistics by test, unit, therapy category and state."""
    return labs.lab_trends(Extract(spark, folder)["fact_lab_results"])


def approx_lab_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients and value percentiles per test and period using sketches."""
    return labs.approx_lab_trends(Extract(spark, folder)["silver_lab_results"])


def lab_flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and mean of raw results by test and flag, with row numbers in key order."""
    summary = labs.lab_flag_distribution(Extract(spark, folder)["lab_results"])
    return with_row_number(summary, ["test_name", "flag"])


def lab_box_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and outlier counts of lab values per quarter and therapy category."""
    return labs.lab_box_plots(Extract(spark, folder)["fact_lab_results"])


def target_attainment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quarter-over-quarter trend in the share of hormone results in target."""
    return labs.target_attainment_trend(Extract(spark, folder)["fact_lab_results"])


def lab_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each patient's hormone levels over time."""
    return labs.lab_trajectories(Extract(spark, folder)["silver_lab_results"])


def patient_engagement(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Score each patient's attendance in the past year relative to all patients."""
    extract = Extract(spark, folder, as_of)
    return visits.patient_engagement(
        extract["silver_patients"], extract["silver_clinical_visits"], as_of
    )


def provider_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's monthly workload and rank."""
    return visits.provider_utilisation(Extract(spark, folder)["silver_clinical_visits"])


def provider_caseloads(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count active patients, and those who need follow-up, by their most recent provider."""
    extract = Extract(spark, folder, as_of)
    return caseloads.provider_caseloads(
        extract["silver_patients"],
        latest_labs(extract["silver_lab_results"]),
        extract["silver_clinical_visits"],
        as_of,
    )


def no_show_rates(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute no-show rates by visit category, patient segment and weekday."""
    extract = Extract(spark, folder, as_of)
    return visits.no_show_rates(extract["fact_visits"], as_of)


def visits_by_policy_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits by the state policy in effect on the visit date, not the current policy."""
    extract = Extract(spark, folder)
    return visits.visits_by_policy_in_force(
        extract["fact_visits"], extract["dim_state_policy"]
    )


def patient_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count active patients by state, therapy category and subscription status, with subtotals."""
    return census.patient_census(Extract(spark, folder)["dim_patient"])


def subscription_health(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Aggregate revenue and churn by patient segment, enrolment month and tenure."""
    return revenue.subscription_health(Extract(spark, folder, as_of)["dim_patient"])


def mrr_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise raw subscriptions and MRR by status and plan, with row numbers in key order."""
    summary = revenue.mrr_summary(Extract(spark, folder)["subscriptions"])
    return with_row_number(summary, ["status", "plan_type"])


def active_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total MRR and ARR of active subscriptions."""
    return revenue.active_revenue(
        revenue.mrr_summary(Extract(spark, folder)["subscriptions"])
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active revenue separately by state, therapy category and plan."""
    return revenue.revenue_rollup(Extract(spark, folder)["dim_patient"])


def churn_by_plan_and_tenure(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the churn rate by plan and tenure cohort."""
    return revenue.churn_by_plan_and_tenure(
        Extract(spark, folder, as_of)["dim_patient"]
    )


def cohort_retention(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute retention curves for monthly subscription cohorts, by plan."""
    extract = Extract(spark, folder, as_of)
    return revenue.cohort_retention(extract["silver_subscriptions"], as_of)


def mrr_movement(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report subscriptions and MRR gained and lost each month, with the closing balance."""
    extract = Extract(spark, folder, as_of)
    return revenue.mrr_movement(extract["silver_subscriptions"], as_of)
