"""Revenue, churn and retention reports. They contain no lab or visit data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from carestrata.functions.dates import month_index_to_date, month_index
from carestrata.functions.numbers import is_finite
from carestrata.functions.patients import annualise_mrr, tenure_cohort

REVENUE_BREAKDOWNS = ("state", "hrt_category", "plan_type")


def subscription_health(
    patients: DataFrame, active_status: str = "Active", churned_status: str = "Canceled"
) -> DataFrame:
    """Aggregate revenue and churn by patient segment, enrolment month and tenure.

    Revenue is summed regardless of status, because status is one of the grouping keys.
    """
    status = col("subscription_status")
    patient_count = count_distinct("patient_token")
    churned = count_if(status == churned_status)
    return patients.groupBy(
        "state",
        "gender_identity",
        "hrt_category",
        "plan_type",
        status,
        trunc("start_date", "month").alias("cohort_month"),
        tenure_cohort(col("tenure_months")).alias("tenure_cohort"),
    ).agg(
        patient_count.alias("patient_count"),
        count_if(status == active_status).alias("active_count"),
        churned.alias("churned_count"),
        F.sum("mrr").alias("total_mrr"),
        annualise_mrr(F.sum("mrr")).alias("arr_projection"),
        avg("mrr").alias("avg_mrr_per_patient"),
        avg("tenure_months").alias("avg_tenure_months"),
        try_divide(churned, patient_count).alias("churn_rate"),
    )


def mrr_summary(raw_subscriptions: DataFrame) -> DataFrame:
    """Aggregate subscription counts and MRR, rounded to the cent, by status and plan."""
    return raw_subscriptions.groupBy("status", "plan_type").agg(
        count("*").alias("patient_count"),
        F.round(F.sum("mrr"), 2).alias("total_mrr"),
        F.round(avg("mrr"), 2).alias("avg_mrr"),
    )


def active_revenue(summary: DataFrame) -> DataFrame:
    """Return one row with the total MRR and ARR of the active rows of :func:`mrr_summary`."""
    active_mrr = coalesce(F.sum("total_mrr"), lit(0.0))
    return summary.filter(col("status") == "Active").agg(
        active_mrr.alias("active_mrr"),
        annualise_mrr(active_mrr).alias("annualised_arr"),
    )


def revenue_rollup(patients: DataFrame) -> DataFrame:
    """Aggregate active revenue and its share separately by state, therapy category and plan."""
    active = patients.filter(
        (col("subscription_status") == "Active") & is_finite(col("mrr"))
    )
    overall_mrr = active.agg(F.sum("mrr")).scalar()
    return (
        active.unpivot(
            ["patient_token", "mrr"], list(REVENUE_BREAKDOWNS), "breakdown", "segment"
        )
        .groupBy("breakdown", "segment")
        .agg(
            count_distinct("patient_token").alias("patient_count"),
            F.sum("mrr").alias("total_mrr"),
            annualise_mrr(F.sum("mrr")).alias("arr_projection"),
        )
        .withColumn("mrr_share", try_divide("total_mrr", overall_mrr))
    )


def churn_by_plan_and_tenure(patients: DataFrame) -> DataFrame:
    """Compute the subscriber churn rate by plan and tenure cohort."""
    cohort = tenure_cohort(col("tenure_months")).alias("tenure_cohort")
    return (
        patients.filter(col("is_churned").isNotNull())
        .groupBy("plan_type", cohort, "patient_id_raw")
        .agg(bool_or("is_churned").alias("has_left"))
        .groupBy("plan_type", "tenure_cohort")
        .agg(
            count("*").alias("patient_count"),
            count_if("has_left").alias("churned_patients"),
        )
        .withColumn("churn_rate", col("churned_patients") / col("patient_count"))
    )


def cohort_retention(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of each monthly subscription cohort still open at each month end."""
    return (
        _aggregate_by_month(subscriptions, as_of, "plan_type")
        .groupBy(
            "plan_type",
            month_index_to_date(col("began")).alias("cohort_month"),
            (col("month") - col("began")).alias("months_since"),
        )
        .agg(
            F.sum("rows").alias("cohort_size"),
            _sum_if(_is_open(), "rows").alias("retained"),
        )
        .withColumn("retention_rate", col("retained") / col("cohort_size"))
    )


def mrr_movement(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute new, lost and open subscription counts and MRR for each month.

    The closing balance is summed from the open subscriptions instead of kept as a running total,
    so a very large amount leaves no floating-point error after its subscription ends.
    """
    month = col("month")
    movement_conditions = {
        ("started", "new_mrr"): month == col("began"),
        ("ended", "lost_mrr"): month == col("ends"),
        ("open_count", "closing_mrr"): _is_open(),
    }
    return (
        _aggregate_by_month(subscriptions, as_of)
        .groupBy(month_index_to_date(month).alias("month_start"))
        .agg(
            *(
                _sum_if(condition, measure).alias(name)
                for names, condition in movement_conditions.items()
                for name, measure in zip(names, ("rows", "mrr"), strict=True)
            )
        )
    )


def _aggregate_by_month(
    subscriptions: DataFrame, as_of: date, *group_cols: str
) -> DataFrame:
    """Aggregate by start and end month, then explode to one row per month through ``as_of``."""
    start = col("start_date")
    end = col("end_date")
    mrr = col("mrr")
    as_of_month = month_index(lit(as_of))
    return (
        subscriptions.filter((start <= as_of) & (end.isNull() | (end >= start)))
        .groupBy(
            *group_cols,
            month_index(start).alias("began"),
            least(month_index(end), as_of_month + 1).alias("ends"),
        )
        .agg(count("*").alias("rows"), _sum_if(is_finite(mrr), "mrr").alias("mrr"))
        .withColumn("month", explode(sequence("began", as_of_month)))
    )


def _is_open() -> Column:
    return col("month") < col("ends")


def _sum_if(condition: Column, measure: str) -> Column:
    return F.sum(when(condition, col(measure)).otherwise(0))
