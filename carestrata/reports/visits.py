"""Reports on visit attendance, provider workload and visits by state policy."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    trunc,
    try_divide,
    when,
)

from carestrata.domain import UNKNOWN_POLICY
from carestrata.functions.patients import tokenize_id
from carestrata.operators.intervals import point_in_time_join
from carestrata.operators.ranking import with_rank_counts

# Maps each output count column to the outcome flag it counts.
OUTCOME_COUNTS = {
    "completed": "is_completed",
    "no_shows": "is_no_show",
    "canceled": "is_canceled",
}


def patient_engagement(
    patients: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Summarise each patient's attendance in the 12 months up to ``as_of``.

    The engagement score is the share of patients with fewer completed visits.
    """
    day = col("visit_date")
    deduplicated_visits = (
        visits.filter((day > add_months(lit(as_of), -12)) & (day <= as_of))
        .groupBy("patient_id_raw", "visit_id")
        .agg(
            *(bool_or(flag).alias(flag) for flag in OUTCOME_COUNTS.values()),
            F.max(when(col("is_completed"), day)).alias("attended_on"),
        )
    )
    attendance = deduplicated_visits.groupBy("patient_id_raw").agg(
        *(count_if(flag).alias(name) for name, flag in OUTCOME_COUNTS.items()),
        F.max("attended_on").alias("attended_on"),
    )
    all_patients = (
        patients.select("patient_id_raw")
        .distinct()
        .join(attendance, "patient_id_raw", "left")
        .fillna(0, subset=list(OUTCOME_COUNTS))
    )
    booked_count = col("completed") + col("no_shows") + col("canceled")
    return with_rank_counts(all_patients, "completed").select(
        tokenize_id(col("patient_id_raw")).alias("patient_token"),
        *OUTCOME_COUNTS,
        try_divide("completed", booked_count).alias("attendance_rate"),
        datediff(lit(as_of), "attended_on").cast("long").alias("days_since_visit"),
        (col("rows_below") / col("rows_total")).alias("engagement_score"),
    )


def provider_utilisation(visits: DataFrame) -> DataFrame:
    """Compute each provider's monthly workload, ranked by completed visits within the month."""
    is_completed = col("is_completed")
    # Count working days with a day-of-month bitmask to avoid a second distinct aggregation.
    day_bit = expr("shiftleft(1L, dayofmonth(visit_date))")
    workload = (
        visits.dropna(subset=["provider_id", "visit_date"])
        .groupBy("provider_id", trunc("visit_date", "month").alias("month_start"))
        .agg(
            count("*").alias("booked"),
            *(count_if(flag).alias(name) for name, flag in OUTCOME_COUNTS.items()),
            count_distinct(when(is_completed, col("patient_id_raw"))).alias(
                "patients_seen"
            ),
            bit_count(bit_or(when(is_completed, day_bit).otherwise(0)))
            .cast("long")
            .alias("working_days"),
        )
    )
    return with_rank_counts(workload, "completed", ["month_start"]).select(
        *workload.columns,
        try_divide("completed", "working_days").alias("visits_per_day"),
        (col("rows_above") + 1).cast("int").alias("load_rank"),
    )


def no_show_rates(visit_facts: DataFrame, as_of: date) -> DataFrame:
    """Compute no-show rates by visit category, age band, therapy category and weekday."""
    was_due = (col("is_completed") | col("is_no_show")) & (col("visit_date") <= as_of)
    weekday = (F.weekday("visit_date") + 1).alias("weekday")
    counts = (
        visit_facts.filter(was_due)
        .groupBy("visit_category", "age_band", "hrt_category", weekday)
        .agg(count("*").alias("visit_count"), count_if("is_no_show").alias("no_shows"))
    )
    # All four keys have fixed, low cardinality, so this unpartitioned window has under 1,000 rows.
    global_window = Window.partitionBy()
    overall = F.sum("no_shows").over(global_window) / F.sum("visit_count").over(
        global_window
    )
    rate = col("no_shows") / col("visit_count")
    return counts.withColumns(
        {"no_show_rate": rate, "relative_rate": try_divide(rate, overall)}
    )


def visits_by_policy_in_force(
    visit_facts: DataFrame, policy_history: DataFrame
) -> DataFrame:
    """Count visits by quarter, state and the policy in effect on each visit date."""
    visits = visit_facts.filter(col("visit_date").isNotNull()).select(
        "state", "visit_date", "patient_token", "is_completed", "is_no_show"
    )
    with_policy = point_in_time_join(
        visits, policy_history, "state", "visit_date", "policy_status"
    )
    return with_policy.groupBy(
        trunc("visit_date", "quarter").alias("quarter_start"),
        "state",
        coalesce("policy_status", lit(UNKNOWN_POLICY)).alias("policy_status"),
    ).agg(
        count("*").alias("visit_count"),
        count_if("is_completed").alias("completed"),
        count_if("is_no_show").alias("no_shows"),
        count_distinct("patient_token").alias("patient_count"),
    )
