"""Subscriber churn prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, least, lit, lower, trim

from carestrata.functions.categories import is_true
from carestrata.functions.dates import calendar_month_diff
from carestrata.functions.labs import is_lab_overdue
from carestrata.functions.patients import tokenize_id
from carestrata.learning.risk_model import scaled_age, train_risk_model, add_risk_score
from carestrata.sources.scratch import materialize

FEATURES = ("plan_type", "tenure_years", "age", "no_show_share", "labs_lapsed")
LAB_LAPSE_DAYS = 120


def build_churn_examples(
    patients: DataFrame,
    subscriptions: DataFrame,
    labs: DataFrame,
    visits: DataFrame,
    cutoff: date,
    horizon: date,
) -> DataFrame:
    """Build one labelled example per patient subscribed on ``cutoff``, from the silver tables.

    ``churned`` is true if all subscriptions active on the cutoff had ended by ``horizon``. To avoid
    target leakage, features exclude data after the cutoff and columns that record the outcome.
    """
    end_date = col("end_date")
    subscribers = (
        subscriptions.filter(
            (col("start_date") <= cutoff) & ~is_true(end_date <= cutoff)
        )
        .groupBy("patient_id_raw")
        .agg(
            bool_and(is_true(end_date <= horizon)).alias("churned"),
            F.min(lower(trim("plan_type"))).alias("plan_type"),
            (calendar_month_diff(F.min("start_date"), lit(cutoff)) / 12).alias(
                "tenure_years"
            ),
        )
    )
    ages = (
        patients.filter(col("start_date") <= cutoff)
        .groupBy("patient_id_raw")
        .agg(F.min(scaled_age(col("birth_date"), cutoff)).alias("age"))
    )
    no_show_count = count_if("is_no_show")
    completed_count = count_if("is_completed")
    attendance = (
        visits.filter(col("visit_date") <= cutoff).groupBy("patient_id_raw")
        # Scale by 10 and smooth with three extra completed visits to dampen a single no-show.
        .agg(
            (10 * no_show_count / (no_show_count + completed_count + 3)).alias(
                "no_show_share"
            )
        )
    )
    last_labs = (
        labs.filter(col("lab_date") <= cutoff)
        .groupBy("patient_id_raw")
        .agg(F.max("lab_date").alias("last_lab"))
    )
    for feature_df in (ages, attendance, last_labs):
        subscribers = subscribers.join(feature_df, "patient_id_raw", "left")
    return subscribers.withColumns(
        {
            "patient_token": tokenize_id(col("patient_id_raw")),
            "tenure_years": least("tenure_years", lit(5.0)),
            "labs_lapsed": is_lab_overdue(col("last_lab"), cutoff, LAB_LAPSE_DAYS).cast(
                "double"
            ),
        }
    ).select("patient_token", "churned", *FEATURES)


def train_and_score_churn(examples: DataFrame, model_path: str) -> DataFrame:
    """Train on a 75% hash-based split of patients, save the model and score all patients."""
    examples = materialize(examples.withColumn("held_out", col("patient_token") < "4"))
    train_risk_model(examples.filter(~col("held_out")), "churned", FEATURES, model_path)
    return add_risk_score(examples, model_path).select(
        "patient_token", "churned", "held_out", "risk"
    )
