"""Appointment no-show prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, struct, weekday

from carestrata.learning.risk_model import scaled_age, train_risk_model, add_risk_score
from carestrata.operators.joins import lookup_join
from carestrata.operators.sizing import materialize_if_large
from carestrata.sources.scratch import materialize

FEATURES = ("visit_type", "weekday", "age", "other_misses", "other_attendances")


def build_no_show_examples(
    visits: DataFrame, patients: DataFrame, cutoff: date, horizon: date
) -> DataFrame:
    """Build one example per completed or no-show visit and side of ``cutoff`` (``is_past``).

    History features are leave-one-out counts of the patient's visits up to the cutoff, so neither
    post-cutoff outcomes nor a visit's own label can leak into them.
    """
    visit_date = col("visit_date")
    is_past = col("is_past")
    missed = col("missed")
    appointments = materialize_if_large(
        visits.filter(
            (col("is_completed") | col("is_no_show")) & (visit_date <= horizon)
        )
        .groupBy("visit_id", (visit_date <= cutoff).alias("is_past"))
        .agg(
            bool_or("is_no_show").alias("missed"),
            F.max(struct(visit_date, "patient_id_raw", "visit_type")).alias("booking"),
        )
        .select("visit_id", "is_past", "missed", "booking.*")
    )
    ages = patients.groupBy("patient_id_raw").agg(
        F.min(scaled_age(col("birth_date"), cutoff)).alias("age")
    )
    outcomes = {"misses": is_past & missed, "attendances": is_past & ~missed}
    patient_features = (
        appointments.groupBy("patient_id_raw")
        .agg(*(count_if(condition).alias(name) for name, condition in outcomes.items()))
        .join(ages, "patient_id_raw", "left")
    )
    return lookup_join(appointments, patient_features, "patient_id_raw").select(
        "visit_id",
        "is_past",
        "missed",
        "visit_type",
        weekday(visit_date).cast("string").alias("weekday"),
        "age",
        *(
            log1p(col(name) - condition.cast("int")).alias(f"other_{name}")
            for name, condition in outcomes.items()
        ),
    )


def train_and_score_no_shows(examples: DataFrame, model_path: str) -> DataFrame:
    """Train on visits up to the cutoff, save the model and score the visits after it."""
    examples = materialize(examples)
    train_risk_model(examples.filter("is_past"), "missed", FEATURES, model_path)
    holdout = examples.filter(~col("is_past"))
    return add_risk_score(holdout, model_path).select("visit_id", "missed", "risk")
