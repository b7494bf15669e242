"""Predefined machine learning queries over a directory of source tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE
from carestrata.learning import churn, forecast, no_shows, segments
from carestrata.sources.scratch import new_scratch_path
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.mart import latest_labs

TEST_PERIOD = timedelta(days=184)
"""The six-month holdout period before the as-of date, used to evaluate predictions."""


def lab_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four segments of patients by their newest lab values."""
    return segments.cluster_lab_profiles(
        latest_labs(Extract(spark, folder)["silver_lab_results"])
    )


def question_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty topics that providers consult the guideline about."""
    return segments.cluster_questions(Extract(spark, folder)["questions"])


def churn_risk(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Each subscriber's chance, as seen half a year earlier, of having left by the as-of date."""
    cutoff = as_of - TEST_PERIOD
    snapshot = Extract(spark, folder, cutoff, as_known_then=True)
    examples = churn.build_churn_examples(
        snapshot["silver_patients"],
        snapshot["silver_subscriptions"],
        snapshot["silver_lab_results"],
        snapshot["silver_clinical_visits"],
        cutoff,
        as_of,
    )
    return churn.train_and_score_churn(examples, new_scratch_path(spark, "model"))


def no_show_risk(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """The chance of missing each appointment of the last half year, learned from earlier ones."""
    extract = Extract(spark, folder, as_of)
    examples = no_shows.build_no_show_examples(
        extract["silver_clinical_visits"],
        extract["silver_patients"],
        as_of - TEST_PERIOD,
        as_of,
    )
    return no_shows.train_and_score_no_shows(examples, new_scratch_path(spark, "model"))


def next_lab_forecast(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Each patient's last level of each standard test, beside its forecast."""
    extract = Extract(spark, folder, as_of)
    return forecast.forecast_next_lab(extract["silver_lab_results"], as_of)
