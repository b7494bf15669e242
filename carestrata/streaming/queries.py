"""Query entry points for the streaming jobs.

Each query replays a full source table through its job in several micro-batches and returns the
stored output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.domain import EXTRACT_DATE
from carestrata.sources.scratch import new_scratch_path
from carestrata.streaming.job import replay_as_stream
from carestrata.streaming.labs import LabAlerts, LabFacts, LatestLabs
from carestrata.streaming.prompts import PromptLog
from carestrata.streaming.visits import CareEpisodes, WeeklyVisits
from carestrata.warehouse.catalog import Extract


def stream_lab_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lab results into the fact table and return daily reconciliation counts."""
    job = LabFacts(
        spark, new_scratch_path(spark, "stream"), Extract(spark, folder)["dim_patient"]
    )
    job.catch_up(replay_as_stream(spark, folder, "lab_results"))
    return job.daily_account()


def stream_latest_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lab results and return the latest result per patient and test."""
    job = LatestLabs(spark, new_scratch_path(spark, "stream"))
    job.catch_up(replay_as_stream(spark, folder, "lab_results"))
    return job.latest.read()


def stream_lab_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lab results and return one alert per abnormal result of an active patient."""
    job = LabAlerts(
        spark, new_scratch_path(spark, "stream"), Extract(spark, folder)["patients"]
    )
    job.catch_up(replay_as_stream(spark, folder, "lab_results"))
    return job.alerts.read()


def stream_weekly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and return weekly counts by status, reflecting reschedules and updates."""
    job = WeeklyVisits(spark, new_scratch_path(spark, "stream"))
    job.catch_up(replay_as_stream(spark, folder, "clinical_visits"))
    return job.counts.read()


def stream_care_episodes(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stream visits and return each patient's episodes of continuous care with a lapsed flag."""
    job = CareEpisodes(spark, new_scratch_path(spark, "stream"))
    job.catch_up(replay_as_stream(spark, folder, "clinical_visits"))
    return job.read(as_of)


def stream_question_prompts(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stream questions and return the log of prompts built for them."""
    extract = Extract(spark, folder, as_of)
    job = PromptLog.over(
        spark,
        new_scratch_path(spark, "stream"),
        extract["patient_context_mart"],
        extract["guideline_passages"],
        extract["pii_terms"],
    )
    job.catch_up(replay_as_stream(spark, folder, "questions"))
    return job.prompts.read().drop("excerpt_count", "passages")
