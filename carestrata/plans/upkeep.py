"""Merge and streaming jobs that update stored tables incrementally between full refreshes.

A merge processes the contents of its source folder and initializes its table on the first run. A
stream watches a landing folder. Both can be rerun into the same destination after an interruption.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carestrata.merges.charts import ChartModels
from carestrata.merges.labs import LabResultStore
from carestrata.merges.mart import IncrementalMart
from carestrata.merges.patients import PatientStore
from carestrata.merges.policy import PolicyHistory
from carestrata.sources.feeds import stream_source
from carestrata.streaming.job import StreamJob
from carestrata.streaming.labs import LabAlerts, LabFacts, LatestLabs
from carestrata.streaming.prompts import PromptLog
from carestrata.streaming.visits import CareEpisodes, WeeklyVisits
from carestrata.warehouse.catalog import Extract


def merge_patients(source: Extract, destination: str) -> DataFrame:
    """Apply the change messages to the stored patient table, and return the table."""
    store = PatientStore(source.spark, destination)
    if not store.exists():
        store.start_from(source["patients"])
    store.merge(source["patient_updates"])
    return store.read()


def merge_charts(source: Extract, destination: str) -> DataFrame:
    """Propagate the change messages to the stored models, and return the affected patients."""
    models = ChartModels(source.spark, destination)
    if not models.exists():
        models.start_from(source)
    return models.apply(source["patient_updates"], source)


def merge_policy(source: Extract, destination: str) -> DataFrame:
    """Merge the policy tracker's reports into the stored policy history, and return the history."""
    history = PolicyHistory(source.spark, destination)
    if not history.exists():
        history.start_from(source["state_policy"])
    history.merge(source["policy_reports"])
    return history.read()


def merge_labs(source: Extract, destination: str) -> DataFrame:
    """Merge incoming lab results into the stored table, and return the table."""
    store = LabResultStore(source.spark, destination)
    store.merge(source["lab_results"])
    return store.read()


def merge_mart(source: Extract, destination: str) -> DataFrame:
    """Update the stored mart to the source's as-of date, and return the mart."""
    mart = IncrementalMart(source.spark, destination)
    if mart.exists():
        mart.advance(source, source.as_of)
    else:
        mart.rebuild(source, source.as_of)
    return mart.read()


MERGE_JOBS = {
    "patients": merge_patients,
    "charts": merge_charts,
    "policy": merge_policy,
    "labs": merge_labs,
    "mart": merge_mart,
}


class StreamSpec(NamedTuple):
    """A streaming job, its streaming source table, and the static tables it requires."""

    job: Callable[..., StreamJob]
    arriving: str
    fixed: tuple[str, ...] = ()


STREAMS = {
    "lab_facts": StreamSpec(LabFacts, "lab_results", ("dim_patient",)),
    "latest_labs": StreamSpec(LatestLabs, "lab_results"),
    "lab_alerts": StreamSpec(LabAlerts, "lab_results", ("patients",)),
    "weekly_visits": StreamSpec(WeeklyVisits, "clinical_visits"),
    "care_episodes": StreamSpec(CareEpisodes, "clinical_visits"),
    "prompts": StreamSpec(
        PromptLog.over,
        "questions",
        ("patient_context_mart", "guideline_passages", "pii_terms"),
    ),
}


def start_stream(
    name: str,
    source: Extract,
    landing_dir: str,
    destination: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume one of the :data:`STREAMS` on the files in a landing folder.

    The query stops once it has caught up, unless a trigger ``interval`` such as ``1 minute`` is
    given. Static tables are read from ``source`` once, so restart the stream when they change.
    """
    spec, spark = STREAMS[name], source.spark
    job = spec.job(spark, destination, *(source[table] for table in spec.fixed))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return job.start(stream_source(spark, landing_dir, spec.arriving), **trigger)
