"""End-to-end merge queries. Each loads a scratch table, merges into it and returns the result."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carestrata.domain import EXTRACT_DATE
from carestrata.merges.charts import ChartModels
from carestrata.merges.labs import LabResultStore
from carestrata.merges.mart import IncrementalMart
from carestrata.merges.patients import PatientStore
from carestrata.merges.policy import PolicyHistory
from carestrata.sources.scratch import new_scratch_path
from carestrata.warehouse.catalog import Extract


def patient_upsert(
    spark: SparkSession, folder: str, split: date = EXTRACT_DATE + timedelta(days=4)
) -> DataFrame:
    """Return the patients after merging all change messages in two batches divided at ``split``."""
    extract = Extract(spark, folder)
    store = PatientStore(spark, new_scratch_path(spark, "patients"))
    store.start_from(extract["patients"])
    for batch in _split_by_time(extract["patient_updates"], "changed_at", split):
        store.merge(batch)
    return store.read()


def chart_change_propagation(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Propagate the change messages and return the patients whose rows changed in each model."""
    extract = Extract(spark, folder, as_of)
    models = ChartModels(spark, new_scratch_path(spark, "charts"))
    models.start_from(extract)
    return models.apply(extract["patient_updates"], extract)


def policy_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy history after merging the tracker's reports."""
    extract = Extract(spark, folder)
    history = PolicyHistory(spark, new_scratch_path(spark, "policy"))
    history.start_from(extract["state_policy"])
    history.merge(extract["policy_reports"])
    return history.read().select(
        "state",
        "policy_status",
        "restriction_type",
        "effective_date",
        "expiry_date",
        "is_current",
        "report_id",
    )


def lab_corrections_merge(
    spark: SparkSession, folder: str, split: date = EXTRACT_DATE.replace(day=1)
) -> DataFrame:
    """Load labs received before ``split``, merge the rest and return one row per lab result."""
    store = LabResultStore(spark, new_scratch_path(spark, "labs"))
    for batch in _split_by_time(
        Extract(spark, folder)["lab_results"], "received_at", split
    ):
        store.merge(batch)
    return store.read()


def mart_incremental_refresh(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Refresh a week-old mart up to ``as_of`` and return the patients whose summary changed."""
    previous_as_of = as_of - timedelta(weeks=1)
    mart = IncrementalMart(spark, new_scratch_path(spark, "mart"))
    mart.rebuild(
        Extract(spark, folder, previous_as_of, as_known_then=True), previous_as_of
    )
    return mart.advance(Extract(spark, folder, as_of), as_of)


def _split_by_time(df: DataFrame, timestamp_col: str, split: date) -> list[DataFrame]:
    is_before = col(timestamp_col) < lit(split).cast("timestamp_ntz")
    return [df.filter(is_before), df.filter(~is_before)]
