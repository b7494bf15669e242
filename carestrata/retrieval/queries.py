"""Retrieval query entry points that read from a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.domain import EXTRACT_DATE
from carestrata.retrieval.replay import replay_contexts
from carestrata.retrieval.usage import daily_usage
from carestrata.sources.scratch import materialize, new_scratch_path
from carestrata.sources.stored import StoredTable
from carestrata.warehouse.catalog import Extract


def question_context_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each question's point-in-time context and report the abnormal results it lacked."""
    return replay_contexts(Extract.for_questions(spark, folder))
