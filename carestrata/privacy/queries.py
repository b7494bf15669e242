"""Predefined privacy queries over a folder of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from carestrata.domain import EXTRACT_DATE
from carestrata.operators.sizing import repartition_for_parallelism
from carestrata.privacy import risk
from carestrata.privacy.coverage import compute_annotation_coverage
from carestrata.sources.scratch import new_scratch_path
from carestrata.warehouse.catalog import Extract

HOLDOUT_MODULUS = 5


def reidentification_risk(
    spark: SparkSession, source_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count the patients re-identifiable from the state, gender, age and regimen in summaries."""
    return risk.reidentification_risk(
        Extract(spark, source_dir, as_of)["silver_patients"]
    )


def _is_training_row() -> Column:
    return col("marks").isNotNull() & (col("text_key") % HOLDOUT_MODULUS != 0)
