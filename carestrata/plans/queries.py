"""Predefined queries that run an end-to-end job in a scratch destination and return a report."""

from contextlib import suppress
from datetime import date, timedelta
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.domain import EXTRACT_DATE
from carestrata.operators.frames import create_local_df, union_all, union_tagged
from carestrata.plans.erasure import (
    QUESTION_LOG_TABLE,
    get_deleted_patients,
    erase_patients,
)
from carestrata.plans.guidelines import refresh_index, upsert_index
from carestrata.plans.load import load_raw
from carestrata.retrieval.citations import audit_citations
from carestrata.session import run_concurrently
from carestrata.sources.scratch import DENSE_CODEC, new_scratch_path
from carestrata.sources.stored import StoredTable
from carestrata.warehouse.catalog import Extract, Warehouse
from carestrata.warehouse.gold import fact_lab_results
from carestrata.warehouse.models import BUILD_ORDER, get_layer

# The SQL aggregate expression that summarizes each view.
VIEW_SUMMARY_METRICS = {
    "vw_clinical_dashboard": "count_if(has_out_of_range_lab)",
    "vw_lab_trends": "sum(in_target_count)",
    "vw_subscription_health": "sum(churned_count)",
}


def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feeds twice into one destination, and reconcile row counts after the second load."""
    destination = new_scratch_path(spark, "warehouse")
    load_raw(spark, source_dir, destination)
    return load_raw(spark, source_dir, destination)


def _new_catalog_name() -> str:
    return f"carestrata_{uuid4().hex[:12]}"
