"""Data quality query entry points that read from a folder of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators.frames import union_tagged
from carestrata.quality import audits, deliveries, loads
from carestrata.quality.rules import (
    BRONZE_RULES,
    GOLD_AND_MART_RULES,
    NOT_NULL,
    SILVER_RULES,
    Rule,
    group_rules_by_model,
)
from carestrata.sources.schemas import FEEDS, id_column
from carestrata.warehouse.catalog import Extract


def post_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check row counts, nulls in patient records and orphan rows with no matching patient."""
    return loads.post_load_validation(Extract(spark, folder))


def unknown_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return patient ids missing from the patients table, each with its most likely match."""
    extract = Extract(spark, folder)
    feeds = {feed: extract[feed] for feed in FEEDS if feed != "patients"}
    return deliveries.unknown_patient_ids(feeds, extract["patients"])


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly lab and visit arrival delays, which show how long recent metrics change."""
    extract = Extract(spark, folder)
    timestamped_feeds = ("lab_results", "clinical_visits")
    delays = {
        feed: deliveries.arrival_delays(extract[feed]) for feed in timestamped_feeds
    }
    return union_tagged(delays, "table_name")


def layer_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows dropped, unmatched and duplicated between the raw tables and the gold layer."""
    return loads.layer_row_reconciliation(Extract(spark, folder))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's source files with their row counts and sizes."""
    return loads.file_manifest(spark, folder)


def lab_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the flags reported by laboratories against the normal ranges."""
    return audits.lab_flag_audit(Extract(spark, folder)["silver_lab_results"])


def display_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct patients who share a display id and could be misidentified."""
    return audits.display_id_collisions(Extract(spark, folder)["silver_patients"])
