"""Apply the health record system's change data capture (CDC) messages to the patient table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from carestrata.functions.categories import is_true
from carestrata.operators.ranking import max_row_per_group
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import record_columns

_CHART_COLUMNS = record_columns("patients")
_RECENCY_COLUMNS = ["changed_at", "update_id"]


class PatientStore:
    """The patient table, maintained as SCD Type 1: only each patient's latest message applies.

    Each row records the version of the message that wrote it, and deletes leave a tombstone. This
    allows stale messages to be detected when they arrive out of order in a later batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = KeyedTable(
            spark, f"{path}/patients", key=["patient_id"], hot_keys=True
        )
        self.rejected = KeyedTable(spark, f"{path}/rejected", key=["update_id"])

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._rows.exists()

    def start_from(self, patients: DataFrame) -> None:
        """Initialize the table from an extract, dropping rows with a null ``patient_id``."""
        self._rows.replace(
            patients.dropna(subset="patient_id").select(
                *_CHART_COLUMNS,
                lit(None).cast("timestamp_ntz").alias("changed_at"),
                lit(None).cast("long").alias("update_id"),
                lit(False).alias("is_deleted"),
                lit(True).alias("was_in_extract"),
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Apply a batch of messages, rejecting any with a null ID or unknown ``change_kind``."""
        change_kind = col("change_kind")
        is_valid = is_true(
            col("patient_id").isNotNull() & change_kind.isin("upsert", "delete")
        )
        self.rejected.upsert(messages.filter(~is_valid).distinct())

        valid_messages = messages.filter(is_valid)
        stored_versions = (
            self._rows.rows_of(valid_messages)
            .groupBy("patient_id")
            .agg(
                F.max(struct(*_RECENCY_COLUMNS)).alias("applied"),
                bool_or("was_in_extract").alias("was_in_extract"),
            )
        )
        changes = (
            max_row_per_group(valid_messages, ["patient_id"], _RECENCY_COLUMNS)
            .join(stored_versions, "patient_id", "left")
            .filter(~is_true(struct(*_RECENCY_COLUMNS) <= col("applied")))
            .select(
                *_CHART_COLUMNS,
                *_RECENCY_COLUMNS,
                (change_kind == "delete").alias("is_deleted"),
                is_true(col("was_in_extract")).alias("was_in_extract"),
            )
        )
        self._rows.upsert(changes)

    def charts_of(self, patient_ids: DataFrame) -> DataFrame:
        """Return current charts for the given ``patient_id`` values, excluding deleted patients."""
        return (
            self._rows.rows_of(patient_ids)
            .filter(~col("is_deleted"))
            .select(*_CHART_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the current patients with their merge ``outcome`` and last applied ``update_id``."""
        outcome = (
            when(col("update_id").isNull(), "untouched")
            .when(col("was_in_extract"), "updated")
            .otherwise("inserted")
        )
        current_df = self._rows.read().filter(~col("is_deleted"))
        return current_df.select(*_CHART_COLUMNS, outcome.alias("outcome"), "update_id")
