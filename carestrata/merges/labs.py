"""Maintain one current row per lab result across late, duplicate and corrected deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from carestrata.operators.joins import prefilter_by_keys, lookup_join
from carestrata.operators.ranking import max_row_per_group
from carestrata.operators.sizing import materialize_for_join
from carestrata.session import run_concurrently
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import SCHEMAS
from carestrata.sources.scratch import DENSE_CODEC
from carestrata.sources.stored import StoredTable

PRECEDENCE_COLUMNS = (
    "received_at",
    "result_value",
    "patient_id",
    "date",
    "test_name",
    "unit",
    "flag",
)
"""Ordering that selects a result's latest version. Columns after ``received_at`` break ties."""

_DELIVERY_KEY = ["lab_id", "received_at"]


class LabResultStore:
    """Stores the latest version of each lab result and a log of its deliveries.

    Delivery counts come from the log, which is deduplicated and written first. A merge that fails
    between the two table writes is therefore safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._current = KeyedTable(
            spark, f"{path}/results", ["lab_id"], compression=DENSE_CODEC
        )
        self._ledger = StoredTable(spark, f"{path}/deliveries", DENSE_CODEC)
        self.rejected = KeyedTable(
            spark, f"{path}/rejected", key=list(SCHEMAS["lab_results"]), hot_keys=True
        )

    def merge(self, labs: DataFrame) -> None:
        """Upsert a batch of lab results. Rows with a null ``lab_id`` go to ``rejected``."""
        if self._current.exists():
            # Incremental batches are usually small and should not shuffle the stored tables.
            labs = materialize_for_join(labs)
        has_id = col("lab_id").isNotNull()
        batch = labs.filter(has_id)
        writes = [
            lambda: self.rejected.upsert(labs.filter(~has_id)),
            lambda: self._record(batch),
        ]
        run_concurrently(labs.sparkSession, lambda write: write(), writes)

        versions = batch.select("lab_id", *PRECEDENCE_COLUMNS)
        deliveries = self._ledger.read()
        if self._current.exists():
            versions = versions.unionByName(
                self._current.rows_of(batch).drop("deliveries")
            )
            deliveries = lookup_join(
                deliveries, batch.select("lab_id").distinct(), "lab_id", "left_semi"
            )
        delivery_counts = deliveries.groupBy("lab_id").agg(
            count("*").alias("deliveries")
        )
        latest_versions = max_row_per_group(versions, ["lab_id"], PRECEDENCE_COLUMNS)
        self._current.upsert(latest_versions.join(delivery_counts, "lab_id"))

    def read(self) -> DataFrame:
        """Return one row per ``lab_id``, with its count of distinct ``deliveries``."""
        results = self._current.read().select(*SCHEMAS["lab_results"], "deliveries")
        return results.withColumnRenamed("date", "lab_date")

    def _record(self, batch: DataFrame) -> None:
        deliveries = batch.select(*_DELIVERY_KEY).distinct()
        if self._ledger.exists():
            existing_deliveries = prefilter_by_keys(
                self._ledger.read(), batch, "lab_id"
            )
            deliveries = deliveries.join(
                existing_deliveries, _DELIVERY_KEY, "left_anti"
            )
        self._ledger.append(deliveries)
