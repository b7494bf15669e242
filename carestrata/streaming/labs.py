"""Streaming jobs over lab results."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, struct, to_date

from carestrata.domain import LATE_AFTER_DAYS
from carestrata.functions.categories import is_true
from carestrata.functions.labs import is_abnormal
from carestrata.functions.patients import tokenize_id
from carestrata.operators.frames import union_all
from carestrata.operators.joins import prefilter_by_keys, lookup_join
from carestrata.operators.sizing import will_be_broadcast
from carestrata.session import run_concurrently
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.schemas import ARRIVAL_TIME_COLUMN
from carestrata.sources.scratch import materialize
from carestrata.sources.stored import StoredTable
from carestrata.streaming.job import StreamJob, discard, is_batch_pending
from carestrata.warehouse.gold import PATIENT_ATTRIBUTES, fact_lab_results
from carestrata.warehouse.mart import LAB_RECENCY_ORDER
from carestrata.warehouse.silver import is_valid_row, silver_lab_results


class LabFacts(StreamJob):
    """Appends cleaned, enriched lab results to the fact table and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, destination: str, dim_patient: DataFrame):
        super().__init__(spark, destination)
        self.dim_patient = materialize(dim_patient).select(*PATIENT_ATTRIBUTES)
        self.facts = StoredTable(spark, f"{destination}/fact_lab_results")
        self.quarantine = StoredTable(spark, f"{destination}/quarantine")
        self._accepted = StoredTable(spark, f"{destination}/accepted_per_day")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        accepted = silver_lab_results(batch, carry=[ARRIVAL_TIME_COLUMN])
        arrival_date = to_date(ARRIVAL_TIME_COLUMN)
        patients = self.dim_patient
        if not will_be_broadcast(patients):
            patients = prefilter_by_keys(patients, accepted, "patient_id_raw")
        outputs = {
            self.facts: fact_lab_results(
                accepted, patients, carry=[ARRIVAL_TIME_COLUMN]
            ),
            self.quarantine: batch.filter(~is_true(is_valid_row("lab_results"))),
            self._accepted: accepted.groupBy(arrival_date.alias("received_day")).agg(
                count("*").alias("accepted_rows"),
                count_if(datediff(arrival_date, "lab_date") > LATE_AFTER_DAYS).alias(
                    "late_rows"
                ),
            ),
        }
        pending = [table for table in outputs if is_batch_pending(table, batch_id)]
        run_concurrently(
            self.spark,
            lambda table: table.append(outputs[table], batch_id=batch_id),
            pending,
        )

    def daily_account(self) -> DataFrame:
        """Return accepted, rejected, written, orphaned and late row counts per arrival date."""
        arrival_date = to_date(ARRIVAL_TIME_COLUMN).alias("received_day")
        is_orphan = col("patient_token").isNull().cast("int")
        partial_counts = [
            self._accepted.read(),
            self.quarantine.read().select(arrival_date, lit(1).alias("rejected_rows")),
            self.facts.read().select(
                arrival_date, lit(1).alias("fact_rows"), is_orphan.alias("orphan_rows")
            ),
        ]
        count_columns = [
            "accepted_rows",
            "rejected_rows",
            "fact_rows",
            "orphan_rows",
            "late_rows",
        ]
        return (
            union_all(partial_counts, fill_missing=True)
            .fillna(0)
            .groupBy("received_day")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )


class LatestLabs(StreamJob):
    """Maintains the latest result per patient and test.

    A late-arriving older result never overwrites a newer one. This is a streaming aggregation, so
    rows are partially aggregated before the shuffle and each micro-batch upserts only the keys it
    updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.latest = KeyedTable(
            spark, f"{destination}/latest", ["patient_token", "test_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        patient_token = tokenize_id(col("patient_id_raw")).alias("patient_token")
        return (
            silver_lab_results(stream)
            .groupBy("patient_id_raw", "test_name")
            .agg(
                F.max(struct(*LAB_RECENCY_ORDER)).alias("newest"),
                count("*").alias("result_count"),
            )
            .select(
                patient_token,
                "test_name",
                "newest.lab_id",
                "newest.lab_date",
                "newest.result_value",
                "newest.unit",
                "newest.flag",
                "result_count",
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.latest, batch_id):
            self.latest.upsert(batch, batch_id=batch_id)
        else:
            discard(batch)


class LabAlerts(StreamJob):
    """Emits one alert per abnormal result of an active patient, in the micro-batch it arrives in.

    Resent results are deduplicated however late they arrive. A corrected result emits a new alert.
    """

    def __init__(self, spark: SparkSession, destination: str, patients: DataFrame):
        super().__init__(spark, destination)
        self.alerts = StoredTable(spark, f"{destination}/alerts")
        active_ids = patients.filter("is_active").select(
            col("patient_id").alias("patient_id_raw")
        )
        self._active = materialize(active_ids.distinct())

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Add zero to normalize -0.0 to 0.0; deduplication would otherwise treat them as distinct.
        normalized_value = (col("result_value") + 0.0).alias("result_value")
        abnormal = (
            silver_lab_results(stream)
            .filter(is_abnormal(col("flag")))
            .select(
                "lab_id",
                "patient_id_raw",
                "lab_date",
                "test_name",
                normalized_value,
                "unit",
                "flag",
            )
        )
        return abnormal.mapInArrow(
            _deduplicate_within_partition, abnormal.schema
        ).dropDuplicates()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.alerts, batch_id):
            discard(batch)
            return
        # Materialize once, because re-evaluating the batch would also repeat its state updates.
        results = materialize(batch)
        active_ids = prefilter_by_keys(self._active, results, "patient_id_raw")
        alerts = (
            lookup_join(results, active_ids, "patient_id_raw", "left_semi")
            .select(*batch.columns)
            .withColumn("patient_id_raw", tokenize_id(col("patient_id_raw")))
            .withColumnRenamed("patient_id_raw", "patient_token")
        )
        self.alerts.append(alerts, batch_id=batch_id)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch locally, since streaming deduplication shuffles every row."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()
