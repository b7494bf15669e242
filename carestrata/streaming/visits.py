"""Streaming jobs over visits, where late-arriving rows can retract published results."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from carestrata.domain import RECENT_DAYS
from carestrata.functions.categories import is_true
from carestrata.functions.dates import recent_window_start
from carestrata.functions.patients import tokenize_id
from carestrata.operators.frames import union_all
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.scratch import materialize
from carestrata.sources.stored import StoredTable
from carestrata.streaming.job import StreamJob, discard, is_batch_pending
from carestrata.warehouse.silver import silver_clinical_visits


class WeeklyVisits(StreamJob):
    """Maintains visit counts by week and status, counting only the latest version of each visit.

    An update must retract the visit from its previous week, but a streaming aggregation does not
    expose the value it replaced. The latest versions are therefore kept in a keyed table, where
    each micro-batch looks up its visits and upserts only those that changed.
    """

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.counts = StoredTable(spark, f"{destination}/weekly_counts")
        self._visits = KeyedTable(spark, f"{destination}/visits", ["visit_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        version = struct("received_at", "date", "status").alias("version")
        return stream.dropna(subset="visit_id").select("visit_id", version)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The visits table is written last, because the counts are derived from its previous state.
        if not is_batch_pending(self._visits, batch_id):
            return
        versions = batch.withColumn("is_counted", lit(False))
        if self._visits.exists():
            stored_versions = self._visits.rows_of(batch).withColumn(
                "is_counted", lit(True)
            )
            versions = versions.unionByName(stored_versions)
        changes = materialize(
            versions.groupBy("visit_id")
            .agg(
                F.max("version").alias("version"),
                F.max(when(col("is_counted"), col("version"))).alias("replaced"),
            )
            .filter(~col("version").eqNullSafe(col("replaced")))
        )
        if is_batch_pending(self.counts, batch_id):
            self.counts.replace(self._counts_after(changes), batch_id=batch_id)
        self._visits.upsert(changes.drop("replaced"), batch_id=batch_id)

    def _counts_after(self, changes: DataFrame) -> DataFrame:
        partial_counts = [
            changes.filter(version.isNotNull()).select(
                trunc(version["date"], "week").alias("week_start"),
                version["status"].alias("status"),
                lit(delta).alias("visit_count"),
            )
            for version, delta in ((col("version"), 1), (col("replaced"), -1))
        ]
        if self.counts.exists():
            partial_counts.append(self.counts.read())
        return (
            union_all(partial_counts)
            .groupBy("week_start", "status")
            .agg(F.sum("visit_count").alias("visit_count"))
            .filter(col("visit_count") > 0)
        )


class CareEpisodes(StreamJob):
    """Sessionizes each patient's completed visits into episodes, split on gaps over the maximum.

    Spark's session windows require a watermark, so the state is instead each patient's set of
    visit dates, bounded by the number of calendar days. Each micro-batch rewrites the episodes of
    the patients it updated.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, destination: str, max_gap_days: int = RECENT_DAYS
    ):
        super().__init__(spark, destination)
        self.max_gap_days = max_gap_days
        self._episodes = KeyedTable(spark, f"{destination}/episodes", ["patient_token"])

    def read(self, as_of: date) -> DataFrame:
        """Return all episodes, flagged ``lapsed`` if a visit on ``as_of`` is too late to extend them."""
        has_lapsed = col("last_visit") < recent_window_start(as_of, self.max_gap_days)
        return self._episodes.read().withColumn("lapsed", has_lapsed)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            silver_clinical_visits(stream)
            .filter(col("is_completed") & col("visit_date").isNotNull())
            .groupBy("patient_id_raw")
            .agg(sort_array(collect_set("visit_date")).alias("days"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._episodes, batch_id):
            self._episodes.upsert(episodes(batch, self.max_gap_days), batch_id=batch_id)
        else:
            discard(batch)


def episodes(patients: DataFrame, max_gap_days: int) -> DataFrame:
    """Split each patient's sorted, distinct ``days`` into episodes at gaps over ``max_gap_days``."""
    days = col("days")

    def is_boundary(index: Column) -> Column:
        return ~is_true(
            datediff(get(days, index), get(days, index - 1)) <= max_gap_days
        )

    def build_episode(start: Column, episode_index: Column) -> Column:
        end = col("edges")[episode_index + 1]
        return struct(
            days[start].alias("first_visit"),
            days[end - 1].alias("last_visit"),
            (end - start).cast("long").alias("visit_days"),
        )

    start_indices = F.slice("edges", 1, size("edges") - 1)
    boundaries = F.filter(sequence(lit(0), size(days)), is_boundary)
    return patients.withColumn("edges", boundaries).select(
        tokenize_id(col("patient_id_raw")).alias("patient_token"),
        inline(transform(start_indices, build_episode)),
    )
