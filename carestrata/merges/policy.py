"""Maintain the SCD Type 2 policy history from a legislative tracker's reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    lag,
    lead,
    lit,
    struct,
    when,
)

from carestrata.functions.categories import is_true
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import max_row_per_group
from carestrata.sources.stored import StoredTable


def apply_reports(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge reports into the history, closing and opening periods only when the policy changes.

    Reports dated on or before a state's latest effective date are ignored. After a report is
    applied, its state has one open period with that report's attributes. Each report therefore
    only needs to be compared with the previous one, which avoids looping over dates.
    """
    tracked_attributes = struct("policy_status", "restriction_type")
    is_open = col("expiry_date").isNull()
    current_policies = history.groupBy("state").agg(
        F.max("effective_date").alias("known_until"),
        when(count_if(is_open) == 1, F.max(when(is_open, tracked_attributes))).alias(
            "open_content"
        ),
    )
    valid_reports = reports.dropna(subset=["state", "policy_status", "observed_on"])
    state_window = Window.partitionBy("state").orderBy("observed_on")
    changes = (
        max_row_per_group(valid_reports, ["state", "observed_on"], ["report_id"])
        .join(current_policies, "state", "left")
        .filter(~is_true(col("observed_on") <= col("known_until")))
        .withColumn(
            "before",
            coalesce(lag(tracked_attributes).over(state_window), "open_content"),
        )
        .filter(~tracked_attributes.eqNullSafe(col("before")))
    )
    new_periods = changes.select(
        "state",
        "policy_status",
        "restriction_type",
        col("observed_on").alias("effective_date"),
        date_sub(lead("observed_on").over(state_window), 1).alias("expiry_date"),
        "report_id",
    )
    expiry_dates = changes.groupBy("state").agg(
        date_sub(F.min("observed_on"), 1).alias("last_day")
    )
    existing_periods = (
        lookup_join(history, expiry_dates, "state")
        .withColumn("expiry_date", coalesce("expiry_date", "last_day"))
        .drop("last_day")
    )
    return existing_periods.unionByName(new_periods, allowMissingColumns=True)


class PolicyHistory:
    """The stored policy periods. Periods created from a report include its ``report_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._periods = StoredTable(spark, path)

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._periods.exists()

    def start_from(self, policy: DataFrame) -> None:
        """Initialize the history from the manually maintained policy table."""
        self._periods.replace(policy.withColumn("report_id", lit(None).cast("long")))

    def merge(self, reports: DataFrame) -> None:
        """Apply the tracker's reports."""
        self._periods.replace(apply_reports(self._periods.read(), reports))

    def read(self) -> DataFrame:
        """Return all periods, with an ``is_current`` flag marking the open ones."""
        return self._periods.read().withColumn(
            "is_current", col("expiry_date").isNull()
        )
