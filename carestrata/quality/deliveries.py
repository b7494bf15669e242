"""Issues to report to the source systems: late-arriving rows and unmatched patient ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lower,
    median,
    percentile,
    trim,
    trunc,
    when,
)

from carestrata.domain import LATE_AFTER_DAYS
from carestrata.operators.frames import union_tagged
from carestrata.sources.schemas import ARRIVAL_TIME_COLUMN


def arrival_delays(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Summarize a feed's delay in days from event date to arrival, per arrival month.

    Undated rows and rows dated after their arrival (such as bookings) are counted separately and
    have no delay. Delays are whole days, so the exact percentiles need only a small histogram.
    """
    days = datediff(ARRIVAL_TIME_COLUMN, "date")
    delay = when(days >= 0, days)
    month = trunc(col(ARRIVAL_TIME_COLUMN).cast("date"), "month")
    return df.groupBy(month.alias("month_start")).agg(
        count("*").alias("row_count"),
        count_if(days.isNull()).alias("undated_rows"),
        count_if(days < 0).alias("advance_rows"),
        count_if(days > late_after_days).alias("late_rows"),
        median(delay).alias("median_days"),
        percentile(delay, 0.99).alias("p99_days"),
        F.max(delay).cast("long").alias("max_days"),
    )


def unknown_patient_ids(
    feeds: Mapping[str, DataFrame], patients: DataFrame
) -> DataFrame:
    """Return each feed's patient ids that are missing from ``patients``, with their ``row_count``.

    ``likely_patient_id`` is the known id that matches after trimming and lowercasing, if exactly
    one does. Rows are aggregated per id before any join, so a hot key contributes only one row.
    """
    ids_by_feed = {name: df.select("patient_id").dropna() for name, df in feeds.items()}
    id_counts = (
        union_tagged(ids_by_feed, "table_name")
        .groupBy("table_name", "patient_id")
        .count()
    )
    known_ids = patients.select("patient_id").distinct()
    normalized_ids = known_ids.groupBy(_normalized_patient_id().alias("spelling")).agg(
        when(count("*") == 1, F.min("patient_id")).alias("likely_patient_id")
    )
    return (
        id_counts.join(known_ids, "patient_id", "left_anti")
        .join(normalized_ids, _normalized_patient_id() == col("spelling"), "left")
        .select(
            "table_name",
            "patient_id",
            col("count").alias("row_count"),
            "likely_patient_id",
        )
    )


def _normalized_patient_id() -> Column:
    return lower(trim("patient_id"))
