"""Point-in-time reconstruction of the patient context available for each past question.

Time is bucketed into *slots*: slot ``2d`` runs from the refresh on day ``d`` to midnight, and slot
``2d + 1`` from midnight to the next refresh. Each lab and visit applies to one contiguous slot
range. Rows are aggregated by slot before any sort or join, so the work per patient is bounded by
the date range, regardless of the number of results and questions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    make_dt_interval,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from carestrata.domain import RECENT_DAYS
from carestrata.functions.labs import is_in_target, is_abnormal
from carestrata.operators.frames import union_all
from carestrata.operators.joins import lookup_join
from carestrata.operators.sizing import repartition_by_size
from carestrata.sources.schemas import ARRIVAL_TIME_COLUMN
from carestrata.sources.scratch import materialize
from carestrata.warehouse.catalog import TableProvider
from carestrata.warehouse.gold import value_and_target_columns
from carestrata.warehouse.mart import ACTIVITY_COLUMNS, LAB_RECENCY_ORDER, lab_summaries
from carestrata.warehouse.silver import silver_clinical_visits, silver_lab_results

REFRESH_HOUR = 6

_PATIENT_KEY = "patient_id_raw"
_SNAPSHOT_KEY = [_PATIENT_KEY, "slot"]
_COUNT_COLUMNS = ("visits", "completed_90d", "no_shows_90d", "unseen_abnormal")


def replay_contexts(
    tables: TableProvider, refresh_hour: int = REFRESH_HOUR
) -> DataFrame:
    """Return the last refresh before each question and the mart's lab and visit data at that time.

    ``unseen_abnormal`` counts the abnormal results that were collected by the question's date but
    had not arrived by that refresh. The context columns are null if the patient is unknown.
    """
    refresh_offset = make_dt_interval(hours=lit(refresh_hour))

    def refresh_date(timestamp_col: str) -> Column:
        return to_date(col(timestamp_col) - refresh_offset)

    questions = tables["questions"].select(
        "question_id",
        "patient_token",
        (refresh_date("asked_at").cast("timestamp_ntz") + refresh_offset).alias(
            "refreshed_at"
        ),
        (unix_date(refresh_date("asked_at")) + unix_date(to_date("asked_at"))).alias(
            "slot"
        ),
    )
    patients = tables["dim_patient"].groupBy("patient_token", _PATIENT_KEY)
    question_slots = questions.select("patient_token", "slot").distinct()
    snapshots = materialize(
        question_slots.join(patients.agg(count("*").alias("copies")), "patient_token")
    )

    known_from = _first_slot_of_day(refresh_date(ARRIVAL_TIME_COLUMN)) + 2
    labs = silver_lab_results(tables["lab_results"], carry=[ARRIVAL_TIME_COLUMN])
    visits = silver_clinical_visits(
        tables["clinical_visits"], carry=[ARRIVAL_TIME_COLUMN]
    )
    labs, visits = (df.withColumn("known_from", known_from) for df in (labs, visits))

    # Match the mart: visits count once per patient row, and counts are null before the first visit.
    visit_counts = {
        name: when(col("visits") > 0, col(name) * col("copies"))
        for name in _COUNT_COLUMNS[1:3]
    }
    contexts = (
        snapshots.join(_point_in_time_counts(snapshots, labs, visits), _SNAPSHOT_KEY)
        .join(_point_in_time_labs(snapshots, labs), _SNAPSHOT_KEY, "left")
        .withColumns(visit_counts)
    )
    replayed = lookup_join(questions, contexts, ["patient_token", "slot"])
    return replayed.select(
        "question_id", "refreshed_at", *ACTIVITY_COLUMNS, "unseen_abnormal"
    )


def _first_slot_of_day(day: Column | str) -> Column:
    return 2 * unix_date(day).cast("long")


def _point_in_time_labs(snapshots: DataFrame, labs: DataFrame) -> DataFrame:
    """Summarize the latest result of each test as of each snapshot."""
    result = struct(
        *LAB_RECENCY_ORDER, "therapeutic_target_low", "therapeutic_target_high"
    )
    arrival_window = Window.partitionBy(_PATIENT_KEY, "test_name").orderBy("known_from")
    arrivals = labs.groupBy(_PATIENT_KEY, "test_name", "known_from").agg(
        F.max(result).alias("result")
    )
    validity_intervals = repartition_by_size(
        arrivals, [_PATIENT_KEY], sized_by=labs
    ).withColumns(
        {
            "result": F.max("result").over(arrival_window),
            "until": lead("known_from").over(arrival_window),
        }
    )
    slot = col("slot")
    is_current = (slot >= col("known_from")) & (isnull("until") | (slot < col("until")))
    latest = (
        snapshots.join(validity_intervals, _PATIENT_KEY)
        .filter(is_current)
        .select("*", "result.*")
    )
    with_target_flag = latest.withColumn(
        "is_in_therapeutic_target", is_in_target(*value_and_target_columns())
    )
    return lab_summaries(with_target_flag, per=_SNAPSHOT_KEY)


def _point_in_time_counts(
    snapshots: DataFrame, labs: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute running counts per patient and slot from +1/-1 deltas at interval boundaries."""
    arrival_slot = col("known_from")
    expiry_slot = _first_slot_of_day("visit_date") + 2 * (RECENT_DAYS + 1)

    # A lab_id can have several rows, so start each interval where the earlier ones end to avoid double counting.
    abnormal_labs = labs.filter(is_abnormal(col("flag"))).dropna(subset="lab_date")
    pending_labs = abnormal_labs.groupBy(_PATIENT_KEY, "lab_id", "lab_date").agg(
        F.max(arrival_slot).alias("known_from")
    )
    lab_window = Window.partitionBy(_PATIENT_KEY, "lab_id").orderBy("lab_date")
    previous_end = F.max(arrival_slot).over(
        lab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pending_labs = pending_labs.withColumn(
        "due", greatest(_first_slot_of_day("lab_date") - 1, previous_end)
    )

    deltas = [
        snapshots.select(*_SNAPSHOT_KEY),
        visits.select(_PATIENT_KEY, arrival_slot.alias("slot"), lit(1).alias("visits")),
        _intervals_to_deltas(
            visits.filter("is_completed"), arrival_slot, expiry_slot, "completed_90d"
        ),
        _intervals_to_deltas(
            visits.filter("is_no_show"), arrival_slot, expiry_slot, "no_shows_90d"
        ),
        _intervals_to_deltas(pending_labs, col("due"), arrival_slot, "unseen_abnormal"),
    ]
    cumulative_window = Window.partitionBy(_PATIENT_KEY).orderBy("slot")
    totals = (
        zeroifnull(F.sum(F.sum(name)).over(cumulative_window)).alias(name)
        for name in _COUNT_COLUMNS
    )
    return union_all(deltas, fill_missing=True).groupBy(*_SNAPSHOT_KEY).agg(*totals)


def _intervals_to_deltas(
    df: DataFrame, start: Column, end: Column, count_col: str
) -> DataFrame:
    increment = struct(start.alias("slot"), lit(1).alias(count_col))
    decrement = struct(end.alias("slot"), lit(-1).alias(count_col))
    return df.filter(start < end).select(
        _PATIENT_KEY, inline(array(increment, decrement))
    )
