from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from carestrata.definitions import build_definition_sql
from carestrata.operators.sizing import SMALL_INPUT_BYTES
from carestrata.sources.feeds import stream_source
from carestrata.streaming.job import replay_as_stream
from carestrata.streaming.labs import LabAlerts, LabFacts, LatestLabs
from carestrata.streaming.visits import CareEpisodes, WeeklyVisits
from carestrata.warehouse.catalog import Extract
from tests import clinic
from tests.clinic import AS_OF
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    session_settings,
    make_source_df,
    stop_before_publishing,
    collect_tuples,
)

# Maps each job name to (source table, job factory, result reader).
JOBS = {
    "stream_lab_facts": (
        "lab_results",
        lambda extract, path: LabFacts(extract.spark, path, extract["dim_patient"]),
        LabFacts.daily_account,
    ),
    "stream_latest_labs": (
        "lab_results",
        lambda extract, path: LatestLabs(extract.spark, path),
        lambda job: job.latest.read(),
    ),
    "stream_lab_alerts": (
        "lab_results",
        lambda extract, path: LabAlerts(extract.spark, path, extract["patients"]),
        lambda job: job.alerts.read(),
    ),
    "stream_weekly_visits": (
        "clinical_visits",
        lambda extract, path: WeeklyVisits(extract.spark, path),
        lambda job: job.counts.read(),
    ),
    "stream_care_episodes": (
        "clinical_visits",
        lambda extract, path: CareEpisodes(extract.spark, path),
        lambda job: job.read(AS_OF),
    ),
}


def fail_before_second_batch_commit(job, stream_df) -> None:
    """Fail after the second batch is written but before Spark commits it, forcing a replay."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    job.write_batch = write_then_fail
    with pytest.raises(Exception, match="power cut"):
        job.catch_up(stream_df)


@pytest.fixture(autouse=True)
def tables_outgrow_batches(spark):
    """Force the large-table plans, which use the batch to prefilter stored tables before a join."""
    with session_settings(spark, {SMALL_INPUT_BYTES: 0}):
        yield


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, awkward_folder, tmp_path, name):
    table, create_job, read_result = JOBS[name]
    extract = Extract(spark, awkward_folder)
    stream_df = replay_as_stream(spark, awkward_folder, table)
    fail_before_second_batch_commit(create_job(extract, str(tmp_path)), stream_df)
    job = create_job(extract, str(tmp_path))
    job.catch_up(stream_df)
    assert_matches_sql(read_result(job), build_definition_sql(name), awkward_folder)


@pytest.mark.parametrize(
    ("name", "unwritten"),
    [("stream_lab_facts", "quarantine"), ("stream_weekly_visits", "/visits")],
)
def test_partially_written_batch_is_completed_on_restart(
    spark, awkward_folder, tmp_path, name, unwritten
):
    table, create_job, read_result = JOBS[name]
    job = create_job(Extract(spark, awkward_folder), str(tmp_path))
    stream_df = replay_as_stream(spark, awkward_folder, table)
    with stop_before_publishing(unwritten, version=2):
        job.catch_up(stream_df)
    job.catch_up(stream_df)
    assert_matches_sql(read_result(job), build_definition_sql(name), awkward_folder)
    if isinstance(job, LabFacts):
        facts_df = job.facts.read().drop("received_at")
        assert_matches_sql(
            facts_df, build_definition_sql("fact_lab_results"), awkward_folder
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new file to the landing directory and runs a job on it."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, table: str, *rows: dict) -> None:
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows), landing_dir / f"{file_index}.parquet"
        )
        job.catch_up(stream_source(spark, str(landing_dir), table))

    return write_and_process


def test_alerts_are_emitted_immediately_and_deduplicated_unless_corrected(
    spark, tmp_path, deliver
):
    job = LabAlerts(
        spark,
        str(tmp_path),
        make_source_df(spark, "patients", [clinic.make_patient()] * 2),
    )
    high_result = clinic.lab("a", flag="High", result_value=400.0)
    deliver(job, "lab_results", high_result, high_result, clinic.lab("b"))
    assert collect_tuples(job.alerts.read(), "lab_id", "result_value") == [("a", 400.0)]
    resent_result = high_result | {"received_at": datetime(2030, 1, 1)}
    deliver(job, "lab_results", resent_result, resent_result | {"result_value": 410.0})
    assert collect_tuples(job.alerts.read(), "lab_id", "result_value") == [
        ("a", 400.0),
        ("a", 410.0),
    ]


def test_weekly_counts_apply_rescheduled_visits_and_ignore_stale_updates(
    spark, tmp_path, deliver
):
    job = WeeklyVisits(spark, str(tmp_path))
    scheduled_visit = clinic.visit("v", date(2024, 10, 6), status="Scheduled")
    deliver(job, "clinical_visits", scheduled_visit)
    assert collect_tuples(job.counts.read()) == [(date(2024, 9, 30), "Scheduled", 1)]
    completed_visit = clinic.visit(
        "v", date(2024, 10, 7), received_at=datetime(2024, 10, 8)
    )
    for row in (completed_visit, scheduled_visit):
        deliver(job, "clinical_visits", row)
        assert collect_tuples(job.counts.read()) == [
            (date(2024, 10, 7), "Completed", 1)
        ]


def test_late_arriving_visit_merges_two_episodes(spark, tmp_path, deliver):
    job = CareEpisodes(spark, str(tmp_path))
    first = date(2024, 7, 3)
    middle = date(2024, 7, 4)
    last = date(2024, 10, 2)
    columns = ("first_visit", "last_visit", "visit_days", "lapsed")
    deliver(job, "clinical_visits", clinic.visit("a", first), clinic.visit("b", last))
    assert collect_tuples(job.read(AS_OF), *columns) == [
        (first, first, 1, True),
        (last, last, 1, False),
    ]
    deliver(job, "clinical_visits", clinic.visit("c", middle), clinic.visit("d", last))
    assert collect_tuples(job.read(AS_OF), *columns) == [(first, last, 3, False)]


def test_backfill_respects_batch_size_limit(spark, tmp_path):
    landing_dir = tmp_path / "lab_results.parquet"
    landing_dir.mkdir()
    for file_index in range(6):
        pq.write_table(
            make_arrow_table("lab_results", [clinic.lab("a")]),
            landing_dir / f"{file_index}.parquet",
        )
    batch_sizes = []
    writer = replay_as_stream(
        spark, str(tmp_path), "lab_results", batch_bytes=1
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/state"
    )
    query.awaitTermination()
    assert batch_sizes == [1] * 6
