from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from carestrata.operators.sizing import TABLE_PART_BYTES
from carestrata.quality.loads import file_manifest
from carestrata.sources import feeds
from carestrata.sources.filesystem import ConcurrentWriteError
from carestrata.sources.scratch import materialize
from carestrata.sources.stored import MissingTableError, StoredTable
from tests import clinic
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    session_settings,
    collect_tuples,
)


def test_source_is_cast_to_declared_schema(spark, tmp_path):
    spark.sql("SELECT 'x' AS extra, 'PERSON' AS entity, 7 AS term").write.parquet(
        f"{tmp_path}/pii_terms.parquet"
    )
    assert collect_tuples(feeds.read_source(spark, str(tmp_path), "pii_terms")) == [
        ("7", "PERSON")
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    table = make_arrow_table("patients", [clinic.make_patient()]).drop_columns(
        "birth_date"
    )
    pq.write_table(table, tmp_path / "patients.parquet")
    with pytest.raises(feeds.MissingColumnError, match="birth_date"):
        feeds.read_source(spark, str(tmp_path), "patients")


def write_mixed_schema_parquet(
    source_dir: Path, table: str, rows: list[dict], missing_column: str, file_order: str
) -> None:
    full_table = make_arrow_table(table, rows)
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir()
    for name, content in zip(
        file_order, (full_table, full_table.drop_columns(missing_column)), strict=True
    ):
        pq.write_table(content, table_dir / f"{name}.parquet")


@pytest.mark.parametrize("order", ["ab", "ba"])
@pytest.mark.parametrize(
    ("table", "lacking"),
    [
        ("patients", "start_date"),
        ("patients", "is_active"),
        ("patients", "state"),
        ("subscriptions", "mrr"),
        ("patient_updates", "changed_at"),
        ("guideline_passages", "embedding"),
    ],
)
def test_column_missing_from_one_file_is_reported(
    spark, tmp_path, table, lacking, order
):
    write_mixed_schema_parquet(tmp_path, table, [{}], lacking, order)
    message = rf"columns: {lacking} in \S+/{order[1]}.parquet$"
    with pytest.raises(feeds.MissingColumnError, match=message):
        feeds.read_source(spark, str(tmp_path), table)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_optional_column_is_preserved_when_missing_from_some_files(
    spark, tmp_path, order
):
    edge_case_row = clinic.lab("\U0010ffff", date=date(9999, 12, 30), unit=None)
    write_mixed_schema_parquet(
        tmp_path, "lab_results", [edge_case_row], "received_at", order
    )
    timestamps = collect_tuples(
        feeds.read_source(spark, str(tmp_path), "lab_results"), "received_at"
    )
    assert timestamps == [(None,), (edge_case_row["received_at"],)]


def test_policy_is_read_from_csv_by_column_name(spark, tmp_path):
    (tmp_path / "state_policy.csv").write_text(
        "notes,state,policy_status,restriction_type,effective_date,expiry_date\n"
        '" a, ""b""\\\nc ",CO,Protected,,2023-01-01,""\n'
    )
    assert collect_tuples(feeds.read_policy(spark, str(tmp_path))) == [
        ("CO", "Protected", None, date(2023, 1, 1), None, ' a, "b"\\\nc ')
    ]


def test_invalid_policy_expiry_date_raises_instead_of_parsing_as_null(spark, tmp_path):
    (tmp_path / "state_policy.csv").write_text(
        "state,policy_status,restriction_type,effective_date,expiry_date,notes\n"
        "CO,Protected,,2023-01-01,2023-02-30,\n"
    )
    with pytest.raises(Exception, match="expiry_date is not a date: 2023-02-30"):
        feeds.read_policy(spark, str(tmp_path)).collect()


def test_manifest_lists_empty_files_and_skips_marker_files(spark, tmp_path):
    table_dir = tmp_path / "lab_results.parquet"
    table_dir.mkdir()
    (table_dir / "_SUCCESS").write_text("done")
    files = {
        tmp_path / "patients.parquet": ("patients", [clinic.make_patient()]),
        table_dir / "first part.parquet": ("lab_results", [clinic.lab("a")] * 3),
        table_dir / "empty.parquet": ("lab_results", []),
    }
    for path, (table, rows) in files.items():
        pq.write_table(make_arrow_table(table, rows), path)
    expected = [
        (table, path.name, len(rows), path.stat().st_size / 1e6)
        for path, (table, rows) in files.items()
    ]
    total_row = ("TOTAL", "TOTAL", 4, sum(row[3] for row in expected))
    manifest_df = file_manifest(spark, str(tmp_path), ["patients", "lab_results"])
    assert_same_rows(manifest_df, [*expected, total_row])


DOCUMENTS = {
    "plain.txt": "one\r\n\ftwo 😀\n",
    "révisé (100%+1).txt": "\f\fmiddle\f",
    "nested/marked.txt": "\ufefffirst\f\ufeffsecond\f",
    "break.txt": "\f",
    "empty.txt": "",
    "long.txt": "\f".join("é" * (page * 7 % 300) for page in range(200)),
}


@pytest.fixture
def documents(tmp_path) -> str:
    documents_dir = tmp_path / "incoming guides"
    for name, text in DOCUMENTS.items():
        (documents_dir / name).parent.mkdir(exist_ok=True)
        (documents_dir / name).write_bytes(text.encode())
    return str(documents_dir)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "disk full").isNull())
        )
    assert collect_tuples(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_read_snapshot_is_isolated_from_append_and_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.append(spark.range(1), day="Monday")
    table.compact()
    assert collect_tuples(snapshot_df) == [(0,)]
    assert collect_tuples(table.read()) == [(0,), (0,)]
    assert table.version().labels == {"day": "Monday"}
    assert len(table.unused_folders()) == 2


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    slow_writer = StoredTable(spark, str(tmp_path))
    fast_writer = StoredTable(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace(
            spark.range(5), before_publish=lambda: fast_writer.replace(spark.range(1))
        )
    assert collect_tuples(slow_writer.read()) == [(0,)]


def test_repeated_appends_trigger_auto_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(18):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id=batch_id
        )
    assert len(table.version().folders) == 3 and table.version().labels == {
        "batch_id": 17
    }
    assert collect_tuples(table.read()) == [(batch_id,) for batch_id in range(18)]


def test_session_config_enables_bloom_filters_on_stored_tables(spark, tmp_path):
    tokens_df = spark.range(100, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS patient_token"
    )
    with session_settings(
        spark, {"parquet.bloom.filter.enabled#patient_token": "true"}
    ):
        StoredTable(spark, str(tmp_path)).replace(tokens_df)
    probe_sql = (
        f"parquet_bloom_probe('{tmp_path}/data/*/*.parquet', 'patient_token', 'absent')"
    )
    assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe_sql}").fetchall() == [
        (True,)
    ]
