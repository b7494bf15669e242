"""Helpers for building small tables and for comparing results."""

import hashlib
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators import sizing
from carestrata.sources.filesystem import Folder
from carestrata.sources.schemas import SCHEMAS, schema_ddl

LARGE_INPUT_SETTINGS = {
    sizing.SMALL_INPUT_BYTES: 0,
    sizing.HOT_KEY_ROWS: 2,
    sizing.MAX_BROADCAST_BYTES: 0,
    sizing.TABLE_PART_BYTES: 20_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Means are rounded to two decimals, and a value exactly halfway may round up or down.
_ROUNDED_MEAN_COLUMNS = {"avg_mrr", "avg_value"}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "FLOAT[]": "array<float>",
}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, object]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(table: str, version: int | None = None):
    """Inject a commit failure for the table whose path ends with `table` and assert it raises."""
    create_record = Folder.create_record

    def create_or_fail(folder: Folder, name: str, record: dict) -> None:
        if folder.path.endswith(f"{table}/_versions") and version in (
            None,
            record["number"],
        ):
            raise OSError("power cut")
        create_record(folder, name, record)

    with patch.object(Folder, "create_record", create_or_fail):
        with pytest.raises(Exception, match="power cut"):
            yield


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema_ddl(table)))
    )


def make_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), schema_ddl(table))


def records(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def token(patient_id: str) -> str:
    return hashlib.sha256(patient_id.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows its file scans read after pruning and data skipping."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last so rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        floats = [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return exact, floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        for column, a, b in zip(actual.columns, actual_row, expected_row, strict=True):
            assert _values_match(
                a, b, column
            ), f"{column} differs:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that the schema and rows match a DuckDB query over the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def _values_match(a: object, b: object, column: str) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        abs_tol = 0.0100001 if column in _ROUNDED_MEAN_COLUMNS else 1e-9
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
