"""Source table readers that enforce the declared schemas."""

import operator
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from carestrata.operators.frames import union_all
from carestrata.sources.schemas import (
    ARRIVAL_TIME_COLUMN,
    SCHEMAS,
    schema_ddl,
    required_columns,
)

_MISSING_SOURCE_ERRORS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}

STREAM_BATCH_BYTES = 32 << 30

# These values are unlikely in real data, so Parquet footer statistics can prune scans for them.
_SENTINEL_DEFAULTS = {
    "string": r"'\U0010FFFF'",
    "date": "'9999-12-30'",
    "timestamp": "'9999-12-30'",
    "timestamp_ntz": "'9999-12-30'",
    "float": "3e38",
    "double": "3e38",
    "integer": "2147483646",
    "long": "9223372036854775806",
}
_FALLBACK_DEFAULTS = {"array": "array()", "binary": "''"}

# RFC 4180: a quote inside a field is doubled, and a quoted field may span lines.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingSourceError(FileNotFoundError):
    """Raised when a source table has no files."""


class MissingColumnError(ValueError):
    """Raised when a source table is missing a required column."""


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table and conform it to its declared schema.

    Every file must contain the required columns. Optional columns are null for files that lack them.
    """
    path = source_path(source_dir, table)
    with _translate_missing_source_error(table, path):
        df = spark.read.parquet(path, mergeSchema=True)
    conformed = conform_to_schema(df, table)
    if len(df._jdf.inputFiles()) > 1:
        _require_columns_in_every_file(spark, path, table, df.schema)
    return conformed


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns, raising an error that lists missing required ones."""
    _require_columns(df.columns, table)
    expected_dtypes = [
        (name, dtype) for name, dtype in SCHEMAS[table].items() if name in df.columns
    ]
    if df.dtypes == expected_dtypes:
        return df
    return df.select(*(col(name).cast(dtype) for name, dtype in expected_dtypes))


def read_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the hand-kept policy table from Parquet or, failing that, from ``state_policy.csv``."""
    try:
        return read_source(spark, source_dir, "state_policy")
    except MissingSourceError:
        return read_policy_csv(spark, f"{source_dir}/state_policy.csv")


def read_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the policy table from CSV with a header. A malformed row or date fails the read.

    An unquoted empty field is read as null, while ``""`` is read as an empty string.
    """
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\0",
    }
    with _translate_missing_source_error("state_policy", path):
        raw_df = spark.read.csv(path, **_CSV_OPTIONS, **options)
    _require_columns(raw_df.columns, "state_policy")

    def parse_date(name: str) -> Column:
        parse_error = raise_error(concat(lit(f"{name} is not a date: "), name))
        return when(col(name) != "", coalesce(col(name).try_cast("date"), parse_error))

    date_columns = {
        name: parse_date(name)
        for name, dtype in SCHEMAS["state_policy"].items()
        if dtype == "date"
    }
    return conform_to_schema(raw_df.withColumns(date_columns), "state_policy")


def write_policy_csv(policy: DataFrame, path: str) -> None:
    """Export the policy table as CSV for manual editing. ``path`` must not already exist."""
    conform_to_schema(policy, "state_policy").write.csv(path, **_CSV_OPTIONS)


def stream_source(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory in size-limited micro-batches."""
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(landing_dir)


def is_received_by(day: date) -> Column:
    """Return a predicate for labs or visits received by the end of ``day``. Supports Parquet pushdown."""
    return col(ARRIVAL_TIME_COLUMN) < lit(day + timedelta(days=1)).cast("timestamp_ntz")


@contextmanager
def _translate_missing_source_error(table: str, path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in _MISSING_SOURCE_ERRORS:
            raise MissingSourceError(
                f"source {table} has no files at {path}"
            ) from error
        raise


def _require_columns(actual_columns: list[str], table: str) -> None:
    missing = [name for name in required_columns(table) if name not in actual_columns]
    if missing:
        raise MissingColumnError(
            f"source {table} lacks the declared columns: {', '.join(missing)}"
        )


def _require_columns_in_every_file(
    spark: SparkSession, path: str, table: str, merged_schema: StructType
) -> None:
    """Fail if a non-empty file is missing a required column, which Spark would silently read as null.

    A column default applies only to files that lack the column, so a column is missing if its default
    value occurs more often when the file is read with defaults than without. Footer statistics prune
    the other files, except for the few types, such as booleans, that have no sentinel value.
    """

    def default_sql(field: StructField) -> str:
        value = (_SENTINEL_DEFAULTS | _FALLBACK_DEFAULTS).get(
            field.dataType.typeName(), "0"
        )
        return f"CAST({value} AS {field.dataType.simpleString()})"

    def scan_for_defaults(fields: list[StructField], with_defaults: bool) -> DataFrame:
        schema = StructType()
        for field in fields:
            metadata = {"EXISTS_DEFAULT": default_sql(field)} if with_defaults else None
            schema.add(field.name, field.dataType, metadata=metadata)
        is_default = {
            field.name: col(field.name) == expr(default_sql(field)) for field in fields
        }
        matched_names = array_compact(
            array(*(when(condition, name) for name, condition in is_default.items()))
        )
        df = (
            spark.read.schema(schema)
            .parquet(path)
            .filter(reduce(operator.or_, is_default.values()))
        )
        sign = lit(1 if with_defaults else -1).alias("sign")
        return df.select(
            "_metadata.file_path", explode(matched_names).alias("name"), sign
        )

    field_groups = defaultdict(list)
    for name in required_columns(table):
        field_groups[
            merged_schema[name].dataType.typeName() in _SENTINEL_DEFAULTS
        ].append(merged_schema[name])
    matches = union_all(
        scan_for_defaults(*args)
        for args in product(field_groups.values(), (True, False))
    )
    missing = (
        matches.groupBy("file_path", "name")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign > 0")
    )
    if violations := missing.groupBy("name").agg(F.min("file_path")).collect():
        details = ", ".join(f"{name} in {file}" for name, file in sorted(violations))
        raise MissingColumnError(
            f"source {table} lacks the declared columns: {details}"
        )
