"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory.

They contain patient data, so each application stores them under a dedicated directory that is
deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from carestrata.sources.filesystem import ManagedFolder

FAST_CODEC = "snappy"
# IDs and tokens are random hex strings, which Zstandard compresses by half and Snappy not at all.
DENSE_CODEC = "zstd"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_step_folder: ContextVar[ManagedFolder | None] = ContextVar("step_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that every executor can read and write."""
    parent = _step_folder.get() or _get_application_folder(spark)
    return f"{parent.path}/{prefix}-{uuid4().hex[:16]}"


def materialize(
    df: DataFrame,
    max_rows_per_file: int | None = None,
    into: ManagedFolder | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates lineage, survives executor loss, and gives downstream steps column pruning and
    accurate size statistics. If ``into`` is given, the data shares that directory's lifetime.
    """
    spark = df.sparkSession
    path = f"{into.path}/rows" if into else new_scratch_path(spark, "rows")
    options = {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
    df.write.options(**options).parquet(path, compression=DENSE_CODEC)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in this block on exit, so long-running jobs do not leak storage."""
    folder = ManagedFolder(spark, _get_application_folder(spark).path, "step")
    reset_token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(reset_token)
        folder.remove_if_own()


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    checkpoint_root = _get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, checkpoint_root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_root, "carestrata")
        folder.remove_at_exit()
        _application_folders[key] = folder
    return _application_folders[key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
