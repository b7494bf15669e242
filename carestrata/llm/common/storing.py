"""Checkpoint the intermediate results of jobs with several large shuffles."""

from pyspark.sql import DataFrame

from carestrata.sources.filesystem import ManagedFolder
from carestrata.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, into: ManagedFolder | None = None) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and clean up the upstream shuffle files.

    Once the rows are written, the shuffle files are no longer needed, even if an executor is lost.
    Without cleanup, they would fill the executors' disks until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(rows, into=into)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
