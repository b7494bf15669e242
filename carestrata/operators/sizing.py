"""Choose between equivalent query plans by input size. The size checks trigger no Spark jobs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from carestrata.sources.scratch import materialize

# This library's session config keys and their defaults.
SMALL_INPUT_BYTES = "spark.carestrata.smallInputBytes"
HOT_KEY_ROWS = "spark.carestrata.hotKeyRows"
MAX_BROADCAST_BYTES = "spark.carestrata.maxBroadcastBytes"
TABLE_PART_BYTES = "spark.carestrata.tablePartBytes"
TASK_INPUT_BYTES = "spark.carestrata.taskInputBytes"
_DEFAULTS = {
    SMALL_INPUT_BYTES: 10 << 20,
    HOT_KEY_ROWS: 20_000,
    MAX_BROADCAST_BYTES: 32 << 20,
    TABLE_PART_BYTES: 256 << 20,
    TASK_INPUT_BYTES: 16 << 20,
}

# The size of a Parquet row group (not splittable), and the minimum input worth a Python task.
_ROW_GROUP_BYTES = 128 << 20
_HEAVY_TASK_BYTES = 256 << 10

# Once an input fills this many tasks, it pays to run small extra jobs that reduce shuffle size.
_LARGE_INPUT_TASKS = 8
_MAX_TASKS = 1 << 14
_UNKNOWN_SIZE_BYTES = 1 << 62


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the config keys above, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of ``rows``. An unknown size counts as huge."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the source files of ``rows`` are small enough for a single task."""
    return input_bytes(rows) < get_setting(rows.sparkSession, SMALL_INPUT_BYTES)


def is_large(rows: DataFrame, growth: int = 1) -> bool:
    """Return whether the input size of ``rows``, times ``growth``, is known to need many tasks."""
    threshold = _LARGE_INPUT_TASKS * get_setting(rows.sparkSession, TASK_INPUT_BYTES)
    return threshold / growth <= input_bytes(rows) < _UNKNOWN_SIZE_BYTES


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a deterministic result for reuse, unless it is cheap to recompute."""
    return rows if is_small(rows) else materialize(rows)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, unless Spark already knows it can be broadcast.

    Spark's estimates ignore filters, and by the time adaptive execution has the actual size, the
    larger side has been shuffled as well. A materialized size is known before the join starts.
    """
    return rows if will_be_broadcast(rows) else materialize(rows)


def task_count(rows: DataFrame, growth: int = 1) -> int:
    """Return the task count for the input size of ``rows`` times ``growth``, or 0 if not large."""
    if not is_large(rows, growth):
        return 0
    spark = rows.sparkSession
    num_tasks = min(
        growth * input_bytes(rows) // get_setting(spark, TASK_INPUT_BYTES), _MAX_TASKS
    )
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame, growth: int = 1
) -> DataFrame:
    """Repartition by ``keys`` if ``sized_by`` is large, scaling the partition count to its size.

    Adaptive execution sizes a task by its compressed shuffle bytes, but every sort and aggregation
    in the task holds another uncompressed copy. It does not coalesce an explicit partition count.
    ``growth`` is the factor by which downstream processing widens the rows.
    """
    num_partitions = task_count(sized_by, growth)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def limit_scan_partition_bytes(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps scan partitions at the ``TASK_INPUT_BYTES`` setting.

    Spark's default 128 MB of dense Parquet expands to over a gigabyte, which makes a sort spill.
    """
    max_bytes = get_setting(spark, TASK_INPUT_BYTES)
    if spark._jconf.filesMaxPartitionBytes() <= max_bytes:
        return nullcontext()
    return _override_setting(spark, "spark.sql.files.maxPartitionBytes", max_bytes)


def scale_shuffle_partitions(
    spark: SparkSession, sized_by: Iterable[DataFrame]
) -> AbstractContextManager:
    """Return a context manager that scales the initial shuffle partition count to large inputs.

    Unlike :func:`repartition_by_size`, this allows partial aggregation of hot keys pre-shuffle.
    """
    total_bytes = sum(map(input_bytes, filter(is_large, sized_by)))
    num_tasks = min(total_bytes // get_setting(spark, TASK_INPUT_BYTES), _MAX_TASKS)
    if num_tasks <= spark._jconf.numShufflePartitions():
        return nullcontext()
    return _override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_tasks
    )


def materialize_aggregate(rows: DataFrame) -> DataFrame:
    """Materialize a small aggregate of large tables, with bounded scan and shuffle partitions.

    An aggregation over strings sorts its task's entire input. Spark splits files into partitions
    only when a job starts, so the limits apply only to a result that is computed here.
    """
    if not is_large(rows):
        return rows
    with limit_scan_partition_bytes(rows.sparkSession), scale_shuffle_partitions(
        rows.sparkSession, [rows]
    ):
        return materialize(rows)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across cores before costly per-row work, if the input has too few splits.

    An input with at least one row group per core is shuffled only to co-locate equal ``keys``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    total_bytes = input_bytes(rows)
    num_partitions = min(num_cores, total_bytes // _HEAVY_TASK_BYTES)
    if num_partitions > 1 and total_bytes < num_cores * _ROW_GROUP_BYTES:
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys) if keys else rows


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
