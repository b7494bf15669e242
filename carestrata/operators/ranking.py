"""Ranking and running totals for groups of any size, without shuffling a group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from carestrata.operators.joins import lookup_join
from carestrata.operators.sizing import is_small, materialize_if_large
from carestrata.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark limits each input partition to ``n`` rows per group before the shuffle, as long as ``n``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def max_row_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's row with the greatest ``order_by``. Null sorts lowest, NaN highest."""
    other_cols = [name for name in df.columns if name not in (*groups, *order_by)]
    max_df = df.groupBy(*groups).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return max_df.select(*groups, "_row.*")


def with_running_total(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A large input is range-partitioned. Each partition is summed independently, then offset by the
    total of the preceding partitions.
    """

    def cumulative_sum(
        value: Column, partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if is_small(df):
        return df.withColumn(output_col, cumulative_sum(weight, groups, order_by))
    partitioned_df = df.repartitionByRange(*groups, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    range_keys = [*groups, "_range"]
    totals = partitioned_df.groupBy(*range_keys).agg(F.sum(weight).alias("_total"))
    offset = cumulative_sum(col("_total"), groups, ["_range"]) - col("_total")
    offsets = totals.select(
        struct(*range_keys).alias("_piece"), offset.alias("_before")
    )
    return (
        partitioned_df.withColumn("_piece", struct(*range_keys))
        .join(offsets, "_piece")
        .withColumn(
            output_col, col("_before") + cumulative_sum(weight, ["_piece"], order_by)
        )
        .drop("_piece", "_range", "_before")
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered_df = with_running_total(df, groups, order_by, lit(1), "position")
    return numbered_df.withColumn("position", col("position").cast("int"))


def with_rank_counts(
    df: DataFrame, count_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_below``, ``rows_above`` and ``rows_total``, ranking by ``count_col`` per group.

    ``count_col`` holds event counts, so N events give at most about sqrt(2N) distinct values.
    Only the histogram of those values is sorted, never the input rows.
    """
    df = materialize_if_large(df)
    histogram = df.groupBy(*groups, count_col).count()
    window = Window.partitionBy(*groups)
    cumulative = F.sum("count").over(window.orderBy(count_col))
    total = F.sum("count").over(window)
    rank_counts = histogram.select(
        *groups,
        count_col,
        (cumulative - col("count")).alias("rows_below"),
        (total - cumulative).alias("rows_above"),
        total.alias("rows_total"),
    )
    return lookup_join(df, rank_counts, [*groups, count_col], null_safe=True)
