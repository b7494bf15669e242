"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import with_running_total


def exact_quantiles(
    histogram: DataFrame, groups: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its ``size`` and one column per entry of ``probabilities``.

    ``histogram`` has the group columns, ``value`` and ``count``. For a group of n sorted values,
    the quantile at probability p is the value at 0-based index p * (n - 1), linearly interpolated
    between neighbours. Spark's ``percentile`` gives the same results, but holds all distinct values
    of a group in the memory of one task.
    """
    group_sizes = histogram.groupBy(*groups).agg(F.sum("count").alias("size"))
    cumulative_df = with_running_total(
        histogram, groups, ["value"], col("count"), "up_to"
    )
    joined_df = lookup_join(cumulative_df, group_sizes, groups, null_safe=True)

    def value_at(index: Column) -> Column:
        return F.min(when(col("up_to") > index, col("value")))

    def quantile(probability: float) -> Column:
        index = (col("size") - 1) * probability
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return lower + (upper - lower) * (index - floor(index))

    return joined_df.groupBy(*groups, "size").agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
