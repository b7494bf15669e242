"""Point-in-time joins to a history table whose validity periods may overlap or have gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, sort_array, struct

from carestrata.operators.joins import lookup_join


def point_in_time_join(
    df: DataFrame, history: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add the ``value_col`` in effect for each row's ``key`` as of ``date_col``, or null if none.

    ``history`` has ``valid_from`` and ``valid_to``, both inclusive. Overlaps are resolved by the
    latest start date, then the greatest value. Each key's distinct periods are collected into one
    sorted array, so the join does not fan out and needs no aggregation afterwards. This suits a
    slowly changing dimension with few periods per key.
    """
    periods = (
        history.dropna(subset=[key, "valid_from", "valid_to"])
        .groupBy(key)
        .agg(collect_set(struct("valid_from", value_col, "valid_to")).alias("_periods"))
        .withColumn("_periods", sort_array("_periods", asc=False))
    )
    matching_periods = F.filter(
        "_periods", lambda p: col(date_col).between(p.valid_from, p.valid_to)
    )
    joined_df = lookup_join(df, periods, key)
    return joined_df.withColumn(value_col, get(matching_periods, 0)[value_col]).drop(
        "_periods"
    )
