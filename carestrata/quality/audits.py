"""Audits for data issues that column-level checks cannot detect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    greatest,
    lag,
    lead,
    left,
    lit,
    sequence,
    substring,
)

from carestrata.functions.labs import range_flag
from carestrata.functions.patients import DISPLAY_ID_LENGTH


def lab_flag_audit(labs: DataFrame) -> DataFrame:
    """Compare lab-reported flags with the flags computed from the reference ranges."""
    computed_flag = range_flag(
        col("result_value"), col("ref_range_low"), col("ref_range_high")
    )
    return (
        labs.filter(col("ref_range_low").isNotNull())
        .groupBy(
            "test_name",
            "unit",
            col("flag").alias("reported_flag"),
            computed_flag.alias("computed_flag"),
        )
        .agg(
            count("*").alias("result_count"),
            F.min("result_value").alias("min_value"),
            F.max("result_value").alias("max_value"),
        )
        .withColumn("agrees", col("reported_flag").eqNullSafe(col("computed_flag")))
    )


def display_id_collisions(
    patients: DataFrame, length: int = DISPLAY_ID_LENGTH
) -> DataFrame:
    """Return patients whose display ids collide, with each one's shortest unique prefix length.

    In sorted order a token shares its longest prefix with a neighbour, so no self-join is needed.
    Tokens are distinct hashes, so they are evenly distributed across display ids.
    """
    token = col("patient_token")
    id_window = Window.partitionBy("display_id")
    ordered_window = id_window.orderBy(token)

    def first_mismatch_position(other_col: str) -> Column:
        positions = sequence(lit(1), F.length(token) + 1)
        return array_min(
            F.filter(positions, lambda n: left(token, n) != left(other_col, n))
        )

    return (
        patients.select(token)
        .distinct()
        .withColumn("display_id", substring(token, 1, length))
        .select(
            "*",
            count("*").over(id_window).alias("patients_sharing"),
            lag(token).over(ordered_window).alias("previous"),
            lead(token).over(ordered_window).alias("next"),
        )
        .filter(col("patients_sharing") > 1)
        .withColumn(
            "safe_length", greatest(*map(first_mismatch_position, ("previous", "next")))
        )
        .drop("previous", "next")
    )
