"""Patient counts for the operations dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_distinct, grouping, when

CENSUS_DIMENSIONS = ("state", "hrt_category", "subscription_status")


def patient_census(patients: DataFrame) -> DataFrame:
    """Count distinct active patients for every combination of dimensions, with all subtotals."""
    active_patients = patients.filter("is_active").select(
        "patient_id_raw", *CENSUS_DIMENSIONS
    )
    # A cube over empty input returns no rows. An all-null placeholder row guarantees a grand total
    # without affecting the distinct counts.
    placeholder_row = patients.sparkSession.range(1, numPartitions=1).select()
    label = concat_ws(
        "+", *(when(grouping(name) == 0, name) for name in CENSUS_DIMENSIONS)
    )
    return (
        active_patients.unionByName(placeholder_row, allowMissingColumns=True)
        .cube(*CENSUS_DIMENSIONS)
        .agg(
            when(label == "", "total").otherwise(label).alias("breakdown"),
            count_distinct("patient_id_raw").alias("patient_count"),
        )
        .filter((col("patient_count") > 0) | (col("breakdown") == "total"))
        .select("breakdown", *CENSUS_DIMENSIONS, "patient_count")
    )
