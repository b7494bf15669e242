"""Measure re-identification risk from the quasi-identifiers in patient summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

QUASI_IDENTIFIERS = ("state", "gender_identity", "age_years", "hrt_regimen")
K_ANONYMITY_THRESHOLD = 5


def reidentification_risk(
    patients: DataFrame, k: int = K_ANONYMITY_THRESHOLD
) -> DataFrame:
    """Count, per state, the patients whose quasi-identifier group has fewer than ``k`` members."""
    group_size = col("size")
    return (
        patients.groupBy(*QUASI_IDENTIFIERS)
        .agg(count_distinct("patient_id_raw").alias("size"))
        .groupBy("state")
        .agg(
            count("*").alias("group_count"),
            F.sum(group_size).alias("patient_count"),
            count_if(group_size == 1).alias("singled_out"),
            F.sum(when(group_size < k, group_size).otherwise(0)).alias("at_risk"),
        )
        .withColumn("at_risk_share", col("at_risk") / col("patient_count"))
    )
