"""Assistant usage metrics, computed from newly built, logged or answered prompts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from carestrata.retrieval.prompts import NO_CONTEXT


def daily_usage(prompts: DataFrame) -> DataFrame:
    """Aggregate prompt counts, missing summary and passage counts, and prompt lengths by day.

    Missing context risks an ungrounded answer, and prompt length determines cost.
    """
    prompt_length = (length("system_message") + length("human_message")).cast("long")
    return prompts.groupBy(col("asked_at").cast("date").alias("asked_on")).agg(
        count("*").alias("prompt_count"),
        count_if(col("patient_context") == NO_CONTEXT).alias("without_summary"),
        count_if(col("guideline_context") == "").alias("without_passages"),
        F.sum(prompt_length).alias("prompt_chars"),
        F.max(prompt_length).alias("longest_prompt"),
    )
