"""Audit the citations in stored answers against the current guideline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from carestrata.operators.joins import lookup_join
from carestrata.operators.sizing import repartition_by_size


def audit_citations(answers: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per passage of each successful answer, without rerunning search or generation.

    ``is_current`` is true if the collection's ``entries`` contain the same source, page and text.
    ``needs_review`` is true on every row of an answer if any of its passages is no longer current.
    """
    digest = unhex(sha2(to_json(struct("source", "page", "text")), 256)).alias(
        "wording"
    )
    cited = answers.filter(col("status") == "ok").select(
        "question_id", inline("passages")
    )
    current = entries.select(digest).distinct().withColumn("is_current", lit(True))
    audited = lookup_join(cited.select("*", digest), current, "wording").fillna(
        False, "is_current"
    )
    all_current = bool_and("is_current").over(Window.partitionBy("question_id"))
    return repartition_by_size(audited, ["question_id"], sized_by=answers).select(
        "question_id",
        "hit_rank",
        "passage_id",
        "source",
        "page",
        col("text").alias("passage_text"),
        "is_current",
        (~all_current).alias("needs_review"),
    )
