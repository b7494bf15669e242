"""Measure a PII scrubber's recall against human annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    substr,
)

_ANNOTATION_KEY = ["text_key", "entity", "start_pos", "end_pos"]


def compute_annotation_coverage(annotated_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Count, per entity, the annotations whose letters ``spans`` covers fully, partly or not at all.

    ``annotated_df`` has a unique ``text_key``, ``text`` and ``marks``. ``spans`` has ``text_key``,
    ``start_pos`` and ``end_pos``, without overlaps. A span's entity type is ignored, since the text
    is redacted under any label. The join is on character position, so it is linear in text length.
    """
    start = greatest("start_pos", lit(0))
    annotated_text = substr("text", start + 1, col("end_pos") - start)
    characters = regexp_extract_all(annotated_text, lit("(?s)."), 0)
    letters_df = (
        annotated_df.select("text_key", "text", inline(array_distinct("marks")))
        .dropna()
        .select(*_ANNOTATION_KEY, posexplode(characters).alias("offset", "character"))
        .filter(col("character").rlike(r"\p{L}"))
        .select(*_ANNOTATION_KEY, (start + col("offset")).alias("place"))
    )
    positions = explode(sequence("start_pos", col("end_pos") - 1))
    redacted_df = spans.select(
        "text_key", positions.alias("place"), lit(True).alias("is_removed")
    )
    redacted_count = col("gone")
    letter_count = col("size")
    return (
        letters_df.join(redacted_df, ["text_key", "place"], "left")
        .groupBy(*_ANNOTATION_KEY)
        .agg(count("*").alias("size"), count("is_removed").alias("gone"))
        .groupBy("entity")
        .agg(
            count("*").alias("mark_count"),
            count_if(redacted_count == letter_count).alias("removed"),
            count_if((redacted_count > 0) & (redacted_count < letter_count)).alias(
                "partly_removed"
            ),
            count_if(redacted_count == 0).alias("missed"),
            (F.sum(redacted_count) / F.sum(letter_count)).alias("letter_recall"),
        )
    )
