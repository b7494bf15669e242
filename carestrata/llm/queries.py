"""Predefined reports that run the corpus operators on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``pages`` (page_id, url, html). Large outputs are reported as hashes so that two
runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from carestrata.llm.chat.layouts import normalize_turns
from carestrata.llm.chat.template import ChatTemplate
from carestrata.llm.common.batches import text_or_empty
from carestrata.llm.decontamination import find_contamination
from carestrata.llm.fingerprints import tree_similarity, build_merkle_tree
from carestrata.llm.language import LanguageProfiles
from carestrata.llm.near_duplicates import near_duplicate_groups
from carestrata.llm.packing.sequences import pack_pieces, tokenize_pieces
from carestrata.llm.packing.tokenizer import BulkTokenizer
from carestrata.llm.pii.detector import PiiDetector
from carestrata.llm.pii.examples import generate_synthetic_examples
from carestrata.llm.substring_dedup import remove_repeated_passages
from carestrata.llm.toxicity.classifier import score_toxicity
from carestrata.llm.web.main_text import extract_main_text
from carestrata.sources.feeds import source_path

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(source_path(folder, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base span counts, a hash of its base spans, and all its PII spans."""
    detected_df = PiiDetector.fit(generate_synthetic_examples(spark)).detect(
        read_table(spark, folder, "documents")
    )
    base_spans = F.filter("pii", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return array_join(transform(spans, format_span), ",")

    return detected_df.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shingle count and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap in words and a hash of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, the number of words removed as duplicates and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = trim(regexp_replace("kept_text", r"\s(?:\s++|(?<! ))", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def revision_report(versions: DataFrame) -> DataFrame:
    """Report each ``text``'s similarity to its ``edited`` version and to an unrelated ``next`` text.

    Returns one row per ``doc_id``. The two scores help choose a similarity threshold for detecting
    revisions. Null text is treated as empty.
    """
    text_columns = ("text", "edited", "next")
    trees_df = versions.select(
        "doc_id", *(text_or_empty(name).alias(name) for name in text_columns)
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        *(build_merkle_tree(col(name)).alias(name) for name in text_columns),
    )
    return trees_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        col("text.hash").alias("fingerprint"),
        col("edited.hash").alias("edited_fingerprint"),
        tree_similarity(col("text"), col("edited")).alias("near_edited"),
        tree_similarity(col("text"), col("next")).alias("near_next"),
    )


def formatting_report(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Round-trip each JSON ``record`` through the chat template and report hashes per ``conv_id``."""
    formatted_df = template.apply(normalize_turns(records))
    formatted = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        "layout",
        length(formatted).cast("bigint").alias("formatted_chars"),
        template.parse(formatted).alias("turns"),
        array_join(template.trained_texts(formatted, col("loss_mask")), "").alias(
            "loss"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's main text and its length in characters."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's token id checksum and its position in a packed sequence."""
    return packing_layout(read_table(spark, folder, "documents"))


def packing_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32."""
    pieces = tokenize_pieces(docs, BulkTokenizer(tokenizer_path))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    profiles = LanguageProfiles.fit(docs.filter(~is_held_out()))
    return profiles.identify(docs).select("doc_id", is_held_out(), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    scores_df, _ = score_toxicity(read_table(spark, folder, "documents"), train_labels)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out(), "score", predicted)
