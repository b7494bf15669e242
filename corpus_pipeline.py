"""Five-stage pipeline that turns raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py SOURCE DESTINATION``. The source folder must contain the
``documents`` and ``benchmark`` tables. See :func:`prepare_corpus` for the output tables.

Each stage takes a SparkSession, the previous stage's output, and the source folder. All stages
except the last preserve their input columns, regardless of column names. Texts are never truncated,
and every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from carestrata.llm.common.storing import store
from carestrata.llm.decontamination import drop_contaminated
from carestrata.llm.language import LanguageProfiles
from carestrata.llm.near_duplicates import drop_near_duplicates
from carestrata.llm.packing.sequences import (
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from carestrata.llm.packing.tokenizer import BulkTokenizer
from carestrata.llm.pii.detector import PiiDetector
from carestrata.llm.pii.examples import generate_synthetic_examples
from carestrata.llm.queries import packing_layout, read_table
from carestrata.session import build_session
from carestrata.sources.filesystem import ManagedFolder
from carestrata.sources.scratch import new_scratch_path, short_lived_scratch
from carestrata.sources.stored import StoredTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in ``lang``.

    Individual labels may be wrong or null. If there are no labels, all texts with letters are kept.
    """
    return LanguageProfiles.fit(docs).keep_recognised(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows and null texts are preserved."""
    redacted_df = PiiDetector.fit(generate_synthetic_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a sequence position. A null text yields only an end token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_quotes),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared checkpoint folder.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    output_root = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        folder = ManagedFolder(spark, output_root, name)
        with short_lived_scratch(spark):
            docs = store(stage(spark, docs, sf_dir), into=folder)
        if previous_folder:
            previous_folder.remove_if_own()
        previous_folder = folder
    return docs


def prepare_corpus(
    spark: SparkSession, source: str, destination: str
) -> dict[str, DataFrame]:
    """Write each cleaning stage's output, plus a ``sequences`` table of training token ids.

    Returns the tables keyed by name. Tables that already exist in the destination are not rebuilt,
    so an interrupted run resumes where it stopped, and a changed source needs a new destination.
    Tables upstream of ``personal_data`` are not redacted.
    """
    docs = read_table(spark, source, "documents")
    tables = {}
    for name, stage in [*STAGES[:-1], ("sequences", _build_token_sequences)]:
        table = StoredTable(spark, f"{destination}/{name}")
        if not table.exists():
            with short_lived_scratch(spark):
                table.replace(stage(spark, docs, source), source=source)
        if (recorded_source := table.version().labels.get("source")) != source:
            raise ValueError(
                f"{table.path} was made from {recorded_source}, not from {source}"
            )
        docs = tables[name] = table.read()
    return tables


def _build_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(pack_pieces(tokenize_pieces(docs, BulkTokenizer())))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source")
    parser.add_argument("destination", help="a new folder, or that of a run to resume")
    options = parser.parse_args()
    for name, rows in prepare_corpus(
        build_session(), options.source, options.destination
    ).items():
        print(f"{name:20}{rows.count():>15,} rows")
