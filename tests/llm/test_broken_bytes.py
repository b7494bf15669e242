"""Tests for invalid UTF-8 handling. The texts and the email address in them are synthetic."""

import pytest
from pyspark.sql.functions import col, is_valid_utf8

from carestrata.llm.chat.layouts import normalize_turns
from carestrata.llm.common.storing import store
from carestrata.llm.decontamination import find_contamination
from carestrata.llm.fingerprints import with_fingerprints
from carestrata.llm.language import LanguageProfiles
from carestrata.llm.near_duplicates import near_duplicate_groups
from carestrata.llm.packing.sequences import tokenize_pieces
from carestrata.llm.packing.tokenizer import BulkTokenizer
from carestrata.llm.pii.detector import PiiDetector
from carestrata.llm.pii.examples import ANNOTATED_SCHEMA
from carestrata.llm.substring_dedup import remove_repeated_passages
from carestrata.llm.toxicity.classifier import score_toxicity
from carestrata.llm.web.main_text import extract_main_text
from carestrata.operators.frames import create_local_df
from tests.support import collect_tuples

# Contains a Latin-1 letter, a byte that is never valid UTF-8, and a truncated multi-byte sequence.
INVALID_UTF8 = (
    b'{"prompt": "caf\xe9 \xff, \xf0 ann@example.org", "response": "Noted, thanks."}'
)
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")

OPERATORS = {
    "component_id": near_duplicate_groups,
    "item_ids": lambda docs: find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "kept_text": remove_repeated_passages,
    "fingerprint": with_fingerprints,
    "turns": lambda docs: normalize_turns(docs, record="text"),
    "text": lambda docs: extract_main_text(docs, html="text"),
    "ids": lambda docs: tokenize_pieces(docs, BulkTokenizer()),
    "lang_pred": lambda docs: LanguageProfiles.fit(docs).identify(docs),
    "score": lambda docs: score_toxicity(docs)[0],
}


@pytest.fixture(scope="module")
def twins(spark):
    rows = [(1, INVALID_UTF8, "en"), (2, DECODED_TEXT.encode(), "en")]
    raw_df = create_local_df(spark, rows, "doc_id bigint, text binary, lang string")
    docs = store(raw_df.withColumn("text", col("text").cast("string")))
    assert collect_tuples(docs.select("doc_id", is_valid_utf8("text"))) == [
        (1, False),
        (2, True),
    ]
    return docs


@pytest.mark.parametrize("result", OPERATORS)
def test_invalid_utf8_gives_same_result_as_decoded_text(twins, result):
    (first,), (second,) = OPERATORS[result](twins).select(result).collect()
    assert first and first == second


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, twins):
    detector = PiiDetector.fit(create_local_df(spark, [], ANNOTATED_SCHEMA))
    expected = DECODED_TEXT.replace("ann@example.org", "<EMAIL>")
    assert collect_tuples(detector.redact(twins), "text") == [(expected,)] * 2
