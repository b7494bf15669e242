"""End-to-end tests for the corpus pipeline. The email address in this file is synthetic."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carestrata.llm.common.storing import store
from carestrata.llm.queries import read_table
from carestrata.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import with_colliding_columns
from tests.support import records, stop_before_publishing, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tiny_folder(data_root) -> str:
    return str(data_root / "sf0.001")


def test_packs_first_document_per_duplicate_group_unless_contaminated(
    spark, tiny_folder
):
    rows = sorted(records(tiny_folder, "documents"), key=lambda row: row["doc_id"])
    texts = [row["text"] for row in rows]
    items = [
        (item["item_id"], item["text"]) for item in records(tiny_folder, "benchmark")
    ]
    hits = brute_force.contamination(texts, items, 10)
    representatives = {
        group for _, _, group in brute_force.near_duplicate_groups(texts)
    }
    expected = [(rows[i]["doc_id"],) for i in sorted(representatives) if not hits[i][1]]
    assert len(expected) < len(representatives) < len(rows)
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, tiny_folder).filter("piece = 0"), "doc_id"
        )
        == expected
    )


def test_interrupted_run_resumes_and_sequences_decode_to_redacted_texts(
    spark, tiny_folder, sample_folder, tmp_path
):
    with stop_before_publishing("decontamination"):
        corpus_pipeline.prepare_corpus(spark, tiny_folder, str(tmp_path))
    tables = corpus_pipeline.prepare_corpus(spark, tiny_folder, str(tmp_path))
    assert [len(list((tmp_path / name / "data").iterdir())) for name in tables] == [
        1,
        1,
        2,
        1,
        1,
    ]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    pieces = sorted(
        (
            p.doc_id,
            p.piece,
            np.frombuffer(row.ids, "<u4")[p.offset :][: p.length].tolist(),
        )
        for row in tables["sequences"].collect()
        for p in row.pieces
    )
    redacted = dict(collect_tuples(tables["personal_data"], "doc_id", "text"))
    tokens_by_doc = {
        doc_id: [
            t
            for piece_doc_id, _, tokens in pieces
            if piece_doc_id == doc_id
            for t in tokens
        ]
        for doc_id, *_ in pieces
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == redacted
    assert any("<EMAIL>" in text for text in redacted.values())
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.prepare_corpus(spark, sample_folder, str(tmp_path))


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tiny_folder):
    benchmark_text = records(tiny_folder, "benchmark")[0]["text"]
    pii_text = "please write to ann@example.org about the river"
    long_text = "the river rose " * 100_000
    rows = [
        (1, pii_text, "en", "web", 0),
        (1, pii_text, "en", "web", 0),
        (2, pii_text.upper(), "en", None, None),
        (3, benchmark_text, "xx", "web", 0),
        (None, long_text, None, None, None),
        (5, None, "en", "web", 0),
        (6, "", "en", "web", 0),
        (7, "12 34", "en", "web", 0),
    ]
    docs = with_colliding_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    input_dtypes, ids_by_stage = docs.dtypes, []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, tiny_folder))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])
    assert ids_by_stage == [[None, 1, 1, 2, 3], [None, 1, 3], [None, 1], [None, 1]]
    redacted = "please write to <EMAIL> about the river"
    assert collect_tuples(docs, "n_chars", "text") == [
        (len(redacted), redacted),
        (len(long_text), long_text),
    ]
    assert set(collect_tuples(pack_stage(spark, docs, tiny_folder), "doc_id")) == {
        (None,),
        (1,),
    }


def test_every_stage_handles_empty_table(spark, tiny_folder):
    docs = read_table(spark, tiny_folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_folder).collect() == []
