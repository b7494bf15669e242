import random

import pytest
from pyspark.sql.functions import array_except, col, size

from carestrata.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from carestrata.llm.queries import read_table
from carestrata.llm.queries import revision_report
from carestrata.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, digest, documents, with_colliding_columns
from tests.support import get_executed_plan, collect_tuples


def build_tree_pairs(spark, rows: list[tuple]):
    pairs_df = create_local_df(
        spark, rows, "doc_id int, old string, new string"
    ).repartition(2)
    return pairs_df.withColumns(
        {side: build_merkle_tree(col(side)) for side in ("old", "new")}
    )


def assert_hashes_cover(node, text: str) -> None:
    assert node.length == len(text)
    if "children" not in node:
        assert node.hash == digest(text)
        return
    assert node.hash == digest("".join(child.hash for child in node.children))
    for child in node.children:
        assert_hashes_cover(child, text[: child.length])
        text = text[child.length :]
    assert not text


def test_root_hashes_match_iff_texts_match(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a. \n\r😀", k=rng.randrange(9))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    rows = with_fingerprints(with_colliding_columns(documents(spark, texts))).collect()
    for row in rows:
        assert row.fingerprint == row.tree.hash
        assert_hashes_cover(row.tree, row.text or "")
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})


def test_inserting_paragraph_into_long_text_changes_few_section_hashes(spark):
    lines = [f"Line {n}.\n" for n in range(40_000)]
    pair = (0, "".join(lines), "".join([*lines[:5], "New.\n", *lines[5:]]))
    section_hashes = [col(f"{side}.children.hash") for side in ("new", "old")]
    sizes = size(section_hashes[0]), size(array_except(*section_hashes))
    total, changed = build_tree_pairs(spark, [pair]).select(*sizes).first()
    assert total > 4000 and changed in (1, 2)


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    cases = [
        ("One. Two. ", "One. Six. ", 0.5),
        ("One. Two. ", "Two. One. ", 1.0),
        ("One. One. ", "One. Eleven. ", 10 / 18),
        ("😀" * 256 + "a" * 256, "😀" * 256 + "b" * 256, 0.5),
        ("One.", "Two.", 0.0),
        (None, "One.", 0.0),
        (None, "", 1.0),
    ]
    pairs_df = build_tree_pairs(
        spark, [(n, old, new) for n, (old, new, _) in enumerate(cases)]
    )
    actual = collect_tuples(
        pairs_df.select("doc_id", tree_similarity(col("old"), col("new")))
    )
    assert [value for _, value in actual] == pytest.approx(
        [value for *_, value in cases]
    )


def test_locate_edits_returns_added_and_removed_sentences(spark):
    old = "😀 Kept.\n\nFirst. Second. Third."
    new = "😀 Kept.\n\nFirst. Other! Third."
    rows = [
        (1, old, new),
        (1, old, old),
        (None, None, "Born."),
        (2, "A. B. ", "B. A. "),
    ]
    assert collect_tuples(
        locate_edits(
            with_colliding_columns(build_tree_pairs(spark, rows)), "old", "new"
        )
    ) == [
        (None, "added", 0, 0, 0, 0, 5),
        (1, "added", 1, 0, 1, 16, 23),
        (1, "removed", 1, 0, 1, 16, 24),
    ]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_folder):
    plan = get_executed_plan(
        with_fingerprints(read_table(spark, sample_folder, "documents"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_tables(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    assert locate_edits(build_tree_pairs(spark, []), "old", "new").collect() == []


def test_revision_report_distinguishes_revisions_from_unrelated_texts(spark):
    rows = [(1, "One. Two. ", "One. Six. ", "Ten. "), (2, None, "", "Ten. ")]
    versions_df = create_local_df(
        spark, rows, "doc_id long, text string, edited string, next string"
    )
    report_df = revision_report(versions_df).select(
        "doc_id", "n_chars", "near_edited", "near_next"
    )
    assert sorted(report_df.collect()) == [(1, 10, 0.5, 0), (2, 0, 1, 0)]
