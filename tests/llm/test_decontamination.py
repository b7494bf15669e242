import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carestrata.llm import decontamination, queries
from carestrata.llm.decontamination import drop_contaminated, find_contamination
from carestrata.llm.wu_manber import WuManber
from carestrata.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, records, collect_tuples


def benchmark(spark, items: list[tuple]):
    return create_local_df(spark, items, "item_id string, text string")


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 7), st.integers(0, 900), st.integers(2, 4))
def test_search_finds_all_matches_across_lane_boundaries(
    seed, pattern_length, size, alphabet_size
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(
        rng.integers(0, alphabet_size, (rng.integers(1, 12), pattern_length)), axis=0
    )
    symbols = rng.integers(-1, alphabet_size, size)
    pattern_ids = {tuple(pattern): i for i, pattern in enumerate(patterns.tolist())}
    ngrams = brute_force.ngrams(symbols.tolist(), pattern_length)
    expected = [
        (start, pattern_ids[ngram])
        for start, ngram in enumerate(ngrams)
        if ngram in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(symbols), strict=True)) == expected


def test_search_skips_most_positions(monkeypatch):
    rng, probe_counts = np.random.default_rng(0), []
    matcher = WuManber(rng.integers(0, 5000, (300, 10)))
    slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda *args: probe_counts.append(len(args[1])) or slots(*args),
    )
    matcher.find(rng.integers(0, 5000, 100_000))
    assert sum(probe_counts) < 100_000 / 7


@pytest.mark.parametrize("part_bytes", [600, 1 << 20])
def test_hits_match_brute_force_for_any_part_size(spark, part_bytes):
    rng = random.Random(0)
    texts = [
        ", ".join(random_words(rng, rng.randrange(50), 6)) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    items = [
        (f"i{n % 17}", " ".join(random_words(rng, 2 + n % 6, 6)).upper())
        for n in range(25)
    ]
    items += [items[0], ("blank", "?!"), ("null", None), (None, "w0 w0 w0")]
    items.append(("wide", "😀 x y"))
    docs = documents(spark, texts)
    result_df = find_contamination(
        docs, benchmark(spark, items), 4, part_bytes=part_bytes
    )
    rows = result_df.orderBy("doc_id").collect()
    hits = [[n for span in row.hits for n in range(*span)] for row in rows]
    assert [len(doc_hits) for doc_hits in hits] == [row.n_hit for row in rows]
    actual = [
        (row.n_words, doc_hits, row.item_ids)
        for row, doc_hits in zip(rows, hits, strict=True)
    ]
    assert actual == brute_force.contamination(texts, items, 4)


def test_multi_part_search_materializes_matches_but_not_corpus(
    spark, as_if_large, monkeypatch
):
    stored_dfs, store = [], decontamination.store
    monkeypatch.setattr(
        decontamination, "store", lambda df: stored_dfs.append(df) or store(df)
    )
    benchmark_df = benchmark(
        spark, [("a", "one two"), ("b", "two three"), ("c", "five")]
    )
    docs = with_colliding_columns(
        documents(spark, ["one two three four five"] * 30 + [None])
    )
    result_df = find_contamination(docs, benchmark_df, part_bytes=1)
    assert result_df.columns == docs.columns and not any(
        "doc_id" in df.columns for df in stored_dfs
    )
    expected = [(0, [], "mine")] + [(4, ["a", "b", "c"], "mine")] * 30
    assert collect_tuples(result_df, "n_hit", "item_ids", "row") == expected


def test_sample_corpus_overlap_matches_brute_force_without_shuffle(
    spark, sample_folder
):
    rows = records(sample_folder, "documents")
    items = [
        (str(item["item_id"]), item["text"])
        for item in records(sample_folder, "benchmark")
    ]
    expected = brute_force.contamination([row["text"] for row in rows], items, 10)
    overlap_df = queries.benchmark_overlap(spark, sample_folder)
    assert "Exchange" not in get_executed_plan(overlap_df)
    assert_same_rows(
        overlap_df,
        [
            (
                row["doc_id"],
                n_words,
                len(hits),
                len(item_ids),
                digest(",".join(item_ids)),
                bool(hits),
            )
            for row, (n_words, hits, item_ids) in zip(rows, expected, strict=True)
        ],
    )


def test_preserves_clean_rows_and_does_not_match_across_documents(spark):
    texts = [
        "one two",
        "three",
        "ONE-two three",
        None,
        "x " * 500_000 + "one two three",
        "three",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [1, 2, 3, None, 5, 2])
    ).coalesce(1)
    clean_df = drop_contaminated(docs, benchmark(spark, [("a", "one two three")]))
    assert clean_df.dtypes == docs.dtypes
    assert collect_tuples(clean_df, "doc_id", "n_hit") == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 2)
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [("a", "b")])
    ).isEmpty()
    (row,) = find_contamination(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect()
    assert row == (0, "a b", 2, 0, [], [])
