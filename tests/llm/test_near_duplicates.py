import random

import numpy as np
import pytest

from carestrata.llm import near_duplicates, queries
from carestrata.llm.near_duplicates import (
    SimilarityConfig,
    choose_prefix_matches,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_colliding_columns,
)
from tests.support import assert_same_rows, records, collect_tuples


def generate_near_duplicates(seed: int, count: int, vocab_size: int) -> list[str]:
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, rng.choice([2, 6, 15, 40, 120]), vocab_size)
        for _ in range(15)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words) + 1)
            inserted = random_words(rng, rng.randrange(3), vocab_size)
            words[position : position + rng.randrange(3)] = inserted
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


def test_groups_match_brute_force(spark, any_size):
    texts = (
        generate_near_duplicates(0, 400, 1000)
        + EDGE_CASE_TEXTS * 2
        + ["A  B", "a\nb", "É", "é"]
    )
    groups_df = near_duplicate_groups(documents(spark, texts), shard_bytes=20_000)
    assert_same_rows(groups_df, brute_force.near_duplicate_groups(texts))


@pytest.mark.parametrize(
    ("words", "percent", "vocabulary"), [(1, 70, 150), (2, 50, 30), (3, 100, 9)]
)
def test_custom_similarity_configs_on_small_vocabularies(
    spark, words, percent, vocabulary
):
    texts = generate_near_duplicates(words, 250, vocabulary)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(words, percent)
    )
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(texts, words, percent)
    )


@pytest.mark.parametrize(
    ("words", "percent", "vocabulary"), [(5, 75, 1000), (1, 60, 150)]
)
def test_jaccard_join_finds_all_pairs_except_exact_duplicates(
    spark, words, percent, vocabulary
):
    texts = generate_near_duplicates(words, 700, vocabulary) + EDGE_CASE_TEXTS * 2
    result = jaccard_join(
        documents(spark, texts), SimilarityConfig(words, percent), shard_bytes=20_000
    )
    expected_members, expected_pairs = brute_force.jaccard_join(texts, words, percent)
    assert len(expected_pairs) > 100
    assert_same_rows(result.members, expected_members)
    assert_same_rows(result.pairs, expected_pairs)


def test_jaccard_join_counts_matches_for_null_and_duplicate_ids(spark):
    texts = ["a b c d e f g h", "a b c d e f g h", "a b c d e f g", None]
    members_df, pairs_df = jaccard_join(
        with_colliding_columns(documents(spark, texts, [4, 4, None, 4]))
    )
    assert_same_rows(
        members_df, [(4, 4, 4, 2), (4, 4, 4, 2), (None, 3, None, 2), (4, 0, 4, 0)]
    )
    assert_same_rows(pairs_df, [(4, None, 3, 0.75)])


def test_sample_corpus_groups_match_brute_force(spark, sample_folder):
    rows = sorted(records(sample_folder, "documents"), key=lambda row: row["doc_id"])
    expected = brute_force.near_duplicate_groups([row["text"] for row in rows])
    assert_same_rows(
        queries.near_duplicates(spark, sample_folder),
        [
            (rows[i]["doc_id"], n_shingles, rows[group]["doc_id"])
            for i, n_shingles, group in expected
        ],
    )


def test_prefix_extends_over_rare_shingles_and_stops_at_common_ones():
    rare = np.full(200, 3)
    common = np.full(200, 100_000)
    assert choose_prefix_matches(rare, 51, 8) == 8
    assert choose_prefix_matches(np.concatenate((rare[:53], common)), 51, 8) == 3
    assert choose_prefix_matches(rare[:1], 1, 8) == 1


def test_large_cluster_is_grouped_without_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        candidate_counts.append(
            pairs_df.select("node", "other_node").distinct().count()
        )
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    words = random_words(random.Random(0), 120)
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 :]])
        for n in range(1500)
    ]
    assert set(
        collect_tuples(near_duplicate_groups(documents(spark, texts)), "component_id")
    ) == {(0,)}
    assert sum(candidate_counts) < 10 * len(texts)


def test_groups_handle_exact_threshold_null_and_duplicate_ids_and_long_texts(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        *"xxxy",
        long_text,
        long_text + " z",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, [1, 2, 2, 7, 7, None, None, 9, 8])
    )
    assert_same_rows(
        near_duplicate_groups(docs),
        [
            (1, 4, 1),
            (2, 3, 1),
            (2, 2, 2),
            (7, 1, 7),
            (7, 1, 7),
            (None, 1, 7),
            (None, 1, None),
        ]
        + [(9, 299_996, 8), (8, 299_997, 8)],
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    texts = ["x", "X", "x", "x", "y", None, "", "z"]
    doc_ids = [4, 3, 3, None, None, 5, 6, 3]
    docs = with_colliding_columns(documents(spark, texts * 2, doc_ids * 2))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(3, "x"), (None, "y"), (5, None), (6, ""), (3, "z")]
    assert_same_rows(
        deduped_df.filter("row = 'mine'").selectExpr("doc_id", "lower(text)"), expected
    )


def test_empty_table_has_no_groups(spark):
    groups_df = near_duplicate_groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id"]
        and groups_df.isEmpty()
    )
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, [])))
