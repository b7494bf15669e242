import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from carestrata.llm.common.arrays import exclusive_scan
from carestrata.llm.common.batches import apply_arrow_udf, with_struct_fields
from carestrata.llm.common.components import find_component_roots
from carestrata.llm.common.families import family_id_column, add_family_weights
from carestrata.llm.common.shards import CountMinSketch, ShardedCorpus
from carestrata.llm.common.tallies import TwoStageKeyCounter, KeyCounter
from carestrata.llm.common.words import WordSplitter, WordBatch
from carestrata.operators.frames import create_local_df
from tests.llm import brute_force
from tests.llm.support import documents, random_words
from tests.support import collect_tuples


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("aAbÉ😀 \n\x00\xa0", max_size=12), min_size=1, max_size=6))
def test_word_batch_respects_text_boundaries_and_hashes_by_content(texts):
    words = WordBatch(pa.array(["skipped", *texts])[1:], WordSplitter(fold_case=True))
    expected = [brute_force.words(brute_force.lowercase_ascii(text)) for text in texts]
    actual = words.values.view(pa.string()).to_pylist()
    assert [actual[start:stop] for start, stop in pairwise(words.bounds)] == expected

    starts = words.window_starts(2)
    bigrams = [ngram for tokens in expected for ngram in brute_force.ngrams(tokens, 2)]
    hashes = words.run_hashes(starts, starts + 2).tolist()
    assert (
        len(set(bigrams))
        == len(set(hashes))
        == len(set(zip(bigrams, hashes, strict=True)))
    )


def test_exclusive_scan_sum_and_max_across_block_boundaries(spark):
    arrays = [
        random.Random(size).choices(range(99), k=size)
        for size in (0, 1, 127, 128, 129, 600)
    ]
    df = create_local_df(spark, [(values,) for values in arrays], "values array<int>")
    values = col("values")
    scanned_df = df.select(
        values, exclusive_scan(values), exclusive_scan(values, greatest)
    )
    for array, prefix_sums, prefix_maxima in scanned_df.collect():
        assert prefix_sums == list(accumulate(array, initial=0))[:-1]
        assert prefix_maxima == list(accumulate(array, max, initial=0))[:-1]


def test_arrow_udf_chunks_input_and_preserves_row_alignment(spark):
    def echo_with_chunk_size(texts):
        return [texts, [len(texts)] * len(texts)]

    docs = documents(spark, [f"{n:010}" for n in range(200)]).coalesce(1)
    struct_col = apply_arrow_udf(
        echo_with_chunk_size, "echo string, rows int", col("text"), chunk_bytes=50
    )
    result_df = with_struct_fields(docs, struct_col)
    assert all(row.echo == row.text and row.rows <= 5 for row in result_df.collect())


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 200)), (300, 300)]
    roots_df = find_component_roots(
        create_local_df(spark, edges, "node bigint, other bigint")
    )
    assert collect_tuples(roots_df) == [
        (node, node // 100 * 100) for node in range(200) if node % 100
    ]


def test_duplicate_rows_spread_across_shards_and_sketches_merge(spark):
    shards = ShardedCorpus(
        documents(spark, ["same"] * 2000, [None] * 2000), "doc_id", "text", 8000
    )
    sketch = CountMinSketch(shards.count)
    hashes = np.array([2**64 - 1], np.uint64)
    counts_df = shards.tally(
        lambda shard: sketch.of_shard(shard, hashes.repeat(len(shard)))
    )

    def look_up_counts(shard: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.table(
            {"rows": [len(shard)], "total": sketch.estimates(hashes, totals).tolist()}
        )

    results = shards.revisit(
        sketch.merge(counts_df), look_up_counts, "rows long, total long"
    ).collect()
    assert len(results) == 9 and all(
        row.rows < 300 and row.total == 2000 for row in results
    )


@pytest.mark.parametrize("span", [None, 6])
def test_two_stage_aggregation_gives_same_totals_with_fewer_rows(spark, span):
    rng = random.Random(0)
    texts = [" ".join(["everywhere", *random_words(rng, 80, 9000)]) for _ in range(200)]
    shards = ShardedCorpus(documents(spark, texts), "doc_id", "text", 3000)
    key_counter = TwoStageKeyCounter(np.uint32, span) if span else KeyCounter(np.uint32)
    sketch = CountMinSketch(shards.count, tallies=key_counter)

    def hash_words(shard: pa.Table) -> np.ndarray:
        words = WordBatch(shard["text"], WordSplitter())
        return words.run_hashes(words.window_starts(1), words.window_starts(1) + 1)

    def look_up_counts(shard: pa.Table, totals: pa.Table) -> pa.Table:
        words = WordBatch(shard["text"], WordSplitter()).values.view(pa.string())
        return pa.table(
            {
                "word": words,
                "total": sketch.estimates(hash_words(shard), totals).tolist(),
            }
        )

    counts_df = shards.tally(lambda shard: sketch.of_shard(shard, hash_words(shard)))
    result_df = shards.revisit(
        sketch.merge(counts_df), look_up_counts, "word string, total long"
    )
    assert set(collect_tuples(result_df)) == set(
        Counter(" ".join(texts).split()).items()
    )
    assert 25 < shards.count <= 36 and (counts_df.count() <= 6 * shards.count) == bool(
        span
    )


def test_family_weights_cap_duplicates_per_label_without_dropping_rows(spark):
    boilerplate = "this page was not found on the server"
    rows = [("a", f"text {n}") for n in range(1997)] + [("a", "thrice")] * 3
    rows += [("a", boilerplate), ("a", boilerplate.upper().replace(" ", "\n"))] * 500
    rows += [(None, boilerplate)] * 4 + [("b", ""), ("b", " "), ("b", boilerplate)]
    df = create_local_df(spark, rows, "label string, text string")
    weighted_df = add_family_weights(
        df.withColumn("family", family_id_column(col("text"))), "label"
    )
    assert Counter(collect_tuples(weighted_df, "label", "weight")) == {
        ("a", 1000): 2000,
        ("a", 3): 1000,
        (None, 250): 4,
        ("b", 500): 2,
        ("b", 1000): 1,
    }
