"""Detect benchmark contamination in a corpus, so that models are not trained on test data.

Benchmark words are dictionary-encoded, and their n-grams become patterns of word IDs. Documents are
scanned for these patterns in place with the Wu-Manber algorithm. Matching is exact, not hash-based.
A benchmark that is too large for one task is split into parts that are searched one at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    octet_length,
    sha2,
    struct,
    unhex,
)

from carestrata.llm.common.batches import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from carestrata.llm.common.buffers import find_sequence_indices, concat_ranges, sums
from carestrata.llm.common.storing import store
from carestrata.llm.common.words import (
    ASCII_NON_ALPHANUMERIC,
    WORD_SPANS_SCHEMA,
    WordSplitter,
    WordBatch,
)
from carestrata.llm.wu_manber import WuManber
from carestrata.operators.frames import column, union_all
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import with_running_total

_WORD_SPLITTER = WordSplitter(ASCII_NON_ALPHANUMERIC, fold_case=True)
_ITEM_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its matches of ``window`` consecutive words of a benchmark item.

    Words are split on non-alphanumeric ASCII characters, with A to Z lower-cased. An item shorter
    than the window must match in full, and a null or wordless text matches nothing. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``hits``: the maximal spans of matched words;
    - ``item_ids``: the distinct matching items in ascending order. An item with a null key produces
      hits but is not listed.

    Existing columns with these names are replaced. Each row is searched independently and in full,
    duplicate items count once, and either DataFrame may be empty.

    Tasks receive ``part_bytes`` of the benchmark at a time, plus at most one item. The lookup
    tables take about ten times that. Each part after the first costs another scan of the documents,
    from which only the matches are materialized. The matches of all these parts are then joined
    back to the documents in a single join.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        column(item_key).alias("item"), text_or_empty(item_text).alias("text")
    )
    item_ids_type = f"array<{items.schema['item'].dataType.simpleString()}>"
    schema = f"n_words bigint, n_hit bigint, hits {WORD_SPANS_SCHEMA}, item_ids {item_ids_type}"
    defaults = {
        "hits": array().cast(WORD_SPANS_SCHEMA),
        "item_ids": array().cast(item_ids_type),
    }

    def search_part(
        df: DataFrame, part: pa.Table, previous_matches: Iterable[Column]
    ) -> DataFrame:
        search = _BenchmarkPart(part, window).search
        return with_struct_fields(
            df, apply_arrow_udf(search, schema, text_or_empty(text), *previous_matches)
        )

    def materialize_matches(part: pa.Table) -> DataFrame:
        annotated = search_part(
            docs.select(column(text), digest), part, defaults.values()
        )
        return store(annotated.filter(col("n_hit") > 0).select("_digest", *defaults))

    digest = unhex(sha2(text_or_empty(text), 256)).alias("_digest")
    parts = _iter_benchmark_parts(items.distinct(), part_bytes)
    first_part = next(parts)
    match_dfs = [materialize_matches(part) for part in parts]
    if not match_dfs:
        return search_part(docs, first_part, defaults.values())

    # Duplicate texts have identical matches, so collect_set holds at most one entry per part.
    aggregations = (flatten(collect_set(name)).alias(name) for name in defaults)
    matches_by_digest = store(
        union_all(match_dfs).groupBy("_digest").agg(*aggregations)
    )
    joined = lookup_join(
        docs.select(struct("*").alias("row"), digest), matches_by_digest, "_digest"
    )
    row = col("row")
    for name, default in defaults.items():
        row = row.withField(name, coalesce(name, default))
    return search_part(
        joined.select(row.alias("row")).select("row.*"), first_part, map(col, defaults)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, *, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`find_contamination` finds no match."""
    rows = docs.select(struct("*").alias("row"), column(text).alias("text"))
    return (
        find_contamination(rows, benchmark, window)
        .filter(col("n_hit") == 0)
        .select("row.*")
    )


def _iter_benchmark_parts(items: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Collect the benchmark in parts of about ``part_bytes``. Empty input yields one empty part."""
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    items_with_totals = with_running_total(
        items, [], ["item", "text"], item_bytes, "bytes_so_far"
    )
    part = floor((col("bytes_so_far") - item_bytes) / part_bytes)
    items_with_part = store(
        items_with_totals.select("item", "text", part.alias("part"))
    )
    for part_id in sorted(items_with_part.agg(collect_set("part")).first()[0]) or [0]:
        yield items_with_part.filter(col("part") == part_id).drop("part").toArrow()


class _BenchmarkPart:
    """A search index over the word n-grams of one part of the benchmark.

    The shortest pattern limits the Wu-Manber shift distance, so each pattern length gets its own
    matcher. This keeps a one-word item from slowing down the search for full-length n-grams.
    """

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch(items["text"], _WORD_SPLITTER)
        encoded = pc.dictionary_encode(words.values)
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self._searches: list[tuple[WuManber, pa.Array]] = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], ngram_counts)
            ngrams = sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            item_ids = items["item"].take(find_sequence_indices(starts, words.bounds))
            self._searches.append(
                (
                    WuManber(patterns),
                    _collect_sorted_sets(pattern_ids, item_ids, len(patterns)),
                )
            )

    def search(
        self, texts: pa.Array, previous_hits: pa.Array, previous_item_ids: pa.Array
    ) -> list:
        """Compute the :func:`find_contamination` columns, merging in matches from previous parts."""
        words = WordBatch(texts, _WORD_SPLITTER)
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        doc_offsets = words.bounds[_list_parent_indices(previous_hits)]
        starts, stops = (
            doc_offsets + bound.to_numpy()
            for bound in previous_hits.flatten().flatten()
        )
        hit_mask = words.covered(starts, stops)
        matched_docs = [_list_parent_indices(previous_item_ids)]
        matched_items = [previous_item_ids.flatten()]
        for matcher, items_by_pattern in self._searches:
            starts, pattern_ids = matcher.find(word_ids)
            doc_indices = find_sequence_indices(starts, words.bounds)
            within_doc = starts + matcher.length <= words.bounds[doc_indices + 1]
            hit_mask |= words.covered(
                starts[within_doc], starts[within_doc] + matcher.length
            )
            doc_indices, pattern_ids = np.unique(
                np.stack((doc_indices, pattern_ids))[:, within_doc], axis=1
            )
            items = items_by_pattern.take(pattern_ids)
            matched_docs.append(doc_indices[_list_parent_indices(items)])
            matched_items.append(items.flatten())
        item_ids = _collect_sorted_sets(
            np.concatenate(matched_docs), pa.chunked_array(matched_items), len(texts)
        )
        return [
            words.counts,
            sums(hit_mask, words.bounds),
            words.spans(hit_mask),
            item_ids,
        ]


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def _collect_sorted_sets(
    group_ids: np.ndarray, values: pa.ChunkedArray, n_groups: int
) -> pa.Array:
    """Group ``values`` by ID into ``n_groups`` sorted lists of distinct, non-null values."""
    names = ["number", "value"]
    pairs = pa.table([group_ids, values], names).drop_null()
    pairs = pairs.group_by(names, use_threads=False).aggregate([])
    pairs = pairs.sort_by([(name, "ascending") for name in names])
    offsets = np.searchsorted(pairs["number"].to_numpy(), np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets, pairs["value"].combine_chunks())
