"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

Grouping all word windows would shuffle many times the corpus size, so the first pass counts them
with a count-min sketch, at four bytes per window. The sketch can only overestimate, so a window
with an estimated count of one is guaranteed to be unique. The second pass groups the remaining
candidates by a 128-bit hash of their words to eliminate false positives, and the third removes the
confirmed duplicates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carestrata.llm.common.buffers import (
    sizes_to_offsets,
    factorize,
    find_sequence_indices,
    concat_ranges,
    pack_composite_keys,
    sums,
    to_arrow_binary,
    to_fixed_size_binary,
)
from carestrata.llm.common.shards import SHARD_BYTES, CountMinSketch, ShardedCorpus
from carestrata.llm.common.tallies import PARTIAL_COUNTS_SCHEMA, Counted
from carestrata.llm.common.words import WORD_SPANS_SCHEMA, WordSplitter, WordBatch

# 32 bits of a window's 128-bit hash select its slice, so only the other 96 need to be shuffled.
_DIGEST_DTYPE = np.dtype("V12")
_OUTPUT_COLUMNS = ["n_words", "n_removed", "removed", "kept_text"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    sketch_width: int = CountMinSketch.width,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Text is split on ASCII whitespace and words are compared without normalization. All occurrences
    are removed, including repeats within one document, so duplicate rows all lose their text.
    Duplicates are detected on the original input, not on the text left after removal.

    Returns one row per input row with ``key``, ``n_words``, ``n_removed``, the ``removed`` word
    spans, and ``kept_text``: the text without those words and their trailing whitespace. A text
    shorter than one window is unchanged, and a null text becomes an empty string. Neither
    ``shard_bytes`` nor ``sketch_width`` (counters per sketch row and shard) affects the result.
    Null and duplicate keys are passed through, other columns are ignored, and empty input gives
    empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = ShardedCorpus(docs, key, text, shard_bytes)
    sketch = corpus.sketch(width=sketch_width)
    exact_counts = corpus.tallies_of(_DIGEST_DTYPE)

    def build_shard_sketch(shard: pa.Table) -> pa.Table:
        return sketch.of_shard(shard, _ShardWindows(shard, window).hashes)

    def count_candidates(shard: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, window)
        is_candidate = sketch.estimates(windows.hashes, estimates) > 1
        digests = windows.digests()[is_candidate]
        slices = sketch.slice_of(windows.hashes[is_candidate])
        partial_counts = Counted(slices, digests, np.ones(len(digests))).summed(digests)
        return exact_counts.pack(shard["shard"][0].as_py(), partial_counts)

    def remove_duplicates(shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        windows = _ShardWindows(shard, window)
        words = windows.words
        duplicate_digests = to_fixed_size_binary(exact_counts.unpack(duplicates).keys)
        is_duplicate = pc.is_in(
            to_fixed_size_binary(windows.digests()), duplicate_digests
        ).to_numpy(zero_copy_only=False)
        is_removed = words.covered(
            windows.starts[is_duplicate], windows.starts[is_duplicate] + window
        )
        counts = [words.counts, sums(is_removed, words.bounds)]
        columns = [
            shard["key"],
            *counts,
            words.spans(is_removed),
            _remove_words(words, is_removed),
        ]
        return pa.table(columns, ["key", *_OUTPUT_COLUMNS])

    estimates = sketch.merge(corpus.tally(build_shard_sketch))
    candidates = corpus.revisit(estimates, count_candidates, PARTIAL_COUNTS_SCHEMA)
    duplicates = exact_counts.repeated(candidates, _sum_counts_by_digest)
    output_schema = f"n_words bigint, n_removed bigint, removed {WORD_SPANS_SCHEMA}, kept_text string"
    return corpus.revisit(
        duplicates, remove_duplicates, f"key {corpus.key_type}, {output_schema}"
    ).toDF(key, *_OUTPUT_COLUMNS)


class _ShardWindows:
    """The sliding word windows of a shard, with the start index and 64-bit hash of each."""

    def __init__(self, shard: pa.Table, width: int):
        self.words = WordBatch(shard["text"], WordSplitter())
        self.starts = self.words.window_starts(width)
        self._stops = self.starts + width
        self.hashes = self.words.run_hashes(self.starts, self._stops)

    def digests(self) -> np.ndarray:
        """Return the low 32 bits of each window's hash, packed with a second, independent hash."""
        second_hashes = self.words.run_hashes(self.starts, self._stops, lane=1)
        return pack_composite_keys(self.hashes.astype(np.uint32), second_hashes)


def _sum_counts_by_digest(digests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    group_ids = factorize(digests)
    return np.bincount(group_ids, weights=counts)[group_ids]


def _remove_words(words: WordBatch, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    removed_indices = np.flatnonzero(is_removed)
    text_indices = find_sequence_indices(removed_indices, words.bounds)
    next_word_offsets = np.append(words.offsets, len(words.data))[removed_indices + 1]
    sizes = (
        np.minimum(next_word_offsets, words.text_offsets[text_indices + 1])
        - words.offsets[removed_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.offsets[removed_indices], sizes)] = False
    bytes_removed_before = sizes_to_offsets(sizes)[
        np.searchsorted(removed_indices, words.bounds)
    ]
    return to_arrow_binary(
        words.data[keep_mask], words.text_offsets - bytes_removed_before
    ).view(pa.string())
