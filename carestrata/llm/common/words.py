"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carestrata.llm.common.buffers import (
    sizes_to_offsets,
    from_arrow_binary,
    find_sequence_indices,
    concat_ranges,
    splitmix64,
    to_arrow_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Spans of zero-based word indices within a text. The end is exclusive.
WORD_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Odd bases of the two independent polynomial hashes over word hashes.
_HASH_BASES = (0x9E3779B185EBCA85, 0xC2B2AE3D27D4EB4D)


@dataclass(frozen=True)
class WordSplitter:
    """Tokenizer settings: split on ASCII ``separators``, and lowercase A-Z if ``fold_case``."""

    separators: bytes = WHITE_SPACE
    fold_case: bool = False


class WordBatch:
    """A flat array of the words in a batch of texts. Text ``n`` starts at word ``bounds[n]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, splitter: WordSplitter):
        texts = pc.ascii_lower(texts) if splitter.fold_case else texts
        self.data, self.text_offsets = from_arrow_binary(texts)
        word_byte_table = bytes(code not in splitter.separators for code in range(256))
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        follows_word_byte = np.concatenate(([False], is_word_byte))
        follows_word_byte[self.text_offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = self.data[is_word_byte]
        self.offsets = np.flatnonzero(is_word_start)
        self.bounds = np.searchsorted(self.offsets, self.text_offsets)
        self.values = to_arrow_binary(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def run_hashes(
        self, starts: np.ndarray, stops: np.ndarray, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span. Lanes 0 and 1 combine into a 128-bit hash."""
        base = _HASH_BASES[lane]
        powers = np.cumprod(np.full(len(self.values), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.values), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.cumulative_sum(
            self._word_hashes[:, lane] * powers, include_initial=True
        )
        return splitmix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and their per-text offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return self.run_hashes(
            starts, starts + np.repeat(widths, counts)
        ), sizes_to_offsets(counts)

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall within any of the given spans."""
        size = len(self.values) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            stops, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's maximal spans of words in ``mask``, as :data:`WORD_SPANS_SCHEMA`."""
        continues_span = np.concatenate(([False], mask)) & np.concatenate(
            (mask, [False])
        )
        continues_span[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_span[:-1])
        stops = np.flatnonzero(mask & ~continues_span[1:]) + 1
        text_starts = self.bounds[find_sequence_indices(starts, self.bounds)]
        word_spans = pa.StructArray.from_arrays(
            [starts - text_starts, stops - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds), word_spans
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        encoded = pc.dictionary_encode(self.values)
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, vocabulary))
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .take(encoded.indices.to_numpy(), axis=0)
        )
