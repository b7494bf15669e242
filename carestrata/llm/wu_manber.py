"""Multi-pattern search over integer sequences.

Implements Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). To vectorize it
with NumPy, the sequence is split into lanes, each with a cursor that advances on every step.
"""

import numpy as np

from carestrata.llm.common.buffers import splitmix64

_LANE_LENGTH = 256
_SLOTS_PER_PATTERN = 256
_MAX_SLOT_BITS = 24


class WuManber:
    """A matcher for distinct patterns of equal length, given as the rows of a matrix.

    The two symbols ending at the cursor form a block. The shift table gives how far the cursor can
    advance before that block could be part of a match. When the shift is zero, the patterns whose
    suffix and prefix hashes match the text are compared with it symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(2, self.length)
        self._bits = min(
            _MAX_SLOT_BITS, (_SLOTS_PER_PATTERN * len(patterns)).bit_length()
        )

        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length - 1
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift
        buckets = self._buckets(symbols, ends)
        self._by_bucket = np.argsort(buckets)
        self._sorted_buckets = buckets[self._by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping ones."""
        ends = self.stops(symbols)
        buckets = self._buckets(symbols, ends)
        bucket_positions = np.searchsorted(self._sorted_buckets, buckets, side="left")
        bucket_ends = np.searchsorted(self._sorted_buckets, buckets, side="right")
        starts = ends - self.length + 1
        matched_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(bucket_positions < bucket_ends)
        while len(pending):
            pattern_ids = self._by_bucket[bucket_positions[pending]]
            windows = symbols[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[pattern_ids]).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            bucket_positions[pending] += 1
            pending = pending[
                ~is_match & (bucket_positions[pending] < bucket_ends[pending])
            ]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_LENGTH)
        lane_ends = np.minimum(cursors + _LANE_LENGTH, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position to a shift table slot."""
        first = symbols[ends - self._block + 1]
        last = symbols[ends]
        block = first.astype(np.uint64) << 32 | last.astype(np.uint32)
        return (splitmix64(block) >> (64 - self._bits)).astype(np.int64)

    def _buckets(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix and prefix hashes of the window ending at each position into one key."""
        prefix_hashes = self._slots(symbols, ends - self.length + self._block)
        return self._slots(symbols, ends) << self._bits | prefix_hashes
