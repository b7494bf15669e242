"""Bin packing for one pool of items: best fit, followed by a swap-based local search."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def pack_best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Place each item, in order, in the fullest bin that fits it, and return the items' bin IDs."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has exactly n units of free space.
    )
    assignments, n_bins = [], 0
    for size in sizes.tolist():
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments.append(bin_id)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return np.array(assignments, np.int64)


class SwapSearch:
    """Local search that improves a packing by swapping items between underfull bins.

    A swap moves one item into a target bin and up to two items back to the source bin. It is
    applied if it increases the sum of squared bin loads. This shifts load from emptier bins to
    fuller ones and leaves the emptier bins with small items, which are the easiest to move out
    until the bin can be eliminated.
    """

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self._sizes = sizes
        self._bin_of = bins.copy()
        self._capacity = capacity
        self._fills = np.bincount(bins, sizes).astype(np.int64)
        self._contents: list[list[int]] = [[] for _ in self._fills]
        for item, bin_id in enumerate(bins.tolist()):
            self._contents[bin_id].append(item)

    def run(self, max_sweeps: int) -> np.ndarray:
        """Sweep the underfull bins until no swap helps or the bin count reaches its lower bound.

        Runs at most ``max_sweeps`` sweeps and returns each item's bin ID, renumbered consecutively.
        """
        min_bins = -(-self._sizes.sum() // self._capacity)
        for _ in range(max_sweeps):
            if np.count_nonzero(self._fills) == min_bins:
                break
            movable_items = np.flatnonzero(self._fills[self._bin_of] < self._capacity)
            fullest_first = np.argsort(-self._fills, kind="stable").tolist()
            if not sum(
                self._exchange(bin_id, movable_items) for bin_id in fullest_first
            ):
                break
        return np.unique(self._bin_of, return_inverse=True)[1]

    def _exchange(self, target_bin: int, movable_items: np.ndarray) -> bool:
        """Apply the bin's best improving swap for a movable item, and return whether one exists."""
        load = int(self._fills[target_bin])
        if not 0 < load < self._capacity:
            return False
        subsets_by_total = self._offers(target_bin)
        totals = np.array(sorted(subsets_by_total))
        sizes = self._sizes[movable_items]
        source_bins = self._bin_of[movable_items]
        source_loads = self._fills[source_bins]
        # The gain is maximized when one of the two bins ends up as full as possible.
        min_total = sizes - (self._capacity - load)
        max_total = sizes + (self._capacity - source_loads)
        best_gain, best_swap = 0, None
        for indices in (
            np.searchsorted(totals, min_total),
            np.searchsorted(totals, max_total, "right") - 1,
        ):
            outgoing_totals = totals.take(indices, mode="clip")
            delta = sizes - outgoing_totals
            is_feasible = (
                (min_total <= outgoing_totals)
                & (outgoing_totals <= max_total)
                & (source_bins != target_bin)
            )
            gains = delta * (load + delta - source_loads) * is_feasible
            best_index = gains.argmax()
            if gains[best_index] > best_gain:
                best_gain = gains[best_index]
                best_swap = (
                    movable_items[best_index],
                    subsets_by_total[outgoing_totals[best_index]],
                )
        if best_swap is None:
            return False
        incoming_item, outgoing_items = best_swap
        for item in outgoing_items:
            self._move(item, self._bin_of[incoming_item])
        self._move(incoming_item, target_bin)
        return True

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total size of up to two items in a bin to one subset with that total."""
        items_by_size = defaultdict(list)
        for item in self._contents[bin_id]:
            items_by_size[int(self._sizes[item])].append(item)
        items = [
            (size, item) for size, group in items_by_size.items() for item in group[:2]
        ]
        pairs = {
            a + b: (first, second) for (a, first), (b, second) in combinations(items, 2)
        }
        return {0: ()} | {size: (item,) for size, item in items} | pairs

    def _move(self, item: int, target_bin: int) -> None:
        source_bin = self._bin_of[item]
        self._contents[source_bin].remove(item)
        self._contents[target_bin].append(item)
        self._fills[source_bin] -= self._sizes[item]
        self._fills[target_bin] += self._sizes[item]
        self._bin_of[item] = target_bin
