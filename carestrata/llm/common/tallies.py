"""Aggregate key counts across the shards of a corpus without creating one row per key.

The key space is partitioned into as many *slices* as there are shards. Each shard sends one packed
row of partial counts per slice, and each slice returns the keys whose corpus-wide total exceeds 1.

With very many shards, each packed row would hold a single key, and a hot key present in every text
would send its slice one row per shard. Two-stage aggregation avoids this and gives the same totals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carestrata.llm.common.buffers import (
    sizes_to_offsets,
    from_arrow_binary,
    factorize,
    pack_composite_keys,
    to_arrow_binary,
    to_fixed_size_binary,
)

PARTIAL_COUNTS_SCHEMA = "shard int, slice int, keys binary, counts binary"

# Takes all the keys and partial counts in a slice and returns a total for each entry.
CountAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]

_COUNT_DTYPE = np.uint32
_POSITION_DTYPE = np.dtype(np.uint16)


class Counted(NamedTuple):
    """Parallel arrays of slice indices, keys and counts."""

    slices: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def summed(self, group_keys: np.ndarray) -> "Counted":
        """Sum the counts by ``group_keys``, returning one entry per group, sorted by slice."""
        group_ids = factorize(group_keys)
        first_indices = np.unique(group_ids, return_index=True)[1]
        first_indices = first_indices[np.argsort(self.slices[first_indices])]
        totals = np.bincount(group_ids, weights=self.counts)[group_ids[first_indices]]
        return Counted(self.slices[first_indices], self.keys[first_indices], totals)


@dataclass(frozen=True)
class KeyCounter:
    """Counts keys by shuffling :data:`PARTIAL_COUNTS_SCHEMA` rows directly from shard to slice."""

    key_type: DTypeLike

    def pack(self, shard_id: int, key_counts: Counted) -> pa.Table:
        """Pack a shard's key counts into rows. Keys must be distinct and sorted by slice."""
        slices = key_counts.slices.astype(np.int32)
        slice_starts = np.flatnonzero(np.diff(slices, prepend=-1))
        shards = np.full(len(slice_starts), shard_id, np.int32)
        offsets = np.append(slice_starts, len(slices))
        return _rows(
            shards, slices[slice_starts], key_counts.keys, key_counts.counts, offsets
        )

    def unpack(self, table: pa.Table) -> Counted:
        """Unpack rows into flat arrays of slices, keys and counts."""
        keys, offsets = from_arrow_binary(table["keys"], self.key_type)
        slices = np.repeat(
            table["slice"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        return Counted(
            slices, keys, from_arrow_binary(table["counts"], _COUNT_DTYPE)[0]
        )

    def repeated(
        self, partial_counts_df: DataFrame, aggregator: CountAggregator
    ) -> DataFrame:
        """Return each row's keys whose corpus-wide total exceeds 1, along with those totals."""

        def aggregate_slice(partial_counts: pa.Table) -> pa.Table:
            _, keys, counts = self.unpack(partial_counts)
            return self.answered(partial_counts, aggregator(keys, counts))

        return partial_counts_df.groupBy("slice").applyInArrow(
            aggregate_slice, PARTIAL_COUNTS_SCHEMA
        )

    def answered(self, table: pa.Table, totals: np.ndarray) -> pa.Table:
        """Replace partial counts with ``totals`` and drop the keys that occur only once."""
        keys, offsets = from_arrow_binary(table["keys"], self.key_type)
        is_duplicate = totals > 1
        offsets = sizes_to_offsets(is_duplicate)[offsets]
        id_columns = (table[name].to_numpy() for name in ("shard", "slice"))
        result = _rows(*id_columns, keys[is_duplicate], totals[is_duplicate], offsets)
        return result.filter(np.diff(offsets) > 0)


class TwoStageKeyCounter:
    """Like :class:`KeyCounter`, but pre-aggregates counts in intermediate *relay* groups.

    Each relay combines the counts from ``span`` shards for ``span`` slices. With ``span ** 2``
    shards, a relay handles as many keys as a shard or a slice, and each of the three exchanges at
    most ``span`` rows with the next stage.
    """

    def __init__(self, key_type: DTypeLike, span: int):
        self._span = span
        self._placed_type = np.dtype([("place", _POSITION_DTYPE), ("key", key_type)])
        self._to_relay = KeyCounter(f"V{self._placed_type.itemsize}")
        self._to_slice = KeyCounter(key_type)

    def pack(self, shard_id: int, key_counts: Counted) -> pa.Table:
        """Pack a shard's key counts into rows. Keys must be distinct and sorted by slice."""
        return self._to_relay.pack(shard_id, self._placed(key_counts))

    def unpack(self, table: pa.Table) -> Counted:
        """Unpack rows into flat arrays of slices, keys and counts."""
        slice_groups, composite_keys, counts = self._to_relay.unpack(table)
        fields = composite_keys.view(self._placed_type)
        return Counted(
            slice_groups * self._span + fields["place"], fields["key"].copy(), counts
        )

    def repeated(
        self, partial_counts_df: DataFrame, aggregator: CountAggregator
    ) -> DataFrame:
        """Return each row's keys whose corpus-wide total exceeds 1, along with those totals."""

        def pre_aggregate(partial_counts: pa.Table) -> pa.Table:
            combined = self.unpack(partial_counts).summed(
                self._to_relay.unpack(partial_counts).keys
            )
            return self._to_slice.pack(
                partial_counts["shard"][0].as_py() // self._span, combined
            )

        def join_totals(partial_counts: pa.Table, relay_totals: pa.Table) -> pa.Table:
            lookup_keys = to_fixed_size_binary(
                self._to_relay.unpack(partial_counts).keys
            )
            _, duplicate_keys, totals = self._placed(
                self._to_slice.unpack(relay_totals)
            )
            return self._to_relay.answered(
                partial_counts,
                lookup_totals(
                    lookup_keys, to_fixed_size_binary(duplicate_keys), totals
                ),
            )

        span = f"{self._span}L"
        relay_counts_df = partial_counts_df.withColumn(
            "relay", expr(f"shard div {span} * {span} + slice")
        )
        totals_df = self._to_slice.repeated(
            relay_counts_df.groupBy("relay").applyInArrow(
                pre_aggregate, PARTIAL_COUNTS_SCHEMA
            ),
            aggregator,
        )
        relay_totals_df = totals_df.withColumn(
            "relay", expr(f"shard * {span} + slice div {span}")
        )
        cogrouped = relay_counts_df.groupBy("relay").cogroup(
            relay_totals_df.groupBy("relay")
        )
        return cogrouped.applyInArrow(join_totals, PARTIAL_COUNTS_SCHEMA)

    def _placed(self, key_counts: Counted) -> Counted:
        """Group slices by ``span`` and prefix each key with its slice's position in the group."""
        slice_groups, positions = np.divmod(key_counts.slices, self._span)
        return Counted(
            slice_groups,
            pack_composite_keys(positions.astype(_POSITION_DTYPE), key_counts.keys),
            key_counts.counts,
        )


def lookup_totals(
    keys: pa.Array, duplicate_keys: pa.Array, totals: np.ndarray
) -> np.ndarray:
    """Look up each key's total, defaulting to 1 for keys not in ``duplicate_keys``."""
    return (
        pa.array(totals).take(pc.index_in(keys, duplicate_keys)).fill_null(1).to_numpy()
    )


def _rows(
    shards: np.ndarray,
    slices: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)
    packed = {
        "keys": to_arrow_binary(keys, offsets),
        "counts": to_arrow_binary(counts, offsets),
    }
    return pa.table({"shard": shards, "slice": slices, **packed})
