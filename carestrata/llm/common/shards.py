"""Count word n-grams across a corpus, processing a few megabytes of text at a time.

Texts are hash-partitioned into evenly sized *shards*. Each shard counts its own keys, and a second
pass gives it the corpus-wide totals of those that are duplicated. Shard size stays constant as the
corpus grows, and all passes over the shards within one query reuse the same shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from carestrata.llm.common.batches import text_or_empty
from carestrata.llm.common.buffers import splitmix64
from carestrata.llm.common.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    Counted,
    TwoStageKeyCounter,
    KeyCounter,
    lookup_totals,
)
from carestrata.operators.frames import column, add_row_id

SHARD_BYTES = 4 << 20

_SMALLEST_SHARD_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 32
# Above this, a shard has fewer than ten keys per slice, so row overhead exceeds the payload.
_MAX_DIRECT_SHARDS = 1 << 16


class ShardedCorpus:
    """A corpus in ``count`` balanced shards: Arrow tables of ``shard``, ``key`` and ``text``."""

    def __init__(
        self, docs_df: DataFrame, key: str, text: str, shard_bytes: int = SHARD_BYTES
    ):
        df = docs_df.select(column(key).alias("key"), text_or_empty(text).alias("text"))
        total_bytes = (
            df.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
        )
        num_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(
            math.ceil(total_bytes / shard_bytes),
            min(num_partitions, total_bytes // _SMALLEST_SHARD_BYTES),
        )
        self.key_type = df.schema["key"].dataType.simpleString()
        shard_id = pmod(F.hash("serial"), lit(self.count)).alias("shard")
        self._rows = add_row_id(df, "serial").select(shard_id, "key", "text")

    def tallies_of(self, key_type: DTypeLike) -> KeyCounter | TwoStageKeyCounter:
        """Return a single- or two-stage key counter, whichever is cheaper for the shard count."""
        if self.count <= _MAX_DIRECT_SHARDS:
            return KeyCounter(key_type)
        return TwoStageKeyCounter(key_type, span=math.isqrt(self.count - 1) + 1)

    def sketch(self, **dimensions: int) -> "CountMinSketch":
        """Create a sketch with one slice per shard, optionally setting ``depth`` or ``width``."""
        return CountMinSketch(
            self.count, tallies=self.tallies_of(np.uint32), **dimensions
        )

    def tally(self, count_func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply ``count_func`` to each shard to produce :data:`PARTIAL_COUNTS_SCHEMA` rows."""
        return self._rows.groupBy("shard").applyInArrow(
            lambda shard: count_func(shard), PARTIAL_COUNTS_SCHEMA
        )

    def revisit(
        self,
        totals_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with its :data:`PARTIAL_COUNTS_SCHEMA` rows and apply ``func``."""
        cogrouped = self._rows.groupBy("shard").cogroup(totals_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, shard_totals: func(shard, shard_totals), schema
        )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of 64-bit hashes, with ``depth`` rows of ``width`` counters per slice.

    The high 32 bits of a hash select its slice, and the low 32 bits select a counter in each row.
    A per-shard sketch is nearly empty, so it is shuffled in sparse form, as counts keyed by the low
    32 bits. Estimates never undercount, and every shard gets the same estimate for a given hash.
    """

    slices: int
    depth: int = 3
    width: int = 1 << 22
    tallies: KeyCounter | TwoStageKeyCounter = KeyCounter(np.uint32)

    def of_shard(self, shard: pa.Table, hashes: np.ndarray) -> pa.Table:
        """Build a shard's sparse sketch of ``hashes`` as :data:`PARTIAL_COUNTS_SCHEMA` rows."""
        addresses, counts = np.unique(self._addresses(hashes), return_counts=True)
        key_counts = Counted(addresses >> 32, addresses.astype(np.uint32), counts)
        return self.tallies.pack(shard["shard"][0].as_py(), key_counts)

    def merge(self, sketches_df: DataFrame) -> DataFrame:
        """Merge the per-shard sketches and return each shard's estimates that exceed 1."""
        return self.tallies.repeated(sketches_df, self._least_counters)

    def estimates(self, hashes: np.ndarray, shard_totals: pa.Table) -> np.ndarray:
        """Return the corpus-wide count estimate for each hash counted by a shard."""
        slices, keys, totals = self.tallies.unpack(shard_totals)
        return lookup_totals(
            pa.array(self._addresses(hashes)), pa.array(slices << 32 | keys), totals
        )

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slice index of each hash."""
        return (hashes >> 32) % np.uint64(self.slices)

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return self.slice_of(hashes) << 32 | hashes & 0xFFFFFFFF

    def _least_counters(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        min_counts = np.full(len(keys), np.inf)
        for row in range(self.depth):
            buckets = (splitmix64(keys | np.uint64(row << 32)) % self.width).astype(
                np.int64
            )
            np.minimum(
                min_counts,
                np.bincount(buckets, weights=counts)[buckets],
                out=min_counts,
            )
        return min_counts
