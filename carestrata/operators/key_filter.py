"""A Bloom filter that identifies, during a table scan, rows that cannot match a set of keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from carestrata.sources.scratch import materialize

# Four keys per word gives a false positive rate of about 1 in 200. The filter takes at most 16 MB.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20
_MAX_KEYS = 24 * _MAX_WORDS
_BIT_SHIFTS = (40, 46, 52, 58)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Uses a blocked Bloom filter with all bits of a key in one 64-bit word (Putze et al., 2007), held
    as a broadcast table. Null is treated as a key value. If there are too many keys, or the key
    types differ between the sides, every row is a possible match. ``keys_df`` is read twice, so it
    should be materialized.
    """
    types_match = all(
        df.schema[key].dataType == keys_df.schema[key].dataType for key in keys
    )
    if not types_match or (num_keys := keys_df.count()) > _MAX_KEYS:
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    candidate_df, unmatched_df = (
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
    return candidate_df, unmatched_df
