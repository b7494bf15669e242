"""Skew-aware equi-joins that salt hot keys to spread them across tasks.

Adaptive query execution (AQE) splits a skewed join only when both inputs are fresh shuffles and
nothing downstream relies on its partitioning, which is rare in a star schema. These joins count
the rows for every key and salt only the hot keys. The counts affect partitioning, never the join
result. Broadcast decisions are left to Spark, which checks the size of each side.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carestrata.operators.frames import add_row_id
from carestrata.operators.key_filter import split_by_bloom_filter
from carestrata.operators.sizing import (
    HOT_KEY_ROWS,
    is_large,
    is_small,
    materialize_for_join,
    get_setting,
    task_count,
    will_be_broadcast,
)
from carestrata.sources.scratch import materialize

# A key with a smaller share of the rows cannot skew a join. At most a million keys reach this
# share, which bounds the hot key table at about 12 MB.
_MIN_HOT_KEY_SHARE = 1e-6
_MAX_SALT_BUCKETS_PER_TASK = 16
# Salt buckets are hash-partitioned, so several may collide in one task. Smaller buckets even out
# the load.
_SALT_BUCKETS_PER_HOT_THRESHOLD = 4


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Sequence[DataFrame],
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    compute_once: bool = False,
    hot_keys: bool = True,
    least_tasks: int = 0,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    Multiple lookups share one key count and one shuffle of ``df``. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. With ``null_safe``, null keys match each other. With
    ``compute_once``, ``df`` is materialized first if its keys need counting. Setting ``hot_keys``
    to False skips hot key detection. ``least_tasks`` is the minimum partition count for a large
    shuffle join, which leaves headroom for a lookup that makes the rows much wider.

    A semi or anti join of a large ``df`` shuffles only the rows that pass a Bloom filter.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookups = [lookup] if isinstance(lookup, DataFrame) else lookup
    use_bloom_filter = (
        how in ("left_semi", "left_anti") and len(lookups) == 1 and is_large(df)
    )
    if use_bloom_filter:
        # Materialized keys have accurate size stats, so a planned broadcast won't become a shuffle.
        lookups = [materialize(lookups[0].select(*keys))]
    unmatched_df = None
    if not is_small(df) and not all(map(will_be_broadcast, lookups)):
        num_partitions = max(least_tasks, *map(task_count, [df, *lookups]))
        df = materialize(df) if compute_once else df
        if use_bloom_filter:
            df, unmatched_df = split_by_bloom_filter(df, lookups[0], keys)
        if hot_keys and (skewed_keys := HotKeys.find(df, keys)):
            df = skewed_keys.deal(df, "_salt")
            lookups = [
                skewed_keys.replicate(lookup_df, "_salt") for lookup_df in lookups
            ]
            keys = [*keys, "_salt"]
        # Repartition the lookups and let Spark shuffle df to match. If df were repartitioned
        # instead, Spark would push a semi join below that repartition.
        lookups = [
            (
                lookup_df.repartition(num_partitions, *keys)
                if num_partitions
                else lookup_df
            )
            for lookup_df in lookups
        ]
        if least_tasks:
            # If AQE ends up broadcasting a lookup, df has no partitioning to match.
            df = df.repartition(num_partitions, *keys)
    for lookup_df in lookups:
        df = (
            null_safe_join(df, lookup_df, keys, how)
            if null_safe
            else df.join(lookup_df, keys, how)
        )
    df = df.drop("_salt")
    return (
        df.unionByName(unmatched_df)
        if how == "left_anti" and unmatched_df is not None
        else df
    )


def null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality and no salting, keeping the key columns of ``df``."""
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows of ``table`` whose key appears in ``keys_df``.

    Left-joining a small batch to a large table makes Spark shuffle the whole table. If the batch's
    keys can be broadcast, this filters the table during the scan. Otherwise a large table is
    pruned with a Bloom filter, and any other table is returned unfiltered.
    """
    if is_small(table):
        return table
    distinct_keys = materialize_for_join(keys_df.select(key).distinct())
    if will_be_broadcast(distinct_keys):
        return table.join(distinct_keys, key, "left_semi")
    return (
        split_by_bloom_filter(table, distinct_keys, [key])[0]
        if is_large(table)
        else table
    )


def many_to_many_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer join two DataFrames, handling key skew on either side. See :func:`lookup_join`."""
    fits_one_task = is_small(right) or will_be_broadcast(right)
    skewed_keys = (
        None if fits_one_task else HotKeys.find(right.dropna(subset=key), [key])
    )
    if skewed_keys is None:
        return lookup_join(left, right, key)
    right = skewed_keys.deal(right, "_right_salt").withColumn("_matched", lit(True))
    joined_df = lookup_join(
        skewed_keys.replicate(left, "_right_salt"), right, [key, "_right_salt"]
    )
    # A key that is hot on the right always has a match, so drop its unmatched replicas.
    should_keep = (col("_right_salt") == HotKeys.UNSALTED) | col("_matched").isNotNull()
    return joined_df.filter(should_keep).drop("_right_salt", "_matched")


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than ``spark.carestrata.hotKeyRows`` rows, and their salt bucket counts."""

    UNSALTED = -1

    digest: Column
    slices: DataFrame

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self | None:
        """Detect hot keys, reading only the key columns. Return None if there are none."""
        spark = df.sparkSession
        threshold = get_setting(spark, HOT_KEY_ROWS)
        key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
        count = col("count")
        key_counts = materialize(
            df.groupBy(key_hash.alias("_hot_key")).count().filter(count > threshold)
        )
        total_hot_rows = key_counts.agg(F.sum(count)).first()[0]
        if total_hot_rows is None:
            return None
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = _MAX_SALT_BUCKETS_PER_TASK * max(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        )
        num_buckets = least(
            ceil(count * _SALT_BUCKETS_PER_HOT_THRESHOLD / threshold), lit(max_buckets)
        ).cast("int")
        hot_keys_df = key_counts.filter(count >= total_hot_rows * _MIN_HOT_KEY_SHARE)
        return cls(
            key_hash, hot_keys_df.select("_hot_key", num_buckets.alias("_hot_slices"))
        )

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, spreading even exact duplicates."""
        annotated_df = self._with_slices(df)
        is_hot = col("_hot_slices").isNotNull()
        if is_large(df):
            # Row IDs require a sort. Scanning twice avoids sorting the rows of non-hot keys.
            indexed_df = add_row_id(annotated_df.filter(is_hot), salt_col)
            indexed_df = indexed_df.unionByName(
                annotated_df.filter(~is_hot), allowMissingColumns=True
            )
        else:
            indexed_df = add_row_id(annotated_df, salt_col, among=is_hot)
        bucket = coalesce(pmod(F.hash(salt_col), "_hot_slices"), lit(self.UNSALTED))
        return indexed_df.withColumn(salt_col, bucket).drop("_hot_slices")

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        all_buckets = sequence(lit(0), col("_hot_slices") - 1)
        salts = explode(coalesce(all_buckets, array(lit(self.UNSALTED))))
        return self._with_slices(df).withColumn(salt_col, salts).drop("_hot_slices")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hot_key", self.digest)
        return hashed_df.join(broadcast(self.slices), "_hot_key", "left").drop(
            "_hot_key"
        )
