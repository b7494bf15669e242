import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from carestrata.operators import joins, sizing
from carestrata.operators.frames import create_local_df, add_row_id
from carestrata.operators.joins import lookup_join, many_to_many_left_join
from carestrata.operators.quantiles import exact_quantiles
from carestrata.operators.ranking import with_row_number, with_rank_counts
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    collect_tuples,
)


def make_skewed_df(spark, value_column: str, num_rows: int, keys: list):
    rng = random.Random(value_column)
    rows = [(rng.choice(keys), rng.randrange(5)) for _ in range(num_rows)]
    return create_local_df(spark, rows, f"key string, {value_column} int").repartition(
        5
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how, null_safe):
    df = make_skewed_df(
        spark, "a", 90, ["hot"] * 20 + [None] * 9 + ["lost"] * 9 + list("bcdefghijklm")
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("b", 4), ("z", 5)]
    lookup_df = create_local_df(spark, lookup_rows, "other string, b int")
    join_condition = (
        df.key.eqNullSafe(lookup_df.other) if null_safe else df.key == lookup_df.other
    )
    salted_df = lookup_join(
        df, lookup_df.toDF("key", "b"), "key", how, null_safe=null_safe
    )
    assert collect_tuples(salted_df) == collect_tuples(
        df.join(lookup_df, join_condition, how).drop("other")
    )


def test_multiple_lookups_shuffle_salted_rows_once(spark, as_if_large):
    df = make_skewed_df(spark, "a", 90, ["hot"] * 20 + [None, *"bcdefg"])
    first_df = create_local_df(spark, [("hot", 1), ("b", 2)], "key string, b int")
    second_df = create_local_df(
        spark, [("hot", 3), ("hot", 4), ("c", 5)], "key string, c int"
    )
    joined_df = lookup_join(df, [first_df, second_df], "key")
    assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 3
    assert collect_tuples(joined_df) == collect_tuples(
        df.join(first_df, "key", "left").join(second_df, "key", "left")
    )


def test_prefilter_by_small_key_subset_avoids_shuffle(spark, tmp_path):
    spark.range(50_000).toDF("key").write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    settings = {
        sizing.SMALL_INPUT_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": 10_000,
    }
    with session_settings(spark, settings):
        filtered_df = joins.prefilter_by_keys(df, df.filter("key < 3"), "key")
        assert "hashpartitioning" not in get_executed_plan(filtered_df)
        assert collect_tuples(filtered_df) == [(0,), (1,), (2,)]
        assert joins.prefilter_by_keys(df, df, "key") is df


def test_many_to_many_join_handles_hot_keys_on_either_or_both_sides(spark, as_if_large):
    left_df = make_skewed_df(
        spark, "a", 60, ["both"] * 9 + ["left"] * 9 + ["right", None, *"bcdefgh"]
    )
    right_df = make_skewed_df(
        spark, "b", 60, ["both"] * 9 + ["right"] * 9 + [None] * 9 + ["left", *"bcxyz"]
    )
    joined_df = many_to_many_left_join(left_df, right_df, "key")
    assert collect_tuples(joined_df) == collect_tuples(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_many_to_many_join_balances_duplicate_rows_across_partitions(
    spark, as_if_large, hot_side
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    ids_df = spark.range(90_000, numPartitions=64)
    skewed_df = ids_df.select(key)
    uniform_df = ids_df.toDF("key")
    settings = {
        sizing.HOT_KEY_ROWS: 1000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        sides = (
            (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
        )
        joined_df = many_to_many_left_join(*sides, "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 16


def test_detects_all_hot_keys_concentrated_in_few_files(spark, tmp_path):
    for file_idx in range(600):
        keys = (
            [-file_idx] * 50
            if file_idx % 30 == 0
            else range(50 * file_idx, 50 * file_idx + 50)
        )
        pq.write_table(pa.table({"key": list(keys)}), tmp_path / f"{file_idx}.parquet")
    with session_settings(spark, {sizing.HOT_KEY_ROWS: 10}):
        hot_keys = joins.HotKeys.find(spark.read.parquet(str(tmp_path)), ["key"])
    assert hot_keys.slices.count() == 20


def test_detects_thousands_of_hot_keys(spark, as_if_large):
    df = spark.range(9000).select((col("id") % 3000).alias("key"))
    assert joins.HotKeys.find(df, ["key"]).slices.count() == 3000


@pytest.mark.parametrize("partitions", [1, 4])
def test_lookup_join_balances_duplicates_from_few_input_partitions(
    spark, as_if_large, partitions
):
    ids_df = spark.range(90_000, numPartitions=partitions)
    skewed_df = ids_df.select(greatest("id", lit(30_000)).alias("key"))
    settings = {
        sizing.HOT_KEY_ROWS: 1000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(skewed_df, ids_df.toDF("key"), "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 90_000
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 16
    )


def test_row_ids_are_unique_and_stable_when_task_retry_reorders_rows(spark):
    def assign_row_ids(values: list[int]) -> list[tuple]:
        df = create_local_df(
            spark, [(value,) for value in values], "`a.b` int"
        ).coalesce(1)
        return collect_tuples(
            add_row_id(df.withColumn("tags", create_map()), "serial").drop("tags")
        )

    assert assign_row_ids([1, 2, 2, 3, 4]) == assign_row_ids([4, 2, 3, 1, 2])
    assert len({row_id for _, row_id in assign_row_ids([2, 2, 2])}) == 3


def test_row_numbers_are_consecutive_within_each_group(spark, any_size):
    rows = [(group, value) for group in ("a", None) for value in [None, *range(150)]]
    df = create_local_df(spark, rows, "group string, value int").repartition(4)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = with_row_number(df, ["value"], ["group"])
    assert_same_rows(numbered_df, [(g, v, 1 if v is None else v + 2) for g, v in rows])


def test_rank_counts_exclude_ties(spark, any_size):
    df = create_local_df(spark, [(n,) for n in (0, 0, 0, 2, 2, 7)], "tally bigint")
    assert set(collect_tuples(with_rank_counts(df, "tally"))) == {
        (0, 0, 3, 6),
        (2, 3, 1, 6),
        (7, 5, 0, 6),
    }


def test_exact_quantiles_match_numpy(spark, any_size):
    rng = np.random.default_rng(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        None: [0.0] * 200 + rng.normal(size=401).tolist(),
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    histogram_df = (
        create_local_df(spark, rows, "g string, value double")
        .groupBy("g", "value")
        .count()
    )
    probabilities = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        quantiles_df = exact_quantiles(histogram_df, ["g"], probabilities)
    expected = [
        (
            group,
            len(values),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(quantiles_df, expected)
