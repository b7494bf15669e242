import pytest
from pyspark.sql.functions import col

from carestrata.operators import sizing
from carestrata.operators.joins import prefilter_by_keys, lookup_join
from carestrata.sources.scratch import materialize
from tests.scaling.support import MANY_TASKS_SETTINGS
from tests.support import session_settings, collect_tuples


def make_keyed_df(spark, n_rows: int, value: int = 0):
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "md5(string(id)) AS key", f"{value} AS value"
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_prefiltered_join_matches_plain_join(spark, how, null_safe):
    key_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE md5(string(id)) END AS key"
    df = materialize(spark.range(0, 3000, 1, 2).selectExpr(key_expr, "id"))
    lookup_df = spark.range(200).selectExpr(key_expr).toDF("other")
    join_condition = (
        df.key.eqNullSafe(lookup_df.other) if null_safe else df.key == lookup_df.other
    )
    with session_settings(spark, MANY_TASKS_SETTINGS | {sizing.HOT_KEY_ROWS: 100}):
        actual = collect_tuples(
            lookup_join(df, lookup_df.toDF("key"), "key", how, null_safe=null_safe)
        )
    assert actual == collect_tuples(df.join(lookup_df, join_condition, how))


def test_mismatched_join_key_types_keep_all_matches(spark):
    df = materialize(spark.range(3000).selectExpr("id", "md5(string(id)) AS value"))
    with session_settings(spark, MANY_TASKS_SETTINGS):
        lookup_df = spark.range(50).select(col("id").cast("int"))
        assert lookup_join(df, lookup_df, "id", "left_semi").count() == 50
