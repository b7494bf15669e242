from carestrata.operators import sizing
from carestrata.operators.joins import HotKeys
from carestrata.sources.scratch import materialize
from tests.scaling.support import MANY_TASKS_SETTINGS, sum_plan_metric
from tests.support import session_settings


def test_salting_large_table_sorts_only_hot_key_rows(spark):
    def measure_peak_memory(n_rows: int) -> int:
        keys_df = spark.range(0, n_rows, 1, 1).selectExpr(
            "md5(string(greatest(id, 500))) AS key"
        )
        df = materialize(keys_df)
        salted_df = HotKeys.find(df, ["key"]).deal(df, "salt")
        assert (
            salted_df.count() == n_rows
            and salted_df.select("salt").distinct().count() > 10
        )
        return sum_plan_metric(salted_df, "peakMemory")

    with session_settings(spark, MANY_TASKS_SETTINGS | {sizing.HOT_KEY_ROWS: 100}):
        assert measure_peak_memory(100_000) == measure_peak_memory(5000)
