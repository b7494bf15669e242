import pytest

from carestrata.operators import sizing
from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize
from tests.scaling.support import MANY_TASKS_SETTINGS, max_rows_per_task
from tests.support import session_settings, collect_tuples


def test_lookup_table_larger_than_input_determines_task_count(spark):
    df = materialize(spark.range(0, 1000, 1, 1))
    lookup_df = materialize(
        spark.range(0, 6000, 1, 1).selectExpr("id", "md5(string(id)) AS text")
    )
    with session_settings(spark, MANY_TASKS_SETTINGS):
        joined_df = lookup_join(df, lookup_df, "id")
        assert joined_df.dropna().count() == 1000
        assert max_rows_per_task(joined_df) < 80


@pytest.mark.parametrize("late_broadcast_bytes", [-1, 1 << 20])
def test_join_of_narrow_rows_respects_minimum_task_count(spark, late_broadcast_bytes):
    df = materialize(spark.range(0, 1000, 1, 1))
    lookup_df = materialize(
        spark.range(0, 900, 1, 1).selectExpr("id", "md5(string(id)) AS text")
    )
    settings = {
        sizing.SMALL_INPUT_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": late_broadcast_bytes,
    }
    with session_settings(spark, settings):
        joined_df = lookup_join(df, lookup_df, "id", least_tasks=25)
        assert max_rows_per_task(joined_df) < 80
        assert collect_tuples(joined_df) == collect_tuples(
            df.join(lookup_df, "id", "left")
        )
