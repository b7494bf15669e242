from pyspark.sql.functions import lit, spark_partition_id

from carestrata.definitions import build_definition_sql
from carestrata.operators.joins import lookup_join
from carestrata.retrieval.queries import question_context_replay
from carestrata.sources.scratch import materialize
from tests.scaling.support import MANY_TASKS_SETTINGS
from tests.support import assert_matches_sql, session_settings


def test_join_partition_size_stays_bounded_as_input_grows(spark):
    def max_partition_rows(n_rows: int) -> int:
        df = materialize(
            spark.range(0, n_rows, 1, 2).selectExpr("md5(string(id)) AS key")
        )
        joined_df = lookup_join(df, df.withColumn("known", lit(True)), "key", "inner")
        return max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    with session_settings(spark, MANY_TASKS_SETTINGS):
        assert max_partition_rows(10_000) < 1.5 * max_partition_rows(2500)


def test_replay_matches_sql_definition_with_many_tasks(spark, sample_folder):
    with session_settings(
        spark, MANY_TASKS_SETTINGS | {"spark.carestrata.taskInputBytes": 40_000}
    ):
        replay_df = question_context_replay(spark, sample_folder)
        assert_matches_sql(
            replay_df, build_definition_sql("question_context_replay"), sample_folder
        )
