from carestrata.definitions import build_definition_sql
from carestrata.serving.queries import patient_summary_cards
from carestrata.warehouse.catalog import Extract
from tests.scaling.support import LARGE_LABS_SETTINGS, max_rows_per_task
from tests.support import assert_matches_sql, session_settings


def test_mart_is_spread_across_tasks_when_few_patients_have_many_labs(
    spark, clinic_folder
):
    with session_settings(spark, LARGE_LABS_SETTINGS):
        assert (
            max_rows_per_task(Extract(spark, clinic_folder)["patient_context_mart"])
            < 40
        )
        cards_df = patient_summary_cards(spark, clinic_folder)
        assert_matches_sql(
            cards_df, build_definition_sql("patient_summary_cards"), clinic_folder
        )
