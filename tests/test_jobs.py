"""Tests for the raw load, daily refresh and release build jobs."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col
from carestrata.plans.load import load_raw
from carestrata.plans.views import publish_views
from carestrata.quality.rules import BRONZE_RULES
from carestrata.serving.panels import filter_by_tokens
from carestrata.sources.schemas import FEEDS
from carestrata.warehouse.catalog import Extract, Warehouse
from carestrata.warehouse.models import BUILD_ORDER, define_models
from tests import clinic
from tests.clinic import AS_OF
from tests.support import (
    make_arrow_table,
    count_scanned_rows,
    token,
    collect_tuples,
    write_sources,
)

MODELS = define_models(AS_OF)


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_sources(tmp_path / "source", **clinic.tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_failing_models(name: str, num_failures: int) -> tuple[dict, list]:
    """Return the models with `name` failing its first `num_failures` writes, and its build log."""
    build_log = []

    def build(*inputs):
        build_log.append(name)
        df = MODELS[name].build(*inputs)
        failing_predicate = assert_true(
            col("patient_id_raw") == "", "executor lost"
        ).isNull()
        return df.filter(failing_predicate) if len(build_log) <= num_failures else df

    return MODELS | {name: replace(MODELS[name], build=build)}, build_log


def test_build_order_respects_model_dependencies():
    built = {*FEEDS, "state_policy"}
    for group in BUILD_ORDER:
        assert all(set(MODELS[name].inputs) <= built for name in group)
        built |= set(group)
    assert built >= set(MODELS)


def test_load_reports_missing_feeds_and_loads_available_feeds(
    spark, tmp_path, warehouse
):
    pq.write_table(
        make_arrow_table("patients", [clinic.make_patient()] * 2),
        tmp_path / "patients.parquet",
    )
    pq.write_table(
        make_arrow_table("subscriptions", []), tmp_path / "subscriptions.parquet"
    )
    (tmp_path / "lab_results.parquet").mkdir()
    assert collect_tuples(load_raw(spark, str(tmp_path), warehouse.root)) == [
        ("clinical_visits", None, None, "Missing"),
        ("lab_results", None, None, "Missing"),
        ("patients", 2, 2, "Match"),
        ("subscriptions", 0, 0, "Match"),
    ]
    assert all(
        file.endswith(".snappy.parquet") for file in warehouse["patients"].inputFiles()
    )


def filter_by_bronze_rules(feed: str, rows: list[dict]) -> list[dict]:
    valid_rows = rows
    for rule in (rule for rule in BRONZE_RULES if rule.model == f"bronze_{feed}"):
        counts = Counter(row[rule.column] for row in rows)
        allowed_values = {
            "unique": {None, *(value for value, count in counts.items() if count == 1)},
            "not_null": set(counts) - {None},
            "accepted_values": {None, *rule.accepted},
        }[rule.kind]
        valid_rows = [row for row in valid_rows if row[rule.column] in allowed_values]
    return valid_rows


def test_views_hide_identifiers_and_can_be_shared_between_sessions(spark, source):
    for _ in range(2):
        view_names = publish_views(Extract(spark, source), AS_OF, for_all_sessions=True)
    for name in view_names:
        view_df = spark.newSession().sql(f"SELECT * FROM global_temp.{name}")
        assert not {"patient_id_raw", "birth_date"} & set(view_df.columns)
        assert view_df.count() > 0


def test_patient_and_year_filters_prune_fact_table_scan(spark, warehouse):
    columns = [
        "sha2(string(id % 5000), 256) AS patient_token",
        "2022 + id % 3 AS lab_year",
    ]
    facts_df = spark.range(600_000, numPartitions=1).selectExpr(*columns)
    warehouse.store(MODELS["fact_lab_results"], facts_df, datetime(2025, 1, 1))
    stored_df = warehouse["fact_lab_results"]
    assert stored_df.columns == [*facts_df.columns, "_loaded_at"]
    assert (
        120
        <= count_scanned_rows(filter_by_tokens(stored_df, [token("7")]))
        <= 600_000 / 5
    )
    assert (
        count_scanned_rows(stored_df.filter("lab_year = 2023").groupBy().count())
        == 200_000
    )
