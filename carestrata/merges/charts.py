"""Incrementally propagate patient chart changes to the stored models without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from carestrata.merges.patients import PatientStore
from carestrata.operators.frames import find_changed_keys, union_tagged
from carestrata.operators.joins import lookup_join
from carestrata.session import run_concurrently
from carestrata.sources.keyed import KeyedTable
from carestrata.sources.scratch import DENSE_CODEC, materialize
from carestrata.warehouse.catalog import Extract
from carestrata.warehouse.models import define_models

CHART_MODELS = (
    ("silver_patients",),
    ("dim_patient",),
    ("fact_lab_results", "fact_visits"),
    ("patient_context_mart",),
)
"""Models downstream of patient charts, in dependency order. A group reads only earlier groups."""

_PATIENT_KEY = "patient_id_raw"
_SHARED_COLUMNS = ("patient_token", "state", "hrt_category")


class ChartModels:
    """The :data:`CHART_MODELS`, keyed by patient so a change rewrites only that patient's rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._register = PatientStore(spark, f"{path}/register")
        self._tables = {
            name: KeyedTable(
                spark,
                f"{path}/{name}",
                [_PATIENT_KEY],
                hot_keys=True,
                compression=DENSE_CODEC,
            )
            for group in CHART_MODELS
            for name in group
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._register.exists()

    def start_from(self, source: Extract) -> None:
        """Load the models from an extract. The patient store is written last to mark completion."""
        models = define_models(source.as_of, source.lab_tests)

        def read_input(name: str) -> DataFrame:
            return self[name] if name in self._tables else source[name]

        for group in CHART_MODELS:
            model_dfs = {
                name: models[name].build(*map(read_input, models[name].inputs))
                for name in group
            }
            run_concurrently(
                self._spark,
                lambda item: self._tables[item[0]].replace(item[1]),
                model_dfs.items(),
            )
        self._register.start_from(source["patients"])

    def apply(self, messages: DataFrame, source: Extract) -> DataFrame:
        """Merge change messages and recompute the models for the affected patients.

        Subscriptions, labs, visits and policies are read from ``source``. The update is idempotent
        and independent of message order, so it is safe to retry after a failure. Returns one row
        per ``model`` and changed patient, with the row counts before and after.
        """
        self._register.merge(messages)
        patient_ids = materialize(messages.select("patient_id").dropna().distinct())
        affected_keys = patient_ids.toDF(_PATIENT_KEY)
        models = define_models(source.as_of, source.lab_tests)
        updated_dfs = {"bronze_patients": self._register.charts_of(patient_ids)}

        def read_affected_rows(name: str) -> DataFrame:
            if name in updated_dfs:
                return updated_dfs[name]
            if _PATIENT_KEY not in source[name].columns:
                return source[name]
            return lookup_join(source[name], affected_keys, _PATIENT_KEY, "left_semi")

        def upsert_model(name: str) -> DataFrame:
            table, model = self._tables[name], models[name]
            before = table.rows_of(affected_keys)
            table.upsert(
                model.build(*map(read_affected_rows, model.inputs)),
                also_clear=affected_keys,
            )
            updated_dfs[name] = table.rows_just_written(affected_keys)
            return _get_changed_patients(before, updated_dfs[name])

        changes = {}
        for group in CHART_MODELS:
            changes.update(
                zip(
                    group,
                    run_concurrently(self._spark, upsert_model, group),
                    strict=True,
                )
            )
        return union_tagged(changes, "model")


def _get_changed_patients(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = {
        "before": before.select(_PATIENT_KEY),
        "after": after.select(_PATIENT_KEY, *_SHARED_COLUMNS),
    }
    count_aggs = (count_if(col("side") == side).alias(f"rows_{side}") for side in sides)
    shared_aggs = (F.max(name).alias(name) for name in _SHARED_COLUMNS)
    combined_df = union_tagged(sides, "side", fill_missing=True)
    patients = combined_df.groupBy(_PATIENT_KEY).agg(*count_aggs, *shared_aggs)
    return patients.join(
        find_changed_keys(before, after, _PATIENT_KEY), _PATIENT_KEY, "left_semi"
    )
