"""Catalogs that resolve a table by name, either from source files or from a stored warehouse."""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from carestrata.domain import EXTRACT_DATE, LAB_TESTS, LabTest
from carestrata.functions.patients import tokenize_id
from carestrata.operators.joins import lookup_join
from carestrata.operators.sizing import is_small
from carestrata.sources.feeds import read_policy, read_source, is_received_by
from carestrata.sources.schemas import ARRIVAL_TIME_COLUMN
from carestrata.sources.scratch import DENSE_CODEC, materialize
from carestrata.sources.stored import StoredTable
from carestrata.warehouse.mart import mart_without_facts
from carestrata.warehouse.models import Model, get_layer, define_models


class TableProvider(Protocol):
    """Any object that maps a table name to a DataFrame, including a plain ``dict``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Extract:
    """Exposes the source tables in a folder, and every model as a lazy DataFrame over them.

    ``as_known_then`` gives a point-in-time view that excludes labs and visits received after the
    as-of date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = EXTRACT_DATE,
        *,
        lab_tests: Sequence[LabTest] = LAB_TESTS,
        as_known_then: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.as_known_then = as_known_then
        self.lab_tests = lab_tests
        self.models = define_models(as_of, lab_tests)
        self.models["patient_context_mart"] = replace(
            self.models["patient_context_mart"],
            inputs=(
                "dim_patient",
                "silver_lab_results",
                "silver_clinical_visits",
                "dim_state_policy",
            ),
            build=partial(mart_without_facts, as_of=as_of),
        )
        self._frames: dict[str, DataFrame] = {}
        self._patients_are_stored = False
        self._is_narrowed = False

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self._build(name) if name in self.models else self._read(name)
            )
        return self._frames[name]

    @classmethod
    def for_questions(
        cls, spark: SparkSession, folder: str, as_of: date = EXTRACT_DATE
    ) -> "Extract":
        """Create an extract filtered to the patients referenced by the folder's questions.

        See :meth:`narrowed_to`.
        """
        full_extract = cls(spark, folder, as_of)
        return full_extract.narrowed_to(full_extract["questions"])

    def narrowed_to(self, requests: DataFrame) -> "Extract":
        """Return a copy with ``dim_patient``, labs and visits filtered to the tokens in ``requests``.

        This avoids building summaries for patients that were not requested.
        """
        tokens = requests.select("patient_token").distinct()
        patients = lookup_join(
            self["dim_patient"], tokens, "patient_token", "left_semi"
        )
        filtered_extract = copy(self)
        filtered_extract._frames = {}
        filtered_extract._store_patients(patients)
        filtered_extract._is_narrowed = True
        return filtered_extract

    def _build(self, name: str) -> DataFrame:
        model = self.models[name]
        if self._gains_from_stored_patients(model):
            self._store_patients(self["dim_patient"])
        return model.build(*(self[table] for table in model.inputs))

    def _gains_from_stored_patients(self, model: Model) -> bool:
        """Return whether to materialize the patient dimension before ``model`` reads it.

        Materializing makes its size known, so large facts avoid a shuffle if it can be broadcast.
        The mart joins no facts, and only needs to avoid recomputing a large dimension.
        """
        if self._patients_are_stored or "dim_patient" not in model.inputs:
            return False
        tables_to_check = (
            ["dim_patient"] if get_layer(model.name) == "mart" else model.inputs
        )
        return not all(is_small(self[table]) for table in tables_to_check)

    def _store_patients(self, patients: DataFrame) -> None:
        self._frames["dim_patient"] = materialize(patients)
        self._patients_are_stored = True

    def _read(self, name: str) -> DataFrame:
        if name == "state_policy":
            return read_policy(self.spark, self.folder)
        df = read_source(self.spark, self.folder, name)
        if self.as_known_then and ARRIVAL_TIME_COLUMN in df.columns:
            df = df.filter(is_received_by(self.as_of))
        if self._is_narrowed and name in ("lab_results", "clinical_visits"):
            patient_ids = self["dim_patient"].select(
                col("patient_id_raw").alias("patient_id")
            )
            matched_df = lookup_join(
                df, patient_ids.distinct(), "patient_id", "left_semi"
            )
            df = matched_df.select(df.columns)
        return df


class Warehouse:
    """Provides access to the raw tables and models stored at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, raw_codec: str = DENSE_CODEC):
        self.spark = spark
        self.root = root
        self.raw_codec = raw_codec

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it exists yet."""
        compression = self.raw_codec if get_layer(name) == "raw" else DENSE_CODEC
        return StoredTable(
            self.spark, f"{self.root}/{get_layer(name)}/{name}", compression
        )

    def store(
        self,
        model: Model,
        df: DataFrame,
        run_time: datetime,
        before_publish: Callable[[], None] | None = None,
        **labels: Any,
    ) -> None:
        """Overwrite a model's table, setting its audit column to ``run_time``."""
        timestamped_df = df.withColumn(model.audit_column, lit(run_time))
        self.table(model.name).replace(
            model.laid_out(timestamped_df), before_publish, **labels
        )

    def erasures(self) -> StoredTable:
        """Return the audit log of patients erased from this warehouse, by ``patient_token``."""
        return StoredTable(self.spark, f"{self.root}/audit/erasures")

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to erased patients."""
        if (
            not self.erasures().exists()
            or (patient_token := get_patient_token_column(df)) is None
        ):
            return df
        erased_tokens = (
            self.erasures().read().select(col("patient_token").alias("_owner"))
        )
        retained_df = lookup_join(
            df.withColumn("_owner", patient_token), erased_tokens, "_owner", "left_anti"
        )
        return retained_df.select(df.columns)


def get_patient_token_column(df: DataFrame) -> Column | None:
    """Return an expression for each row's patient token, or None if ``df`` has no patient key."""
    for column_name in ("patient_id", "patient_id_raw"):
        if column_name in df.columns:
            return tokenize_id(col(column_name))
    return col("patient_token") if "patient_token" in df.columns else None
