"""Definitions of the thirteen warehouse models and their dependencies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.domain import LAB_TESTS, LabTest
from carestrata.operators.packed_ids import pack_ids, unpack_ids
from carestrata.operators.sizing import is_small
from carestrata.sources.schemas import FEEDS, record_columns
from carestrata.sources.stored import PART_COLUMN
from carestrata.warehouse import gold, mart, silver

LAYERS = ("bronze", "silver", "gold", "mart")

BUILD_ORDER = (
    tuple(f"bronze_{feed}" for feed in FEEDS),
    tuple(f"silver_{feed}" for feed in FEEDS),
    ("dim_patient", "dim_state_policy"),
    ("fact_lab_results", "fact_visits"),
    ("patient_context_mart",),
)
"""Models depend only on earlier groups, so those within a group can be built concurrently."""

LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"

_PATIENT_ID_COLUMNS = ("patient_id_raw", "patient_token")


@dataclass(frozen=True)
class Model:
    """A warehouse table definition. ``build`` takes one DataFrame per entry of ``inputs``.

    ``looked_up_by`` is the sort key within each file, which lets lookups skip most pages.
    ``parted_by`` is the partition column: each file holds a single value, so a scan of one period
    skips the other files. ``opaque_ids`` are ID columns that ``build`` only matches on or passes
    through, and never parses or sorts by.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    audit_column: str = LOADED_AT
    looked_up_by: str | None = None
    parted_by: str | None = None
    opaque_ids: tuple[str, ...] = ()

    def build_packed(self, *inputs: DataFrame) -> DataFrame:
        """Run ``build``, packing opaque IDs to reduce shuffle size if two or more inputs are large."""
        if not self.opaque_ids or sum(not is_small(df) for df in inputs) < 2:
            return self.build(*inputs)
        packed_inputs = (pack_ids(df, self.opaque_ids) for df in inputs)
        return unpack_ids(self.build(*packed_inputs), self.opaque_ids)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Apply the model's partition column and sort order, if any, before writing."""
        if self.parted_by:
            df = df.withColumn(PART_COLUMN, col(self.parted_by))
        sort_columns = [
            name for name in (PART_COLUMN, self.looked_up_by) if name in df.columns
        ]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def get_layer(table_name: str) -> str:
    """Return the layer that a model or raw table belongs to."""
    if table_name in FEEDS:
        return "raw"
    if table_name.startswith(("dim_", "fact_")):
        return "gold"
    return "mart" if table_name.endswith("_mart") else table_name.partition("_")[0]


def bronze(raw: DataFrame, feed: str) -> DataFrame:
    """Select only the record columns of a feed, keeping every row."""
    return raw.select(*record_columns(feed))


def define_models(
    as_of: date, lab_tests: Sequence[LabTest] = LAB_TESTS
) -> dict[str, Model]:
    """Return all models keyed by name, configured for the given as-of date and lab ranges."""
    silver_transforms = {
        "patients": partial(silver.silver_patients, as_of=as_of),
        "subscriptions": partial(silver.silver_subscriptions, as_of=as_of),
        "lab_results": partial(silver.silver_lab_results, tests=lab_tests),
        "clinical_visits": silver.silver_clinical_visits,
    }
    models = [
        *(
            Model(f"bronze_{feed}", (feed,), partial(bronze, feed=feed))
            for feed in FEEDS
        ),
        *(
            Model(f"silver_{feed}", (f"bronze_{feed}",), silver_transforms[feed])
            for feed in FEEDS
        ),
        Model(
            "dim_patient",
            ("silver_patients", "silver_subscriptions"),
            gold.dim_patient,
            UPDATED_AT,
            opaque_ids=_PATIENT_ID_COLUMNS,
        ),
        Model("dim_state_policy", ("state_policy",), gold.dim_state_policy, UPDATED_AT),
        Model(
            "fact_lab_results",
            ("silver_lab_results", "dim_patient"),
            gold.fact_lab_results,
            looked_up_by="patient_token",
            parted_by="lab_year",
            opaque_ids=(*_PATIENT_ID_COLUMNS, "lab_id"),
        ),
        Model(
            "fact_visits",
            ("silver_clinical_visits", "dim_patient"),
            gold.fact_visits,
            looked_up_by="patient_token",
            parted_by="visit_year",
            opaque_ids=(*_PATIENT_ID_COLUMNS, "visit_id", "provider_id"),
        ),
        Model(
            "patient_context_mart",
            ("dim_patient", "fact_lab_results", "fact_visits", "dim_state_policy"),
            partial(mart.patient_context_mart, as_of=as_of),
            UPDATED_AT,
            looked_up_by="patient_token",
            opaque_ids=("patient_id_raw",),
        ),
    ]
    return {model.name: model for model in models}
