"""Erase deleted patients from every warehouse table and exclude them from later loads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from carestrata.functions.patients import tokenize_id
from carestrata.operators.frames import create_local_df
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import max_row_per_group
from carestrata.operators.sizing import limit_scan_partition_bytes
from carestrata.plans.catalog import update_catalog
from carestrata.plans.release import quarantine
from carestrata.plans.runs import RunLog
from carestrata.session import run_concurrently
from carestrata.sources.schemas import FEEDS
from carestrata.warehouse.catalog import Warehouse, get_patient_token_column
from carestrata.warehouse.models import define_models

QUESTION_LOG_TABLE = "questions"

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, patients_erased bigint"
)


@dataclass(frozen=True)
class ErasureResult:
    """Per-table erasure counts, and the old version folders that may still contain erased data."""

    report: DataFrame
    folders_to_expire: list[str]


def get_deleted_patients(updates: DataFrame) -> DataFrame:
    """Return the ``patient_token`` of each patient whose latest change message is a delete."""
    change_kind = col("change_kind")
    valid_df = updates.dropna(subset="patient_id").filter(
        change_kind.isin("upsert", "delete")
    )
    latest_df = max_row_per_group(valid_df, ["patient_id"], ["changed_at", "update_id"])
    token = tokenize_id(col("patient_id")).alias("patient_token")
    return latest_df.filter(change_kind == "delete").select(token)


def erase_patients(
    warehouse: Warehouse, patients: DataFrame, run_date: date
) -> ErasureResult:
    """Add the tokens of ``patients`` to the erasure log and rewrite tables without their rows.

    The log is written first, and later loads exclude every patient in it. Each call erases all
    logged patients, so an interrupted erasure can be completed by rerunning it.

    Old table versions written by this application are deleted. The library never deletes data it
    did not create, so versions from earlier runs are returned instead. The erasure is complete
    only once those are expired.
    """
    spark = warehouse.spark
    erasure_log = warehouse.erasures()
    models = define_models(run_date)
    candidates = {
        name: warehouse.table(name) for name in (*FEEDS, *models, QUESTION_LOG_TABLE)
    }
    candidates |= {f"quarantined_{feed}": quarantine(warehouse, feed) for feed in FEEDS}
    tables = {name: table for name, table in candidates.items() if table.exists()}

    def erase_from_table(name: str) -> tuple:
        table = tables[name]
        df = table.read()
        rows_erased = 0
        patients_erased = 0
        if (token_col := get_patient_token_column(df)) is not None:
            tokens_df = df.select(token_col.alias("patient_token"))
            matched_df = lookup_join(
                tokens_df, erasure_log.read(), "patient_token", "left_semi"
            )
            rows_erased, patients_erased = matched_df.agg(
                count("*"), count_distinct("patient_token")
            ).first()
        rows_before = df.count()
        if rows_erased:
            retained_df = warehouse.without_erased(df)
            retained_df = (
                models[name].laid_out(retained_df) if name in models else retained_df
            )
            table.replace(retained_df, **table.version().labels)
        return name, rows_before, table.read().count(), patients_erased

    with RunLog(spark, warehouse.root).start(
        run_date
    ) as run, limit_scan_partition_bytes(spark):
        new_tokens = warehouse.without_erased(
            patients.select("patient_token").dropna().distinct()
        )
        erasure_log.append(new_tokens.withColumn("erased_at", lit(run.time)))
        report = create_local_df(
            spark, run_concurrently(spark, erase_from_table, tables), _REPORT_SCHEMA
        )
        update_catalog(warehouse)
        folders_to_expire = [
            path for table in tables.values() for path in table.expire_own_folders()
        ]
    return ErasureResult(report, folders_to_expire)
