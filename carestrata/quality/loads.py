"""Load audits: file manifests, post-load validation and row count reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from carestrata.functions.text import decode_uri_path
from carestrata.operators.frames import create_local_df, union_all
from carestrata.sources.feeds import source_path
from carestrata.sources.schemas import FEEDS, schema_ddl
from carestrata.warehouse.catalog import TableProvider
from carestrata.warehouse.silver import has_required_ids, is_valid_row

PROFILED_PATIENT_COLUMNS = (
    "patient_id",
    "state",
    "gender_identity",
    "hrt_regimen",
    "birth_date",
    "start_date",
)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, using a single aggregation."""
    ones_df = union_all(
        df.select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name, df in tables.items()
    )
    zeros_df = create_local_df(
        ones_df.sparkSession,
        [(name, 0) for name in tables],
        "table_name string, rows int",
    )
    return (
        ones_df.unionByName(zeros_df)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of ``columns``, returning ``column_name`` and ``row_count``."""
    counts = df.agg(*(count_if(col(name).isNull()).alias(name) for name in columns))
    return counts.unpivot([], list(columns), "column_name", "row_count")


def count_orphans(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Count each child table's rows with no parent, returning ``table_name`` and ``row_count``.

    A null key is always an orphan. Rows are partially aggregated per key before the shuffle, so a
    hot key shuffles only one row per input partition.
    """
    keys_df = union_all(
        df.select(key, lit(i).alias("origin"))
        for i, df in enumerate([parent, *children.values()])
    )
    key_counts = keys_df.groupBy(key).agg(
        bool_or(col("origin") == 0).alias("has_parent"),
        *(
            count_if(col("origin") == i).alias(name)
            for i, name in enumerate(children, 1)
        ),
    )
    orphans = key_counts.filter(col(key).isNull() | ~col("has_parent"))
    totals = orphans.agg(*(_total(col(name)).alias(name) for name in children))
    return totals.unpivot([], list(children), "table_name", "row_count")


def post_load_validation(raw: TableProvider) -> DataFrame:
    """Return one report of row counts, null counts in the patient table and orphan counts."""
    feeds = {feed: raw[feed] for feed in FEEDS}
    children = {feed: df for feed, df in feeds.items() if feed != "patients"}
    reports = {
        "rows": count_table_rows(feeds).withColumn("column_name", lit("*")),
        "nulls": count_nulls(feeds["patients"], PROFILED_PATIENT_COLUMNS).withColumn(
            "table_name", lit("patients")
        ),
        "orphans": count_orphans(children, feeds["patients"], "patient_id").withColumn(
            "column_name", lit("patient_id")
        ),
    }
    return union_all(
        report.select(
            lit(measure).alias("measure"), "table_name", "column_name", "row_count"
        )
        for measure, report in reports.items()
    )


def file_manifest(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the row count and size in MB of each data file of ``tables``, plus a ``TOTAL`` row.

    Sizes come from the listing and row counts from the Parquet footers, so no data is decoded.
    """
    dfs = []
    for table in tables:
        path = source_path(source_dir, table)
        file_cols = [lit(table).alias("table_name"), col("_metadata.file_name")]
        files_df = spark.read.format("binaryFile").load(path)
        data_df = spark.read.schema(schema_ddl(table)).parquet(path)
        dfs.append(
            files_df.select(
                *file_cols, lit(0).alias("rows"), col("length").alias("bytes")
            )
        )
        dfs.append(
            data_df.select(*file_cols, lit(1).alias("rows"), lit(0).alias("bytes"))
        )
    group_cols = ["table_name", "file_name"]
    totals = (
        union_all(dfs)
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        .groupingSets([group_cols, []], *group_cols)
        .agg(F.sum("rows").alias("row_count"), (F.sum("bytes") / 1e6).alias("size_mb"))
    )
    manifest = totals.withColumn("file_name", decode_uri_path(col("file_name")))
    return manifest.fillna("TOTAL", subset=group_cols)


def layer_row_reconciliation(raw: TableProvider) -> DataFrame:
    """Reconcile the row counts of patients, labs and visits from the raw layer to gold.

    A left join emits each row once per match, or once if unmatched. Gold counts can therefore be
    derived from the row count of each patient id in each feed, without running the joins.
    """
    flags_df = union_all(
        raw[feed].select(
            "patient_id",
            lit(feed).alias("feed"),
            has_required_ids(feed).alias("identified"),
            is_valid_row(feed).alias("kept"),
        )
        for feed in FEEDS
    )
    stages = {"raw": lit(True), "identified": col("identified"), "kept": col("kept")}
    per_patient = flags_df.groupBy("patient_id").agg(
        *(
            count_if((col("feed") == feed) & condition).alias(f"{stage}_{feed}")
            for feed in FEEDS
            for stage, condition in stages.items()
        )
    )
    subscription_rows = col("kept_subscriptions")
    dimension_rows = col("kept_patients") * greatest(subscription_rows, lit(1))

    def reconcile_feed(feed: str, match_count: Column) -> Column:
        raw_rows, rows_with_ids, valid_rows = (
            col(f"{stage}_{feed}") for stage in stages
        )
        joined_rows = valid_rows * greatest(match_count, lit(1))
        return struct(
            lit(feed).alias("table_name"),
            _total(raw_rows).alias("raw_rows"),
            _total(raw_rows - rows_with_ids).alias("dropped_no_id"),
            _total(rows_with_ids - valid_rows).alias("dropped_other"),
            _total(valid_rows).alias("silver_rows"),
            _total(when(match_count == 0, valid_rows)).alias("unmatched_rows"),
            _total(joined_rows - valid_rows).alias("added_rows"),
            _total(joined_rows).alias("gold_rows"),
        )

    reconciliations = array(
        reconcile_feed("patients", subscription_rows),
        reconcile_feed("lab_results", dimension_rows),
        reconcile_feed("clinical_visits", dimension_rows),
    )
    return per_patient.agg(reconciliations.alias("accounts")).select(inline("accounts"))


def _total(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))
