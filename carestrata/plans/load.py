"""Load the daily feeds into the raw tables."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from carestrata.operators.frames import create_local_df, union_all
from carestrata.session import run_concurrently
from carestrata.sources.feeds import MissingSourceError, read_source, is_received_by
from carestrata.sources.schemas import ARRIVAL_TIME_COLUMN, FEEDS
from carestrata.sources.scratch import FAST_CODEC
from carestrata.warehouse.catalog import Warehouse


def load_feed(
    warehouse: Warehouse,
    source: str,
    feed: str,
    received_until: date | None = None,
    **labels: Any
) -> DataFrame:
    """Overwrite a raw table with a full load of its feed, and return the source rows.

    Excludes erased patients and rows that arrived after the ``received_until`` date.
    """
    df = warehouse.without_erased(read_source(warehouse.spark, source, feed))
    if received_until and ARRIVAL_TIME_COLUMN in df.columns:
        df = df.filter(is_received_by(received_until))
    warehouse.table(feed).replace(df, **labels)
    return df


def load_raw(
    spark: SparkSession, source: str, destination: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Overwrite the raw tables, and return the source and loaded row counts of each.

    A feed without files is reported as ``Missing`` and keeps its old table; the others still load.
    """
    warehouse = Warehouse(spark, destination, raw_codec=FAST_CODEC)

    def load_and_tag(feed: str) -> list[DataFrame]:
        try:
            dfs_by_side = {"source_rows": load_feed(warehouse, source, feed)}
        except MissingSourceError:
            return []
        dfs_by_side["loaded_rows"] = warehouse[feed]
        return [
            df.select(lit(feed).alias("table_name"), lit(side).alias("side"))
            for side, df in dfs_by_side.items()
        ]

    dfs_by_feed = dict(
        zip(feeds, run_concurrently(spark, load_and_tag, feeds), strict=True)
    )
    all_feeds_df = create_local_df(
        spark, [(feed, None) for feed in feeds], "table_name string, side string"
    )
    has_source = col("table_name").isin(
        [feed for feed, dfs in dfs_by_feed.items() if dfs]
    )
    counts = (
        union_all([all_feeds_df, *(df for dfs in dfs_by_feed.values() for df in dfs)])
        .groupBy("table_name")
        .agg(
            *(
                when(has_source, count_if(col("side") == side)).alias(side)
                for side in ("source_rows", "loaded_rows")
            )
        )
    )
    counts_match = col("source_rows") == col("loaded_rows")
    status = (
        when(~has_source, "Missing").when(counts_match, "Match").otherwise("MISMATCH")
    )
    return counts.withColumn("status", status)
