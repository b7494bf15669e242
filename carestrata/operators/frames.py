"""Helpers for creating, unioning and comparing DataFrames and for assigning row IDs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str, *, fill_missing: bool = False
) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    tagged_dfs = (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return union_all(tagged_dfs, fill_missing=fill_missing)


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values whose rows differ. The comparison is null-safe and counts duplicates."""
    signed_df = union_all(
        df.withColumn("_sign", lit(sign)) for df, sign in ((before, -1), (after, 1))
    )
    net_counts = signed_df.groupBy(before.columns).agg(F.sum("_sign").alias("_sign"))
    return net_counts.where(col("_sign") != 0).select(key).distinct()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_row_id(df: DataFrame, name: str, among: Column | None = None) -> DataFrame:
    """Add a unique row ID that is stable across task retries.

    Each partition is first sorted by a hash of the row contents, so only exact duplicates can swap
    IDs. With ``among``, IDs are stable only for the rows that match that condition.
    """
    row_hash = xxhash64(
        *(
            to_json(column(field)) if "map<" in dtype else column(field)
            for field, dtype in df.dtypes
        )
    )
    sort_key = row_hash if among is None else when(among, row_hash)
    return df.sortWithinPartitions(sort_key).withColumn(
        name, monotonically_increasing_id()
    )


def column(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks in it."""
    return col("`" + name.replace("`", "``") + "`")
