"""Run vectorised Python UDFs over text columns in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators.frames import column

CHUNK_BYTES = 4 << 20


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same names."""
    temp_col = f"_{uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def apply_arrow_udf(
    func: Callable[..., Sequence],
    schema: str,
    texts: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the given ``schema``.

    ``func`` takes Arrow arrays and returns one array per field. Only the given columns are
    serialized to Python. Each call receives about ``chunk_bytes`` of text, so its memory usage does
    not depend on the session's batch size.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch.field(0), chunk_bytes):
                results = func(*batch[chunk].flatten())
                yield pa.record_batch(
                    list(results), schema=arrow_schema
                ).to_struct_array()

    inputs = F.struct(
        *(col.alias(f"_{i}") for i, col in enumerate((texts, *extra_cols)))
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(process_chunks, return_type).asNondeterministic()(inputs)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices that exceed ``chunk_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)])]
