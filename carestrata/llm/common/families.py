"""Downweight heavily duplicated texts so that they do not dominate model training.

Exact duplicates and most near-duplicates share the same minimum shingle hash (MinHash) and form a
*family*. A model trained on unweighted rows would mistake the features of a large family, such as
an error page or a licence, for those of the whole class. Each family's total weight is thus capped.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit

from carestrata.llm.common.batches import chunk_by_bytes, apply_arrow_udf
from carestrata.llm.common.storing import store
from carestrata.llm.common.words import WordSplitter, WordBatch
from carestrata.operators.joins import lookup_join

# Weights are integers so that their sums do not depend on row order.
FULL_WEIGHT = 1000

_SHINGLE_WORDS = 5
_CHUNK_BYTES = 1 << 20


def compute_family_ids(texts: pa.Array) -> np.ndarray:
    """Return each text's family ID. Texts must be non-null; those without words share one ID."""
    min_hashes = np.zeros(len(texts), np.uint64)
    for chunk in chunk_by_bytes(texts, _CHUNK_BYTES):
        hashes, offsets = WordBatch(
            texts[chunk], WordSplitter(fold_case=True)
        ).shingles(_SHINGLE_WORDS)
        has_words = np.diff(offsets) > 0
        min_hashes[chunk][has_words] = np.minimum.reduceat(
            hashes, offsets[:-1][has_words]
        )
    return min_hashes.view(np.int64)


def family_id_column(text: Column) -> Column:
    """Wrap :func:`compute_family_ids` as a column expression.

    Tasks that already run Python can call that function directly to avoid an extra Python worker.
    """
    return apply_arrow_udf(
        lambda texts: [compute_family_ids(texts)], "family bigint", text
    )["family"]


def find_large_families(df: DataFrame, label_col: str) -> DataFrame:
    """Return the label, ``family`` and row ``weight`` of families below :data:`FULL_WEIGHT`.

    A family's total weight is capped at about 0.1% of its label's rows, but never below one row.
    Fewer than 1,000 families per label can exceed the cap. Null is treated as its own label.
    """
    sizes_df = store(df.groupBy(label_col, "family").count())
    weight_cap = greatest(F.sum("count"), lit(FULL_WEIGHT)).alias("allowance")
    caps_df = store(sizes_df.groupBy(label_col).agg(weight_cap))
    duplicates_df = lookup_join(
        sizes_df.filter(col("count") > 1), caps_df, label_col, null_safe=True
    )
    weight = ceil(col("allowance") / col("count")).alias("weight")
    return store(
        duplicates_df.select(label_col, "family", weight).filter(
            col("weight") < FULL_WEIGHT
        )
    )


def add_family_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``weight`` from 1 to :data:`FULL_WEIGHT`, based on ``family`` and ``label_col``."""
    weighted_df = lookup_join(
        df, find_large_families(df, label_col), [label_col, "family"], null_safe=True
    )
    return weighted_df.fillna({"weight": FULL_WEIGHT})


def compute_text_weights(texts: pa.Array, large_families: pa.Table) -> np.ndarray:
    """Return each text's weight, given the :func:`find_large_families` rows for their label."""
    indices = pc.index_in(
        compute_family_ids(texts), large_families["family"].combine_chunks()
    )
    return (
        large_families["weight"]
        .combine_chunks()
        .take(indices)
        .fill_null(FULL_WEIGHT)
        .to_numpy()
    )
