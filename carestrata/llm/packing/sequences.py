"""Tokenize documents and pack them into training sequences, splitting only oversized documents."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from carestrata.llm.common.batches import chunk_by_bytes, text_or_empty
from carestrata.llm.common.buffers import (
    sizes_to_offsets,
    concat_ranges,
    to_arrow_binary,
)
from carestrata.llm.common.storing import store
from carestrata.llm.packing.bins import SwapSearch, pack_best_fit
from carestrata.llm.packing.tokenizer import BulkTokenizer
from carestrata.operators.frames import column

SEQUENCE_LENGTH = 2048

# Larger chunks contain more repeated words, which the tokenizer encodes only once.
_CHUNK_BYTES = 8 << 20
_POSITION_COLUMNS = ("sequence_id", "offset")


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: BulkTokenizer,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fit in a sequence.

    Every piece except a document's first has exactly ``capacity`` tokens. Null or empty text yields
    one piece containing only the end token, and duplicate rows yield duplicate pieces. The output
    columns are ``key``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, and ``ids`` (little-endian uint32). Null keys are preserved, other input columns are
    dropped, and empty input produces empty output.
    """
    input_df = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    piece_columns = ["piece", "start", "length", "ids"]

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        token_bytes = to_arrow_binary(
            np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
        )
        columns = [
            batch["key"].take(row_idx),
            piece_idx.astype(np.int32),
            ends - lengths,
            lengths,
            token_bytes,
        ]
        return pa.record_batch(columns, ["key", *piece_columns])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                tokenize_batch(batch[chunk])
                for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES)
            )

    key_type = input_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, piece int, start bigint, length bigint, ids binary"
    return input_df.mapInArrow(tokenize_partition, schema).toDF(key, *piece_columns)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    pool_size: int = 20_000,
    max_sweeps: int = 16,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Each sequence holds at most ``capacity`` contiguous tokens. Pieces are distributed evenly into
    pools of about ``pool_size`` rows, regardless of key. Each pool is packed by a single task using
    best fit, followed by up to ``max_sweeps`` sweeps of :class:`SwapSearch`. Ties in length are
    broken by row hash. A length that is null or outside 1 to ``capacity`` raises an error.

    All other columns are passed through, so drop ``ids`` first if only the layout is needed.
    """
    row_struct = struct(*map(column, pieces.drop(*_POSITION_COLUMNS).columns)).alias(
        "row"
    )
    indexed_df = pieces.select(
        row_struct, monotonically_increasing_id().alias("serial")
    )
    stored_df = store(indexed_df)
    num_pools = max(1, math.ceil(stored_df.count() / pool_size))
    pooled_df = stored_df.select(
        pmod(F.hash("serial"), lit(num_pools)).alias("pool"),
        col("row.length").cast("bigint").alias("length"),
        xxhash64(col("row").cast("string")).alias("tie"),
        "row",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("tie", "ascending")])
        sizes = pool["length"].fill_null(0).to_numpy()
        if sizes[0] > capacity or sizes.min() < 1:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = SwapSearch(sizes, pack_best_fit(sizes, capacity), capacity).run(
            max_sweeps
        )
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        offsets = sizes_to_offsets(sizes[order])[:-1]
        positions = [
            pool["pool"][0].as_py() << 32 | bins,
            offsets - offsets[np.searchsorted(bins, bins)],
        ]
        return pa.table(
            [pool["row"].take(order), *positions], ["row", *_POSITION_COLUMNS]
        )

    schema = StructType(
        [
            stored_df.schema["row"],
            *(StructField(name, LongType()) for name in _POSITION_COLUMNS),
        ]
    )
    return (
        pooled_df.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", *_POSITION_COLUMNS)
    )


def assemble_sequences(
    packed_df: DataFrame, label_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, total ``length`` and ordered ``pieces``.

    Each piece carries its ``offset``, ``length`` and ``label_columns``, which a trainer can use to
    build an attention mask that prevents cross-document attention.
    """
    piece = struct("offset", "length", *label_columns, "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sort_array(collect_list(piece)).alias("pieces")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", "length", ids.alias("ids"), pieces.alias("pieces")
    )
