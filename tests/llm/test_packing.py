import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carestrata.llm import queries
from carestrata.llm.packing.bins import SwapSearch, pack_best_fit
from carestrata.llm.packing.sequences import (
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from carestrata.llm.packing.tokenizer import (
    DEFAULT_TOKENIZER,
    TOKEN_ID_DTYPE,
    BulkTokenizer,
)
from carestrata.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import records

FRAGMENTS = [
    *"ab 1.é\n\t\x00\x1c\x85\xa0\u2003世😀<",
    "  ",
    " the",
    "'s",
    "'LL",
    "<|endoftext|>",
]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def bulk():
    return BulkTokenizer()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(tokenizer: BulkTokenizer, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    return [text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])]


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in sequences.values()
    ):
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
    return len(sequences)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_bulk_encoding_matches_per_text_encoding(bulk, ids_of, texts):
    assert encode_texts(bulk, texts) == list(map(ids_of, texts))


def test_bulk_encoding_matches_reference_for_every_fast_path_character(bulk, ids_of):
    texts = [
        " a{0}a 1{0}1 .{0}. {0}{0} x{0}{0}\n".format(chr(code)) for code in range(0x900)
    ]
    assert encode_texts(bulk, texts) == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Hello  World, it's É", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(BulkTokenizer(path), texts) == [
        encoding.ids for encoding in expected
    ]


def test_swap_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = pack_best_fit(sizes, 10)
    assert initial_bins.tolist() == [0, 0, 1, 1, 1, 2]
    assert np.bincount(SwapSearch(sizes, initial_bins, 10).run(5), sizes).tolist() == [
        10,
        10,
    ]


def test_swap_search_closes_most_of_best_fit_optimality_gap():
    sizes = np.sort(np.random.default_rng(0).integers(250, 700, 3000))[::-1]
    initial_bins = pack_best_fit(sizes, 2048)
    loads = np.bincount(SwapSearch(sizes, initial_bins, 2048).run(16), sizes)
    lower_bound = sizes.sum() / 2048
    assert (
        loads.max() <= 2048
        and len(loads) - lower_bound < (initial_bins.max() + 1 - lower_bound) / 3
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_folder, ids_of):
    pieces = queries.packed_documents(spark, sample_folder).collect()
    expected = []
    for row in records(sample_folder, "documents"):
        token_ids = np.array([*ids_of(row["text"]), 0], TOKEN_ID_DTYPE)
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        validate_and_count_sequences(pieces, 2048)
        <= sum(piece.length for piece in pieces) / 2048 + 2
    )


def test_packing_round_trips_edge_case_and_duplicate_documents(spark, bulk, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        "long text " * 3000,
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    pieces_df = tokenize_pieces(
        with_colliding_columns(documents(spark, texts, doc_ids)), bulk, 16
    )
    packed_df = pack_pieces(with_colliding_columns(pieces_df), 16, pool_size=100)
    validate_and_count_sequences(packed_df.collect(), 16)
    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        unpacked += [
            (p.piece, p.doc_id, token_ids[p.offset :][: p.length])
            for p in sequence.pieces
        ]
    restored = defaultdict(list)
    for _, doc_id, token_ids in sorted(unpacked, key=lambda entry: entry[0]):
        restored[doc_id] += token_ids
    for doc_id, text in zip(doc_ids, texts, strict=True):
        assert restored[doc_id] == [*ids_of(text), 0] * doc_ids.count(doc_id)
    assert set(restored) == set(doc_ids)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="length from 1 to 10"):
        pack_pieces(
            create_local_df(spark, [(length,), (5,)], "length int"), 10
        ).collect()


def test_empty_table_produces_no_sequences(spark):
    assert queries.packing_layout(documents(spark, [])).collect() == []
