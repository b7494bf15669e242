"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

That library encodes about 1 MB/s and spends most of that time on repeated words. A byte-level BPE
never merges across the space before a word, so texts are split there and the segments are
deduplicated before encoding. Regular segments are encoded in a single ``tiktoken`` call with the
same vocabulary. Anything the two libraries could handle differently falls back to ``tokenizers``:
added tokens, characters from U+0800 upward (whose classes depend on the Unicode version), and all
other tokenizer types.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from carestrata.llm.common.buffers import (
    sizes_to_offsets,
    from_arrow_binary,
    find_sequence_indices,
    to_arrow_binary,
)

# Token id lists are serialized as byte strings of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level BPE applies before merging bytes.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_FIRST_THREE_BYTE_LEAD = 0xE0
_MAX_REGULAR_SEGMENT_LENGTH = 256


class BulkTokenizer:
    """Batch tokenizer loaded from a file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        self._definition = path.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = (
            _build_merge_ranks(config) if _is_plain_byte_level_bpe(config) else None
        )
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        codes = np.arange(256)
        self._starts_word = (codes > ord(" ")) & ~np.isin(
            codes, [*_MULTIBYTE_SPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._is_special = (codes >= _FIRST_THREE_BYTE_LEAD) | np.isin(
            codes, added_lead_bytes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if self._ranks is None:
            return from_arrow_binary(self._one_by_one(texts), TOKEN_ID_DTYPE)
        data, text_offsets = from_arrow_binary(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(to_arrow_binary(data, segment_offsets))
        encoded = self._segments(segments.dictionary).take(segments.indices)
        ids, token_offsets = from_arrow_binary(encoded, TOKEN_ID_DTYPE)
        return ids, token_offsets[np.searchsorted(segment_offsets, text_offsets)]

    def _segments(self, segments: pa.Array) -> pa.Array:
        data, offsets = from_arrow_binary(segments)
        sizes = np.diff(offsets)
        second_byte = data.take(offsets[:-1] + 1, mode="clip")
        is_regular = (data[offsets[:-1]] == ord(" ")) & self._starts_word[second_byte]
        is_regular &= (sizes > 1) & (sizes <= _MAX_REGULAR_SEGMENT_LENGTH)
        is_regular[
            find_sequence_indices(np.flatnonzero(self._is_special[data]), offsets)
        ] = False
        encoded = [
            self._one_by_one(segments.filter(~is_regular).view(pa.string())),
            self._all_at_once(segments.filter(is_regular)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_regular, kind="stable"))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        id_lists = (
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists], pa.binary()
        )

    def _all_at_once(self, segments: pa.Array) -> pa.Array:
        """Encode the segments as one string, then split the ids using the tokens' byte lengths."""
        data, offsets = from_arrow_binary(segments)
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(
            TOKEN_ID_DTYPE
        )
        return to_arrow_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bulk",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never cross the start of a word."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _build_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if ids are out of merge order or a byte has no token."""
    vocabulary = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
    # The vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 and up.
    printable = [
        code for code in range(256) if chr(code).isprintable() and code != ord(" ")
    ]
    non_printable = [code for code in range(256) if code not in printable]
    char_to_byte = {chr(code): code for code in printable}
    char_to_byte |= {chr(256 + i): code for i, code in enumerate(non_printable)}
    is_ascending = all(np.diff([vocabulary[token] for token in merged_tokens]) > 0)
    if not is_ascending or not char_to_byte.keys() <= vocabulary.keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }
