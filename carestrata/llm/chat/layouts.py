"""Normalize JSON chat records with different layouts into canonical turns.

A record's *fingerprint* is a hash of its field paths, such as ``messages[].role``. A corpus has few
distinct fingerprints regardless of its size, so the matching layout is cached per fingerprint. The
layout declares where to find the turns. To support a new source, add a :class:`ChatLayout`.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, length, sort_array, struct

from carestrata.llm.common.batches import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from carestrata.operators.frames import column

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps record fields to a turn, joining the values at the ``text`` paths with a blank line.

    The role is ``role`` if set, otherwise the value at ``role_from``. If ``each`` is set, one turn
    is emitted per element at that path. An ``optional`` turn is skipped if its text is empty.
    """

    text: Sequence[str]
    role: str | None = None
    role_from: str = "role"
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """Turn mappings for records that contain all ``required`` paths. ``roles`` renames roles."""

    name: str
    required: Sequence[str]
    turns: Sequence[TurnMapping]
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in a record."""
        for mapping in self.turns:
            for element in _get_path_values(record, mapping.each):
                role = mapping.role or _extract_text(element, [mapping.role_from])
                if (
                    text := _extract_text(element, mapping.text)
                ) or not mapping.optional:
                    yield self.roles.get(role, role), text


def _exchange(name: str, prompt_paths: Sequence[str], response_path: str) -> ChatLayout:
    turns = [
        _SYSTEM_TURN,
        TurnMapping(prompt_paths, "user"),
        TurnMapping([response_path], "assistant"),
    ]
    return ChatLayout(name, [prompt_paths[0], response_path], turns)


_SYSTEM_TURN = TurnMapping(["system", "system_prompt"], "system", optional=True)

LAYOUTS = (
    ChatLayout(
        "messages",
        ["messages[]"],
        [
            _SYSTEM_TURN,
            TurnMapping(["content", "content[].text", "text"], each="messages[]"),
        ],
    ),
    ChatLayout(
        "speakers",
        ["conversations[].from"],
        [
            _SYSTEM_TURN,
            TurnMapping(["value"], role_from="from", each="conversations[]"),
        ],
        {"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "parts",
        ["contents[].parts[]"],
        [
            TurnMapping(["system_instruction.parts[].text"], "system", optional=True),
            TurnMapping(["parts[].text"], each="contents[]"),
        ],
        {"model": "assistant"},
    ),
    _exchange("instruction_output", ["instruction", "input"], "output"),
    _exchange("instruction_response", ["instruction", "context"], "response"),
    _exchange("prompt_completion", ["prompt"], "completion"),
    _exchange("prompt_response", ["prompt"], "response"),
    _exchange("question_answer", ["question"], "answer"),
)


def normalize_turns(
    records_df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    record: str = "record",
) -> DataFrame:
    """Parse the JSON in ``record`` and add ``fingerprint``, ``layout`` and ``turns`` columns.

    The matching layout with the most required paths is used, with ties going to the first listed.
    Unmatched records get a null layout and null turns; null or invalid JSON also gets a null
    fingerprint. A missing or null role or text becomes an empty string. Existing columns with these
    three names are overwritten and all others are preserved. Returns one row per input row,
    including duplicates.
    """

    def convert_batch(texts: pa.Array) -> list:
        layout_cache: dict[str, ChatLayout | None] = {}
        rows = (_convert_record(text.as_py(), layouts, layout_cache) for text in texts)
        return list(zip(*rows, strict=True))

    schema = f"fingerprint string, layout string, turns {TURNS_SCHEMA}"
    return with_struct_fields(
        records_df, apply_arrow_udf(convert_batch, schema, text_or_empty(record))
    )


def collect_turns(
    df: DataFrame,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per conversation, with its ``key`` and ``turns``.

    Turns are sorted by ``turn`` with nulls last, then by role and text. A null role or text becomes
    an empty string, duplicate rows are kept, and rows with a null key form a single conversation.
    Other columns are ignored, and empty input gives empty output. Each conversation must fit in a
    single row.
    """
    message = struct(
        text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )
    sortable_turn = struct(
        column(turn).isNull(), column(turn).alias("turn"), message.alias("spoken")
    )
    turns = sort_array(collect_list(sortable_turn))["spoken"]
    return df.groupBy(column(key)).agg(turns.alias("turns"))


def summarize_layouts(normalized_df: DataFrame, *, record: str = "record") -> DataFrame:
    """Return each fingerprint's ``layout``, ``records`` count and shortest record as ``example``.

    Rows with a null layout identify the formats that still need a mapping.
    """
    shortest_record = F.min(struct(length(record), col(record).alias("text")))["text"]
    aggregations = count("*").alias("records"), shortest_record.alias("example")
    return normalized_df.groupBy("fingerprint", "layout").agg(*aggregations)


def _convert_record(
    text: str, layouts: Sequence[ChatLayout], layout_cache: dict[str, ChatLayout | None]
) -> tuple:
    try:
        record = json.loads(text)
        paths = set(_iter_json_paths(record, ""))
    except (ValueError, RecursionError):
        return None, None, None
    fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in layout_cache:
        matches = [layout for layout in layouts if paths.issuperset(layout.required)]
        layout_cache[fingerprint] = max(
            matches, key=lambda x: len(x.required), default=None
        )
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, None
    return fingerprint, layout.name, list(layout.read(record))


def _iter_json_paths(value: Any, path: str) -> Iterator[str]:
    yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_json_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value or [None]:
            yield from _iter_json_paths(child, f"{path}[]")


def _get_path_values(record: Any, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        if name := segment.removesuffix("[]"):
            values = [value.get(name) for value in values if isinstance(value, dict)]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _extract_text(record: Any, paths: Sequence[str]) -> str:
    """Join the scalar values at ``paths``, replacing unpaired surrogates with a question mark."""
    values = (value for path in paths for value in _get_path_values(record, path))
    scalars = (
        value
        for value in values
        if isinstance(value, str | int | float) and value != ""
    )
    text = "\n\n".join(
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return text.encode(errors="replace").decode()
