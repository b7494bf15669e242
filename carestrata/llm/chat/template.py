"""Render turns as a single training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from carestrata.llm.common.arrays import exclusive_scan, extract_spans, bind_once
from carestrata.llm.common.batches import with_struct_fields
from carestrata.operators.frames import column

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Markers of this form cannot overlap, so concatenating text and a marker never creates a new one.
_MARKER_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders a ``start`` marker followed by each turn wrapped in its role's ``markers``.

    For roles not in ``markers``, the three ``other`` markers delimit the role and text. Texts and
    roles are escaped by doubling backslashes and inserting one after the first character of each
    marker: ``[INST]`` becomes ``[\INST]``. This prevents injection of turns or special tokens.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        openers = [
            self.start,
            self.other[0],
            *(opener for opener, _ in self.markers.values()),
        ]
        if len(set(openers)) < len(openers) or not all(
            map(_MARKER_PATTERN.fullmatch, self._all)
        ):
            raise ValueError(
                "markers must be names in brackets, and no two openers alike"
            )

    def apply(self, conversations_df: DataFrame, *, turns: str = "turns") -> DataFrame:
        """Add ``formatted`` and ``loss_mask`` columns from an array of ``(role, text)`` structs.

        ``loss_mask`` has one span per turn of the trained role, excluding markers, given as
        ``start`` and exclusive ``end`` offsets in code points. A null role or text is treated as
        empty. An empty array gives just the start marker; a null array gives null in both columns.
        """
        marked_turns = transform(column(turns), self._marked)
        return with_struct_fields(
            conversations_df, bind_once(marked_turns, self._joined)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the exact original turns."""
        marker_regex = "|".join(map(re.escape, self._all))
        role_by_opener = _literal_map(
            {opener: role for role, (opener, _) in self.markers.items()}
        )

        def parse_tokens(tokens: Column) -> Column:
            markers, texts = tokens[0], tokens[1]

            def parse_turn(marker: Column, i: Column) -> Column:
                is_custom_role = marker == self.other[0]
                role = when(is_custom_role, self.unescape(texts[i + 1])).otherwise(
                    role_by_opener[marker]
                )
                text = self.unescape(texts[i + 1 + is_custom_role.cast("int")])
                return struct(role.alias("role"), text.alias("text"))

            return F.filter(
                transform(markers, parse_turn), lambda turn: turn["role"].isNotNull()
            )

        markers = regexp_extract_all(formatted, lit(marker_regex), 0)
        return bind_once(array(markers, split(formatted, marker_regex)), parse_tokens)

    def trained_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""
        return transform(extract_spans(formatted, loss_mask), self.unescape)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers so that the result contains no markers."""
        marker_regex = "|".join(map(re.escape, self._all))
        return regexp_replace(text, rf"(?=[<\[\\])(?=\\|{marker_regex}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    @property
    def _all(self) -> list[str]:
        return [
            self.start,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def _marked(self, turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        opener = _literal_map(
            {name: opener for name, (opener, _) in self.markers.items()}
        )[role]
        closer = _literal_map(
            {name: closer for name, (_, closer) in self.markers.items()}
        )[role]
        role_prefix, role_suffix, fallback_closer = map(lit, self.other)
        fallback_opener = concat(role_prefix, self.escape(role), role_suffix)
        return struct(
            coalesce(opener, fallback_opener).alias("opener"),
            self.escape(text).alias("text"),
            coalesce(closer, fallback_closer).alias("closer"),
            (role == self.trained_role).alias("trained"),
        )

    def _joined(self, turns: Column) -> Column:
        def assemble(rendered_turns: Column) -> Column:
            def build_loss_span(turn: Column, offset: Column) -> Column:
                start = len(self.start) + offset + length(turn["opener"])
                end = start + length(turn["text"])
                return when(
                    turn["trained"], struct(start.alias("start"), end.alias("end"))
                )

            offsets = exclusive_scan(
                transform(rendered_turns, lambda turn: length(turn))
            )
            mask = F.filter(
                zip_with(turns, offsets, build_loss_span), lambda span: span.isNotNull()
            )
            formatted = concat(lit(self.start), array_join(rendered_turns, ""))
            return struct(formatted.alias("formatted"), mask.alias("loss_mask"))

        rendered_turns = transform(
            turns, lambda x: concat(x["opener"], x["text"], x["closer"])
        )
        return bind_once(rendered_turns, assemble)


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*(lit(part) for entry in entries.items() for part in entry))
