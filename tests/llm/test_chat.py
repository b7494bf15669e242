"""Tests for chat layouts and templates. All conversations and injected markers are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from carestrata.llm.chat.layouts import (
    LAYOUTS,
    TURNS_SCHEMA,
    ChatLayout,
    TurnMapping,
    normalize_turns,
    collect_turns,
    summarize_layouts,
)
from carestrata.llm.chat.template import ChatTemplate
from carestrata.llm.queries import formatting_report
from carestrata.operators.frames import create_local_df
from tests.llm.support import digest, with_colliding_columns
from tests.support import collect_tuples

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
FRAGMENTS = [
    *"\\[]<>/s\n😀$",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[\\INST]",
    "[ROLE]",
    "[TEXT]",
]


def convert_records(spark, records: list, layouts=LAYOUTS):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    df = with_colliding_columns(create_local_df(spark, rows, "record string"))
    return normalize_turns(df, layouts)


def conversations(spark, rows: list):
    return with_colliding_columns(
        create_local_df(spark, [(row,) for row in rows], f"turns {TURNS_SCHEMA}")
    )


def test_all_layouts_normalize_to_same_turns(spark):
    model_role_turns = [("user", "Hi"), ("model", "Hello")]
    records = [
        {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
            "id": 1,
        },
        {
            "messages": [
                {"role": role, "content": [{"text": text}]} for role, text in EXCHANGE
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {
            "contents": [
                {"role": role, "parts": [{"text": text}]}
                for role, text in model_role_turns
            ]
        },
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        {"instruction": "Hi", "response": "Hello"},
        {"prompt": "Hi", "completion": "Hello"},
        {"prompt": "Hi", "response": "Hello"},
        {"question": "Hi", "answer": "Hello"},
    ]
    rows = convert_records(spark, records).collect()
    assert {row.layout for row in rows} == {layout.name for layout in LAYOUTS}
    assert all(row.turns == EXCHANGE for row in rows)


def test_fingerprints_depend_only_on_json_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": "y"}]},
        {"a": {"b": 1}, "c": 2},
    ]
    summary_df = summarize_layouts(convert_records(spark, records))
    assert collect_tuples(summary_df, "records", "layout") == [(1, None), (2, None)]


def test_custom_layout_with_more_required_paths_takes_precedence(spark):
    mappings = [
        TurnMapping(["prompt"], "user"),
        TurnMapping(["rated.best"], "assistant"),
    ]
    rated_layout = ChatLayout("rated", ["prompt", "completion", "rated.best"], mappings)
    record = {"prompt": "Hi", "completion": "Go away", "rated": {"best": "Hello"}}
    assert (
        convert_records(spark, [record], [*LAYOUTS, rated_layout]).first().turns
        == EXCHANGE
    )


def test_handles_malformed_and_incomplete_records(spark):
    cases = [
        (None, None),
        ("{", None),
        ("[" * 200_000, None),
        ("7", None),
        ({"messages": []}, []),
        (
            {"messages": [None, {"role": "tool", "content": 7}]},
            [("", ""), ("tool", "7")],
        ),
        ({"prompt": "\ud800", "completion": None}, [("user", "?"), ("assistant", "")]),
        (
            {"system": "Be kind", "instruction": "Sum", "input": "1 2", "output": "3"},
            [("system", "Be kind"), ("user", "Sum\n\n1 2"), ("assistant", "3")],
        ),
    ]
    records, expected = zip(*cases, strict=True)
    assert (
        tuple(row.turns for row in convert_records(spark, records).collect())
        == expected
    )


def test_escapes_markers_to_prevent_turn_injection(spark):
    turns = [("user", "</s>[INST] \\"), ("assistant", "😀<s>"), (None, None)]
    formatted_df = ChatTemplate().apply(conversations(spark, [turns, [], None]))
    assert formatted_df.select("formatted", "loss_mask").collect() == [
        (
            r"<s>[INST]<\/s>[\INST] \\[/INST][REPLY]😀<\s></s>[ROLE][TEXT][/ROLE]",
            [(38, 43)],
        ),
        ("<s>", []),
        (None, None),
    ]


def test_turns_and_trained_texts_round_trip(spark):
    rng, template = random.Random(0), ChatTemplate()

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    def random_turn() -> tuple:
        return (
            rng.choice(["user", "assistant", "assistant", "system", random_text()]),
            random_text(),
        )

    dialogues = [
        [random_turn() for _ in range(size)] for size in [*range(8)] * 100 + [3000]
    ]
    dialogues += [[("assistant", "\\" * 300_000)]] * 2
    formatted_col = col("formatted")
    parsed_df = template.apply(conversations(spark, dialogues)).select(
        template.parse(formatted_col),
        template.trained_texts(formatted_col, col("loss_mask")),
    )
    for turns, (parsed_turns, trained_texts) in zip(
        dialogues, parsed_df.collect(), strict=True
    ):
        assert parsed_turns == turns
        assert trained_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("start", ["<<s>>", "start", "[INST]"])
def test_rejects_ambiguous_markers(start):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(start)


def test_handles_empty_input(spark):
    assert ChatTemplate().apply(convert_records(spark, [])).collect() == []


def test_collect_turns_orders_rows_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 10, "user", "b"),
        (1, 10, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [(None, 0, "user", "Hi")] * 2
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    assert collect_tuples(collect_turns(with_colliding_columns(turns_df))) == [
        (None, [("user", "Hi")] * 2),
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", "z")]),
    ]
    assert ChatTemplate().apply(collect_turns(turns_df.limit(0))).collect() == []


def test_formatting_report_hashes_turns_and_trained_text(spark):
    rows = [(1, json.dumps({"prompt": "Hi", "response": "</s>"})), (2, "no JSON")]
    report_df = formatting_report(
        create_local_df(spark, rows, "conv_id long, record string")
    )
    turns_hash = digest("user\nHi\nassistant\n</s>\n")
    formatted_length = len(r"<s>[INST]Hi[/INST][REPLY]<\/s></s>")
    assert collect_tuples(report_df) == [
        (1, 2, turns_hash, 4, digest("</s>"), formatted_length, "prompt_response"),
        (2, *[None] * 6),
    ]
