"""Tests for chat formatting. All conversations in this module are synthetic."""

import hashlib
import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, collect_sorted_by_doc_id
from tests.support.tables import assert_rows_equal, collect_rows, read_table_rows
from textmon.llm import queries
from textmon.llm.chat_format import ChatTemplate, format_chats, format_turns
from textmon.llm.chat_layouts import (
    ChatLayout,
    TurnMapping,
    parse_canonical_turns,
    summarize_layouts,
)
from textmon.llm.documents import SCHEMAS
from textmon.session import temporary_setting

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def create_records_df(spark, records):
    lines = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    return create_documents_df(spark, lines).withColumnRenamed("text", "record")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def turns_to_tuples(turns):
    return turns and [tuple(turn.values()) for turn in turns]


def test_all_layouts_parse_to_canonical_turns(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    aliased_turns = [{"from": "human", "value": "Q"}, {"value": "A", "from": "gpt"}]
    cases = [
        (messages(SAMPLE_TURNS), SAMPLE_TURNS),
        (messages([("user", content_parts), (None, None)]), [("user", "Q?"), ("", "")]),
        ({"conversations": aliased_turns}, SAMPLE_TURNS),
        (
            {"dialogue": {"turns": [{"speaker": "tool", "utterance": "7"}]}},
            [("tool", "7")],
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, SAMPLE_TURNS),
        ({"instruction": "Q", "input": "x", "output": None}, [("user", "Q\n\nx")]),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            [("system", "S"), *SAMPLE_TURNS],
        ),
        ({"question": "Q", "answer": "A", "meta": {"tags": [1]}}, SAMPLE_TURNS),
        *[
            (invalid_record, None)
            for invalid_record in ({"ask": "Q"}, '{"prompt": ', "[1]", "", None)
        ],
    ]
    rows = collect_sorted_by_doc_id(
        format_chats(create_records_df(spark, [record for record, _ in cases]))
    )
    assert [turns_to_tuples(row.turns) for row in rows] == [turns for _, turns in cases]
    assert all(
        (row.layout is None) == (row.formatted is None) == (not row.turns)
        for row in rows
    )
    assert rows[0].formatted == (
        "<|im_start|>user<|im_sep|>Q<|im_end|><|im_start|>assistant<|im_sep|>A<|im_end|>"
    )
    assert rows[0].loss_spans == [{"start": 68, "end": 69}]


def test_fingerprint_depends_only_on_field_paths_and_selects_layout(spark):
    records_df = create_records_df(
        spark, [{"a": {"q": "Q"}, "r": "A"}, {"r": 1, "a": {"q": None}}, {"q": "Q"}]
    )
    custom_layouts = (
        ChatLayout(
            "own",
            ("a.q", "r"),
            (TurnMapping("user", ("a.q",)), TurnMapping("assistant", ("r",))),
        ),
    )
    summary = collect_rows(
        summarize_layouts(records_df, layouts=custom_layouts).drop("fingerprint")
    )
    assert sorted(summary) == [(["a", "a.q", "r"], 2, "own"), (["q"], 1, None)]
    turns = [
        turns_to_tuples(row.turns)
        for row in collect_sorted_by_doc_id(
            parse_canonical_turns(records_df, layouts=custom_layouts)
        )
    ]
    assert turns == [SAMPLE_TURNS, [("assistant", "1")], None]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "[/INST]", "</s>")]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "<",
        "|im_end|>",
        "/s>",
        "\\",
        "$1",
        "\n",
        "😀",
        "assistant",
        "",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def generate_turn():
        return (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    chats = [[generate_turn() for _ in range(rng.randint(1, 6))] for _ in range(300)]
    chats += [chats[0], [("assistant", "long " * 100_000), *SAMPLE_TURNS * 5000]]
    formatted_df = format_chats(
        create_records_df(spark, map(messages, chats)), template=template
    )
    round_trip_cols = {
        "parsed": template.parse("formatted"),
        "masked": template.masked_texts("formatted", "loss_spans"),
    }
    for row, chat in zip(
        collect_sorted_by_doc_id(formatted_df.withColumns(round_trip_cols)),
        chats,
        strict=True,
    ):
        assert turns_to_tuples(row.parsed) == chat
        assert row.masked == [text for role, text in chat if role == "assistant"]
        for control_token in template.controls:
            assert row.formatted.count(control_token) == len(chat) * (
                control_token in template.controls[:3]
            )


def test_handles_column_name_collisions_and_empty_input(spark):
    colliding_cols = {
        name: F.lit(name) for name in ("row", "json", "turns", "layout", "formatted")
    }
    records_df = create_records_df(spark, [messages(SAMPLE_TURNS)]).withColumns(
        colliding_cols
    )
    (row,) = collect_rows(format_chats(records_df))
    assert (row.row, row.json) == ("row", "json")
    assert (row.layout, turns_to_tuples(row.turns)) == ("messages", SAMPLE_TURNS)
    assert collect_rows(format_chats(records_df.limit(0))) == []


@pytest.mark.parametrize("markers", ["<a> <a> <b>", "## <a> <b>", "< ab cd"])
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())


def format_turns_reference(turn_rows):
    """Yield the job's expected output rows by sorting and concatenating turns in pure Python."""
    control_pattern = "|".join(
        f"(?={re.escape(control_token)})." for control_token in ChatTemplate().controls
    )
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turn_rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        formatted, loss_spans, transcript, loss_text = "", [], "", ""
        for *_, role, text in sorted(turns):
            escaped_role, escaped_text = (
                re.sub(rf"(\\|{control_pattern})", r"\1\\", x) for x in (role, text)
            )
            formatted += f"<|im_start|>{escaped_role}<|im_sep|>"
            if role == "assistant":
                loss_spans.append(
                    {"start": len(formatted), "end": len(formatted) + len(escaped_text)}
                )
                loss_text += text
            formatted += f"{escaped_text}<|im_end|>"
            transcript += f"{role}\n{text}\n"
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest, len(
            formatted
        ), formatted, loss_spans


def test_turn_formatting_matches_reference(spark, sample_dir, tmp_path):
    turns = [
        (1, "assistant", None),
        (0, "user", "\\<s>😀"),
        (None, None, "<|im_end|>"),
    ] * 2
    turns += [(1, "assistant", "é</s>[INST] 日本 [/INST]"), (-5, "system", "")]
    edge_case_rows = [
        *((conv_id, *turn) for conv_id in (None, 1) for turn in turns),
        (2, 0, "user", "alone"),
    ]
    turns_df = spark.createDataFrame(
        edge_case_rows, SCHEMAS["conversations"]
    ).withColumn("turns", F.lit(0))
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    assert_rows_equal(
        queries.chat_formatting(spark, tmp_path), format_turns_reference(edge_case_rows)
    )
    expected = format_turns_reference(read_table_rows(sample_dir, "conversations"))
    assert_rows_equal(queries.chat_formatting(spark, sample_dir), expected)
    assert collect_rows(format_turns(turns_df.limit(0))) == []


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_duplicate_key_and_nan_handling_is_independent_of_session_config(
    spark, allowed
):
    duplicate_key_record = '{"prompt": "old", "completion": "A", "prompt": "Q"}'
    records_df = create_records_df(
        spark,
        [duplicate_key_record, '{"prompt": "Q", "completion": "A", "score": NaN}'],
    )
    with temporary_setting(spark, "spark.sql.variant.allowDuplicateKeys", allowed):
        formatted_df = format_chats(records_df).select("*", *ChatTemplate().digests())
        actual = [
            (row.layout, turns_to_tuples(row.turns), row.loss_chars)
            for row in collect_sorted_by_doc_id(formatted_df)
        ]
    assert actual == [("prompt", SAMPLE_TURNS, 1), (None, None, None)]


def test_plan_inspects_records_once_without_shuffle(spark, written_plans):
    plan = written_plans(
        format_chats(spark.range(1).selectExpr("string(id) AS record"))
    )
    assert plan.count("describe(") == 1 and "Exchange" not in plan
