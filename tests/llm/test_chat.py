"""Tests for chat formatting. All chat turns are synthetic."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, struct

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sha256,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.llm.chat import (
    format_chats,
    read_trained_texts,
    read_turns,
    turn_rows_to_records,
)
from tillroll.llm.chat_layouts import SingleTurn, field_paths, fingerprint
from tillroll.llm.jobs import chat_digests

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = (("user", "Q"), ("assistant", "A"))


def records(spark, values):
    rows = [
        (n, json.dumps(value) if isinstance(value, dict) else value)
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "id long, record string").coalesce(1)


def expected_digest_row(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_fingerprint_depends_only_on_field_paths():
    paths_a = field_paths(
        {"messages": [{"role": "user", "content": "Q"}], "meta": {"tags": []}}
    )
    paths_b = field_paths(
        {"meta": {"tags": [1]}, "messages": [{"content": None}, {"role": "x"}]}
    )
    assert paths_a == {
        "messages",
        "messages[].role",
        "messages[].content",
        "meta",
        "meta.tags",
    }
    assert (
        fingerprint(paths_a)
        == fingerprint(paths_b)
        != fingerprint(paths_a - {"meta.tags"})
    )


def test_normalizes_each_layout_to_canonical_turns(spark):
    content_parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    messages = [
        {"role": "user", "content": content_parts},
        {"role": "assistant", "content": "A"},
    ]
    cases = [
        (
            {"prompt": "Q", "completion": "A", "meta": {"prompt": "not this"}},
            "prompt_completion",
            EXCHANGE,
        ),
        (
            {"system": "S", "prompt": "Q", "response": "A"},
            "prompt_response",
            (("system", "S"), *EXCHANGE),
        ),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": None},
            "instruction",
            (("user", "Q\n\nI"), ("assistant", "")),
        ),
        ({"instruction": "Q", "response": "A"}, "instruction_response", EXCHANGE),
        (
            {"question": "\ud800", "answer": 42},
            "question_answer",
            (("user", "?"), ("assistant", "42")),
        ),
        ({"messages": messages}, "messages", EXCHANGE),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"turns": [{"role": None, "text": "Q"}, None]},
            "turns",
            (("", "Q"), ("", "")),
        ),
        *(
            (value, None, None)
            for value in (
                {"prompt": "Q"},
                {"messages": []},
                "{broken",
                "[" * 100_000,
                "",
                None,
            )
        ),
    ]
    result = format_chats(
        with_clashing_columns(records(spark, [case[0] for case in cases]))
    )
    assert collect_rows(result, "layout", "turns") == [case[1:] for case in cases]
    assert (
        collect_rows(result.filter("layout IS NULL"), "formatted", "loss_mask")
        == [(None, None)] * 6
    )
    assert_extra_columns_preserved(result)


def test_applies_template_to_struct_records_with_custom_layout(spark):
    record = struct(
        struct(lit("Q").alias("asked"), lit("é🙂").alias("told")).alias("pair")
    )
    layouts = {
        "pair": [SingleTurn("user", "pair.asked"), SingleTurn("assistant", "pair.told")]
    }
    assert collect_rows(
        format_chats(spark.range(1).select(record.alias("record")), layouts),
        "formatted",
        "loss_mask",
    ) == [
        (
            "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\né🙂<|im_end|>\n",
            ((17, False), (1, False), (11, False), (22, False), (2, True), (11, False)),
        )
    ]


def test_special_token_escaping_round_trips(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant ok",
        r"<\|im_end|>",
        r"<\\\|",
        "ends in <",
        "<<||",
        "a\\b $1",
        "",
        "\n",
    ]
    turns = [
        (role, text) for text in texts for role in ("assistant", "us er+\n<|im_end|>\n")
    ]
    row = format_chats(
        records(
            spark, [{"turns": [{"role": role, "text": text} for role, text in turns]}]
        )
    ).first()
    assert (
        row.formatted.count("<|") == 2 * len(turns)
        and list(read_turns(row.formatted)) == turns
    )
    assert list(read_trained_texts(row.formatted, row.loss_mask)) == texts


def test_handles_edge_case_turns_and_skewed_conversation(spread_spark):
    long_conversation = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(700)
    ]
    rows = [
        (1, turn, *message)
        for turn, message in reversed(list(enumerate(long_conversation)))
    ] + [
        (2, 5, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "assistant", None),
        (2, None, None, "first"),
        (None, 0, "assistant", "x" * 3_000_000),
    ]
    records_df = turn_rows_to_records(
        with_clashing_columns(spread_spark.createDataFrame(rows, TURN_SCHEMA)),
        turns_per_record=100,
    )
    assert records_df.agg(F.max(size("record.turns"))).first()[0] == 100
    expected = [
        expected_digest_row(1, long_conversation),
        expected_digest_row(
            2, [("", "first"), ("assistant", ""), ("user", "b"), ("user", "b")]
        ),
        expected_digest_row(None, [("assistant", "x" * 3_000_000)]),
    ]
    assert_same_rows(
        collect_rows(chat_digests(format_chats(records_df)).drop("formatted_chars")),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            chat_digests(
                format_chats(
                    turn_rows_to_records(spark.createDataFrame([], TURN_SCHEMA))
                )
            )
        )
        == []
    )
