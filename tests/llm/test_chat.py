"""Test chat layouts on handwritten cases, and template round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.texts import collect_sorted, sort_null_safe, prose
from waybill.llm.chat import (
    PART_KEYS,
    ChatTemplate,
    format_chats,
    group_turns,
    digest_formatted_chats,
)
from waybill.llm.chat_layouts import (
    LAYOUTS,
    Field,
    Layout,
    parse_canonical_turns,
    count_records_by_schema,
)
from waybill.llm.corpus import SCHEMAS

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {"completion": "A", "prompt": "Q", "meta": {"tags": [1]}},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    (
        {"system": "S", "prompt": "Q", "response": "A"},
        "prompt_response",
        [("system", "S"), *EXPECTED_TURNS],
    ),
    (
        {"system": None, "question": None, "answer": 4},
        "question_answer",
        [("user", ""), ("assistant", "4")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A"},
        "instruction_output",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), ("assistant", "A")],
    ),
    (
        {
            "messages": [
                {"role": "tool", "content": "T", "name": "x"},
                {"role": "user"},
                {},
            ]
        },
        "messages",
        [("tool", "T"), ("user", ""), ("", "")],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Q"}, {"url": "u"}, {"text": "?"}],
                }
            ]
        },
        "message_blocks",
        [("user", "Q?")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {
            "dialog": {
                "turns": [
                    {"author": {"role": "user"}, "content": {"parts": ["Q", "!"]}}
                ]
            }
        },
        "dialog",
        [("user", "Q!")],
    ),
    ({"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"}, None, None),
    ({"data": {"prompt": "Q", "completion": "A"}}, None, None),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    table = pa.table(
        {
            "conv_id": pa.array(range(len(texts)), pa.int64()),
            "record": pa.array(texts, pa.string()),
        }
    )
    conflicting_columns = dict.fromkeys(
        ("paths", "fingerprint", "layout", "turns", "formatted"), F.lit(1)
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(conflicting_columns)


def test_schema_fingerprint_selects_layout_and_unmatched_records_are_kept(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), "{cut off", "", None]
    parsed_df = parse_canonical_turns(make_records_df(spark, texts), ["conv_id"])
    actual = parsed_df.orderBy("conv_id").select("layout", "turns").collect()
    assert actual == [
        *((layout, turns) for _, layout, turns in RECORDS),
        *[(None, None)] * 3,
    ]
    unmatched = collect_sorted(
        count_records_by_schema(parsed_df).filter("layout IS NULL"), "paths", "records"
    )
    assert (["data.completion", "data.prompt"], 1) in unmatched


def test_custom_layout_is_applied_and_duplicate_layout_is_rejected(spark):
    nested_layout = Layout(
        "nested", [Field("user", "data.prompt"), Field("assistant", "data.completion")]
    )
    records_df = make_records_df(
        spark, [json.dumps({"data": {"prompt": "Q", "completion": "A"}})]
    )
    formatted_df = format_chats(records_df, layouts=[*LAYOUTS, nested_layout])
    assert collect_sorted(formatted_df, "formatted", "loss_spans") == [
        ("[INST]Q[/INST]<s>A</s>", [(17, 1)])
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(formatted_df))
    with pytest.raises(ValueError, match="same fields"):
        format_chats(records_df, layouts=[nested_layout, nested_layout])


TEMPLATES = [
    ChatTemplate(),
    ChatTemplate(
        {"user": ("<|u|>", "<|end|>"), "assistant": ("<|a|>", "<|end|>")},
        ("{r}", "{t}", "{e}"),
    ),
]


@pytest.mark.parametrize("template", TEMPLATES, ids=["default", "shared closing"])
def test_escaping_prevents_delimiter_injection_and_round_trips(spark, template):
    delimiters = [
        delimiter
        for pair in (*template.marks.values(), template.other_marks)
        for delimiter in pair
    ]
    fragments = [
        *delimiters,
        *(d[:-1] for d in delimiters),
        *(d[1:] for d in delimiters),
        *"&#;\n\\$\U0001f69a",
    ]
    fragments += ["&#38;", "&#60;", "&#91;", "&#123;", "#60;"]
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    texts = [
        json.dumps({"messages": [{"role": r, "content": t} for r, t in c]})
        for c in chats
    ]
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    formatted_df = format_chats(
        make_records_df(spark, texts), template=template
    ).orderBy("conv_id")
    parsed_df = formatted_df.select(
        text_col, template.parse(text_col), template.learnt_texts(text_col, spans_col)
    )
    for turns, (formatted_text, parsed_turns, loss_texts) in zip(
        chats, parsed_df.collect(), strict=True
    ):
        assert parsed_turns == turns and loss_texts == [
            content for role, content in turns if role == "assistant"
        ]
        expected_delimiter_count = sum(
            2 if role in template.marks else 3 for role, _ in turns
        )
        assert (
            sum(map(formatted_text.count, set(delimiters))) == expected_delimiter_count
        )


def test_rejects_ambiguous_delimiters():
    for delimiters in (("<a>", "<a>b"), ("<a<", "[b]"), ("&a", "[b]"), ("", "[b]")):
        with pytest.raises(ValueError, match="could arise"):
            ChatTemplate({"user": delimiters})


def compute_round_trip_digests(spark, rows, **group_kwargs):
    turns_df = spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)
    conflicting_columns = dict.fromkeys(("part", "messages", "message"), F.lit(1))
    parts_df = group_turns(turns_df.withColumns(conflicting_columns), **group_kwargs)
    records_df = parts_df.withColumn("record", F.to_json(F.struct("messages")))
    return parts_df, digest_formatted_chats(format_chats(records_df, PART_KEYS))


def test_edge_case_and_long_conversations_keep_all_turns_in_order(spark):
    chats = {
        1: [
            (-1, None, "no role"),
            (0, "user", None),
            (5, "assistant", ""),
            (None, "user", "last"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"{turn} \U0001f69a")
            for turn in range(500)
        ],
        None: [(0, "assistant", prose(1, 30_000))],
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    parts_df, digests_df = compute_round_trip_digests(
        spark, rows[::-1], turns_per_part=16
    )

    expected = []
    for conv_id, turns in chats.items():
        turns_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        expected.append((conv_id, len(turns), len(loss_text), *hashes))
    columns = ("conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    assert collect_sorted(digests_df, *columns) == sort_null_safe(expected)
    assert parts_df.agg(F.max(F.size("messages"))).first()[0] == 16


def test_text_over_default_json_parser_limit_is_not_truncated(spark):
    record_col = F.struct(
        F.lit("Q").alias("prompt"), F.repeat("id", 21_000_000).alias("completion")
    )
    records_df = spark.range(1, numPartitions=1).withColumn(
        "record", F.to_json(record_col)
    )
    assert collect_sorted(format_chats(records_df, ["id"]), "loss_spans") == [
        ([(17, 21_000_000)],)
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_round_trip_digests(spark, [])[1].isEmpty()
