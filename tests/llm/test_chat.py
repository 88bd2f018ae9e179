"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, format_chats
from tests.llm.samples import EDGE_CASE_TEXTS, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("[ROLE]", "[/ROLE]", "[END]", ("$$",), ("user", "tool")),
]


def collect_formatted(spark, rows, template=ChatTemplate(), **options):
    formatted_df = format_chats(
        table(spark, TURNS_SCHEMA, rows), template, **options
    ).withColumns(
        {
            "turns": template.turns(F.col("text")),
            "losses": template.loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )
    return formatted_df.sort("conv_id", "section", "piece").collect()


def test_layout_and_loss_spans(spark):
    (row,) = collect_formatted(
        spark, [(1, 1, "assistant", "é </s>"), (1, 0, "user", "😀 [INST] \\")]
    )
    assert row.text == "<|user|>\n😀 [\\INST] \\\\</s>\n<|assistant|>\né <\\/s></s>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é <\\/s>"]
    assert (row.n_turns, row.losses) == (2, ["é </s>"])


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"<|>/s[]\\\n$é😀", *template.trained_roles]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice([*template.trained_roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 9))
    ]
    actual = collect_formatted(spark, rng.sample(rows, len(rows)), template)
    for row, (_, turns) in zip(
        actual, groupby(rows, lambda turn: turn[0]), strict=True
    ):
        turns = [turn[2:] for turn in turns]
        assert row.turns == turns
        assert row.losses == [
            text for role, text in turns if role in template.trained_roles
        ]
        assert row.text.count(template.turn_end) == row.n_turns == len(turns)
        assert not any(control_token in row.text for control_token in template.reserved)


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 2, None, "no role"),
        (1, -3, "assistant", None),
        (None, 0, "user", "stray"),
    ]
    actual = [
        (row.conv_id, *turn)
        for row in collect_formatted(spark, rows)
        for turn in row.turns
    ]
    assert actual == [
        (None, "user", "stray"),
        (1, "assistant", ""),
        (1, "", "no role"),
        (1, "user", "a"),
        (1, "user", "a"),
        (1, "user", "b"),
        (1, "user", "last"),
    ]


def test_long_conversation_splits_losslessly_into_bounded_chunks(spark):
    rows = [(1, min(turn, 300), "assistant", f"{turn:04}") for turn in range(700)]
    (unsplit,) = collect_formatted(spark, rows)
    chunks = collect_formatted(spark, rows, turns_per_row=100)
    assert [row.n_turns for row in chunks] == [100] * 7
    assert len({row.section for row in chunks}) == 4
    assert "".join(row.text for row in chunks) == unsplit.text
    assert [text for row in chunks for text in row.losses] == unsplit.losses


def test_preserves_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_500_000, "end"]
    (row,) = collect_formatted(
        spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    )
    assert row.losses == [text or "" for text in texts]


def test_handles_extra_columns_and_empty_input(spark):
    turns_df = table(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")])
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(["section", "piece", "place", "opens"], F.lit("x"))
    )
    assert format_chats(conflicting_df).collect() == format_chats(turns_df).collect()
    assert format_chats(turns_df.where("turn > 0")).collect() == []


@pytest.mark.parametrize("turn_end", ["#", "##", "a\\b"])
def test_rejects_ambiguous_control_tokens(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
