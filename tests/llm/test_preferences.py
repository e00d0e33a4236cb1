"""Test preference pair formatting against a pure Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from gridlake.llm.preferences import ChatTemplate, format_preferences, explode_turns
from tests.comparing import assert_same_rows
from tests.llm.corpus import LONG_TEXT, assert_native_plan

CONVERSATION_SCHEMA = "array<struct<role: string, text: string>>"
SHORT_TEMPLATE = ChatTemplate(
    opening="<s>", after_role=":", closing="</s>", separator=""
)


def make_turns_df(spark, rows: list[tuple]):
    schema = "pair_id long, side string, turn int, role string, text string"
    conflicting_columns = dict.fromkeys(
        ["chosen", "prompt", "part", "fork", "messages"], lit("own")
    )
    return spark.createDataFrame(rows, schema).withColumns(conflicting_columns)


def make_shared_turn(pair_id, turn, role, text) -> list[tuple]:
    return [(pair_id, side, turn, role, text) for side in ("chosen", "rejected")]


def render_expected(messages: list[tuple]) -> tuple[str, list[dict]]:
    text, mask = "", []
    for role, content in messages:
        start = len(text := f"{text}<|im_start|>{role}\n")
        text += f"{content}<|im_end|>\n"
        mask += [{"start": start, "end": len(text) - 1}] * (role == "assistant")
    return text, mask


def extract_loss_mask_texts(row, side: str) -> list[str]:
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_random_pairs_match_reference_implementation(spark):
    rng, pairs, expected = random.Random(8), [], []
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "計器 🌫\n"),
        ("system", ""),
    ]
    for pair_id in range(400):
        prefix = rng.choices(messages, k=rng.randint(0, 4))
        chosen, rejected = (
            prefix + rng.choices(messages, k=rng.randint(k, 3)) for k in (1, 0)
        )
        pairs.append((pair_id, chosen, rejected))
        lengths = range(min(len(chosen), len(rejected)) + 1)
        prompt_turns = max(n for n in lengths if chosen[:n] == rejected[:n])
        sides = [
            *render_expected(chosen[prompt_turns:]),
            *render_expected(rejected[prompt_turns:]),
        ]
        prompt, _ = render_expected(chosen[:prompt_turns])
        expected.append(
            (pair_id, 0, 0, prompt_turns, prompt, *sides, bool(sides[1] and sides[3]))
        )
    schema = (
        f"pair_id long, chosen {CONVERSATION_SCHEMA}, rejected {CONVERSATION_SCHEMA}"
    )
    formatted_df = format_preferences(
        explode_turns(spark.createDataFrame(pairs, schema))
    )
    assert_native_plan(formatted_df)
    assert_same_rows(formatted_df, expected)


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = (
        2 * make_shared_turn(1, 0, None, None)
        + make_shared_turn(1, 5, "user", "b</s><s>")
        + make_shared_turn(1, 5, "user", "a")
    )
    rows += [
        (1, "chosen", 6, "assistant", LONG_TEXT),
        (1, "rejected", 6, "assistant", None),
    ]
    rows += make_shared_turn(1, None, "user", "late") + make_shared_turn(
        None, 0, "user", "lost"
    )
    rows += [(1, None, 1, "user", "lost"), (1, "other", 1, "user", "lost")]
    first, last = (
        format_preferences(make_turns_df(spark, rows), SHORT_TEMPLATE)
        .orderBy("part")
        .collect()
    )
    assert first.prompt == "<s>unknown:</s><s>user:a</s><s>user:b< /s>< s></s>"
    assert extract_loss_mask_texts(first, "chosen") == [f"{LONG_TEXT}</s>"]
    assert extract_loss_mask_texts(first, "rejected") == ["</s>"]
    assert (last.prompt, last.chosen, last.usable) == ("", "<s>user:late</s>", False)


def test_splits_long_conversation_without_data_loss(spark):
    rows = [
        row
        for n in range(50)
        for row in make_shared_turn(1, n, ("user", "assistant")[n % 2], str(n))
    ]
    rows[47] = (1, "rejected", 23, "assistant", "worse")
    (unsplit,) = format_preferences(make_turns_df(spark, rows)).collect()
    parts = (
        format_preferences(make_turns_df(spark, rows), turns_per_part=10)
        .orderBy("part")
        .collect()
    )
    assert [part.prompt_turns for part in parts] == [10, 10, 3, 0, 0]
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]
    assert [
        text for part in parts for text in extract_loss_mask_texts(part, "chosen")
    ] == extract_loss_mask_texts(unsplit, "chosen")


@pytest.mark.parametrize("crowded_turn", [1, None])
def test_splits_skewed_turn_into_bounded_rows(spark, crowded_turn):
    answers = [f"answer {n}" for n in range(2_000)]
    rows = [(1, "chosen", crowded_turn, "assistant", text) for text in answers]
    rows += (
        make_shared_turn(1, -1, "system", "rules")
        + make_shared_turn(1, 0, "user", "ask")
        + make_shared_turn(2, 0, "user", "calm")
    )
    formatted_df = format_preferences(
        make_turns_df(spark, rows), SHORT_TEMPLATE, turns_per_part=25
    )
    *pieces, unskewed = formatted_df.orderBy("pair_id", "part", "piece").collect()
    assert max(len(piece.chosen_mask) for piece in pieces) <= 100
    assert (
        "".join(piece.prompt for piece in pieces)
        == "<s>system:rules</s><s>user:ask</s>"
    )
    actual = [
        text.removesuffix("</s>")
        for piece in pieces
        for text in extract_loss_mask_texts(piece, "chosen")
    ]
    assert sorted(actual) == sorted(answers)
    assert (unskewed.part, unskewed.piece, unskewed.prompt) == (
        0,
        0,
        "<s>user:calm</s>",
    )


def test_empty_input_produces_no_pairs(spark):
    assert format_preferences(make_turns_df(spark, [])).isEmpty()
