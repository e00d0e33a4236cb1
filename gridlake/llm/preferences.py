"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once as the prompt. Each side's remaining
turns form its completion, with a character-level loss mask over the assistant's texts and closing
tokens. The sides are compared by a 64-bit hash of each text, so full texts are shuffled only for
final assembly. Only built-in Spark functions are used.

Turns are aligned by turn number. Rows are deduplicated, distinct messages with the same number are
ordered by role and text, and messages with a null number sort last. A null text becomes empty, and
a null role becomes ``unknown``. Rows without a ``pair_id`` or a valid ``side`` are dropped. Special
tokens inside a role or text are escaped by inserting a space, to prevent turn injection.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from gridlake.llm.columns import sanitize_text
from gridlake.runtime import snapshot

SIDES = ("chosen", "rejected")
MAX_TURN_INDEX = 2**63 - 1
TURNS_PER_PART = 1024
MASK_TYPE = "array<struct<start: long, end: long>>"


class ChatTemplate(NamedTuple):
    """Chat turn format, ChatML by default.

    A turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    learned_role: str = "assistant"


def explode_turns(pairs: DataFrame) -> DataFrame:
    """Explode each pair's ``chosen`` and ``rejected`` arrays of role and text to a row per turn."""
    sides = pairs.selectExpr(
        "pair_id", "stack(2, 'chosen', chosen, 'rejected', rejected)"
    )
    turns = sides.toDF("pair_id", "side", "turns").select("*", posexplode("turns"))
    return turns.select(
        "pair_id", "side", col("pos").alias("turn"), "col.role", "col.text"
    )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Returns one row per ``pair_id``, ``part`` and ``piece`` with ``prompt_turns``, ``prompt``,
    ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask`` and ``usable``. Loss masks are code
    point spans within their completion. A row is usable if both masks are non-empty.

    A pair normally produces one row, with part 0 and piece 0. To avoid collecting an oversized
    conversation in one task, a new part starts every ``turns_per_part`` turn numbers. If duplicate
    or null numbers still leave a part with more than ``2 * turns_per_part`` messages, each turn of
    that pair is hash-partitioned into pieces, and the hash then orders messages with the same
    number. In both cases, concatenating rows by part and piece reconstructs the full conversation.
    """
    messages = _messages(turns).withColumn("part", expr(f"turn DIV {turns_per_part}"))
    split_plan = snapshot(_plan_pair_splits(messages, len(SIDES) * turns_per_part))
    turn, n_splits = col("turn"), col("cuts")
    piece_id = turn % turns_per_part * n_splits + pmod(
        xxhash64("role", "text"), n_splits
    )
    section = when(turn >= col("fork"), col("side")).otherwise("prompt")
    message = struct("turn", "role", "text", section.alias("section"))
    parts = (
        messages.join(split_plan, "pair_id")
        .groupBy(
            "pair_id", "part", when(n_splits > 1, piece_id).otherwise(0).alias("piece")
        )
        .agg(sort_array(collect_set(message)).alias("messages"))
    )

    def filter_messages(section_name: str) -> Column:
        return F.filter("messages", lambda msg: msg.section == section_name)

    def build_completion_columns(side: str) -> list[Column]:
        side_messages = filter_messages(side)
        return [
            _render_messages(side_messages, template).alias(side),
            _mask(side_messages, template).alias(f"{side}_mask"),
        ]

    return parts.select(
        "pair_id",
        "part",
        "piece",
        size(filter_messages("prompt")).alias("prompt_turns"),
        _render_messages(filter_messages("prompt"), template).alias("prompt"),
        *build_completion_columns("chosen"),
        *build_completion_columns("rejected"),
    ).withColumn("usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _messages(turns: DataFrame) -> DataFrame:
    """Keep rows with a ``pair_id`` and a valid ``side``, and fill nulls with defaults."""
    return turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        coalesce(col("turn").cast("long"), lit(MAX_TURN_INDEX)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        sanitize_text().alias("text"),
    )


def _plan_pair_splits(messages: DataFrame, max_messages: int) -> DataFrame:
    """Return each pair's first divergent turn (``fork``) and largest part's split count (``cuts``)."""
    in_chosen, in_rejected = (bool_or(col("side") == side) for side in SIDES)
    return (
        messages.groupBy("pair_id", "part", "turn", "role", xxhash64("text"))
        .agg(when(~(in_chosen & in_rejected), col("turn")).alias("one_sided"))
        .groupBy("pair_id", "part")
        .agg(F.min("one_sided").alias("fork"), count("*").alias("size"))
        .groupBy("pair_id")
        .agg(
            F.min("fork").alias("fork"),
            ceil(F.max("size") / max_messages).alias("cuts"),
        )
    )


def _render_header_and_body(
    message: Column, template: ChatTemplate
) -> tuple[Column, Column]:
    def escape_special_tokens(text: Column) -> Column:
        for token in (template.opening, template.closing):
            if len(token.strip()) > 1:
                text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
        return text

    header = concat(
        lit(template.opening),
        escape_special_tokens(message.role),
        lit(template.after_role),
    )
    return header, concat(escape_special_tokens(message.text), lit(template.closing))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render(message: Column) -> Column:
        return concat(
            *_render_header_and_body(message, template), lit(template.separator)
        )

    return array_join(transform(messages, render), "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(
            length.cast("long").alias("length"), spans.cast(MASK_TYPE).alias("spans")
        )

    def update_state(acc: Column, message: Column) -> Column:
        header, body = _render_header_and_body(message, template)
        start = acc["length"] + F.length(header)
        end = start + F.length(body)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == template.learned_role, extended_spans).otherwise(
            acc.spans
        )
        return make_state(end + len(template.separator), spans)

    return aggregate(messages, make_state(lit(0), array()), update_state).spans
