"""Format conversations as training text and parse them back, using only DataFrame functions.

A turn is formatted as ``<s>role<|text|>text</s>``. A control string in a role or text is escaped by
inserting a backslash after its first character (``<\\/s>``), even if backslashes are already there.
This prevents text from closing its turn or injecting another, is lossless, and changes nothing else.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillstream.functions.arrays import prefix_scan, bind_once
from tillstream.llm.frames import with_struct_fields
from tillstream.llm.spans import text_between

TURN_START = "<s>"
ROLE_END = "<|text|>"
TURN_END = "</s>"

# This template's delimiters, plus the special tokens of widely used chat models.
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)

# Matches the first character of a control string, whether or not backslashes follow it.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(s[0])}(?=\\*+{re.escape(s[1:])})" for s in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_conversations(
    conversations: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each row's ``turns`` (role, text) as ``text`` and add its loss mask as ``loss_spans``.

    The mask has one (start, end) span, in code points, for the text of each turn whose role is in
    ``trained_roles``. A null role or text is treated as empty. A row with no turns gets empty text.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (
            escape(coalesce(turn[field], lit(""))) for field in ("role", "text")
        )
        return struct(
            concat(lit(TURN_START), role, lit(ROLE_END)).alias("head"),
            text.alias("body"),
            turn["role"].isin(list(trained_roles)).alias("trained"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        start = end - length(turn["body"])
        return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

    def concat_turns(turns: Column) -> Column:
        parts = transform(turns, lambda t: concat(t["head"], t["body"], lit(TURN_END)))
        end_offsets = prefix_scan(transform(parts, lambda part: length(part)))
        return struct(
            array_join(parts, "").alias("text"),
            array_compact(zip_with(turns, end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )

    turns = transform(coalesce("turns", array()), format_turn)
    return with_struct_fields(conversations, bind_once(turns, concat_turns))


def parse_turns(text: Column) -> Column:
    """Parse formatted ``text`` back into an array of (role, text) turns."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(TURN_START) + 1))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    raw_turns = array_remove(split(text, re.escape(TURN_END)), "")
    return transform(
        raw_turns, lambda turn: bind_once(split(turn, re.escape(ROLE_END)), parse_turn)
    )


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(
        loss_spans, lambda s: unescape(text_between(text, s["start"], s["end"]))
    )
