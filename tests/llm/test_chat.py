"""Tests for reply tree branch selection and chat template round trips, using synthetic turns."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import rows
from tests.llm import corpus
from tillstream.llm import chat_template
from tillstream.llm.chat_template import CONTROL_STRINGS, format_conversations
from tillstream.llm.queries import chat_audit
from tillstream.llm.reply_trees import select_best_branches
from tillstream.session import overridden

TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def make_messages(spark, data):
    ids = dict.fromkeys(["tree_id", "message_id", "parent_id"], pa.int64())
    return corpus.table(
        spark, data, **ids, role=pa.string(), text=pa.string(), score=pa.float64()
    )


def make_turns(spark, data):
    int_fields = dict.fromkeys(["conv_id", "turn"], pa.int64())
    return corpus.table(spark, data, **int_fields, role=pa.string(), text=pa.string())


def ranked_paths(tree):
    by_id = {message[1]: message for message in tree}
    paths = []
    for leaf in by_id.keys() - {message[2] for message in tree}:
        path = [by_id[leaf]]
        while path[0][2] in by_id:
            path.insert(0, by_id[path[0][2]])
        mean_score = sum(message[5] for message in path) / len(path)
        paths.append((-mean_score, -len(path), leaf, [message[4] for message in path]))
    return sorted(paths)


@pytest.mark.parametrize("per_tree", [2, None])
def test_best_branches_match_reference_traversal(spark, per_tree):
    rng = random.Random(10)
    parents_by_tree = {
        0: [None],
        1: [None, *range(32)],
        2: [None, *[0] * 200],
        3: [None, *(rng.randrange(max(n - 4, 0), n) for n in range(1, 60))],
        4: [None, 0, 999, 2, 2],
    }
    trees = {
        tree: [
            (tree, n, parent, "user", f"{tree}.{n}", rng.randrange(3))
            for n, parent in enumerate(parents)
        ]
        for tree, parents in parents_by_tree.items()
    }
    messages_df = make_messages(
        spark, [message for tree in trees.values() for message in tree]
    )
    with overridden(spark, corpus.MANY_TASKS_CONF if per_tree else {}):
        branches_df = select_best_branches(messages_df, per_tree)
        actual = rows(branches_df, "tree_id", "place", "leaf_id", "score", "turns.text")
    assert actual == [
        (tree_id, rank, leaf, -score, texts)
        for tree_id, tree in trees.items()
        for rank, (score, _, leaf, texts) in enumerate(ranked_paths(tree)[:per_tree], 1)
    ]


def test_branch_selection_handles_nulls_duplicates_and_cycles(spark):
    data = [
        (1, 1, None, None, None, None),
        (1, 2, 1, "bot", "worse", 1),
        (1, 2, 1, "bot", "hi", 4),
        (1, 3, 1, "bot", "nan", float("nan")),
        (1, None, 1, "bot", "nameless", 9),
        (None, 1, None, "bot", "treeless", 0),
        *(
            (2, message, parent, "bot", "in circles", 0)
            for message, parent in [(1, 2), (2, 1)]
        ),
    ]
    extra_cols = {
        name: lit("mine") for name in ("place", "length", "above", "turns", "content")
    }
    branches_df = select_best_branches(
        make_messages(spark, data * 2).withColumns(extra_cols), None
    )
    assert rows(
        branches_df, "tree_id", "place", "score", "turns.role", "turns.text"
    ) == [
        (1, 1, 2.0, ["", "bot"], ["", "hi"]),
        (1, 2, 0.0, ["", "bot"], ["", "nan"]),
    ]


def test_template_round_trips_turns_and_escapes_control_strings(spark):
    rng = random.Random(11)
    parts = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "$1",
        "\n",
        "\U0001f381",
        "a",
    ]

    def make_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    def make_turn():
        return {
            "role": rng.choice(["assistant", "user", make_text()]),
            "text": make_text(),
        }

    conversations = [[make_turn() for _ in range(i % 7)] for i in range(500)]
    conversations.append(
        [{"role": "assistant", "text": corpus.prose(n, 300)} for n in range(700)]
    )
    df = corpus.table(
        spark, enumerate(conversations), number=pa.int64(), turns=TURNS_TYPE
    )
    text = col("text")
    result_df = format_conversations(df.withColumn("text", lit("mine"))).select(
        "number",
        text,
        chat_template.parse_turns(text),
        chat_template.extract_masked_texts(text, col("loss_spans")),
    )
    for turns, (_, rendered, parsed, masked) in zip(
        conversations, rows(result_df), strict=True
    ):
        assert parsed == turns
        assert masked == [turn["text"] for turn in turns if turn["role"] == "assistant"]
        assert sum(map(rendered.count, CONTROL_STRINGS)) == 3 * len(turns)


def test_audit_keeps_all_rows_in_turn_order_without_python_udfs(spark, plan_of):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data = [(1, 7, "assistant", "é</s>"), (1, None, None, "last"), (1, 2, "user", None)]
    audit_df = chat_audit(make_turns(spark, [*data, data[0], (2, 0, "user", "hi")]))
    transcript = "user\n\n" + "assistant\né</s>\n" * 2 + "\nlast\n"
    assert not re.search("Python|Arrow|Pandas", plan_of(audit_df))
    assert rows(audit_df) == [
        (1, 4, hash_text(transcript), 10, hash_text("é</s>" * 2), 98),
        (2, 1, hash_text("user\nhi\n"), 0, hash_text(""), len("<s>user<|text|>hi</s>")),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert rows(chat_audit(make_turns(spark, []))) == []
