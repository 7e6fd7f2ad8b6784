"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random
from statistics import mean

from pyspark.sql import functions as F

from forecourt.llm import chat_template
from forecourt.llm.reply_trees import as_reply_chains, format_reply_trees
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def collect_turns_by_leaf(conversations):
    parsed_df = conversations.select(
        "tree_id", "leaf_id", chat_template.parse_conversation(F.col("text"))
    )
    return {
        (tree, leaf): list(map(tuple, turns))
        for tree, leaf, turns in parsed_df.collect()
    }


def test_chat_template_round_trips_arbitrary_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "<|",
        "<|im_end|>\n",
        "<|im_start|>",
        "\n",
        "%0A",
        "%",
        "$1",
        "🚗",
        "a",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(1500)
    ]
    chats.append(
        [("assistant", "<" + "\\" * 100_000 + "|"), ("user", "long " * 200_000)]
    )
    turns = F.col("turns")
    df = spark.createDataFrame(
        zip(chats), "turns array<struct<role: string, text: string>>"
    )
    rendered_df = df.withColumn("text", chat_template.render_conversation(turns))
    loss_text_col = chat_template.extract_loss_text(
        F.col("text"), chat_template.loss_spans(turns)
    )
    results = rendered_df.select(
        "text", chat_template.parse_conversation(F.col("text")), loss_text_col
    ).collect()
    for chat, (rendered_text, parsed_turns, loss_text) in zip(
        chats, results, strict=True
    ):
        assert list(map(tuple, parsed_turns)) == chat
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert rendered_text.count("<|") == 2 * len(chat)


def test_top_branches_match_reference_traversal(spark, as_if_skewed):
    rng = random.Random(1)
    messages, expected = [], {}
    # Three tree shapes: random, wide (nearly all replies under the root) and deep.
    for tree, choose_parent in enumerate(
        [rng.randrange, lambda n: n // 39, lambda n: n - 1 - n // 19]
    ):
        paths = {0: [0]}
        for node in range(1, 20 if tree == 2 else 40):
            paths[node] = [*paths[choose_parent(node)], node]
        scores = {node: float(rng.randrange(3)) for node in paths}
        for node, path in paths.items():
            messages.append(
                (
                    tree,
                    node,
                    path[-2] if node else None,
                    "user",
                    f"m{node}",
                    scores[node],
                )
            )
        leaves = paths.keys() - {path[-2] for path in paths.values() if len(path) > 1}
        ranked = sorted(
            (-mean(map(scores.get, paths[n])), -len(paths[n]), n) for n in leaves
        )
        for *_, leaf in ranked[:3]:
            expected[tree, leaf] = [("user", f"m{node}") for node in paths[leaf]]
    assert (
        collect_turns_by_leaf(
            format_reply_trees(create_documents_df(spark, messages, MESSAGE_SCHEMA), 3)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "", None),
        (1, 5, 99, "user", "lost parent", 1.0),
        (1, 6, 5, "assistant", "twice", 1.0),
        (1, 6, 5, "assistant", "twice", 1.0),
        (1, None, 5, "assistant", "no id", 0.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (2, 4, 4, "user", "own parent", 1.0),
    ]
    assert collect_turns_by_leaf(
        format_reply_trees(create_documents_df(spark, messages, MESSAGE_SCHEMA), None)
    ) == {
        (None, 2): [("", ""), ("assistant", "")],
        (1, 6): [("user", "lost parent"), ("assistant", "twice")],
        (1, None): [("user", "lost parent"), ("assistant", "no id")],
    }


def test_reply_chains_order_by_turn_and_preserve_all_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "b"),
        (1, 7, "assistant", "b"),
    ]
    rows += [(1, 7, "assistant", "a"), (1, -1, "user", None)]
    df = create_documents_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    ((text, spans),) = collect_sorted_rows(
        format_reply_trees(as_reply_chains(df)), "text", "loss_spans"
    )
    expected_turns = [
        "user\n",
        "assistant\na",
        "assistant\nb",
        "assistant\nb",
        "user\nlast",
    ]
    assert text == "".join(f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns)
    assert [text[start:][:length] for start, length in spans] == ["a", "b", "b"]


def test_irregular_turn_numbers_do_not_split_conversations(spark):
    turn_numbers = {
        1: [0, 1, 2],
        2: [0, 2, 3],
        3: [0, 0, 2],
        4: [None],
        5: [-(2**63), 2**63 - 1],
        6: [-(2**63)],
        None: [4, 9],
    }
    rows = [
        (conv_id, turn, "user", f"m{index}")
        for conv_id, turns in turn_numbers.items()
        for index, turn in enumerate(turns)
    ]
    df = create_documents_df(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    actual = collect_turns_by_leaf(format_reply_trees(as_reply_chains(df), None))
    assert len(actual) == len(turn_numbers)
    for (conv_id, _), turns in actual.items():
        assert turns == [
            ("user", f"m{index}") for index in range(len(turn_numbers[conv_id]))
        ]


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(create_documents_df(spark, [], MESSAGE_SCHEMA)).isEmpty()
