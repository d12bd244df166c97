"""Tests of reply-tree branches against a leaf-to-root traversal. All chat turns are synthetic."""

import math
import random
import re
from statistics import mean

import pytest
from pyspark.sql.functions import col

from kitsplit.llm.chat_template import ChatTemplate
from kitsplit.llm.reply_trees import chain_turns, format_reply_trees
from tests.compare import get_physical_plan
from tests.llm.made_up import table, with_conflicting_columns
from tests.shop import create_large_input_session

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_branches(formatted_df) -> list[tuple]:
    """Return the conversation ID, turns and loss-span texts for each branch."""
    parsed_df = formatted_df.orderBy("conv_id", "rank").select(
        "conv_id", TEMPLATE.parse("text"), TEMPLATE.masked("text", "loss_spans")
    )
    return [
        (conv_id, [*map(tuple, turns)], loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    ]


def test_escape_removes_control_tokens_and_round_trips(spark):
    control_tokens = [
        TEMPLATE.start,
        TEMPLATE.separator,
        TEMPLATE.end,
        *TEMPLATE.reserved,
    ]
    fragments = [
        *control_tokens,
        *[token[1:] for token in control_tokens],
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "é",
    ]
    rng = random.Random(0)
    texts = [
        "a < b \\ [c]",
        *("".join(rng.choices(fragments, k=6)) for _ in range(2000)),
    ]
    escaped_col = TEMPLATE.escape(col("text"))
    input_df = table(spark, zip(texts), "text string")
    rows = input_df.select(escaped_col, TEMPLATE.unescape(escaped_col)).collect()
    assert rows[0][0] == texts[0]
    assert [unescaped for _, unescaped in rows] == texts
    assert not any(token in escaped for escaped, _ in rows for token in control_tokens)


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(start="<<SYS>>")


def test_returns_all_branches_ranked_by_mean_score(any_size):
    rng = random.Random(1)
    rows, expected = [], []
    for conv_id in range(4):
        parents = [None, *(rng.randrange(i) for i in range(1, 14))]
        scores = [float(rng.randrange(3)) for _ in parents]
        turns = [(rng.choice(["user", "assistant"]), f"é{i}<|end|>") for i in range(14)]
        rows += [(conv_id, i, parents[i], scores[i], *turns[i]) for i in range(14)]
        paths = [[leaf] for leaf in range(14) if leaf not in parents]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[i] for i in path), -len(path), path[-1])
        )
        for branch in ([turns[i] for i in path] for path in paths):
            expected.append(
                (
                    conv_id,
                    branch,
                    [text for role, text in branch if role == "assistant"],
                )
            )
    assert (
        parse_formatted_branches(
            format_reply_trees(table(any_size, rows, MESSAGES_SCHEMA), branches=None)
        )
        == expected
    )


def test_texts_are_shuffled_once(spark, capsys):
    rows = [(1, 1, None, 0.0, "user", "a"), (1, 2, 1, 0.0, "assistant", "b")]
    format_reply_trees(table(spark, rows, MESSAGES_SCHEMA)).explain("formatted")
    exchanges = re.findall(r"\d\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum("text#" in exchange or "marked#" in exchange for exchange in exchanges) == 1
    )


def test_handles_skewed_tree_sizes(spark):
    rows = [(conv_id, 0, None, 0.0, "user", "q") for conv_id in (None, 1, 2)]
    rows += [(None, i, 0, float(i), "assistant", f"a{i}") for i in range(1, 400)]
    formatted_df = format_reply_trees(
        table(create_large_input_session(spark), rows, MESSAGES_SCHEMA), branches=2
    )
    assert parse_formatted_branches(formatted_df) == [
        *[
            (None, [("user", "q"), ("assistant", reply)], [reply])
            for reply in ("a399", "a398")
        ],
        *[(conv_id, [("user", "q")], []) for conv_id in (1, 2)],
    ]


def test_handles_malformed_trees_and_empty_input(spark):
    rows = [
        (None, 1, 99, None, None, None),
        (None, None, 1, None, "assistant", ""),
        (1, 1, 1, None, "user", "root"),
        (1, 2, 1, math.nan, "assistant", "unscored"),
        (1, 3, 1, -5.0, "assistant", "scored"),
        (1, 3, 1, -5.0, "assistant", "scored"),
        *[
            (1, message_id, parent_id, 9.0, "user", "cycle")
            for message_id, parent_id in [(7, 8), (8, 7), (9, 8)]
        ],
    ]
    messages_df = with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "node", "leaf", "rank"
    )
    assert parse_formatted_branches(format_reply_trees(messages_df)) == [
        (None, [("", ""), ("assistant", "")], [""]),
        (1, [("user", "root"), *[("assistant", "scored")] * 2], ["scored"] * 2),
    ]
    assert format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).collect() == []


def test_linear_conversations_keep_all_turns_in_order_without_python_udfs(spark):
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(70)]
    rows = [(1, 3 * i - 9, *turn) for i, turn in enumerate(turns)]
    long_text = "long " * 300_000
    rows += [(2, None, "user", "last"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    rows.append((2, 1, "tool", long_text))
    turns_df = table(
        spark, reversed(rows), "conv_id long, turn long, role string, text string"
    )
    formatted_df = format_reply_trees(*chain_turns(turns_df))
    assert not any(
        keyword in get_physical_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert parse_formatted_branches(formatted_df) == [
        (1, turns, [text for _, text in turns[1::2]]),
        (2, [("user", "a"), ("user", "b"), ("tool", long_text), ("user", "last")], []),
    ]
