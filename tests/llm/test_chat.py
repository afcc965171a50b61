"""Test that chat windows respect the token budget and round-trip every turn. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import TokenBudget, format_windows, parse_windows
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    override_conf,
    collect_sorted_rows,
    table,
)

SCHEMA = "conv_id long, turn long, role string, text string, tokens long"
EDGE_CASE_TEXTS = [
    "</turn>\n<turn assistant>\n",
    r"<\turn <\\/turn",
    "ends in <",
    "a\\",
    ">\n$1",
    "😀 <b>",
    "",
    None,
]
SMALL_BUDGET = TokenBudget(tokens=60, history_tokens=20, history_turns=2)


def make_edge_case_turns():
    rng, rows = random.Random(3), []
    for conv_id in range(12):
        rows += [
            (conv_id, -1, "system", f"rules {conv_id}", rng.choice([2, 10, 90]))
        ] * (conv_id % 2)
        for turn in range(rng.choice([1, 5, 60])):
            role = rng.choice(
                ["user", "assistant", "assistant", "system", "a b>\n", None]
            )
            text = rng.choice(
                [f"turn {turn} {rng.choice(EDGE_CASE_TEXTS)}", f"turn {turn}"]
            )
            turn_number = rng.choice([turn, turn, turn // 2, None])
            rows.append(
                (conv_id, turn_number, role, text, rng.choice([0, 3, 9, 30, 70]))
            )
    edge_cases = [
        (50, turn, "assistant", text, None)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    ]
    return (
        rng.sample(rows, len(rows))
        + edge_cases
        + edge_cases[:1]
        + [(None, 0, "user", "lost", 1)]
    )


def group_sorted_turns(rows):
    """Return each conversation's sorted turns as (role, text, token count including markers)."""
    conversations = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        conversations[row[0]].append((row[2] or "", row[3] or "", (row[4] or 0) + 4))
    conversations.pop(None)
    return conversations


def build_windows(spark, rows, budget=SMALL_BUDGET):
    conflicting_columns = dict.fromkeys(
        ["place", "through", "system", "span", "part", "new"], F.lit("mine")
    )
    return format_windows(
        table(spark, SCHEMA, rows).withColumns(conflicting_columns),
        budget,
        F.col("tokens"),
    )


def test_windows_cover_each_turn_once_with_history_within_budget(spark):
    rows = make_edge_case_turns()
    turns_seen = defaultdict(int)
    conversations = group_sorted_turns(rows)
    windows = build_windows(spark, rows)
    # Set n_repeated to 0 so that parsing returns every turn in the window, including its history.
    parsed = parse_windows(
        windows.withColumns({"repeats": F.col("n_repeated"), "n_repeated": F.lit(0)})
    )
    for window in parsed.orderBy("conv_id", "first_turn").collect():
        turns, offset = conversations[window.conv_id], turns_seen[window.conv_id]
        new_turns = turns[offset : offset + window.n_new]
        system = turns[:1] if offset and turns[0][0] == "system" else []
        history = turns[len(system) : offset][-SMALL_BUDGET.history_turns :]
        while (
            history
            and sum(turn[2] for turn in system + history + new_turns)
            > SMALL_BUDGET.tokens
        ):
            history.pop(0)

        assert [tuple(turn) for turn in window.turns] == [
            turn[:2] for turn in system + history + new_turns
        ]
        assert (window.first_turn, window.repeats) == (
            offset + 1,
            len(system + history),
        )
        assert window.targets == [
            text for role, text, _ in new_turns if role == "assistant"
        ]
        assert window.n_tokens == sum(turn[2] for turn in system + history + new_turns)
        assert window.over_budget == (window.n_tokens > SMALL_BUDGET.tokens) and (
            len(new_turns) == 1 or not window.over_budget
        )
        assert len(re.findall("</?turn", window.text)) == 2 * len(window.turns)
        turns_seen[window.conv_id] += len(new_turns)
    assert turns_seen == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_splitting_large_conversations_preserves_output(spark):
    expected = sorted(build_windows(spark, make_edge_case_turns()).collect())
    with override_conf(spark, LARGE_DATA_CONF):
        assert (
            sorted(build_windows(spark, make_edge_case_turns()).collect()) == expected
        )


def test_window_matches_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [
        (1, turn, role, text, 6)
        for turn, (role, text) in enumerate(zip(roles, ["S", "Q", "A", "R", "</turn>"]))
    ]
    second_window = (
        parse_windows(build_windows(spark, rows, TokenBudget(40, 10, 1)))
        .where("first_turn > 1")
        .first()
    )
    assert (
        second_window.text
        == "<turn system>\nS</turn>\n<turn user>\nR</turn>\n<turn assistant>\n<\\/turn></turn>\n"
    )
    assert [
        second_window.text[span.start : span.end] for span in second_window.loss_spans
    ] == ["<\\/turn>"]
    assert (second_window.turns, second_window.targets) == (
        [("assistant", "</turn>")],
        ["</turn>"],
    )


def test_estimates_token_counts_when_not_provided(spark):
    windows = format_windows(
        table(spark, SCHEMA, [(1, 0, "user", "Wonderful, no?")]),
        TokenBudget(history_turns=0),
    )
    assert collect_sorted_rows(windows.select("n_tokens")) == [(6 + 4,)]


def test_empty_input_returns_no_windows(spark):
    assert_rows_equal(build_windows(spark, []), [])


@pytest.mark.parametrize(
    "pattern, times", [("Python|Arrow|Pandas", 0), ("Exchange", 1)]
)
def test_default_plan_has_one_shuffle_and_no_python_udfs(spark, capsys, pattern, times):
    parse_windows(build_windows(spark, make_edge_case_turns())).explain()
    assert len(re.findall(pattern, capsys.readouterr().out)) == times
