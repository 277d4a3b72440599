"""Round-trip tests for chat windows. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from findspot.llm.chat import format_conversations, extract_loss_texts, parse_turns
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_physical_plan, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST] ",
    " [/INST]",
    "[REPLY] ",
    "[ROLE] ",
    " [TEXT] ",
    "[\\SYS]",
    *"\\<[\n😀 ",
]


def test_long_conversation_repeats_system_turn_and_masks_history_from_loss(spark):
    turns = [
        ("system", "S"),
        ("user", "aa"),
        ("assistant", "bb"),
        ("user", "cc"),
        ("assistant", "d"),
    ]
    turns.append(("user", "e" * 30))
    turns_df = create_small_dataframe(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA
    )
    windows = format_conversations(
        turns_df, budget=17, history=4, count_tokens=F.length
    )
    assert [row[2:] for row in sorted(collect_rows(windows))] == [
        (
            "<s>[SYS] S [/SYS][INST] aa [/INST][REPLY] bb </s>",
            [{"start": 42, "end": 44}],
            0,
            13,
            False,
        ),
        (
            "<s>[SYS] S [/SYS][REPLY] bb </s>[INST] cc [/INST][REPLY] d </s>",
            [{"start": 57, "end": 58}],
            2,
            16,
            False,
        ),
        (f"<s>[SYS] S [/SYS][INST] {'e' * 30} [/INST]", [], 1, 37, True),
    ]
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(windows))
    assert get_physical_plan(windows.select("*")).count(") Exchange") == 1


@pytest.mark.parametrize(
    ("budget", "history", "broadcasts"), [(60, 20, True), (25, 0, True), (3, 9, False)]
)
def test_turns_round_trip_exactly_once_and_windows_respect_token_budget(
    spark, request, budget, history, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(budget)
    roles = ["user", "assistant", "assistant", "system", "tool", None, " [TEXT] </s>"]
    rows = []
    for text in [
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(700)
        ),
        *EDGE_CASE_TEXTS,
    ]:
        conv_id, index = max(0, rng.randrange(-30, 90)), rng.choice(
            [None, 0, 1, rng.randrange(-9000, 20_000)]
        )
        rows.append((conv_id, index, rng.choice(roles), text))
    rows += [
        *rows[:20],
        (100, 0, "system", "alone"),
        (101, 0, "system", "twice"),
        (101, 0, "system", "twice"),
    ]
    turns_df = create_small_dataframe(
        spark, [*rows, (None, 0, "user", "lost")], TURN_SCHEMA
    ).selectExpr("*", "1 AS start", "2 AS window")
    formatted = format_conversations(turns_df, budget, history)
    assert sorted(
        collect_rows(format_conversations(turns_df, budget, history, turns_per_task=5))
    ) == sorted(collect_rows(formatted))
    windows = formatted.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "learnt": extract_loss_texts(F.col("text"), F.col("loss_spans")),
        }
    )

    expected = defaultdict(list)
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    sorted_rows = sorted(
        (conv_id, i is None, i or 0, role or "", text or "")
        for conv_id, i, role, text in rows
    )
    for conv_id, _, _, role, text in sorted_rows:
        expected[conv_id].append((role, text))
    for row in sorted(windows.collect()):
        num_pinned = int(expected[row.conv_id][0][0] == "system")
        history_turns = row.turns[num_pinned : row.repeated_turns]
        assert row.turns[:num_pinned] == expected[row.conv_id][:num_pinned]
        assert (
            not history_turns
            or history_turns == turns[row.conv_id][-len(history_turns) :]
        )
        assert row.over_budget == (row.n_tokens > budget) and (
            not row.over_budget or len(row.turns) <= num_pinned + 1
        )
        turns[row.conv_id] += row.turns[row.repeated_turns :]
        loss_texts[row.conv_id] += row.learnt
    assert turns == expected
    assert loss_texts == {
        conv_id: [text for role, text in messages if role == "assistant"]
        for conv_id, messages in expected.items()
    }


def test_empty_input_produces_no_windows(spark):
    assert (
        format_conversations(create_small_dataframe(spark, [], TURN_SCHEMA)).count()
        == 0
    )
