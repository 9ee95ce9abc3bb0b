"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest

from reelrank.llm.preferences import ChatTemplate, format_pairs, format_preferences
from reelrank.sources.literals import create_literal_df
from tests.helpers import get_physical_plan

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def format_preference_pair(spark, chosen, rejected, **options):
    schema = "conv_id bigint, turn bigint, role string, text string, chosen string, page string"
    sides = (
        create_literal_df(spark, [(*row, "x", "y") for row in rows], schema)
        for rows in (chosen, rejected)
    )
    return format_preferences(*sides, **options)


def get_trainable_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_turns_are_rendered_once_and_only_responses_are_trainable(spark):
    prompt_turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        *prompt_turns,
        (1, 3, "assistant", "4 😀"),
        (1, 4, "user", "Sure?"),
        (1, 5, "assistant", "Yes"),
    ]
    result = format_preference_pair(
        spark,
        chosen,
        [*prompt_turns, (1, 3, "assistant", "5"), (1, 4, "user", "Sure?")],
    )
    [row] = result.collect()
    assert row.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in prompt_turns
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nSure?<|im_end|>\n"
    )
    assert get_trainable_spans(row, "chosen") == ["4 😀<|im_end|>\n", "Yes<|im_end|>\n"]
    assert get_trainable_spans(row, "rejected") == ["5<|im_end|>\n"]
    assert (row.n_prompt_turns, row.differs) == (3, True)
    assert "Python" not in get_physical_plan(result)


@pytest.mark.parametrize("page_turns", [2, 1024])
def test_random_pairs_match_reference_for_any_page_size(spark, page_turns):
    rng = random.Random(0)

    def generate_turns(max_turns):
        count = rng.randint(0, max_turns)
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "b", ""]))
            for _ in range(count)
        ]

    def render(turns):
        return "".join(f"[{role}]{text};" for role, text in turns)

    pairs = [
        (prefix + generate_turns(3), prefix + generate_turns(3))
        for prefix in (generate_turns(5) for _ in range(300))
    ]
    sides = (
        [
            (i, n, *turn)
            for i, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    pages = defaultdict(list)
    for row in sorted(
        format_preference_pair(
            spark, *sides, template=SIMPLE_TEMPLATE, page_turns=page_turns
        ).collect()
    ):
        pages[row.conv_id].append(row)
    for conv_id, pair in enumerate(pairs):
        n_shared = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(*pair, strict=False),
                )
            )
        )
        assert "".join(row.prompt for row in pages[conv_id]) == render(
            pair[0][:n_shared]
        )
        for row in pages[conv_id]:
            end = (row.page + 1) * page_turns
            assert row.differs == (pair[0][:end] != pair[1][:end])
        for side, side_turns in zip(("chosen", "rejected"), pair, strict=True):
            responses = [
                f"{text};"
                for role, text in side_turns[n_shared:]
                if role == "assistant"
            ]
            assert "".join(row[side] for row in pages[conv_id]) == render(
                side_turns[n_shared:]
            )
            assert [
                text
                for row in pages[conv_id]
                for text in get_trainable_spans(row, side)
            ] == responses


def test_long_conversation_is_paginated(spark, outgrown):
    chosen = [(1, turn, "assistant", "x") for turn in range(3000)]
    rows = sorted(
        format_preference_pair(
            spark, chosen, chosen[:1500], template=SIMPLE_TEMPLATE
        ).collect()
    )
    assert [(row.page, row.n_prompt_turns, len(row.chosen_mask)) for row in rows] == [
        (0, 1024, 0),
        (1, 476, 548),
        (2, 0, 952),
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    shared_turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    shared_turns += [
        (1, None, None, None),
        (None, 0, "user", "lost"),
        (3, 0, "user", long_text),
    ]
    chosen = [*shared_turns, (3, 1, "assistant", None), (2, -1, "assistant", "alone")]
    rows = format_preference_pair(
        spark, chosen, shared_turns, template=SIMPLE_TEMPLATE
    ).collect()
    assert {
        row.conv_id: (row.prompt, row.chosen, row.rejected, row.differs) for row in rows
    } == {
        1: ("[unknown];[user]a;[user]b;", "", "", False),
        2: ("", "[assistant]alone;", "", True),
        3: (f"[user]{long_text};", "[assistant];", "", True),
    }


def test_format_pairs_does_not_shuffle(spark):
    turns_type = "array<struct<role string, text string>>"
    row = (None, [("user", "Hi"), ("assistant", None)], [("user", "Hi"), None], "old")
    schema = (
        f"conv_id bigint, chosen {turns_type}, rejected {turns_type}, prompt string"
    )
    result = format_pairs(
        create_literal_df(spark, [row, row, (1, None, [], "old")], schema),
        SIMPLE_TEMPLATE,
    )
    assert [(row.prompt, row.chosen, row.rejected) for row in result.collect()] == [
        *[("[user]Hi;", "[assistant];", "[unknown];")] * 2,
        ("", "", ""),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert format_preference_pair(spark, [], []).collect() == []
