"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from pressbox.llm.preference import (
    ChatTemplate,
    format_pairs,
    format_turns,
    label_turns,
)
from tests.builders import index_by_key, records
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    add_conflicting_columns,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
TURN_ROWS_SCHEMA = "pair_id long, side string, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", "]", "|", " ", learned_role="a", missing_role="?")


def get_loss_mask_texts(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_formats_pair_with_default_template(spark):
    prompt_turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    pair = (
        1,
        [*prompt_turns, ("assistant", "4 🙂")],
        [*prompt_turns, ("assistant", "5")],
    )
    result = format_pairs(
        add_conflicting_columns(spark.createDataFrame([pair, pair], PAIRS_SCHEMA))
    )
    row, duplicate = records(result)
    assert row == duplicate
    assert row["prompt"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row["chosen"] == "<|im_start|>assistant\n4 🙂<|im_end|>\n"
    assert get_loss_mask_texts(row, "chosen") + get_loss_mask_texts(
        row, "rejected"
    ) == ["4 🙂<|im_end|>", "5<|im_end|>"]
    assert (row["shared_turns"], row["trainable"]) == (4, True)
    assert_preserves_conflicting_columns(result)


def test_splits_prompt_where_chosen_and_rejected_diverge(spark):
    question = ("u", "q")
    yes = ("a", "y")
    no = ("a", "n")
    long_text = "x" * 500_000
    cases = [
        ([question, yes], [question, yes], "[u]q| [a]y| ", [], []),
        ([question], [question, no], "[u]q| ", [], ["n|"]),
        (
            [question, yes, question, yes],
            [question, no, question, yes],
            "[u]q| ",
            ["y|", "y|"],
            ["n|", "y|"],
        ),
        ([("a", "q")], [question], "", ["q|"], []),
        ([(None, None), yes], [None, ("a", None)], "[?]| ", ["y|"], ["|"]),
        ([("u", "| [a]fake"), ("a", long_text)], None, "", [f"{long_text}|"], []),
        (None, [], "", [], []),
    ]
    pairs = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], PAIRS_SCHEMA
    )
    actual = index_by_key(format_pairs(pairs, SHORT_TEMPLATE), "pair_id")
    for n, (_, _, prompt, chosen, rejected) in enumerate(cases):
        row = actual[n]
        assert (row["prompt"], row["trainable"]) == (prompt, bool(chosen and rejected))
        assert (
            get_loss_mask_texts(row, "chosen"),
            get_loss_mask_texts(row, "rejected"),
        ) == (chosen, rejected)


def test_format_turns_handles_gaps_ties_nulls_and_duplicates(spark):
    rows = [
        (1, "chosen", 9, "a", "y"),
        (1, "chosen", None, "u", "q"),
        (1, "chosen", 9, "a", "x"),
    ]
    rows += [(1, "rejected", 0, "u", "q")] * 2 + [(1, "rejected", 1, "a", "n")]
    rows += [(None, "chosen", 0, "u", "lost"), (1, None, 0, "u", "lost")]
    (row,) = records(
        format_turns(
            add_conflicting_columns(spark.createDataFrame(rows, TURN_ROWS_SCHEMA)),
            SHORT_TEMPLATE,
        )
    )
    assert (row["prompt"], row["chosen"], row["rejected"]) == (
        "[u]q| ",
        "[a]x| [a]y| ",
        "[a]n| ",
    )


@pytest.fixture(scope="module")
def conversations() -> dict[tuple[int, str], list[tuple]]:
    """Generate pairs that diverge early, late or never, some with thousands of turns."""
    rng = random.Random(1)

    def generate_turns(count: int) -> list[tuple]:
        return [
            (rng.choice("ua"), rng.choice(["", "é🙂", "| [a]"])) for _ in range(count)
        ]

    sizes = [(1024, 2, 2), (1, 1025, 1025), (256, 512, 0), (3000, 0, 0)]
    sizes += [tuple(rng.choices(range(1, 4), k=3)) for _ in range(60)]
    turns_by_key = {}
    for pair_id, (n_shared, n_chosen, n_rejected) in enumerate(sizes):
        prompt_turns = generate_turns(n_shared)
        turns_by_key[pair_id, "chosen"] = prompt_turns + generate_turns(n_chosen)
        turns_by_key[pair_id, "rejected"] = prompt_turns + generate_turns(n_rejected)
    return turns_by_key


@pytest.fixture(scope="module")
def turn_rows(spark, conversations):
    rows = [
        (*key, 3 * n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows + rows[:5], TURN_ROWS_SCHEMA)


def test_formats_one_row_per_pair_regardless_of_length(turn_rows, conversations):
    def render_turns(turns: list[tuple]) -> str:
        return "".join(f"[{role}]{text}| " for role, text in turns)

    actual = index_by_key(format_turns(turn_rows, SHORT_TEMPLATE), "pair_id")
    for (pair_id, side), turns in conversations.items():
        row = actual[pair_id]
        prompt_turns = commonprefix(
            [conversations[pair_id, side_name] for side_name in ("chosen", "rejected")]
        )
        completion_turns = turns[len(prompt_turns) :]
        assert (row["shared_turns"], row["prompt"]) == (
            len(prompt_turns),
            render_turns(prompt_turns),
        )
        assert row[side] == render_turns(completion_turns)
        assert get_loss_mask_texts(row, side) == [
            f"{text}|" for role, text in completion_turns if role == "a"
        ]


def test_concatenated_labeled_turns_match_formatted_pairs(turn_rows):
    turns = records(label_turns(turn_rows, SHORT_TEMPLATE).orderBy("number"))
    for pair in records(format_turns(turn_rows, SHORT_TEMPLATE)):
        for section in ("prompt", "chosen", "rejected"):
            section_turns = [
                t
                for t in turns
                if (t["pair_id"], t["section"]) == (pair["pair_id"], section)
            ]
            assert "".join(turn["text"] for turn in section_turns) == pair[section]
            mask_texts = [
                t["text"][span["start"] : span["end"]]
                for t in section_turns
                for span in t["mask"]
            ]
            assert section == "prompt" or mask_texts == get_loss_mask_texts(
                pair, section
            )


def test_handles_empty_input(spark):
    assert format_pairs(spark.createDataFrame([], PAIRS_SCHEMA)).collect() == []
    assert format_turns(spark.createDataFrame([], TURN_ROWS_SCHEMA)).collect() == []
    assert label_turns(spark.createDataFrame([], TURN_ROWS_SCHEMA)).collect() == []
