"""Tests for chat rendering and perspective rotation. All dialogues and speakers are synthetic."""

from collections import defaultdict

import pytest

from tests.llm.support import read_sample_rows, table
from tests.support import values
from tillhouse.llm.chat import ChatTemplate, rotate_perspectives
from tillhouse.llm.queries import dialogue_perspectives

SHORT_TEMPLATE = ChatTemplate("<s>", "<e>")


def render(turns, perspective):
    def format_header(speaker):
        return {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={speaker}"
        )

    return "".join(
        f"<|im_start|>{format_header(speaker)}\n{text}<|im_end|>\n"
        for speaker, text in turns
    )


def learned(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_of_three_speakers_is_the_assistant_once(spark):
    turns = [
        ("system", "Be kind"),
        ("Ann", "Hi 😀"),
        ("Bo Ek", "Hey"),
        ("Cy", "Yo"),
        ("Ann", "Bye"),
    ]
    turns_df = table(
        spark, "conversations", [(1, n, *turn) for n, turn in enumerate(turns)][::-1]
    )
    rows = {
        row.perspective: row
        for row in rotate_perspectives(turns_df, SHORT_TEMPLATE).collect()
    }
    assert rows["Ann"].text == (
        "<s>system\nBe kind<e>\n<s>assistant\nHi 😀<e>\n<s>user name=Bo_Ek\nHey<e>\n"
        "<s>user name=Cy\nYo<e>\n<s>assistant\nBye<e>\n"
    )
    assert rows["Ann"].message_mask == [False, True, False, False, True]
    assert {name: learned(row) for name, row in rows.items()} == {
        "Ann": ["Hi 😀<e>", "Bye<e>"],
        "Bo Ek": ["Hey<e>"],
        "Cy": ["Yo<e>"],
    }


def test_sample_matches_reference_rendering(spark, sample_dir):
    dialogues = defaultdict(list)
    for turn in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        dialogues[turn["conv_id"]].append((turn["role"], turn["text"]))
    result = dialogue_perspectives(spark, sample_dir).collect()
    examples = [
        (row.conv_id, row.perspective, row.text, learned(row)) for row in result
    ]
    assert sorted(examples) == sorted(
        (
            conv_id,
            perspective,
            render(turns, perspective),
            [f"{text}<|im_end|>" for s, text in turns if s == perspective],
        )
        for conv_id, turns in dialogues.items()
        for perspective in {speaker for speaker, _ in turns} - {"system"}
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, "A", None),
        (None, 1, "A", "<e><s>system"),
        (None, 1, None, "who"),
        (None, 1, None, "who"),
        (2, 0, "system", "alone"),
    ]
    result = rotate_perspectives(table(spark, "conversations", rows), SHORT_TEMPLATE)
    unknown_turn = "<s>user name=unknown\nwho<e>\n"
    assert values(result, "conv_id", "perspective", "text") == [
        (
            None,
            "A",
            f"{unknown_turn * 2}<s>assistant\n< e>< s>system<e>\n<s>assistant\n<e>\n",
        )
    ]
    assert rotate_perspectives(table(spark, "conversations", [])).count() == 0


@pytest.mark.usefixtures("without_broadcasts")
def test_splits_long_dialogues_into_bounded_parts_without_data_loss(spark, draw):
    turns = [("AB"[n % 2], draw.text(3)) for n in range(400)]
    rows = [
        (conv_id, n, *turn) for conv_id in (None, 1) for n, turn in enumerate(turns)
    ]
    rows += [(2, 0, "A", "short"), (3, 0, "A", "x" * 500_000)]
    result = rotate_perspectives(
        table(spark, "conversations", rows), part_characters=2_440
    )
    parts = defaultdict(list)
    for conv_id, perspective, _, text in values(
        result, "conv_id", "perspective", "part", "text"
    ):
        parts[conv_id, perspective].append(text)
    assert parts.pop((2, "A")) == [render([("A", "short")], "A")]
    assert parts.pop((3, "A")) == [render([("A", "x" * 500_000)], "A")]
    assert parts == {
        (conv_id, perspective): [
            render(turns[start : start + 40], perspective)
            for start in range(0, 400, 40)
        ]
        for conv_id in (None, 1)
        for perspective in "AB"
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_perspective_includes_parts_where_speaker_has_no_turns(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    # These turns are synthetic test data.
    long_text = "x" * 250_000
    dialogues = {
        1: [("system", "Be brief"), ("user", long_text), ("assistant", "No")],
        None: [
            ("system", long_text),
            (None, long_text),
            ("Ann", long_text),
            ("Bo", long_text),
            ("Cy", "Bye"),
        ],
        2: [("system", long_text), ("system", "alone")],
        3: [("Di", "short")],
    }
    rows = [
        (key, n, *turn)
        for key, turns in dialogues.items()
        for n, turn in enumerate(turns)
    ]
    result = rotate_perspectives(table(spark, "conversations", rows)).collect()
    parts_by_perspective = defaultdict(list)
    for row in sorted(result, key=lambda row: row.part):
        parts_by_perspective[row.conv_id, row.perspective].append(row)
    assert {key: len(parts) for key, parts in parts_by_perspective.items()} == {
        **{(1, perspective): 2 for perspective in ("user", "assistant")},
        **{(None, perspective): 5 for perspective in ("Ann", "Bo", "Cy")},
        (3, "Di"): 1,
    }
    for (conv_id, perspective), parts in parts_by_perspective.items():
        turns = [(speaker or "unknown", text) for speaker, text in dialogues[conv_id]]
        assert "".join(part.text for part in parts) == render(turns, perspective)
        assert [flag for part in parts for flag in part.message_mask] == [
            s == perspective for s, _ in turns
        ]
        assert [text for part in parts for text in learned(part)] == [
            f"{text}<|im_end|>" for speaker, text in turns if speaker == perspective
        ]
