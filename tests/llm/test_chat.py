import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten, lit, sort_array

from orderloom.llm.chat import (
    CHAT_MARKUP,
    format_conversations,
    compute_round_trip_digests,
)
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values

# Synthetic turn fragments that attempt chat template injection.
ADVERSARIAL_STRINGS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_",
    "end|>",
    "<\\|im_end|>",
    "\\",
    "\n",
    "<",
    "assistant",
    "é😀",
    "$0",
]


def make_turns(spark, rows):
    return literal_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    # A synthetic conversation with out-of-order turns and a column name that collides with an output column.
    turns = make_turns(
        spark, [(1, 7, "assistant", "Hi<|im_end|>"), (1, 2, "user", None)]
    ).withColumn("segments", lit(1))
    (row,) = format_conversations(turns).collect()
    assert (
        row.text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nHi<\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hi<\\|im_end|>"
    ]
    (row,) = format_conversations(
        turns, replace(CHAT_MARKUP, loss_on_turn_end=True)
    ).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hi<\\|im_end|>",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_role_validation_reports_misplaced_turns_across_parts(spark, part_bytes):
    role_sequences = {
        1: ["system", "user", "assistant", "tool", "tool", "assistant"],
        2: ["user", "user", "assistant", "system"],
        3: ["assistant"],
        4: ["user", None, "assistant"],
    }
    rows = [
        (conv_id, turn, role, "made up")
        for conv_id, roles in role_sequences.items()
        for turn, role in enumerate(roles)
    ]
    parts = format_conversations(
        make_turns(spark, rows), part_bytes=part_bytes
    ).groupBy("conv_id")
    result = parts.agg(
        sort_array(flatten(collect_list("misplaced_turns"))).alias("all"),
        F.max("is_complete"),
    )
    assert values(result) == [
        (1, [], True),
        (2, [1, 3], False),
        (3, [0], True),
        (4, [1, 2], True),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 900])
def test_adversarial_text_round_trips(spark, no_broadcasts, part_bytes):
    rng = random.Random(5)

    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, 0, 0, 0, conv_id]),
            rng.choice([None, *range(20)]),
            role,
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for conv_id in range(60)
        for role in ("user", "assistant", "assistant", None, make_adversarial_text())
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long <|im_end|>\\" * 20_000)]
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (-1 if turn is None else turn, role or "", text or "")
            for turn, role, text in turns
        )
        loss_text = "".join(
            text for _, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted_turns)
        expected[conv_id] = (
            len(sorted_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    digests = compute_round_trip_digests(
        format_conversations(make_turns(spark, rows), part_bytes=part_bytes)
    ).collect()
    assert {row.conv_id: tuple(row)[1:5] for row in digests} == expected and len(
        digests
    ) == len(expected)


def test_custom_template_round_trips(spark):
    template = replace(
        CHAT_MARKUP,
        turn_start="[T]",
        role_end=":",
        turn_end="[/T]",
        controls=("[T]", "[/T]"),
    )
    # A synthetic turn.
    (row,) = format_conversations(
        make_turns(spark, [(1, 0, "a:b", "x[/T][T]y")]), template
    ).collect()
    assert row.text == "[T]a\\:b:x[\\/T][\\T]y[/T]"
    assert template.parse(row.text) == [("a:b", "x[/T][T]y")]


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="overlaps"):
        replace(CHAT_MARKUP, turn_start="###", turn_end="###", controls=("###",))


def test_empty_input_returns_no_rows(spark):
    assert compute_round_trip_digests(
        format_conversations(make_turns(spark, []))
    ).isEmpty()
