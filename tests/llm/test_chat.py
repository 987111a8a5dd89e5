"""Tests for chat formatting. All conversations here are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from patronage.llm.chat import (
    INSTRUCT_TEMPLATE,
    NAMED_ROLES_TEMPLATE,
    ChatTemplate,
    format_conversations,
    audit_formatted_conversations,
)
from tests.compare import assert_same_rows
from tests.llm.made_up_corpus import with_conflicting_columns


def _create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def _expected_audits(rows):
    normalized_rows = [
        (c, turn is None, turn or 0, role or "", text or "")
        for c, turn, role, text in rows
    ]
    normalized_rows.sort(key=lambda row: (repr(row[0]), row[1:]))
    for conv_id, group in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_formats_text_and_loss_spans(spark):
    rows = [(1, 2, "assistant", "é</s>"), (1, 1, "user", "a\\b"), (1, 3, "tool", "7")]
    formatted_df = format_conversations(
        _create_turns_df(spark, [*rows, (2, 0, "assistant", "ok")])
    )
    assert_same_rows(
        formatted_df.selectExpr("text", "loss_spans.start", "loss_spans.end"),
        [
            (r"[INST]a\\b[/INST]<s>é<\/s></s>[ROLE]tool[/ROLE]7</s>", [20], [26]),
            ("<s>ok</s>", [3], [5]),
        ],
    )


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, NAMED_ROLES_TEMPLATE])
def test_text_containing_control_strings_round_trips(spark, template):
    rng = random.Random(0)
    markers = template.control_strings()
    fragments = [
        *markers,
        *(m[:2] for m in markers),
        *(m[1:] for m in markers),
        "\\",
        "<",
        "[",
        "😀\n",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (n % 60, n, rng.choice(["user", "assistant", generate_text()]), generate_text())
        for n in range(600)
    ]
    audits_df = audit_formatted_conversations(
        format_conversations(_create_turns_df(spark, rows), template), template
    )
    assert_same_rows(audits_df.drop("formatted_chars"), _expected_audits(rows))


def test_handles_edge_cases_and_splits_long_conversations(spark):
    rows = [
        (1, n - 50, "assistant" if n % 2 else "user", f"turn {n}") for n in range(3000)
    ]
    rows += [
        (1, None, "assistant", "last"),
        (2, 0, None, None),
        (3, 0, "assistant", ""),
    ]
    rows += [
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "a"),
        (None, 1, "assistant", "a"),
    ]
    rows += [(4, 0, "assistant", "long é " * 500_000)]
    formatted_df = format_conversations(
        with_conflicting_columns(_create_turns_df(spark, rows)), turns_per_part=100
    )
    assert formatted_df.filter("conv_id = 1").count() == 32
    assert_same_rows(
        audit_formatted_conversations(formatted_df).drop("formatted_chars"),
        _expected_audits(rows),
    )
    assert (
        audit_formatted_conversations(
            format_conversations(_create_turns_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>>"), ("<a<", "<b>"), ("<\\", "<b>"), ("<o>", "<b>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": markers}, ("<o>", "<c>", "<f>"))
