"""Tests for chat templates and the role state machine. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmeter.llm import chat
from fieldmeter.llm.chat import Template, format_conversations, audit_round_trip
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset

HEADING_TEMPLATE = Template(
    opener="### ", role_end=": ", closer="\n\n", separator="", escape="%"
)
TEXT_FRAGMENTS = [*"\\<>#% :\n;a", "5c", "<turn>", "</turn>", "### ", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, rows):
    return create_local_df(
        spark, list(rows), "conv_id long, turn long, role string, text string"
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


@settings(max_examples=500)
@given(
    st.sampled_from([Template(), HEADING_TEMPLATE]),
    st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), max_size=3),
)
def test_turns_round_trip_without_marker_injection(template, turns):
    segments = [template.segments(role, text) for role, text in turns]
    assert (
        list(
            template.parse(
                "".join(segment.text for turn in segments for segment in turn)
            )
        )
        == turns
    )
    markers = (template.opener, template.closer, *template.reserved)
    assert not any(marker in turn[1].text for turn in segments for marker in markers)


def test_loss_mask_follows_template_config():
    assert Template().segments("assistant", "a</turn>") == [
        ("<turn>assistant\n", False),
        ("a\\3c;/turn>", True),
        ("</turn>", False),
        ("\n", False),
    ]
    template = replace(Template(), loss_on_closer=True)
    assert [segment.loss for segment in template.segments("assistant", "")] == [
        False,
        True,
        True,
        False,
    ]
    assert not any(segment.loss for segment in template.segments("user", "hi"))


@pytest.mark.parametrize(
    "mistake",
    [{"opener": ""}, {"escape": "<"}, {"closer": "end"}, {"final_states": ("lost",)}],
)
def test_rejects_invalid_template(mistake):
    with pytest.raises(ValueError):
        Template(**mistake)


@pytest.mark.parametrize("block_turns", [2, 128])
def test_turn_order_validation_is_independent_of_block_size(
    spark, monkeypatch, as_if_large, block_turns
):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block_turns)
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    valid_prefix_lengths = {
        "suata": 5,
        "uau": 3,
        "a": 0,
        "uauuaua": 3,
        "uasua": 2,
        "ua" * 300: 600,
    }
    turns = [
        (conv_id, codes, pos)
        for conv_id, codes in enumerate(valid_prefix_lengths)
        for pos in range(len(codes))
    ]
    rows = [
        (conv_id, pos - 3, roles[codes[pos]], "hi") for conv_id, codes, pos in turns
    ]
    formatted_df = format_conversations(make_turns_df(spark, reversed(rows)))
    expected = [
        (conv_id, pos, pos < valid_prefix_lengths[codes])
        for conv_id, codes, pos in turns
    ]
    assert to_multiset(
        formatted_df.selectExpr("conv_id", "position", "state IS NOT NULL")
    ) == to_multiset(expected)
    audit_flags = [
        (row.in_order, row.complete)
        for row in sorted(audit_round_trip(formatted_df).collect())
    ]
    assert audit_flags == [
        (True, True),
        (True, False),
        (False, False),
        (False, False),
        (False, False),
        (True, True),
    ]


def test_formats_nulls_ties_and_duplicates_in_deterministic_order(spark):
    long_text = "é\\" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (1, 1, "assistant", long_text),
        (None, 0, "user", "again"),
        (None, 0, "user", "again"),
    ]
    audit_df = audit_round_trip(
        format_conversations(with_clashing_columns(make_turns_df(spark, rows)))
    )
    transcript = f"\n\nuser\na\nuser\nb\nassistant\n{long_text}\nassistant\nlast\n"
    assert to_multiset(audit_df.drop("in_order", "complete")) == to_multiset(
        [
            (
                1,
                5,
                digest(transcript),
                400_004,
                digest(long_text + "last"),
                5 * 15 + 26 + 6 + 1_000_000,
            ),
            (None, 2, digest("user\nagain\n" * 2), 0, digest(""), 48),
        ]
    )


def test_empty_input(spark):
    assert audit_round_trip(format_conversations(make_turns_df(spark, []))).isEmpty()
