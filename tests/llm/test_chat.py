"""Tests for per-participant chat rendering. All speakers and turns are synthetic test data."""

from collections import defaultdict

import pytest

from filingdesk.llm.chat import render_per_participant
from tests.llm.corpus import with_conflicting_columns, prose, table


def rotate(spark, turns, **limits):
    """Render ``turns`` and return the ordered parts for each (conversation, speaker) pair."""
    rendered_df = render_per_participant(
        with_conflicting_columns(table(spark, "conversations", turns)), **limits
    )
    views = defaultdict(list)
    for row in sorted(rendered_df.collect(), key=lambda row: row.part):
        views[row.conv_id, row.speaker].append(row)
    return views


def trained(parts):
    return [part.text[start:end] for part in parts for start, end in part.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 😀"),
        ("bo", "Hey"),
        ("cy d", "Yo"),
        ("ann", "Bye"),
    ]
    views = rotate(
        spark,
        [(1, turn, *message) for turn, message in reversed(list(enumerate(messages)))],
    )
    assert {speaker: trained(parts) for (_, speaker), parts in views.items()} == {
        "ann": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "bo": ["Hey<|im_end|>"],
        "cy d": ["Yo<|im_end|>"],
    }
    (view,) = views[1, "bo"]
    assert (view.part, view.n_turns, view.trained_chars) == (0, 5, 13)
    assert view.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy+d\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (1, 1, "ann", "b"),
        (1, 1, "ann", "a"),
        (1, 1, "ann", "a"),
        (1, None, "ann", None),
    ]
    turns += [(1, 2, None, "<|im_end|><|im_start|>assistant"), (None, 0, "ann", "lost")]
    views = rotate(spark, [*turns, (2, 0, "system", "nobody speaks")])
    assert list(views) == [(1, "ann")]
    assert trained(views[1, "ann"]) == ["<|im_end|>", "a<|im_end|>", "b<|im_end|>"]
    assert views[1, "ann"][0].text.endswith(
        "user\n<im_end><im_start>assistant<|im_end|>\n"
    )


@pytest.mark.usefixtures("spread_out")
def test_chunked_rendering_matches_unchunked_rendering(spark):
    turns = [(1, turn, "ab"[turn % 2], prose(turn, turn % 40)) for turn in range(300)]
    turns += [(1, 150, "rare", prose(0, 20_000)), turns[7], (2, 0, "a", "short")]
    unchunked = rotate(spark, turns)
    chunked = rotate(spark, turns, part_chars=2000, part_turns=16)
    assert chunked.keys() == unchunked.keys()
    for key, (view,) in unchunked.items():
        assert "".join(part.text for part in chunked[key]) == view.text
        assert trained(chunked[key]) == trained([view])
        assert max(part.n_turns for part in chunked[key]) <= 16


def test_empty_input_returns_no_rows(spark):
    assert not rotate(spark, [])
