"""Test message reconstruction and rendering for chat logs. All conversations are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from seatrack.llm import queries
from seatrack.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    reconstruct_messages,
    format_chats,
    find_single_part_chats,
    turns_to_events,
)
from tests.made_up import create_df

EVENT_SCHEMA = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_events_are_applied_in_sequence_order(spark):
    histories = {
        ("user", "edited"): [
            (1, "message", "user", "typo"),
            (2, "edit", None, "edited"),
        ],
        ("assistant", "a b b"): [
            (3, "message", "assistant", "a"),
            (4, "delta", None, " b"),
            (5, "delta", None, " b"),
        ],
        ("assistant", "second try"): [
            (6, "delta", "assistant", "first"),
            (7, "regenerate", None, None),
            (8, "delta", None, "second"),
            (9, "delta", None, " try"),
            (9, "delta", None, " try"),
            (10, "rating", None, "good"),
        ],
        None: [
            (11, "message", "user", "withdrawn"),
            (12, "delete", None, None),
            (13, "delta", None, "late"),
        ],
        ("user", "back"): [
            (14, "message", "user", "gone"),
            (15, "delete", None, None),
            (16, "edit", None, "back"),
        ],
        ("", "tie!"): [
            (17, "delta", None, "!"),
            (17, None, None, "tie"),
            (None, "edit", None, "unnumbered"),
        ],
    }
    events = [
        (1, turn, 0, *event)
        for turn, history in enumerate(histories.values())
        for event in history
    ]
    random.Random(0).shuffle(events)
    messages = reconstruct_messages(
        create_df(spark, EVENT_SCHEMA, events).selectExpr(
            "*", "0 AS part", "0 AS version"
        )
    )
    assert messages.orderBy("turn").select("role", "text").collect() == [
        message for message in histories if message
    ]


def test_rendering_escapes_markers_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 0, "user", "a\\ </turn>"),
        (1, 1, "assistant", "🚢<text>"),
        (1, 2, "assistant", None),
    ]
    turns = create_df(spark, TURN_SCHEMA, rows)
    (part,) = format_chats(turns_to_events(turns)).collect()
    assert part.text.splitlines() == [
        r"<turn>user<text>a\\ <\/turn></turn>",
        r"<turn>assistant<text>🚢<\text></turn>",
        "<turn>assistant<text></turn>",
    ]
    assert [part.text[start : start + length] for start, length in part.loss_spans] == [
        r"🚢<\text>",
        "",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[$a]", "(.*)", "{end}")],
    ids=["usual", "signs"],
)
def test_conversations_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        "\\",
        "\\\\",
        "<",
        "/turn>",
        "\n",
        "$1",
        "${x}",
        "### Assistant:",
        "é🚢",
        " ",
        "x",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", None, "</turn>\\"]),
            "".join(rng.choices(fragments, k=turn % 7)),
        )
        for conv_id, n_turns in [(1, 900), (2, 1), (None, 3)]
        for turn in range(-5, n_turns - 5)
    ]
    rows += [
        rows[7],
        (1, 3, "assistant", "tied"),
        (1, None, "assistant", "last"),
        (3, 0, "user", None),
    ]
    rows.append((4, 0, "assistant", "long\\" * 100_000))
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), transcript_digest, len(loss_text), loss_digest)
    parts = format_chats(
        turns_to_events(create_df(spark, TURN_SCHEMA, rows)), template, part_turns=50
    )
    assert {
        row.conv_id: row[1:5] for row in compute_chat_digests(parts, template).collect()
    } == expected
    assert parts.where("n_turns > 60").isEmpty()


def test_single_part_fast_path_produces_same_digests(spark):
    turns_by_conv_id = {
        1: [0, 1, 1],
        2: [1, 2],
        3: [0, None],
        4: [None],
        5: [6, 7],
        None: [0, 1],
    }
    rows = [
        (conv_id, turn, "assistant", f"</turn> {turn}")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    events = turns_to_events(create_df(spark, TURN_SCHEMA, rows))
    parts = format_chats(events, part_turns=2)
    single_part_chats = find_single_part_chats(
        events.selectExpr("*", "9 AS part"), part_turns=2
    )
    assert dict(single_part_chats.collect()) == {1: 0, 5: 3, None: 0}
    digests = (
        compute_chat_digests(parts, sole=single_part_chats).orderBy("conv_id").collect()
    )
    assert (
        len(digests) == len(turns_by_conv_id)
        and digests == compute_chat_digests(parts).orderBy("conv_id").collect()
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_data):
    parts = queries.formatted_chats(spark, str(sample_data / "sf0.001"))
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    n_rows = pq.read_metadata(sample_data / "sf0.001/conversations.parquet").num_rows
    assert sum(part.n_turns for part in parts.collect()) == n_rows


def test_empty_log_produces_no_digests(spark):
    assert (
        compute_chat_digests(format_chats(create_df(spark, EVENT_SCHEMA, []))).collect()
        == []
    )


@pytest.mark.parametrize("opening", ["<", "\\t", "##", "<text>!", "</turn>"])
def test_template_rejects_unparseable_markers(opening):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(opening=opening)
