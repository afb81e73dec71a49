"""Tests for formatting and parsing conversations. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from adlantern.llm.chat_format import format_conversations, parse_and_digest_examples
from adlantern.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from adlantern.llm.turn_spans import locate_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT = [
    Turn("user", "Hi"),
    Turn("assistant", "hm|Hey"),
    Turn("user", " Bye "),
    Turn("assistant", "so|Ciao"),
]

adversarial_text = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]<>/s\n01😀", "INST"])
).map("".join)
adversarial_role = st.sampled_from(["user", "assistant", "system"]) | adversarial_text
adversarial_turns = st.lists(st.builds(Turn, adversarial_role, adversarial_text))


def extract_span_texts(formatted, spans):
    return [formatted[span.text_start : span.text_stop] for span in spans]


def digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@settings(deadline=None, database=None)
@given(adversarial_turns)
def test_conversation_round_trips_and_spans_match_turns(turns):
    formatted, spans, rewrites = locate_turns(render, turns)
    assert parse(formatted) == turns and not rewrites
    assert list(map(unescape, extract_span_texts(formatted, spans))) == [
        turn.text for turn in turns
    ]
    assert [formatted[span.start : span.stop] for span in spans] == [
        render([turn]) for turn in turns
    ]
    assert not any(
        marker in escape(turn.text) for turn in turns for marker in CONTROL_STRINGS
    )


def test_locates_turns_in_custom_template_with_preamble_numbering_and_trimming():
    def template(turns):
        return "BEGIN\n" + "".join(
            f"{n} {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns)
        )

    formatted, spans, rewrites = locate_turns(template, CHAT)
    assert (extract_span_texts(formatted, spans), rewrites) == (
        ["Hi", "hm|Hey", "Bye", "so|Ciao"],
        False,
    )


def test_templates_that_rewrite_history_are_detected_and_masked_correctly():
    def render_without_old_reasoning(turns):
        return (
            "".join(f"<{text.rpartition('|')[2]}>" for _, text in turns[:-1])
            + f"<{turns[-1].text}>"
        )

    def render_last_two_turns(turns):
        return "".join(f"<{text}>" for _, text in turns[-2:]) + "END"

    formatted, spans, rewrites = locate_turns(render_without_old_reasoning, CHAT)
    assert (extract_span_texts(formatted, spans), rewrites) == (
        ["Hi", "Hey", " Bye ", "so|Ciao"],
        True,
    )
    formatted, spans, rewrites = locate_turns(render_last_two_turns, CHAT)
    assert (extract_span_texts(formatted, spans), rewrites) == (
        ["", "", " Bye ", "so|Ciao"],
        True,
    )


def test_example_has_formatted_text_and_loss_mask(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    example = format_conversations(turns).first()
    assert example.formatted == "[INST]Hi[/INST]<s>😀<\\/s></s>"
    assert list(map(tuple, example.loss_spans)) == [(18, 24)]


def test_only_single_part_examples_are_marked_whole(spark, spread_out):
    turn_numbers = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 9],
        4: [0, 0, 0],
        5: [4],
        6: [None, -5],
        None: [1, 2],
    }
    rows = [
        (conv_id, number, "assistant", "ok")
        for conv_id, numbers in turn_numbers.items()
        for number in numbers
    ]
    examples = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_turns=2
    )
    assert [
        row.conv_id for row in examples.filter("whole").sort("conv_id").collect()
    ] == [None, 1, 3, 5, 6]
    assert {
        row.conv_id: row[1:5] for row in parse_and_digest_examples(examples).collect()
    } == {
        conv_id: digests([("assistant", "ok")] * len(numbers))
        for conv_id, numbers in turn_numbers.items()
    }


def test_many_turns_and_turn_number_gaps_do_not_split_example(spark):
    rows = [
        (1, 0, *CHAT[0]),
        (1, 1000, *CHAT[1]),
        *((2, n, *turn) for n, turn in enumerate(CHAT * 75)),
    ]
    examples = (
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
        .sort("conv_id")
        .collect()
    )
    assert [row.formatted for row in examples] == [render(CHAT[:2]), render(CHAT * 75)]


@pytest.mark.parametrize("task_turns", [256, 3])
def test_template_receives_full_history_across_parts(spark, task_turns):
    def render_numbered(turns):
        return "BEGIN\n" + "".join(
            f"{n} {role}: {text}\n" for n, (role, text) in enumerate(turns)
        )

    def render_with_dynamic_preamble(turns):
        return ("LONG " if len(turns) > 6 else "") + render_numbered(turns)

    chat = CHAT * 2
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(chat)], TURNS_SCHEMA
    )
    parts = (
        format_conversations(
            turns, render_numbered, part_turns=2, task_turns=task_turns
        )
        .sort("part")
        .collect()
    )
    assert "".join(row.formatted for row in parts) == render_numbered(chat)
    loss_texts = [
        [row.formatted[start:stop] for start, stop in row.loss_spans] for row in parts
    ]
    assert loss_texts == [[turn.text] for turn in chat[1::2]]
    rewritten = format_conversations(
        turns, render_with_dynamic_preamble, (), 2, task_turns
    ).collect()
    assert [(row.formatted, row.rewrites_history) for row in rewritten] == [
        (f"LONG {render_numbered(chat)}", True)
    ]


def test_preserves_all_turns_with_nulls_ties_and_long_conversations(spark, spread_out):
    long_chat = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(3000)]
    rows = [(1, n, *turn) for n, turn in enumerate(long_chat)] + [
        (2, 7, "assistant", "again")
    ] * 50
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, None, None, "first"),
        (3, 1, "assistant", None),
    ]
    rows += [(None, 0, "assistant", "x" * 300_000)]
    conflicting_columns = dict.fromkeys(["stretch", "part"], lit("theirs"))
    turns = spark.createDataFrame(rows[::-1], TURNS_SCHEMA).withColumns(
        conflicting_columns
    )
    examples = format_conversations(turns, part_turns=20)
    assert examples.agg(F.max(size("turn_spans"))).first()[0] == 20
    assert {
        row.conv_id: row[1:5] for row in parse_and_digest_examples(examples).collect()
    } == {
        1: digests(long_chat),
        2: digests([("assistant", "again")] * 50),
        3: digests([("", "first"), ("user", "a"), ("user", "b"), ("assistant", "")]),
        None: digests([("assistant", "x" * 300_000)]),
    }
    assert parse_and_digest_examples(format_conversations(turns.limit(0))).isEmpty()


def test_mask_is_correct_or_flagged_incomplete_when_header_depends_on_text(spark):
    def render_with_length_header(turns):
        return "".join(
            f"<{role} {len(text)}>{text.replace('|', '/')}\n" for role, text in turns
        )

    chat = [
        Turn("user", "Hi"),
        Turn("assistant", "a fairly long answer"),
        Turn("assistant", "so|Ciao"),
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id in (2, 3)
        for n, turn in enumerate(chat[:conv_id])
    ]
    examples = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), render_with_length_header
    )
    assert [
        (
            [row.formatted[start:stop] for start, stop in row.loss_spans],
            row.mask_complete,
        )
        for row in examples.sort("conv_id").collect()
    ] == [([chat[1].text], True), ([chat[1].text], False)]


def test_long_conversation_is_distributed_across_tasks(spark, tmp_path):
    def render_and_record_task_id(turns):
        if len(turns) % 100 == 1:
            (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
        return render(turns)

    long_chat = [
        ("assistant" if n % 2 else "user", f"turn {n} </s>") for n in range(5000)
    ]
    turns = spark.createDataFrame(
        [(None, n, *turn) for n, turn in enumerate(long_chat)], TURNS_SCHEMA
    )
    (report,) = parse_and_digest_examples(
        format_conversations(turns, render_and_record_task_id)
    ).collect()
    assert report[:5] == (None, *digests(long_chat))
    assert len(list(tmp_path.iterdir())) > 4
